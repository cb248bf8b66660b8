"""Reader for the gateways' plain-text write-ahead logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchwire.operators.running import Order, count, running


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `gateway_id=<id>` partitions as `wal_lines`, numbering each gateway's lines by file path and position."""
    lines_df = spark.read.schema("line string, gateway_id string").text(str(path))
    indexed_df = lines_df.selectExpr(
        "gateway_id",
        "line",
        "struct(_metadata.file_path, _metadata.file_block_start) AS block",
        "monotonically_increasing_id() AS place",
    )
    order = Order(("block", "place"), chunks=(col("block"),))
    return running(indexed_df, ["gateway_id"], order, line_id=count()).select(
        "line_id", "gateway_id", "line"
    )
