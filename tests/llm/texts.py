"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = (None, "", " \n\t ", "x", "Ünï 😀 中文\0end", "same words " * 300)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def create_corpus_df(
    spark: SparkSession, texts: dict[int, str | None], *extra_columns: str
) -> DataFrame:
    """Create a corpus DataFrame with extra columns for testing name collisions.

    Also adds rows that must not affect any result: an exact duplicate, a duplicate ID with longer text, and a null ID.
    """
    rows = list(texts.items())
    if non_empty_rows := [row for row in rows if row[1]]:
        (doc_id, text), (other_id, other_text) = non_empty_rows[0], non_empty_rows[-1]
        rows += [(doc_id, text), (other_id, other_text + " more"), (None, text)]
    extra_ddl = "".join(f", {name} string" for name in extra_columns)
    return table(
        spark,
        (row + extra_columns for row in rows),
        f"doc_id long, text string{extra_ddl}",
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def run_reference_sql(query_name: str, input_dir, *tables: str) -> pa.Table:
    """Run the query's reference SQL file in DuckDB and return the result."""
    connection = duckdb.connect()
    for view in tables:
        connection.execute(
            f"CREATE VIEW {view} AS SELECT * FROM read_parquet('{input_dir}/{view}.parquet')"
        )
    return pa.table(
        connection.sql(files("pitchwire.llm").joinpath(f"{query_name}.sql").read_text())
    )
