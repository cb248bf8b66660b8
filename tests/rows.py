"""Helpers for building small tables from Python rows. All IDs, names and tokens in the tests are synthetic."""

from __future__ import annotations

import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchwire.sources.tables import SCHEMAS

START = datetime(2025, 11, 30, 23, 0, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def event(
    event_id: str,
    event_type: str = "FREE_KICK",
    second: float = 0,
    data: object = None,
    **columns,
) -> dict:
    """Build an event row for match M with zero receive and publish latency. `columns` overrides the defaults."""
    timestamps = dict.fromkeys(
        ("occurred_at", "received_at", "published_at"), at(second)
    )
    payload = json.dumps(data) if isinstance(data, dict) else data
    envelope = {
        "event_id": event_id,
        "event_type": event_type,
        "event_version": 1,
        "match_id": "M",
        "data": payload,
    }
    return envelope | timestamps | columns


def signal(
    signal_id: int,
    second: float,
    source: str = "OPTA",
    signal_type: str = "FREE_KICK",
    **payload,
) -> dict:
    return {
        "signal_id": signal_id,
        "gateway_id": "gw",
        "source": source,
        "signal_type": signal_type,
        "signal_at": at(second),
        "payload": json.dumps({"match_id": "M", "match_minute": 1} | payload),
    }


def fixture(match_id: str = "M", **columns) -> dict:
    teams = {
        "home_team_id": "H",
        "home_team_name": "Hosts",
        "away_team_id": "A",
        "away_team_name": "Guests",
    }
    return (
        {"match_id": match_id, "competition_id": "C", "scheduled_at": START}
        | teams
        | columns
    )


def create_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Create an Arrow table from rows. `schema` is an input table name or a Spark DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: list[dict] | list[tuple]
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(schema, rows))


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_stream_file(source_dir: Path, table: str, rows: list[dict]) -> None:
    """Add a Parquet file to a streaming source directory, with a later modification time than existing files."""
    source_dir.mkdir(exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    path = source_dir / f"part-{file_index:03}.parquet"
    pq.write_table(create_arrow_table(table, rows), path)
    os.utime(path, (START.timestamp() + file_index,) * 2)


def records(df: DataFrame, *columns: str) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return df.select(*columns or "*").toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    rows = [tuple(row.values()) for row in records(df, *columns)]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
