"""Parquet tables that jobs write in incremental loads.

A table is a directory of `load=<id>` subdirectories. Each load is written to a staging directory and committed
by renaming it, and an existing load ID is never rewritten. Writes are therefore atomic and idempotent, which
is sufficient for exactly-once output. Files are never modified or deleted: updates are written as new loads,
and `superseded` lists the directories that readers no longer need.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from pitchwire.operators.joins import semi_join_with_pushdown
from pitchwire.sources.folders import Folder

# Gap between the load IDs of consecutive micro-batches. Loads in between count up from the earlier ID.
LOAD_STRIDE = 1_000_000


class AppendOnlyTable:
    """An append-only table. If `sort_by` is set, data is sorted across the files of each partition in a load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self.sort_by = list(sort_by)

    def loads(self, before: int | None = None) -> list[int]:
        """Return the committed load IDs, oldest first."""
        load_ids = (
            int(name.removeprefix("load=")) for name in self.folder.glob("load=*")
        )
        return sorted(
            load_id for load_id in load_ids if before is None or load_id < before
        )

    def newest(self, before: int | None = None) -> int | None:
        """Return the latest ID in `loads`. A job's previous load is probed by ID to avoid a full directory listing."""
        if before is not None:
            if self._has(before - 1):
                return before - 1
            load_id = (before - 1) // LOAD_STRIDE * LOAD_STRIDE
            while load_id and load_id + 1 < before and self._has(load_id + 1):
                load_id += 1
            if load_id and self._has(load_id):
                return load_id
        return max(self.loads(before), default=None)

    def _has(self, load_id: int) -> bool:
        return self.folder.exists(f"load={load_id}")

    def next_load(self) -> int:
        return max(self.loads(), default=0) + 1

    def append(
        self, rows: DataFrame, load_id: int | None = None, **metadata: Any
    ) -> int:
        """Commit rows under the given or next load ID and return that ID. Skip the write if the load exists."""
        load_id = self.next_load() if load_id is None else load_id
        self._commit(rows, load_id, **metadata)
        return load_id

    def append_and_read(self, rows: DataFrame, load_id: int | None = None) -> DataFrame:
        """Append rows and read the committed load back to avoid recomputing it downstream."""
        return self._scan([self.append(rows, load_id)], rows.schema).drop("load")

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the table, using only loads with IDs below `before` if given. Return None if there are no such loads."""
        load_ids = self._needed_loads(before)
        return self._scan(load_ids).drop("load") if load_ids else None

    def read_load(self, *load_ids: int) -> DataFrame:
        return self._scan(load_ids).drop("load")

    def superseded(self) -> list[str]:
        """List the directories no longer needed by readers or by a retry of the latest load."""
        load_ids = self.loads()
        required_ids = {
            *self._needed_loads(None),
            *self._needed_loads(max(load_ids, default=0)),
        }
        return [
            self._path_of(load_id)
            for load_id in load_ids
            if load_id not in required_ids
        ]

    def _needed_loads(self, before: int | None) -> list[int]:
        return self.loads(before)

    def _commit(self, rows: DataFrame, load_id: int, **metadata: Any) -> None:
        """Atomically commit a load with the JSON metadata files needed to read it."""
        if self._has(load_id):
            return
        staging_dir = f"_staging/{uuid4().hex}"
        self._write(rows, f"{self.folder.path}/{staging_dir}")
        for name, content in {"schema": rows.schema.jsonValue(), **metadata}.items():
            self.folder.write_text(f"{staging_dir}/_{name}.json", json.dumps(content))
        self.folder.rename(staging_dir, f"load={load_id}")

    def note(self, load_id: int, name: str) -> Any:
        """Read a metadata value committed with a load."""
        return json.loads(self.folder.read_text(f"load={load_id}/_{name}.json"))

    def _partitions(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Use range rather than hash partitioning so that many tasks can write a large partition as sorted files."""
        return (
            rows.orderBy(*self._partitions(), *self.sort_by) if self.sort_by else rows
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        self._arrange(rows).write.partitionBy(*self._partitions()).parquet(path)

    def _scan(
        self, load_ids: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        if schema is None:
            schema = StructType.fromJson(self.note(load_ids[-1], "schema"))
        reader = self.spark.read.schema(StructType(list(schema)).add("load", "long"))
        df = reader.option("basePath", self.folder.path).parquet(
            *map(self._path_of, load_ids)
        )
        return df.selectExpr(*schema.names, "load") if self.partition_by else df

    def _path_of(self, load_id: int) -> str:
        return f"{self.folder.path}/load={load_id}"


class SnapshotTable(AppendOnlyTable):
    """A table in which each load is a full snapshot. Reads return the latest one."""

    def _needed_loads(self, before: int | None) -> list[int]:
        latest_id = self.newest(before)
        return [] if latest_id is None else [latest_id]


class TextFileSink(SnapshotTable):
    """A text sink for consumers outside Spark. Writes only `line` and the partition column."""

    def _write(self, rows: DataFrame, path: str) -> None:
        lines_df = self._arrange(rows).select(*self._partitions(), "line")
        lines_df.write.partitionBy(*self._partitions()).text(path)

    def _scan(
        self, load_ids: Sequence[int], schema: StructType | None = None
    ) -> DataFrame:
        schema_ddl = ", ".join(
            f"{name} string" for name in ("line", *self._partitions(), "load")
        )
        reader = self.spark.read.schema(schema_ddl).option("basePath", self.folder.path)
        return reader.text([self._path_of(load_id) for load_id in load_ids])


class PartitionedTable(AppendOnlyTable):
    """A table partitioned by a non-null integer column, such as a date key, that supports partition overwrites.

    The current data is plain Parquet in the highest `version=<number>` directory, which `folder` points to.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str,
        sort_by: Sequence[str] = (),
    ):
        self._root = Folder(spark, path)
        super().__init__(
            spark,
            f"{self._root.path}/version={max(self._versions(), default=1)}",
            partition_by,
            sort_by,
        )

    def replace(self, rows: DataFrame, partitions: Iterable[int]) -> None:
        """Overwrite the given partitions with `rows` in a new table version, dropping any that are left empty."""
        unchanged_df = self.read().filter(
            ~col(self.partition_by).isin(list(partitions))
        )
        staging_dir = f"_staging/{uuid4().hex}"
        version_dir = f"version={max(self._versions()) + 1}"
        staging_table = AppendOnlyTable(
            self.spark,
            f"{self._root.path}/{staging_dir}",
            self.partition_by,
            self.sort_by,
        )
        # Reuse the latest load ID so that retrying that load is still a no-op.
        staging_table.append(unchanged_df.unionByName(rows), self.newest())
        self._root.rename(staging_dir, version_dir)
        self.folder = Folder(self.spark, f"{self._root.path}/{version_dir}")

    def superseded(self) -> list[str]:
        """List the directories of earlier table versions."""
        return [
            f"{self._root.path}/version={version}" for version in self._versions()[:-1]
        ]

    def _versions(self) -> list[int]:
        return sorted(
            int(name.removeprefix("version=")) for name in self._root.glob("version=*")
        )


class KeyedTable(AppendOnlyTable, ABC):
    """A merge-on-read table with one row per key. Each load contains only the keys it changes.

    Compaction is tiered: every `loads_per_merge` loads in a tier are compacted into one load in the next tier.
    This keeps read and write amplification low. Rows that do not satisfy the SQL predicate `alive` are
    treated as tombstones.
    """

    loads_per_merge = 8

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        alive: str | None = None,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, partition_by)
        self.key = list(key)
        self.alive = alive

    @abstractmethod
    def combine(self, rows: DataFrame) -> DataFrame:
        """Merge rows from multiple loads into one row per key."""

    def merge(
        self,
        rows: DataFrame,
        load_id: int,
        forget: Column | None = None,
        **metadata: Any,
    ) -> None:
        """Idempotently merge a load that has one row per key.

        Rows matching the eviction predicate `forget` are excluded from the write, including any compacted data.
        """
        segments, tier_size, ids_to_compact = self._parts(load_id), 1, []
        max_per_tier = self.loads_per_merge - 1
        while [load_count for _, load_count in segments[-max_per_tier:]] == [
            tier_size
        ] * max_per_tier:
            ids_to_compact = [
                segment_id for segment_id, _ in segments[-max_per_tier:]
            ] + ids_to_compact
            segments, tier_size = (
                segments[:-max_per_tier],
                tier_size * self.loads_per_merge,
            )
        if ids_to_compact:
            rows = self.combine(
                self._scan(ids_to_compact).unionByName(
                    rows.withColumn("load", lit(load_id))
                )
            )
            # Tombstones can only be dropped once no older load remains that could contain the deleted key.
            rows = (rows if segments else self._living(rows)).orderBy(*self.key)
        self._commit(
            rows if forget is None else rows.filter(~forget),
            load_id,
            parts=[*segments, (load_id, tier_size)],
            **metadata,
        )

    def read(
        self,
        before: int | None = None,
        only: DataFrame | None = None,
        where: Column | None = None,
    ) -> DataFrame | None:
        """Read the current table state, or the state preceding load `before` if given.

        The semi join with the single-column DataFrame `only` and the predicate `where` are applied before
        loads are merged, so they must reference columns that are constant across all versions of a row.
        """
        load_ids = self._needed_loads(before)
        if not load_ids:
            return None
        df = self._scan(load_ids)
        if where is not None:
            df = df.filter(where)
        if only is not None:
            df = semi_join_with_pushdown(df, only)
        return self._living(self.combine(df) if len(load_ids) > 1 else df.drop("load"))

    def _parts(self, before: int | None) -> list[tuple[int, int]]:
        """Return the table's segments as (load ID, number of loads compacted into it) pairs."""
        latest_id = self.newest(before)
        return [] if latest_id is None else self.note(latest_id, "parts")

    def _needed_loads(self, before: int | None) -> list[int]:
        return [load_id for load_id, _ in self._parts(before)]

    def _arrange(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*self._partitions(), *self.key)

    def _living(self, rows: DataFrame) -> DataFrame:
        return rows.filter(self.alive) if self.alive else rows


class UpsertTable(KeyedTable):
    """A keyed table that keeps the most recently loaded row for each key."""

    def combine(self, rows: DataFrame) -> DataFrame:
        row_struct = struct(*(name for name in rows.columns if name != "load"))
        return (
            rows.groupBy(*self.key)
            .agg(max_by(row_struct, "load").alias("newest"))
            .select("newest.*")
        )


class SummingTable(KeyedTable):
    """A keyed table that sums rows by key. Columns in `derived` are recomputed from the sums."""

    def __init__(self, *args, derived: Mapping[str, Column] | None = None, **kwargs):
        super().__init__(*args, **kwargs)
        self.derived = derived or {}

    def merge(
        self,
        rows: DataFrame,
        load_id: int,
        forget: Column | None = None,
        **metadata: Any,
    ) -> None:
        super().merge(self._derive(rows), load_id, forget, **metadata)

    def combine(self, rows: DataFrame) -> DataFrame:
        measure_fields = [
            field
            for field in rows.schema
            if field.name not in (*self.key, *self.derived, "load")
        ]
        sum_exprs = (
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measure_fields
        )
        return self._derive(rows.groupBy(*self.key).agg(*sum_exprs))

    def _derive(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(dict(self.derived)) if self.derived else rows
