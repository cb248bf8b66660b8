from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, concat, lit

from pitchwire.operators.joins import MAX_PUSHDOWN_KEYS
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.store import (
    LOAD_STRIDE,
    UpsertTable,
    AppendOnlyTable,
    PartitionedTable,
    SnapshotTable,
    SummingTable,
)
from tests.rows import create_df, collect_sorted_tuples


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_df(spark, "key int, value bigint", list(rows))


def test_append_is_idempotent_per_load_id(spark, tmp_path, pairs):
    table = AppendOnlyTable(spark, str(tmp_path))
    assert table.read() is None
    table.append(pairs((1, 1)), 5)
    assert collect_sorted_tuples(table.append_and_read(pairs((9, 9)), 5)) == [(1, 1)]
    table.append(pairs((2, 2)))
    assert collect_sorted_tuples(table.read()) == [(1, 1), (2, 2)]
    assert collect_sorted_tuples(table.read(before=6)) == [(1, 1)]
    assert collect_sorted_tuples(SnapshotTable(spark, str(tmp_path)).read()) == [(2, 2)]


def test_failed_write_is_not_visible_to_any_reader(spark, tmp_path, pairs):
    table = AppendOnlyTable(spark, str(tmp_path))
    table.append(pairs((1, 1)))
    with pytest.raises(PySparkException):
        table.append(
            pairs((2, 2), (3, 0)).filter(assert_true(col("value") > 0).isNull())
        )
    assert table.loads() == [1]
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path)), "key") == [(1,)]


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(UpsertTable, [(1, 7), (2, 1)]), (SummingTable, [(1, 28), (2, 1)])],
)
def test_compaction_preserves_keyed_table_contents(
    spark, tmp_path, pairs, kind, expected
):
    table = kind(spark, str(tmp_path), ["key"], alive="value > 0")
    table.loads_per_merge = 2
    extra_rows = {1: [(2, 1), (3, 1), (4, 1)], 4: [(3, -1)], 5: [(4, -1)]}
    for load_id in [*range(1, 8), 7]:
        table.merge(pairs((1, load_id), *extra_rows.get(load_id, [])), load_id)
    assert collect_sorted_tuples(table.read()) == expected
    assert collect_sorted_tuples(table.read(before=2)) == [(1, 1), *extra_rows[1]]
    assert [Path(path).name for path in table.superseded()] == [
        "load=1",
        "load=2",
        "load=3",
        "load=5",
    ]


@pytest.mark.parametrize("wanted", [0, 3, MAX_PUSHDOWN_KEYS + 1])
def test_filtered_read_returns_exactly_the_requested_keys(spark, tmp_path, wanted):
    def create_keys_df(step: int, count: int):
        return spark.range(0, step * count, step).select(
            concat(lit("it's "), "id").alias("key")
        )

    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.merge(create_keys_df(1, 3 * MAX_PUSHDOWN_KEYS), 1)
    assert collect_sorted_tuples(
        table.read(only=create_keys_df(2, wanted).union(create_keys_df(2, wanted)))
    ) == collect_sorted_tuples(create_keys_df(2, wanted))


def test_partitions_can_be_overwritten_dropped_and_repopulated(spark, tmp_path, pairs):
    table = PartitionedTable(spark, str(tmp_path), "key")
    table.append(pairs((1, 1), (2, 1), (3, 1)))
    table.replace(pairs((1, 2)), [1])
    table.replace(pairs(), [2])
    assert collect_sorted_tuples(table.read()) == [(1, 2), (3, 1)]
    table.append(pairs((2, 4)))
    assert collect_sorted_tuples(table.read()) == [(1, 2), (2, 4), (3, 1)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/version=3"), "key", "value"
    ) == [(1, 2), (2, 4), (3, 1)]
    assert table.superseded() == [f"{tmp_path}/version=1", f"{tmp_path}/version=2"]


def test_finds_previous_load_without_directory_listing(spark, tmp_path):
    for load_id in (LOAD_STRIDE, 3 * LOAD_STRIDE + 1, 3 * LOAD_STRIDE + 2):
        (tmp_path / f"load={load_id}").mkdir()
    table = AppendOnlyTable(spark, str(tmp_path))
    assert table.newest(3 * LOAD_STRIDE + 1) == LOAD_STRIDE
    table.folder.glob = None
    assert [table.newest(batch_id * LOAD_STRIDE) for batch_id in (2, 4)] == [
        LOAD_STRIDE,
        3 * LOAD_STRIDE + 2,
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_path(spark, "a")
    second = scratch_path(spark, "a")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert first != second and first.startswith(checkpoint_dir)
