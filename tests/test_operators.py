"""Tests comparing the operators with plain Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import integer
from pitchwire.operators.anchored import assign_anchored_windows, deduplicate_within_ttl
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import (
    MAX_PUSHDOWN_RANGES,
    fan_out_join,
    compute_key_ranges,
    join_dimension,
    semi_join_with_pushdown,
    forward_asof_join,
)
from pitchwire.operators.lineage import resolve_roots
from pitchwire.operators.quantiles import percentiles_from_counts
from pitchwire.operators.running import (
    Order,
    count,
    final_values,
    zero_floored_sum,
    running_max,
    last_non_null,
    running,
)
from tests.rows import at, event, create_df, collect_sorted_tuples


def test_deduplication_selects_earliest_published_record_before_filtering(spark):
    events = [
        event("a", "GOAL_SCORED", 2, {"match_minute": 2}),
        event("a", "GOAL_SCORED", 1, {"match_minute": 1}),
        event("a", "GOAL_SCORED", 0, {"match_minute": 0}, published_at=None),
        event("b", "OFFSIDE", 1),
        event("b", "GOAL_SCORED", 2),
        event("c", "GOAL_SCORED", published_at=None),
    ]
    deduplicated_df = select_deduplicated_events(
        create_df(spark, "match_events", events),
        where=is_event_type("GOAL_SCORED"),
        count_as="copies",
        minute=integer("match_minute"),
    )
    assert collect_sorted_tuples(deduplicated_df, "event_id", "minute", "copies") == [
        ("a", 1, 3),
        ("c", None, 1),
    ]


@pytest.mark.parametrize("chunk_sizes", [[1], [7], [64, 4], [10**6]])
def test_running_aggregates_are_independent_of_chunk_sizes(spark, chunk_sizes):
    rng = Random(1)
    keys = ["hot", "hot", "cold", None]
    deltas = [1, -1, -2, None]
    rows = [
        (rng.choice(keys), n, rng.choice(deltas), rng.choice([None, n]))
        for n in range(-100, 200)
    ]
    state = defaultdict(
        lambda: (0, 0, None, None), {"hot": (3, 10, 150, 150), "idle": (1, 2, 3, 4)}
    )
    initial_state_df = create_df(
        spark,
        "key string, score int, rows bigint, last int, most int",
        [(k, *v) for k, v in state.items()],
    )
    expected = []
    for key, position, delta, value in rows:
        score, row_count, last_value, max_value = state[key]
        if value is not None:
            last_value = value
            max_value = value if max_value is None else max(max_value, value)
        expected.append(
            (
                position,
                max(score + (delta or 0), 0),
                row_count + 1,
                last_value,
                state[key][3],
            )
        )
        state[key] = (*expected[-1][1:4], max_value)

    source_df = create_df(spark, "key string, place int, step int, value int", rows)
    order = Order.by_number("place", chunk_sizes=chunk_sizes)
    measures = {
        "score": zero_floored_sum(col("step")),
        "rows": count(),
        "last": last_non_null(col("value")),
    }
    max_value = running_max(col("value"))
    running_df = running(
        source_df,
        ["key"],
        order,
        start=initial_state_df,
        **measures,
        most=max_value.before(),
    )
    assert collect_sorted_tuples(running_df, "place", *measures, "most") == expected
    final_df = final_values(
        source_df, ["key"], order, start=initial_state_df, **measures, most=max_value
    )
    assert {
        key: tuple(values)
        for key, *values in collect_sorted_tuples(final_df, "key", *measures, "most")
    } == state


def test_overall_count_covers_all_chunks(spark):
    df = create_df(
        spark,
        "key int, place int",
        [(position % 3 // 2, position) for position in range(30)],
    )
    counts_df = running(
        df,
        ["key"],
        Order.by_number("place", chunk_sizes=[16, 4]),
        size=count().overall(),
    )
    assert set(collect_sorted_tuples(counts_df, "key", "size")) == {(0, 20), (1, 10)}


@pytest.mark.parametrize("closes_early", [False, True])
@pytest.mark.parametrize("reach", [1, 5])
def test_anchored_windows_chain_across_blocks(spark, reach, closes_early):
    rng = Random(reach)
    keyed_times = [("unbroken", time) for time in range(-700, 700)]
    keyed_times += [("dense", rng.randrange(-700, 700)) for _ in range(1_500)]
    keyed_times += [
        (f"sparse {rng.randrange(9)}", rng.randrange(-700, 700)) for _ in range(1_500)
    ]
    rows = sorted(
        (key, time, row_id, rng.choice("aaaaaaab"), rng.random() < 0.05)
        for row_id, (key, time) in enumerate(keyed_times)
    )
    expected, anchor = [], None
    for row in rows:
        key, time, row_id, source, is_confident = row
        if anchor is None or anchor[0] != key or time > anchor[1] + reach:
            anchor = row
        expected.append((row_id, anchor[2]))
        if closes_early and (is_confident or source != anchor[3]):
            anchor = None

    df = create_df(
        spark, "key string, at bigint, number int, source string, sure boolean", rows
    )
    close_options = (
        {"closes": "sure", "closes_on_change": "source"} if closes_early else {}
    )
    windows_df = assign_anchored_windows(df, ["key"], reach, **close_options)
    assert collect_sorted_tuples(
        windows_df.selectExpr("number", "opener.number AS opener")
    ) == sorted(expected)


def test_dropped_duplicates_do_not_extend_ttl(spark):
    rows = [
        (row_id, "k", at(second))
        for row_id, second in enumerate([0, 0, 5, 599.999, 600, 1_000, 1_200])
    ]
    df = create_df(
        spark, "number int, content string, time timestamp", [*rows, (9, None, at(0))]
    )
    assert collect_sorted_tuples(
        deduplicate_within_ttl(df, col("content"), "time", "number", 600), "number"
    ) == [(0,), (4,), (6,)]

    accepted_df = create_df(
        spark, "key string, accepted_at timestamp", [("k", at(-595))]
    )
    assert collect_sorted_tuples(
        deduplicate_within_ttl(df, col("content"), "time", "number", 600, accepted_df),
        "number",
    ) == [(2,), (5,)]


def test_null_join_keys_do_not_match_dimension_rows(spark):
    events_df = create_df(
        spark, "event_id string, key string", [("x", None), ("y", "x"), ("z", "absent")]
    )
    dimension_df = create_df(
        spark,
        "key string, name string",
        [("x", "found"), ("?x", "trap"), (None, "trap")],
    )
    assert collect_sorted_tuples(
        join_dimension(events_df, dimension_df, "key"), "event_id", "name"
    ) == [("x", None), ("y", "found"), ("z", None)]


def test_fan_out_join_distributes_skewed_keys_on_either_side(spark):
    sizes = {
        "crowd": (300, 4),
        "busy": (2, 600),
        "both": (40, 30),
        "small": (2, 2),
        "unheard": (0, 5),
        "idle": (5, 0),
    }
    audience = [
        (key, i)
        for key, (member_count, _) in sizes.items()
        for i in range(member_count)
    ]
    items = [
        (key, i) for key, (_, item_count) in sizes.items() for i in range(item_count)
    ]
    joined_df = fan_out_join(
        create_df(spark, "key string, member int", audience),
        create_df(spark, "key string, item int", items),
        ["key"],
        rows_per_task=20,
    )
    actual = collect_sorted_tuples(
        joined_df.select("key", "member", "item", spark_partition_id())
    )
    expected = [
        (key, member, item)
        for key, member in audience
        for item_key, item in items
        if key == item_key
    ]
    assert [row[:3] for row in actual] == sorted(expected)
    assert (
        max(Counter((key, partition) for key, _, _, partition in actual).values())
        < 1_200 / 3
    )


def test_outlier_key_does_not_widen_pushdown_ranges(spark, tmp_path, capsys):
    stored_keys = [f"{i * 4_099:08x}-id" for i in range(20_000)]
    lookup_keys = [stored_keys[3], *stored_keys[-1_500:]]
    keys_df = create_df(
        spark, "event_id string", [(key,) for key in (*lookup_keys, None)]
    )
    ranges = compute_key_ranges(keys_df)
    assert len(ranges) <= MAX_PUSHDOWN_RANGES
    assert [
        key for key in stored_keys if any(low <= key <= high for low, high in ranges)
    ] == lookup_keys

    create_df(spark, "event_id string", [(key,) for key in stored_keys]).write.parquet(
        str(tmp_path / "seen")
    )
    matched_df = semi_join_with_pushdown(
        spark.read.parquet(str(tmp_path / "seen")), keys_df
    )
    assert collect_sorted_tuples(matched_df) == [(key,) for key in lookup_keys]
    matched_df.explain("formatted")
    assert f"LessThanOrEqual(event_id,{stored_keys[3]})" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", []),
        ("string", ["", *map(chr, range(33, 2_000))]),
        ("bigint", list(range(-5_000, 5_000, 7))),
    ],
)
def test_key_ranges_cover_every_key(spark, kind, values):
    ranges = compute_key_ranges(
        create_df(spark, f"key {kind}", [(value,) for value in values])
    )
    assert len(ranges) <= MAX_PUSHDOWN_RANGES
    assert all(any(low <= value <= high for low, high in ranges) for value in values)


def test_forward_asof_join_matches_earliest_candidate_within_tolerance(spark):
    rng = Random(3)
    left_rows, right_rows = (
        [
            (rng.choice(["a", "b", None]), rng.randrange(-100, 100), row_id)
            for row_id in range(size)
        ]
        for size in (200, 90)
    )

    def find_earliest_match(key: str | None, time: int) -> int | None:
        candidates = [
            (right_time, row_id)
            for right_key, right_time, row_id in right_rows
            if key and right_key == key and 0 <= right_time - time <= 5
        ]
        return min(candidates)[1] if candidates else None

    left_df, right_df = (
        create_df(
            spark,
            "key string, time timestamp, number int",
            [(key, at(time), row_id) for key, time, row_id in rows],
        )
        for rows in (left_rows, right_rows)
    )
    joined_df = forward_asof_join(
        left_df, right_df, ["key"], "time", "number", 5, "next"
    )
    expected = [
        (row_id, find_earliest_match(key, time)) for key, time, row_id in left_rows
    ]
    assert (
        collect_sorted_tuples(joined_df.selectExpr("number", "next.number AS next"))
        == expected
    )


def test_percentiles_from_counts_match_percentiles_of_raw_values(spark):
    rng = Random(4)
    groups = {
        size: [rng.randrange(-5, 40) ** 3 for _ in range(size)]
        for size in (1, 2, 101, 500)
    }
    counts = [
        (size, value, frequency)
        for size, values in groups.items()
        for value, frequency in Counter(values).items()
    ]
    percentiles = {f"p{percentile}": percentile for percentile in (0, 50, 99, 100)}
    counts_df = create_df(spark, "size int, value bigint, count bigint", counts)
    for size, *values in collect_sorted_tuples(
        percentiles_from_counts(counts_df, ["size"], "value", percentiles)
    ):
        assert values == pytest.approx(
            np.percentile(groups[size], list(percentiles.values()))
        )


def test_resolve_roots_handles_long_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 300)]
    cycles = [(1_000, 1_000), (1_001, 1_002), (1_002, 1_003), (1_003, 1_001)]
    chain_into_cycle = [(node, node - 1) for node in range(1_004, 1_050)]
    roots_df = resolve_roots(
        create_df(spark, "node int, parent int", chain + cycles + chain_into_cycle)
    )
    assert collect_sorted_tuples(roots_df) == [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles + chain_into_cycle
    ]


def test_resolve_roots_matches_naive_traversal_on_random_graph(spark):
    rng = Random(6)
    parents = {
        node: node + rng.choice([-1, -1, -1, -2, -7])
        for node in range(3_000)
        if rng.random() < 0.995
    }
    parents |= {node: node + 40 for node in range(1_500, 3_000, 300)}

    def find_root_and_depth(node: int) -> tuple[int | None, int | None]:
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = resolve_roots(
        create_df(spark, "node int, parent int", list(parents.items()))
    )
    assert collect_sorted_tuples(roots_df) == [
        (node, *find_root_and_depth(node)) for node in sorted(parents)
    ]
