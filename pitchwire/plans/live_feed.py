"""Live feed subscriptions per match and the events delivered to subscribed clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    concat,
    count_distinct,
    current_timestamp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
)

from pitchwire.functions.columns import is_in
from pitchwire.functions.events import sent_at
from pitchwire.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    format_iso,
    window_start,
)
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.gauges import (
    compute_gauge_levels,
    aggregate_gauge_windows,
    with_state_delta,
    explode_windows,
)
from pitchwire.operators.joins import (
    fan_out_join,
    collect_pushdown_keys,
    join_dimension,
    union_all,
)
from pitchwire.operators.running import (
    Order,
    count,
    running_max,
    last_non_null,
    running,
    total,
)
from pitchwire.sources.folders import materialize
from pitchwire.sources.topics import event_json

# Client activity spikes within minutes of kick-off and full time, so use small chunks to limit skew.
_CROWD_CHUNK_SECONDS = 10
_REPLAY_BUCKET_SECONDS = HOUR // 4


def prefilter_actions(actions: DataFrame, events: DataFrame) -> DataFrame:
    """If `events` covers only a few matches, keep just the actions that affect subscriptions to them."""
    match_ids = collect_pushdown_keys(events.select("match_id"))
    if match_ids is None:
        return actions
    return actions.filter(
        is_in("match_id", match_ids) | (col("action") == "disconnect")
    )


def subscriptions(actions: DataFrame) -> DataFrame:
    """Return one row per client, match and subscription interval, with the actions that `opened` and `closed` it.

    Both are structs of (acted_at, action_id), and `closed` is null while the subscription is active. A subscription
    is closed by the client's next disconnect or next unsubscribe from that match, whichever comes first.
    Opening actions with the same closing action are merged into one subscription.
    """
    # Partition each client's actions by `lane`: one for disconnects and one per match for unsubscribes.
    # Opening actions go into both partitions, since either kind of action can close them.
    partition_keys_sql = """CASE WHEN action = 'disconnect' THEN array('')
                    WHEN action = 'unsubscribe' AND match_id != '' THEN array(match_id)
                    WHEN action IN ('connect', 'subscribe') AND match_id != '' THEN array('', match_id) END"""
    keyed_actions = actions.selectExpr(
        "client_id",
        "match_id",
        f"explode({partition_keys_sql}) AS lane",
        "action IN ('connect', 'subscribe') AS opens",
        "struct(acted_at, action_id) AS step",
        "-unix_micros(acted_at) AS time_back",
        "~action_id AS id_back",
    )
    descending_order = Order.by_number(
        "time_back", "id_back", chunk_sizes=[HOUR * MICROS_PER_SECOND]
    )
    return (
        running(
            keyed_actions,
            ["client_id", "lane"],
            descending_order,
            closer=last_non_null(expr("if(opens, NULL, step)")),
        )
        .filter("opens")
        .groupBy("client_id", "match_id", "step")
        .agg(F.min("closer").alias("closed"))
        .groupBy("client_id", "match_id", "closed")
        .agg(F.min("step").alias("opened"))
    )


def deliveries(events: DataFrame, subscription_intervals: DataFrame) -> DataFrame:
    """Return one row with a JSON `message` per event and client subscribed to its match at send time."""
    server_time = format_iso(current_timestamp())
    message = concat(
        lit('{"type":"match_event","data":'),
        event_json(),
        lit(',"server_timestamp":"'),
        server_time,
        lit('"}'),
    )
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "sequence_number",
        sent_at(),
        message.alias("message"),
    )
    # Explode each subscription into only the time buckets it overlaps, clipped to its match's first and last send time.
    send_ranges = facts.groupBy("match_id").agg(
        F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent")
    )
    start = greatest("opened.acted_at", "first_sent")
    end = least("closed.acted_at", "last_sent")
    with_ranges = join_dimension(
        subscription_intervals, send_ranges, "match_id", spread_by="client_id"
    )
    bucketed_subscriptions = explode_windows(
        with_ranges.filter(isnotnull("first_sent") & (start <= end)),
        start,
        end,
        _REPLAY_BUCKET_SECONDS,
        "zone",
    )
    bucketed_events = facts.withColumn(
        "zone", window_start("sent_at", _REPLAY_BUCKET_SECONDS)
    )
    return (
        fan_out_join(bucketed_subscriptions, bucketed_events, ["match_id", "zone"])
        .filter(
            "opened.acted_at <= sent_at AND (closed IS NULL OR closed.acted_at > sent_at)"
        )
        .select(
            "event_id",
            "client_id",
            "match_id",
            "event_type",
            "sequence_number",
            "sent_at",
            "message",
        )
    )


def missed_events(actions: DataFrame, events: DataFrame) -> DataFrame:
    """Return the events sent before each reconnect with a sequence number above the last one the client saw."""
    reconnects = actions.filter(
        "action = 'connect' AND match_id IS NOT NULL AND last_sequence IS NOT NULL"
    )
    facts = select_deduplicated_events(
        events,
        "match_id",
        "sequence_number",
        sent_at(),
        where=col("sequence_number").isNotNull(),
    )
    bucketed_reconnects, bucketed_events = assign_replay_buckets(
        reconnects.select(
            "action_id", "client_id", "match_id", "last_sequence", "acted_at"
        ),
        materialize(facts, "numbered-events"),
    )
    missed = (
        fan_out_join(bucketed_reconnects, bucketed_events, ["match_id", "zone"])
        .filter("sequence_number > last_sequence AND sent_at < acted_at")
        .select("action_id", "event_id", "client_id", "match_id", "sequence_number")
    )
    order = Order.by_number("sequence_number", "event_id", chunk_sizes=[1_024])
    return running(missed, ["action_id"], order, replay_no=count())


def assign_replay_buckets(
    reconnects: DataFrame, facts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return reconnects exploded to one row per bucket (`zone`) to scan, and events tagged with their bucket.

    A match's buckets are the 15-minute windows in which it sent events, numbered from 1. A reconnect scans from the
    first to the last bucket with a sequence number above its `last_sequence`, but not past the reconnect time.
    """
    bucket_keys = ["match_id", "zone_start"]
    facts = facts.withColumn(
        "zone_start", window_start("sent_at", _REPLAY_BUCKET_SECONDS)
    )
    reconnects = reconnects.withColumn(
        "zone_start", window_start("acted_at", _REPLAY_BUCKET_SECONDS)
    )
    window_counts = (
        union_all(facts, reconnects)
        .groupBy(*bucket_keys)
        .agg(F.count("sent_at").alias("sent"))
    )
    order = Order.by_time("zone_start", chunk_seconds=[30 * DAY])
    numbered_windows = running(
        window_counts, ["match_id"], order, zone=count(col("sent") > 0)
    )
    buckets = materialize(numbered_windows.select(*bucket_keys, "zone"), "zones")
    bucketed_events = facts.join(buckets, bucket_keys).drop("zone_start")
    bucketed_reconnects = (
        reconnects.join(buckets, bucket_keys)
        .join(
            _find_replay_bucket_ranges(bucketed_events, reconnects),
            ["match_id", "last_sequence"],
        )
        .filter("first_zone <= zone")
        .withColumn(
            "zone", expr("explode(sequence(first_zone, least(last_zone, zone)))")
        )
        .drop("zone_start", "first_zone", "last_zone")
    )
    return materialize(bucketed_reconnects, "visits"), bucketed_events


def _find_replay_bucket_ranges(
    bucketed_events: DataFrame, reconnects: DataFrame
) -> DataFrame:
    """Return the first and last bucket with a higher sequence number per match and `last_sequence`, or nulls."""
    sequence_buckets = (
        union_all(
            bucketed_events.withColumnRenamed("sequence_number", "last_sequence"),
            reconnects,
        )
        .groupBy("match_id", "last_sequence")
        .agg(F.min("zone").alias("first"), F.max("zone").alias("last"))
        .withColumn("number_back", bitwise_not("last_sequence"))
    )
    descending_order = Order.by_number("number_back", chunk_sizes=[65_536])
    bounds = {
        "first_back": running_max(-col("first")).before(),
        "last_zone": running_max(col("last")).before(),
    }
    bucket_ranges = running(sequence_buckets, ["match_id"], descending_order, **bounds)
    return bucket_ranges.selectExpr(
        "match_id", "last_sequence", "-first_back AS first_zone", "last_zone"
    )


def peak_subscribers(subscription_intervals: DataFrame) -> DataFrame:
    """Return each match's client and subscription counts, peak concurrency and its time, and open subscriptions."""
    deltas = subscription_intervals.selectExpr(
        "match_id", "client_id", "stack(2, opened, 1, closed, -1) AS (step, change)"
    )
    deltas = deltas.filter("step IS NOT NULL").select(
        "match_id", "client_id", "step.*", "change"
    )
    order = Order.by_time("acted_at", "action_id", chunk_seconds=[_CROWD_CHUNK_SECONDS])
    return (
        running(deltas, ["match_id"], order, subscribers=total(col("change")))
        .groupBy("match_id")
        .agg(
            count_distinct("client_id").alias("clients"),
            expr("count_if(change = 1)").alias("subscriptions"),
            F.max("subscribers").alias("peak_subscribers"),
            expr("min_by(acted_at, (-subscribers, acted_at))").alias("peak_at"),
            F.sum("change").alias("still_open"),
        )
    )


def connected_clients(actions: DataFrame) -> DataFrame:
    """Return the peak and final number of connected clients for each five-minute window with any client."""
    connection_actions = actions.filter("action IN ('connect', 'disconnect')")
    order = Order.by_time("acted_at", "action_id", chunk_seconds=[HOUR])
    deltas = with_state_delta(
        connection_actions, ["client_id"], order, col("action") == "connect"
    )
    windows = aggregate_gauge_windows(
        compute_gauge_levels(deltas, [], "acted_at"), [], "acted_at"
    )
    return windows.selectExpr(
        "window_start", "peak AS peak_clients", "final AS final_clients"
    )
