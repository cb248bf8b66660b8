"""Match analytics: windowed aggregates, summaries, per-side statistics, momentum, possession and pitch maps."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    struct,
    to_date,
    unix_micros,
    when,
)

from pitchwire.domain.events import (
    ATTACK_TYPES,
    CARD_TYPES,
    SHOT_TYPES,
    SIDES,
    STATUS_TRANSITIONS,
)
from pitchwire.functions.columns import map_lookup, indicator, fill_null
from pitchwire.functions.events import (
    goal_distance,
    is_side,
    is_event_type,
    is_on_pitch,
    sent_at,
    shot_xg,
)
from pitchwire.functions.json_fields import integer, number, text
from pitchwire.functions.times import (
    FIVE_MINUTES,
    MINUTE,
    millis_between,
    add_seconds,
    window_start,
)
from pitchwire.operators.copies import (
    select_deduplicated_events,
    keep_payloads_where,
    filter_by_match,
)
from pitchwire.operators.gauges import explode_windows
from pitchwire.operators.joins import union_all
from pitchwire.operators.quantiles import percentiles_from_counts
from pitchwire.operators.running import Order, last_non_null, running, total
from pitchwire.plans.match_state import MATCH, arrival_order, pitch_order

# Window duration in seconds for each windowed record type in the analytics feed.
WINDOW_SECONDS = {"MINUTE": MINUTE, "TREND": FIVE_MINUTES}
WINDOW_KEY = ("record_type", "match_id", "record_at")
SUMMARY_GRAIN = ("match_id", "match_date", "competition_id", "latency_ms")
TIMELINE_KEY = ("match_id", "match_minute", "event_type")

# Event types after which play is restarted by the event's side (retained) or by its opponent (lost).
POSSESSION_RETAINED_TYPES = ("FREE_KICK", "CORNER_KICK", "PENALTY_AWARDED")
POSSESSION_LOST_TYPES = (
    "GOAL_SCORED",
    "GOAL_DISALLOWED",
    "PENALTY_MISSED",
    "OFFSIDE",
    *CARD_TYPES,
)
STOPPAGE_TYPES = ("INJURY_STOPPAGE", "VAR_REVIEW_STARTED", *STATUS_TRANSITIONS)


def shot_facts(events_df: DataFrame) -> DataFrame:
    """Return all deduplicated events, with `side` and `xg` populated for shots."""
    return select_deduplicated_events(
        keep_payloads_where(events_df, is_event_type(*SHOT_TYPES)),
        "match_id",
        "event_type",
        "occurred_at",
        sent_at(),
        side=text("team.side"),
        xg=number("expected_goals"),
    )


def window_statistics(
    facts_df: DataFrame,
    window_seconds: Mapping[str, int] = WINDOW_SECONDS,
    measures: Sequence[Column] | None = None,
) -> DataFrame:
    """Aggregate `shot_facts` per match and tumbling window of each duration; defaults to counts and expected goals."""
    window_starts = (
        struct(
            lit(name).alias("record_type"),
            window_start("occurred_at", seconds).alias("record_at"),
        )
        for name, seconds in window_seconds.items()
    )
    measures = measures or (
        count("*").alias("events"),
        count_if(is_event_type("GOAL_SCORED")).alias("goals"),
        count_if(is_event_type(*CARD_TYPES)).alias("cards"),
        count_if(is_event_type("CORNER_KICK")).alias("corners"),
        count_if(is_event_type("SUBSTITUTION")).alias("substitutions"),
        *(F.sum(shot_xg(side)).alias(f"{name}_xg") for name, side in SIDES.items()),
    )
    return (
        facts_df.select("*", inline(array(*window_starts)))
        .groupBy(*WINDOW_KEY)
        .agg(*measures)
    )


def window_end(window_seconds: Mapping[str, int] = WINDOW_SECONDS) -> Column:
    """Return the window end timestamp for a `window_statistics` row."""
    return add_seconds("record_at", map_lookup("record_type", window_seconds))


def running_xg(
    facts_df: DataFrame,
    initial_totals_df: DataFrame | None = None,
    order: Order | None = None,
) -> DataFrame:
    """Return the shots in `shot_facts` with each side's cumulative expected goals, seeded by `initial_totals_df`."""
    xg_measures = {f"{name}_xg": total(shot_xg(side)) for name, side in SIDES.items()}
    return running(
        facts_df.filter(is_event_type(*SHOT_TYPES)),
        MATCH,
        order or arrival_order(),
        start=initial_totals_df,
        **xg_measures,
    )


def analytics_feed(window_stats_df: DataFrame, shots_df: DataFrame) -> DataFrame:
    """Union the outputs of `window_statistics` and `running_xg` into a single feed."""
    measure_cols = (name for name in window_stats_df.columns if name not in WINDOW_KEY)
    xg_df = shots_df.selectExpr(
        "'XG' AS record_type",
        "match_id",
        "occurred_at AS record_at",
        "event_id",
        "home_xg",
        "away_xg",
    )
    return window_stats_df.selectExpr(
        *WINDOW_KEY, "'' AS event_id", *measure_cols
    ).unionByName(xg_df, allowMissingColumns=True)


def summary_facts(events_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return deduplicated events with the columns needed for match summaries."""
    return select_deduplicated_events(
        keep_payloads_where(events_df, is_event_type("GOAL_SCORED")),
        "match_id",
        "event_type",
        col("competition.id").alias("competition_id"),
        to_date("occurred_at").alias("match_date"),
        millis_between("occurred_at", "received_at").alias("latency_ms"),
        *extra_cols,
        side=text("team.side"),
    )


def aggregate_summary_facts(facts_df: DataFrame) -> DataFrame:
    """Count `summary_facts` at SUMMARY_GRAIN, weighted by `weight`. The grain bounds the state kept per match."""
    count_conditions = {
        "count": lit(True),
        **{
            f"goals_{name}": is_event_type("GOAL_SCORED") & is_side(side)
            for name, side in SIDES.items()
        },
        "yellow_cards": is_event_type("YELLOW_CARD"),
        "red_cards": is_event_type("RED_CARD"),
        "substitutions": is_event_type("SUBSTITUTION"),
        "penalties": is_event_type("PENALTY_AWARDED"),
    }
    weighted_counts = (
        F.sum(indicator(condition) * col("weight")).alias(name)
        for name, condition in count_conditions.items()
    )
    return facts_df.groupBy(*SUMMARY_GRAIN).agg(*weighted_counts)


def summarise_matches(counts_df: DataFrame) -> DataFrame:
    """Roll up `aggregate_summary_facts` to one row per match, with event counts and mean and p99 latency."""
    min_aggs = [F.min(name).alias(name) for name in ("competition_id", "match_date")]
    sum_aggs = [
        F.sum(name).alias(name)
        for name in counts_df.columns
        if name not in (*SUMMARY_GRAIN, "count")
    ]
    latency_counts_df = counts_df.groupBy("latency_ms", "match_id").agg(
        *min_aggs, F.sum("count").alias("count"), *sum_aggs
    )
    return percentiles_from_counts(
        latency_counts_df,
        MATCH,
        "latency_ms",
        {"p99_latency_ms": 99},
        *min_aggs,
        F.sum("count").alias("total_events"),
        *sum_aggs,
        expr("sum(cast(latency_ms AS double) * count) / sum(count)").alias(
            "avg_latency_ms"
        ),
    )


def timeline_facts(events_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return deduplicated events with the columns needed for match timelines."""
    fields = {
        "match_minute": integer("match_minute"),
        "side": text("team.side"),
        "xg": number("expected_goals"),
    }
    return select_deduplicated_events(
        events_df, "match_id", "event_type", *extra_cols, **fields
    )


def timeline_counts(facts_df: DataFrame) -> DataFrame:
    """Aggregate `timeline_facts` by TIMELINE_KEY into total and per-side counts and xG, weighted by `weight`."""
    return (
        facts_df.filter("match_minute >= 0")
        .groupBy(*TIMELINE_KEY)
        .agg(
            F.sum("weight").alias("event_count"),
            *(
                expr(f"sum(if(side = '{side}', weight, 0))").alias(name)
                for name, side in SIDES.items()
            ),
            # Sum as decimals, because floating-point sums would depend on how events are split into batches.
            expr("sum(weight * coalesce(try_cast(xg AS decimal(12, 6)), 0))").alias(
                "expected_goals"
            ),
        )
    )


def side_statistics(events_df: DataFrame, match_id: str | None = None) -> DataFrame:
    """Compute each side's goals, corners, free kicks, offsides, cards and expected goals for one or all matches."""
    events_df = filter_by_match(events_df, match_id)
    event_types_by_measure = {
        "goals": ["GOAL_SCORED"],
        "corners": ["CORNER_KICK"],
        "free_kicks": ["FREE_KICK"],
        "offsides": ["OFFSIDE"],
        "cards": CARD_TYPES,
    }
    facts_df = select_deduplicated_events(
        events_df,
        "match_id",
        "event_type",
        side=text("team.side"),
        xg=number("expected_goals"),
    )
    return facts_df.groupBy("match_id").agg(
        *(
            count_if(is_event_type(*event_types) & is_side(side)).alias(
                f"{name}_{measure}"
            )
            for measure, event_types in event_types_by_measure.items()
            for name, side in SIDES.items()
        ),
        *(F.sum(shot_xg(side)).alias(f"{name}_xg") for name, side in SIDES.items()),
    )


def momentum(events_df: DataFrame) -> DataFrame:
    """Compute home minus away attacks per match and five-minute window, and the change from the previous window."""
    pruned_df = keep_payloads_where(events_df, is_event_type(*ATTACK_TYPES))
    facts_df = select_deduplicated_events(
        pruned_df,
        "match_id",
        "occurred_at",
        side=text("team.side", "team_awarded.side"),
    )
    # Also assign each event to the next window, so that one aggregation yields the current and previous values.
    start = window_start("occurred_at", FIVE_MINUTES)
    windows = posexplode(array(start, add_seconds(start, FIVE_MINUTES))).alias(
        "age", "window_start"
    )
    attack_sign = map_lookup("side", {"HOME": 1, "AWAY": -1}, 0).alias("balance")
    return (
        facts_df.select("match_id", attack_sign, windows)
        .groupBy("match_id", "window_start")
        .agg(
            expr("count_if(age = 0 AND balance = 1)").alias("home_attacks"),
            expr("count_if(age = 0 AND balance = -1)").alias("away_attacks"),
            expr("sum(balance) FILTER (WHERE age = 0)").alias("momentum"),
            expr("sum(balance) FILTER (WHERE age = 1)").alias("previous"),
        )
        .filter("momentum IS NOT NULL")
        .selectExpr(
            "*",
            "momentum - previous AS momentum_change",
            "sign(momentum) * sign(previous) <=> -1 AS swing",
        )
        .drop("previous")
    )


def possession_spells(events_df: DataFrame) -> DataFrame:
    """Return the (`since`, `until`) intervals between consecutive match events, with the `side` in possession if known.

    Events do not include passes, so this is an estimate: the side that restarts play after an event is assumed to
    keep possession until the next restart or stoppage, or the match's last event.
    """
    facts_df = select_deduplicated_events(
        events_df,
        "match_id",
        "event_type",
        "occurred_at",
        side=text("team.side", "team_awarded.side"),
    )
    restart_side = when(is_event_type(*POSSESSION_RETAINED_TYPES), col("side"))
    restart_side = restart_side.when(
        is_event_type(*POSSESSION_LOST_TYPES),
        map_lookup("side", {"HOME": "AWAY", "AWAY": "HOME"}),
    )
    possession_update = when(
        is_event_type(
            *POSSESSION_RETAINED_TYPES, *POSSESSION_LOST_TYPES, *STOPPAGE_TYPES
        ),
        fill_null(restart_side, ""),
    )
    lag_measures = {
        "held": last_non_null(possession_update).before(),
        "since": last_non_null(col("occurred_at")).before(),
    }
    return running(facts_df, MATCH, pitch_order(), **lag_measures).selectExpr(
        "match_id",
        "held AS side",
        "coalesce(since, occurred_at) AS since",
        "occurred_at AS until",
    )


def compute_possession_shares(spells_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each side's milliseconds and share of `possession_spells` per group; shares are null if both are 0 ms."""
    duration_micros = unix_micros("until") - unix_micros("since")
    duration_aggs = (
        F.sum(when(is_side(side), duration_micros).otherwise(0)).alias(name)
        for name, side in SIDES.items()
    )
    totals_df = spells_df.groupBy(*group_cols).agg(
        window_start(F.min("since"), FIVE_MINUTES).alias("window_start"), *duration_aggs
    )
    return totals_df.selectExpr(
        "match_id",
        "window_start",
        *(f"{name} DIV 1000 AS {name}_ms" for name in SIDES),
        *(f"try_divide({name}, home + away) AS {name}_share" for name in SIDES),
    )


def estimate_possession(events_df: DataFrame) -> DataFrame:
    """Estimate each side's possession share per match (`scope` MATCH) and per five-minute window (`scope` WINDOW).

    Every window from a match's first event to its last gets a row. The match-level row uses the first window's start.
    """
    spells_df = possession_spells(events_df)
    windowed_df = explode_windows(
        spells_df, col("since"), col("until"), FIVE_MINUTES, "start"
    ).withColumns(
        {
            "since": greatest("since", "start"),
            "until": least("until", add_seconds("start", FIVE_MINUTES)),
        }
    )
    shares_by_scope = {
        "MATCH": compute_possession_shares(spells_df, "match_id"),
        "WINDOW": compute_possession_shares(windowed_df, "match_id", "start"),
    }
    return union_all(
        *(
            df.select("match_id", lit(scope).alias("scope"), *df.columns[1:])
            for scope, df in shares_by_scope.items()
        )
    )


def heat_map(events_df: DataFrame, grid_size: int = 10) -> DataFrame:
    """Count each team's on-pitch events in a `grid_size` by `grid_size` grid, with each cell's share of the total."""
    facts_df = select_deduplicated_events(
        events_df,
        team_id=text("team.team_id", "team_awarded.team_id"),
        x=number("coordinates.x"),
        y=number("coordinates.y"),
    )
    cell_indices = (
        expr(
            f"int(least(floor({axis} / {100 / grid_size}D), {grid_size - 1})) AS cell_{axis}"
        )
        for axis in "xy"
    )
    return (
        facts_df.filter(is_on_pitch() & col("team_id").isNotNull())
        .groupBy("team_id", *cell_indices)
        .agg(count("*").alias("events"))
        .withColumn("share", expr("events / sum(events) OVER (PARTITION BY team_id)"))
    )


def build_shot_map(events_df: DataFrame) -> DataFrame:
    """Return each shot with its distance to goal, its expected goals and its team's cumulative xG in the match."""
    shots_df = select_deduplicated_events(
        events_df,
        "match_id",
        "event_type",
        "occurred_at",
        where=is_event_type(*SHOT_TYPES),
        team_id=text("team.team_id"),
        x=number("coordinates.x"),
        y=number("coordinates.y"),
        xg=number("expected_goals"),
    )
    team_xg = total(when(col("team_id").isNotNull(), fill_null("xg", 0.0)))
    return running(
        shots_df, ["match_id", "team_id"], pitch_order(), team_xg=team_xg
    ).select(
        "event_id",
        "match_id",
        "team_id",
        is_event_type("GOAL_SCORED").alias("scored"),
        "x",
        "y",
        when(is_on_pitch(), goal_distance()).alias("distance_m"),
        "xg",
        "team_xg",
    )
