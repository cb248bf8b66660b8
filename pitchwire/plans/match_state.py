"""The running state of a match: score, period, minute, cards and sequence numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    max_by,
    struct,
    unix_micros,
    when,
)

from pitchwire.domain.events import (
    CARD_TYPES,
    INITIAL_PERIOD,
    GOAL_TYPES,
    PERIOD_TRANSITIONS,
    SIDES,
    STATUS_TRANSITIONS,
)
from pitchwire.functions.columns import map_lookup
from pitchwire.functions.events import (
    is_in_play_after,
    is_side,
    is_event_type,
    score_delta,
    sent_at,
)
from pitchwire.functions.json_fields import integer, text
from pitchwire.functions.times import add_seconds
from pitchwire.operators.copies import select_deduplicated_events, keep_payloads_where
from pitchwire.operators.gauges import compute_gauge_levels, with_state_delta
from pitchwire.operators.joins import join_dimension, union_all
from pitchwire.operators.running import (
    Measure,
    Order,
    count,
    final_values,
    zero_floored_sum,
    running_max,
    last_non_null,
    running,
    total,
)

MATCH = ("match_id",)
FEED_GAP_THRESHOLD_SECONDS = 300
# Maps each per-side running count to the event type it counts.
SIDE_COUNTS = {
    "yellows": "YELLOW_CARD",
    "reds": "RED_CARD",
    "substitutions": "SUBSTITUTION",
}

_INITIAL_MATCH_STATE = {"match_period": INITIAL_PERIOD, "current_minute": 0}


def arrival_order() -> Order:
    """Return the order in which consumers receive events."""
    return Order.by_time("sent_at", "event_id")


def pitch_order() -> Order:
    """Return the event-time order."""
    return Order.by_time("occurred_at", "event_id")


def scores() -> dict[str, Measure]:
    """Return the score measures for both sides. A disallowed goal decrements the score, floored at zero."""
    return {
        f"{name}_score": zero_floored_sum(score_delta(side))
        for name, side in SIDES.items()
    }


def live_state_measures() -> dict[str, Measure]:
    """Return the score, period and minute measures of a match. They require `side` and `minute` columns."""
    period = map_lookup("event_type", PERIOD_TRANSITIONS)
    return scores() | {
        "match_period": last_non_null(period),
        "current_minute": last_non_null(col("minute")),
    }


def get_latest_match_values(df: DataFrame, *columns: str) -> DataFrame:
    """Return the running `columns` from each match's latest row, as the initial state for the next load."""
    latest = df.groupBy("match_id").agg(
        max_by(struct(*columns), struct("sent_at", "event_id")).alias("last")
    )
    return latest.select("match_id", "last.*")


def enrich_events(
    events: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    state: DataFrame | None = None,
    order: Order | None = None,
) -> DataFrame:
    """Add player and team details and the match's state after each event, by default in arrival order.

    All columns of `events` are kept. An unmatched lookup yields nulls and never drops the event. `state` holds the
    `live_state_measures` values of matches processed by earlier loads.
    """
    facts = select_deduplicated_events(
        events,
        *(name for name in events.columns if name != "event_id"),
        sent_at(),
        player_id=text(
            "scorer.player_id",
            "player.player_id",
            "fouled_player.player_id",
            "player_in.player_id",
        ),
        team_id=text("team.team_id", "team_awarded.team_id"),
        side=text("team.side"),
        minute=integer("match_minute"),
    )
    with_state = running(
        facts, MATCH, order or arrival_order(), start=state, **live_state_measures()
    ).fillna(_INITIAL_MATCH_STATE)
    # Force a sort-merge join: Spark's broadcast check only sees file size, and players are many times larger in memory.
    player_details = players.selectExpr(
        "player_id",
        "name AS player_name",
        "jersey_number",
        "position AS player_position",
        "photo_url",
    ).hint("merge")
    team_details = teams.selectExpr("team_id", "name AS team_name", "logo_url")
    return join_dimension(
        join_dimension(with_state.drop("side", "minute"), player_details, "player_id"),
        team_details,
        "team_id",
    )


def update_match_state(events: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply the events in arrival order on top of `state` and return each match's full live state."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        sent_at(),
        side=text("team.side"),
        minute=integer("match_minute"),
        scorer_id=text("scorer.player_id"),
    )
    counts = {
        "events": count(),
        "cards": count(is_event_type(*CARD_TYPES)),
        "substitutions": count(is_event_type("SUBSTITUTION")),
    }
    measures = live_state_measures()
    updated_state = final_values(
        facts, MATCH, arrival_order(), start=state, **measures, **counts
    )

    # Scorers from the existing state have a null arrival time, so they sort before the new ones.
    goals = facts.filter(is_event_type("GOAL_SCORED") & col("scorer_id").isNotNull())
    new_scorers = goals.select(
        "match_id", "sent_at", "event_id", array("scorer_id").alias("scorers")
    )
    scorers = (
        union_all(new_scorers, state)
        .groupBy("match_id")
        .agg(
            expr(
                "flatten(sort_array(collect_list((sent_at, event_id, scorers))).scorers)"
            ).alias("scorers")
        )
    )
    return (
        updated_state.fillna(_INITIAL_MATCH_STATE)
        .join(scorers, "match_id", "left")
        .selectExpr(
            "match_id", *measures, "coalesce(scorers, array()) AS scorers", *counts
        )
    )


def count_cards_and_substitutions(
    events: DataFrame,
    side_counts: DataFrame | None = None,
    player_counts: DataFrame | None = None,
) -> DataFrame:
    """Return each card and substitution with running counts for both sides and the booked player's yellow cards."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        sent_at(),
        where=is_event_type(*SIDE_COUNTS.values()),
        side=text("team.side"),
        player_id=text("player.player_id"),
    ).withColumn("player_id", when(is_event_type(*CARD_TYPES), col("player_id")))
    side_measures = {
        f"{name}_{count_name}": count(is_event_type(event_type) & is_side(side))
        for count_name, event_type in SIDE_COUNTS.items()
        for name, side in SIDES.items()
    }
    with_counts = running(
        facts, MATCH, arrival_order(), start=side_counts, **side_measures
    )
    yellow_increment = when(
        col("player_id").isNotNull(), is_event_type("YELLOW_CARD").cast("int")
    )
    with_counts = running(
        with_counts,
        ["match_id", "player_id"],
        arrival_order(),
        start=player_counts,
        player_yellows=total(yellow_increment),
    )
    return with_counts.select(
        "event_id",
        "match_id",
        "event_type",
        *side_measures,
        "player_yellows",
        "player_id",
    )


def result_facts(events: DataFrame, *columns: Column) -> DataFrame:
    """Return deduplicated events with the columns required by `match_results`."""
    with_goal_payloads = keep_payloads_where(events, is_event_type(*GOAL_TYPES))
    return select_deduplicated_events(
        with_goal_payloads,
        "match_id",
        "event_type",
        "occurred_at",
        *columns,
        side=text("team.side"),
    )


def match_results(
    facts: DataFrame, by: Sequence[str] = MATCH, **extra_measures: Measure
) -> DataFrame:
    """Return each match's score recomputed in event-time order, its latest lifecycle status and `extra_measures`."""
    status = last_non_null(map_lookup("event_type", STATUS_TRANSITIONS))
    return final_values(
        facts, by, pitch_order(), **scores(), status=status, **extra_measures
    )


def daily_results(facts: DataFrame) -> DataFrame:
    """Return partial results per match and `match_day`, so a late event only requires recomputing its own day."""
    net_goals = {
        f"{name}_net": total(score_delta(side)) for name, side in SIDES.items()
    }
    return match_results(
        facts,
        ["match_id", "match_day"],
        last_event_at=running_max(col("occurred_at")),
        **net_goals,
    )


def update_fixtures(fixtures: DataFrame, results_by_day: DataFrame) -> DataFrame:
    """Update each fixture's status and score from its `daily_results`, adding `last_event_at` and `changed`."""
    # Apply each day in two steps: subtract the disallowed goals that its own goals could not offset, then add its score.
    steps = results_by_day.withColumn("adding", explode(lit([False, True])))
    results = final_values(
        steps,
        MATCH,
        Order(("last_event_at", "adding"), chunks=()),
        **{
            f"{side}_score": zero_floored_sum(
                expr(f"if(adding, {side}_score, {side}_net - {side}_score)")
            )
            for side in SIDES
        },
        status=last_non_null(col("status")),
        last_event_at=running_max(col("last_event_at")),
    )
    update_exprs = {
        name: f"coalesce(live.{name}, {name})"
        for name in ("status", "home_score", "away_score")
    }
    changed_sql = " OR ".join(
        f"{value} IS DISTINCT FROM {name}" for name, value in update_exprs.items()
    )
    column_exprs = update_exprs | {
        "last_event_at": "live.last_event_at",
        "changed": changed_sql,
    }
    joined = fixtures.join(
        results.select("match_id", struct("*").alias("live")), "match_id", "left"
    )
    return joined.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop("live")


def reconcile_scores(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compare each match's computed score with the last score declared by the feed and with the stored result."""
    score_paths = ("score_after", "score_reverted_to", "current_score")
    fields = {
        f"{field}_{side}": integer(f"{field}.{side}")
        for field in score_paths
        for side in SIDES
    }
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        side=text("team.side"),
        **fields,
    )
    facts = facts.selectExpr(
        "*",
        *(
            f"""CASE event_type WHEN 'GOAL_SCORED' THEN score_after_{side}
                     WHEN 'GOAL_DISALLOWED' THEN score_reverted_to_{side} ELSE current_score_{side} END AS {side}"""
            for side in SIDES
        ),
    )
    declared_score = last_non_null(
        expr("if(home IS NULL OR away IS NULL, NULL, struct(home, away))")
    )
    computed_scores = final_values(
        facts, MATCH, pitch_order(), **scores(), declared=declared_score
    )
    stored_scores = fixtures.selectExpr(
        "match_id", "struct(home_score AS home, away_score AS away) AS stored"
    )
    sources = ("declared", "stored")
    return computed_scores.join(stored_scores, "match_id", "left").selectExpr(
        "match_id",
        *(f"{side}_score AS counted_{side}" for side in SIDES),
        *(
            f"{source}.{side} AS {source}_{side}"
            for source in sources
            for side in SIDES
        ),
        *(
            f"""if({source}.home IS NULL OR {source}.away IS NULL, NULL,
                   {source}.home = home_score AND {source}.away = away_score) AS agrees_{source}"""
            for source in sources
        ),
    )


def accumulate_in_feed_order(facts: DataFrame, **measures: Measure) -> DataFrame:
    """Compute running `measures` per match by event time, breaking ties by gateway sequence number, nulls last."""
    with_null_flag = facts.withColumn("_unnumbered", col("sequence_number").isNull())
    order = Order.by_time("occurred_at", "_unnumbered", "sequence_number", "event_id")
    return running(with_null_flag, MATCH, order, **measures).drop("_unnumbered")


def resequence(events: DataFrame) -> DataFrame:
    """Assign gapless sequence numbers by event time; `out_of_order` flags stored numbers not above the prior maximum."""
    facts = select_deduplicated_events(
        events, "match_id", "occurred_at", "sequence_number"
    )
    numbered = accumulate_in_feed_order(
        facts,
        new_sequence=count(),
        highest=running_max(col("sequence_number")).before(),
    )
    return numbered.selectExpr(
        "event_id",
        "match_id",
        "sequence_number AS old_sequence",
        "new_sequence",
        "coalesce(sequence_number <= highest, false) AS out_of_order",
    )


def missing_sequence_ranges(events: DataFrame) -> DataFrame:
    """Return the gaps between each match's observed sequence numbers as inclusive ranges."""
    sequence_numbers = (
        events.selectExpr("match_id", "cast(sequence_number AS bigint) AS number")
        .dropna()
        .distinct()
    )
    order = Order.by_number("number", chunk_sizes=[4_096])
    with_previous = running(
        sequence_numbers, MATCH, order, previous=running_max(col("number")).before()
    )
    return with_previous.filter("number - previous > 1").selectExpr(
        "match_id",
        "previous + 1 AS gap_start",
        "number - 1 AS gap_end",
        "number - previous - 1 AS missing",
    )


def count_matches_in_play(events: DataFrame) -> DataFrame:
    """Return the number of matches in play after each timestamp at which it changes."""
    facts = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        where=is_event_type(*STATUS_TRANSITIONS),
    )
    deltas = with_state_delta(facts, MATCH, pitch_order(), is_in_play_after())
    return compute_gauge_levels(deltas, [], "occurred_at").selectExpr(
        "occurred_at AS changed_at", "level AS live_matches"
    )


def feed_facts(events: DataFrame) -> DataFrame:
    """Return each event's send time and whether it starts or stops play."""
    return select_deduplicated_events(
        events, "match_id", sent_at(), is_in_play_after().alias("leaves_in_play")
    )


def _feed_state_measures() -> dict[str, Measure]:
    return {
        "in_play": last_non_null(col("leaves_in_play")),
        "last_event": last_non_null(struct("event_id", "sent_at")),
    }


def update_feed_state(
    facts: DataFrame, feed_state: DataFrame | None = None
) -> DataFrame:
    """Return `in_play` and `last_event` for each match in `facts` (from `feed_facts`) or `feed_state`."""
    return final_values(
        facts, MATCH, arrival_order(), start=feed_state, **_feed_state_measures()
    )


def find_closed_feed_gaps(
    facts: DataFrame,
    feed_state: DataFrame | None = None,
    threshold_seconds: int = FEED_GAP_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return in-play feed gaps longer than the threshold that were closed by an event from `feed_facts`."""
    previous_measures = {
        name: measure.before() for name, measure in _feed_state_measures().items()
    }
    with_previous = running(
        facts, MATCH, arrival_order(), start=feed_state, **previous_measures
    )
    return _select_feed_gaps(
        with_previous.withColumnRenamed("sent_at", "resumed_at"), threshold_seconds
    ).filter("resumed_at > alert_at")


def find_open_feed_gaps(
    feed_state: DataFrame,
    now_micros: int,
    threshold_seconds: int = FEED_GAP_THRESHOLD_SECONDS,
) -> DataFrame:
    """Return the matches in play with no events for longer than the threshold as of `now_micros`."""
    gaps = _select_feed_gaps(
        feed_state.withColumn("resumed_at", expr("cast(NULL AS timestamp)")),
        threshold_seconds,
    )
    return gaps.filter(unix_micros("alert_at") < now_micros)


def _select_feed_gaps(feed_state: DataFrame, threshold_seconds: int) -> DataFrame:
    return feed_state.filter("in_play").select(
        "last_event.event_id",
        "match_id",
        col("last_event.sent_at").alias("silent_from"),
        add_seconds("last_event.sent_at", threshold_seconds).alias("alert_at"),
        "resumed_at",
    )
