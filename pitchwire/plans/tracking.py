"""Shot and foul metrics from coded ball touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, hypot, when

from pitchwire.domain.events import (
    GOAL_HEIGHT_M,
    GOAL_WIDTH_M,
    PITCH_LENGTH_M,
    PITCH_WIDTH_M,
    SIDES,
)
from pitchwire.functions.events import is_side, is_event_type, is_on_pitch
from pitchwire.functions.json_fields import text
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import forward_asof_join

# Deduplication key: rows that match on these columns are resends of the same touch.
TOUCH_KEY = ("match_id", "touched_at", "action", "side", "player_id")
GOAL_WITHIN_SECONDS = 5
_KMH_PER_METRE_A_MILLISECOND = 3_600


def deduplicate_touches(touches: DataFrame, *actions: str) -> DataFrame:
    """Filter touches to `actions` and deduplicate on `TOUCH_KEY`, keeping the row with the lowest `touch_id`."""
    grouped = touches.filter(col("action").isin(*actions)).groupBy(*TOUCH_KEY)
    return grouped.agg(
        expr("min_by((touch_id, x, y, flight), touch_id) AS first")
    ).select(*TOUCH_KEY, "first.*")


def on_target() -> Column:
    """Return whether a shot's flight ends between the posts and under the bar, or null if unknown."""
    end_y = _finite_or_null("flight.end_y")
    height = _finite_or_null("flight.height_m")
    is_on_target = (F.abs(end_y - 50) * (PITCH_WIDTH_M / 100) <= GOAL_WIDTH_M / 2) & (
        height <= GOAL_HEIGHT_M
    )
    return when(end_y.isNotNull() & height.isNotNull(), is_on_target)


def speed_kmh() -> Column:
    """Return a shot's mean straight-line speed to the point where it reaches the goal line, or null if unknown."""
    dx = (100 - col("x")) * (PITCH_LENGTH_M / 100)
    dy = (_finite_or_null("flight.end_y") - col("y")) * (PITCH_WIDTH_M / 100)
    dz = _finite_or_null("flight.height_m")
    distance_m = hypot(hypot(dx, dy), dz)
    duration_ms = col("flight.duration_ms")
    return when(
        is_on_pitch() & (duration_ms > 0),
        distance_m / duration_ms * _KMH_PER_METRE_A_MILLISECOND,
    )


def track_shots(touches: DataFrame, events: DataFrame) -> DataFrame:
    """Return each shot with its speed, on-target flag, and its side's first goal within the next five seconds."""
    shots = deduplicate_touches(touches, "SHOT").withColumns(
        {"speed_kmh": speed_kmh(), "on_target": on_target()}
    )
    scored_at = col("occurred_at").alias("touched_at")
    goals = select_deduplicated_events(
        events,
        "match_id",
        scored_at,
        where=is_event_type("GOAL_SCORED"),
        side=text("team.side"),
    )
    join_key = ["match_id", "side"]
    return forward_asof_join(
        shots, goals, join_key, "touched_at", "event_id", GOAL_WITHIN_SECONDS, "goal"
    ).selectExpr(
        "touch_id",
        "match_id",
        "touched_at",
        "side",
        "player_id",
        "speed_kmh",
        "on_target",
        "goal.event_id AS goal_event_id",
    )


def touch_statistics(touches: DataFrame) -> DataFrame:
    """Count shots, shots on target and fouls per match and side."""
    is_shot = col("action") == "SHOT"
    conditions = {
        "shots": is_shot,
        "shots_on_target": is_shot & on_target(),
        "fouls": ~is_shot,
    }
    counts = (
        count_if(condition & is_side(side)).alias(f"{prefix}_{metric}")
        for metric, condition in conditions.items()
        for prefix, side in SIDES.items()
    )
    return deduplicate_touches(touches, "SHOT", "FOUL").groupBy("match_id").agg(*counts)


def _finite_or_null(column_name: str) -> Column:
    return when(F.abs(column_name) < float("inf"), col(column_name))
