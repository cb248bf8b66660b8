"""Column expressions for events. They expect an `event_type` column, plus `side` for per-side expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import atan2, coalesce, col, expr, hypot, when

from pitchwire.domain.events import (
    GOAL_WIDTH_M,
    PITCH_LENGTH_M,
    PITCH_WIDTH_M,
    SHOT_TYPES,
    STATUS_TRANSITIONS,
)
from pitchwire.functions.columns import is_in, map_lookup, fill_null, sql_literal


def is_event_type(*event_types: str) -> Column:
    return is_in("event_type", event_types)


def is_side(side: str) -> Column:
    return expr(f"side <=> {sql_literal(side)}")


def sent_at() -> Column:
    """Return the time an event reached its consumers: `published_at`, falling back to `received_at`."""
    return coalesce("published_at", "received_at").alias("sent_at")


def score_delta(side: str) -> Column:
    """Return the score change for `side`: +1 for a goal, -1 for a disallowed goal, otherwise 0."""
    delta = map_lookup("event_type", {"GOAL_SCORED": 1, "GOAL_DISALLOWED": -1}, 0)
    return when(is_side(side), delta).otherwise(0)


def shot_xg(side: str) -> Column:
    """Return the expected goals (`xg`) of a shot by `side`, defaulting to 0."""
    return fill_null(when(is_event_type(*SHOT_TYPES) & is_side(side), col("xg")), 0.0)


def is_in_play_after() -> Column:
    """Return whether the match is in play after a lifecycle event, or null for other events."""
    return map_lookup(
        "event_type",
        {
            event_type: status == "LIVE"
            for event_type, status in STATUS_TRANSITIONS.items()
        },
    )


def is_on_pitch() -> Column:
    """Check whether the `x` and `y` columns are within the pitch bounds."""
    return expr("x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100")


def goal_distance() -> Column:
    """Return the distance in metres from (`x`, `y`) to the centre of the opponent's goal."""
    return hypot(*_metres_from_goal())


def goal_angle() -> Column:
    """Return the angle in radians between the goalposts, as seen from (`x`, `y`)."""
    dx, dy = _metres_from_goal()
    return atan2(dx * GOAL_WIDTH_M, dx * dx + dy * dy - (GOAL_WIDTH_M / 2) ** 2)


def _metres_from_goal() -> tuple[Column, Column]:
    return (100 - col("x")) * (PITCH_LENGTH_M / 100), (col("y") - 50) * (
        PITCH_WIDTH_M / 100
    )
