"""Settlement of a bookmaker's pre-match offers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, expr

from pitchwire.domain.events import CARD_TYPES, GOAL_TYPES
from pitchwire.domain.routing import MARKET_SELECTIONS
from pitchwire.functions.columns import is_in, map_lookup, fill_null
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import text
from pitchwire.operators.copies import select_deduplicated_events
from pitchwire.operators.joins import join_dimension
from pitchwire.operators.running import count, final_values, running_max
from pitchwire.plans.incidents import with_disallowed_flag
from pitchwire.plans.match_state import MATCH, pitch_order, scores

CLOSING_TYPES = ("FULL_TIME", "MATCH_ABANDONED")
AFTER_CLOSE = (
    "(occurred_at > closed_at OR occurred_at = closed_at AND event_id > closed_by)"
)
BOOK_KEY = ["match_id", "market", "line"]

_WINNING_SELECTION_SQL = """CASE market
    WHEN 'MATCH_RESULT' THEN CASE sign(home_score - away_score) WHEN 1 THEN 'HOME' WHEN 0 THEN 'DRAW' ELSE 'AWAY' END
    WHEN 'HANDICAP' THEN if(home_score + line > away_score, 'HOME', 'AWAY')
    WHEN 'OVER_UNDER' THEN if(home_score + away_score > line, 'OVER', 'UNDER')
    WHEN 'TOTAL_CARDS' THEN if(cards > line, 'OVER', 'UNDER')
    WHEN 'BOTH_TEAMS_SCORE' THEN if(home_score > 0 AND away_score > 0, 'YES', 'NO')
    WHEN 'CORRECT_SCORE' THEN concat(home_score, '-', away_score)
    WHEN 'NEXT_GOAL_SCORER' THEN if(first_goal IS NULL, 'NONE', first_goal.scorer_id) END"""


def current_offers(quotes: DataFrame) -> DataFrame:
    """Return the latest valid `odds` per book and selection. A valid quote has a finite line and finite odds above 1."""
    is_valid_selection = fill_null(
        array_contains(map_lookup("market", MARKET_SELECTIONS), col("selection")), True
    )
    return (
        quotes.filter(is_in("market", MARKET_SELECTIONS) & is_valid_selection)
        .filter(
            "odds > 1 AND odds < double('infinity') AND abs(line) < double('infinity')"
        )
        .groupBy(*BOOK_KEY, "selection")
        .agg(expr("max_by(odds, (quoted_at, quote_id))").alias("odds"))
    )


def with_closing_event(events: DataFrame) -> DataFrame:
    """Add `closed_at`, `closed_by` and `abandoned` from the match's first full-time or abandonment event, if any."""
    first = expr(
        "min((occurred_at AS closed_at, event_id AS closed_by, event_type != 'FULL_TIME' AS abandoned))"
    )
    closing_events = (
        events.filter(is_event_type(*CLOSING_TYPES))
        .groupBy("match_id")
        .agg(first.alias("first"))
    )
    return join_dimension(
        events, closing_events.select("match_id", "first.*"), "match_id"
    )


def closed_matches(events: DataFrame) -> DataFrame:
    """Return each closed match's closing event, score and cards at close, and `first_goal` that was not disallowed."""
    deduplicated = select_deduplicated_events(
        events,
        "match_id",
        "event_type",
        "occurred_at",
        where=is_event_type(*GOAL_TYPES, *CARD_TYPES, *CLOSING_TYPES),
        side=text("team.side"),
        scorer_id=text("scorer.player_id"),
        goal_event_id=text("original_goal_event_id"),
    )
    in_play = with_closing_event(deduplicated).filter(f"NOT {AFTER_CLOSE}")
    closing_aggs = {
        name: running_max(col(name)) for name in ("closed_by", "closed_at", "abandoned")
    }
    results = final_values(
        in_play,
        MATCH,
        pitch_order(),
        **scores(),
        cards=count(is_event_type(*CARD_TYPES)),
        **closing_aggs,
    )
    valid_goals = with_disallowed_flag(in_play, in_play).filter(
        is_event_type("GOAL_SCORED") & ~col("disallowed")
    )
    first_goals = valid_goals.groupBy("match_id").agg(
        expr("min((occurred_at, event_id, scorer_id)) AS first_goal")
    )
    return results.join(first_goals, "match_id", "left")


def settle_offers(events: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute each offer's `result`: OPEN until its match is closed, VOID if it was abandoned, else WON or LOST.

    The selection OTHER wins if its book does not offer the winning selection. Events after the close are ignored.
    """
    offers = join_dimension(
        current_offers(quotes),
        closed_matches(events),
        "match_id",
        spread_by="selection",
    )
    evaluated = offers.withColumn(
        "wins", expr(f"selection <=> {_WINNING_SELECTION_SQL}")
    )
    books_with_winner = evaluated.filter("wins").selectExpr(
        *BOOK_KEY, "true AS offers_winner"
    )
    result_sql = """CASE WHEN closed_by IS NULL THEN 'OPEN' WHEN abandoned THEN 'VOID'
                     WHEN wins OR selection = 'OTHER' AND offers_winner IS NULL THEN 'WON' ELSE 'LOST' END"""
    outcome_columns = (
        "closed_by",
        "closed_at",
        "home_score",
        "away_score",
        "int(cards) AS cards",
    )
    return evaluated.join(books_with_winner, BOOK_KEY, "left").selectExpr(
        *BOOK_KEY, "selection", "odds", f"{result_sql} AS result", *outcome_columns
    )
