"""In-play odds. Remaining goals and cards are modelled as independent Poisson counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, explode_outer, expr, lit, to_date, when

from pitchwire.domain.events import SIDES
from pitchwire.domain.routing import ODDS_PRIORITY, SUSPENDING_PRIORITY
from pitchwire.functions.columns import map_lookup
from pitchwire.functions.events import is_event_type
from pitchwire.functions.json_fields import text
from pitchwire.functions.times import add_seconds
from pitchwire.operators.joins import join_dimension
from pitchwire.plans.models import match_situations
from pitchwire.plans.odds import affected_markets
from pitchwire.plans.settlement import AFTER_CLOSE, with_closing_event
from pitchwire.sources.folders import materialize

# Prior goals per match, used to smooth competitions with little history, and the prior's weight in matches.
PRIOR_GOALS = {"home": 1.5, "away": 1.2}
PRIOR_MATCHES = 10
CARDS_PER_MATCH = 4.5
PENALTY_CONVERSION = 0.76
# Multiplier on a side's scoring rate for each extra player it has over the opponent.
EXTRA_PLAYER_FACTOR = 1.35
# A side's remaining-goals distribution is truncated at this count, which also holds the tail probability.
COUNTED_GOALS = 20
MARGIN = 0.05
SHORTEST_ODDS = 1.01
LONGEST_ODDS = 1_000.0
SUSPENSION_SECONDS = 30
# Initial over/under lines. Once exceeded, a line moves up to the current count.
GOAL_LINE = 2
CARD_LINE = 4
# Pseudo-count of goals for unlisted players when a team's next-goal probability is split by scoring history.
PRIOR_OTHER_GOALS = 10


def goal_rates(fixtures: DataFrame) -> DataFrame:
    """Estimate each fixture's home and away goal rates from its competition's matches finished on earlier days."""
    dated_fixtures = fixtures.withColumn("match_day", to_date("scheduled_at"))
    has_result = "status = 'FINISHED' AND home_score >= 0 AND away_score >= 0"
    daily_totals = dated_fixtures.groupBy("competition_id", "match_day").agg(
        expr(f"count_if({has_result})").alias("matches"),
        *(
            expr(f"sum(if({has_result}, {side}_score, 0))").alias(side)
            for side in SIDES
        ),
    )

    def preceding_sum_sql(column: str) -> str:
        window = "PARTITION BY competition_id ORDER BY match_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        return f"coalesce(sum({column}) OVER ({window}), 0)"

    rates = daily_totals.selectExpr(
        "competition_id",
        "match_day",
        *(
            f"({preceding_sum_sql(side)} + {goals * PRIOR_MATCHES}D) / ({preceding_sum_sql('matches')} + {PRIOR_MATCHES}) AS {side}_rate"
            for side, goals in PRIOR_GOALS.items()
        ),
    )
    return dated_fixtures.join(rates, ["competition_id", "match_day"]).select(
        "match_id", "home_rate", "away_rate"
    )


def scorer_shares(goals: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Return each fixture's `scorers`: its teams' scorers on earlier days, with their `home` and `away` goal shares."""
    fixture_sides = fixtures.selectExpr(
        "match_id",
        "to_date(scheduled_at) AS match_day",
        "stack(2, 'HOME', home_team_id, 'AWAY', away_team_id) AS (side, team_id)",
    )
    scoring_history = (
        goals.filter("scorer_id NOT IN ('NONE', 'OTHER')")
        .groupBy("match_id", "side", "scorer_id")
        .count()
        .join(fixture_sides, ["match_id", "side"])
        .groupBy("team_id", "scorer_id", "match_day")
        .agg(F.sum("count").alias("goals"))
        .groupBy("team_id", "scorer_id")
        .agg(expr("collect_list((match_day, goals))").alias("days"))
    )
    previous_goals = "aggregate(days, 0L, (total, day) -> total + if(day.match_day < match_day, day.goals, 0))"
    side_shares = (
        expr(f"sum(if(side = '{side}', share, 0))").alias(name)
        for name, side in SIDES.items()
    )
    return (
        fixture_sides.join(scoring_history, "team_id")
        .selectExpr("match_id", "side", "scorer_id", f"{previous_goals} AS goals")
        .filter("goals > 0")
        .repartition("match_id")
        .withColumn(
            "share",
            expr(
                f"goals / ({PRIOR_OTHER_GOALS} + sum(goals) OVER (PARTITION BY match_id, side))"
            ),
        )
        .groupBy("match_id", "scorer_id")
        .agg(*side_shares)
        .groupBy("match_id")
        .agg(expr("collect_list((scorer_id, home, away))").alias("scorers"))
    )


def reprice(events: DataFrame, fixtures: DataFrame) -> DataFrame:
    """Compute the probability and decimal odds of every selection in the markets affected by each odds trigger.

    Markets that the trigger suspended reopen SUSPENSION_SECONDS later, the others immediately. A selection whose
    outcome is decided is SETTLED and has no odds; full time settles them all. After the first full time or
    abandonment, selections stay SETTLED or VOID and their probability is also null.
    """
    event_types = (*ODDS_PRIORITY, "YELLOW_CARD", "KICK_OFF", "MATCH_ABANDONED")
    situations = materialize(
        match_situations(events, event_types, scorer_id=text("scorer.player_id")),
        "situations",
    )
    triggers = (
        with_closing_event(situations)
        .filter(is_event_type(*ODDS_PRIORITY))
        .join(goal_rates(fixtures), "match_id", "left")
        .fillna({f"{side}_rate": goals for side, goals in PRIOR_GOALS.items()})
        .withColumn("time_left", expr("if(event_type = 'FULL_TIME', 0, time_left)"))
    )
    triggers = join_dimension(
        triggers,
        scorer_shares(situations.filter(is_event_type("GOAL_SCORED")), fixtures),
        "match_id",
    )
    sql_by_market = _market_probability_sql()
    markets = when(is_event_type("FULL_TIME"), lit(list(sql_by_market))).otherwise(
        affected_markets()
    )
    probabilities_sql = (
        "CASE market "
        + " ".join(
            f"WHEN '{market}' THEN {sql}" for market, sql in sql_by_market.items()
        )
        + " END"
    )

    is_after_close = expr(f"{AFTER_CLOSE} IS TRUE")
    is_open = expr("probability > 0 AND probability < 1")
    reopen_delay = when(
        map_lookup("event_type", ODDS_PRIORITY) == SUSPENDING_PRIORITY,
        SUSPENSION_SECONDS,
    ).otherwise(0)
    odds = expr(
        f"round(least(greatest(1 / (probability * {1 + MARGIN}), {SHORTEST_ODDS}), {LONGEST_ODDS}), 2)"
    )
    return (
        _with_goal_probabilities(triggers)
        .withColumn("market", explode(markets))
        .select(
            "*", explode_outer(expr(probabilities_sql)).alias("selection", "chance")
        )
        .withColumn(
            "probability", when(~is_after_close, expr("least(greatest(chance, 0), 1)"))
        )
        .select(
            "event_id",
            "match_id",
            "event_type",
            col("occurred_at").alias("triggered_at"),
            "home_score",
            "away_score",
            "market",
            "selection",
            "probability",
            when(is_open, odds).alias("odds"),
            when(is_open, "OPEN")
            .when(is_after_close & col("abandoned"), "VOID")
            .otherwise("SETTLED")
            .alias("status"),
            when(is_open, add_seconds("occurred_at", reopen_delay)).alias("reopens_at"),
        )
    )


def _poisson(mean: str, num_outcomes: str | int) -> str:
    return f"transform(sequence(0, int({num_outcomes}) - 1), n -> exp(-({mean})) * pow({mean}, n) / factorial(n))"


def _sum(probabilities: str) -> str:
    return f"aggregate({probabilities}, 0D, (total, chance) -> total + chance)"


def _with_goal_probabilities(triggers: DataFrame) -> DataFrame:
    """Add each side's `_mean` open-play goals, `_penalty` goal probability and remaining `_goals` distribution."""
    for (name, side), opponent in zip(SIDES.items(), reversed(SIDES)):
        extra_players = f"greatest(least({opponent}_reds - {name}_reds, 2), -2)"
        has_penalty = f"event_type = 'PENALTY_AWARDED' AND awarded_side = '{side}'"
        open_play_probs = f"array_append(counted, greatest(1 - {_sum('counted')}, 0))"
        # A penalty adds zero or one goal, so use a weighted mixture of the two distributions.
        mixture = f"(missed, scored) -> (1 - {name}_penalty) * missed + {name}_penalty * scored"
        column_exprs = {
            f"{name}_mean": f"{name}_rate * time_left * pow({EXTRA_PLAYER_FACTOR}, {extra_players})",
            f"{name}_penalty": f"if({has_penalty}, {PENALTY_CONVERSION}D, 0)",
            "counted": _poisson(f"{name}_mean", COUNTED_GOALS),
            f"{name}_goals": f"zip_with(array_append({open_play_probs}, 0D), array_prepend({open_play_probs}, 0D), {mixture})",
        }
        for column, sql in column_exprs.items():
            triggers = triggers.withColumn(column, expr(sql))
    return triggers


def _market_probability_sql() -> dict[str, str]:
    """Return SQL for each market's selection-to-probability map, using the columns of `_with_goal_probabilities`."""

    def away_goals_under_sql(limit: str) -> str:
        """Return SQL for P(remaining away goals < `limit`). `limit` may reference `more`, the remaining home goals."""
        under_prob = _sum(f"slice(away_goals, 1, greatest({limit}, 0))")
        return _sum(f"transform(home_goals, (own, more) -> own * {under_prob})")

    def two_way_market_sql(first: str, second: str, first_prob: str) -> str:
        return f"transform(array({first_prob}), wins -> map({first}, wins, {second}, 1 - wins))[0]"

    def over_under_sql(line: str, under_prob: str) -> str:
        return two_way_market_sql(
            f"'UNDER ' || {line} || '.5'", f"'OVER ' || {line} || '.5'", under_prob
        )

    home_lead = "(home_score - away_score)"
    total_goals = "(home_score + away_score)"
    goal_line = f"greatest({total_goals}, {GOAL_LINE})"
    card_line = f"greatest(cards, {CARD_LINE})"
    home_win_prob, home_or_draw_prob = (
        away_goals_under_sql(f"{home_lead} + more + {offset}") for offset in (0, 1)
    )
    handicaps = (
        f"format_string('HOME %+.1f', -{home_lead} - 0.5D)",
        f"format_string('AWAY %+.1f', {home_lead} + 0.5D)",
    )
    both_score_prob = " * ".join(
        f"if({side}_score > 0, 1, 1 - {side}_goals[0])" for side in SIDES
    )
    score_offsets = ((h, a) for h in range(3) for a in range(3 - h))
    score_probs = {
        f"concat(home_score + {h}, '-', away_score + {a})": f"home_goals[{h}] * away_goals[{a}]"
        for h, a in score_offsets
    }
    cards_under_prob = _sum(
        _poisson(f"{CARDS_PER_MATCH}D * time_left", f"{card_line} - cards + 1")
    )

    no_goal_prob = "home_goals[0] * away_goals[0]"
    open_play_factor = f"coalesce(try_divide(1 - home_penalty - away_penalty - {no_goal_prob}, home_mean + away_mean), 0)"
    next_scorer_prob = " + ".join(
        f"scorer.{side} * ({side}_penalty + {side}_mean * {open_play_factor})"
        for side in SIDES
    )
    scorer_probs = f"map_from_entries(transform(coalesce(scorers, array()), scorer -> (scorer.scorer_id, {next_scorer_prob})))"
    residual_probs = f"map('NONE', {no_goal_prob}, 'OTHER', 1 - {no_goal_prob} - {_sum(f'map_values({scorer_probs})')})"
    return {
        "MATCH_RESULT": f"""transform(array(array({home_win_prob}, {home_or_draw_prob})),
            home -> map('HOME', home[0], 'DRAW', home[1] - home[0], 'AWAY', 1 - home[1]))[0]""",
        "OVER_UNDER": over_under_sql(
            goal_line, away_goals_under_sql(f"{goal_line} - {total_goals} - more + 1")
        ),
        "BOTH_TEAMS_SCORE": two_way_market_sql("'YES'", "'NO'", both_score_prob),
        "HANDICAP": two_way_market_sql(*handicaps, away_goals_under_sql("more")),
        "CORRECT_SCORE": f"map({', '.join(map(', '.join, score_probs.items()))}, 'OTHER', 1 - {' - '.join(score_probs.values())})",
        "NEXT_GOAL_SCORER": f"map_concat({scorer_probs}, {residual_probs})",
        "TOTAL_CARDS": over_under_sql(card_line, cards_under_prob),
    }
