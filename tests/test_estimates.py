"""Tests for queries that have no single exact result.

Models are checked by held-out accuracy, sketches by error bounds, and the rest against plain Python calculations.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest

from pitchwire.domain.routing import AFFECTED_MARKETS, DEFAULT_MARKETS
from pitchwire.functions.times import DAY
from pitchwire.plans import models, pricing
from pitchwire.plans.analytics import estimate_possession
from pitchwire.plans.audience import estimate_daily_reach
from pitchwire.queries.analytics import (
    possession_share,
    win_probability_model,
    xg_model,
)
from pitchwire.queries.betting import odds_repricing
from pitchwire.queries.monitoring import latency_quantiles_approx
from pitchwire.queries.notifications import audience_reach_approx
from tests.compare import STATEMENTS, run_sql
from tests.rows import at, event, fixture, create_df, records, collect_sorted_tuples

TRAINING_TIME_OFFSET = -100 * DAY


def test_xg_model_beats_mean_baseline_on_held_out_shots(spark, data_dir):
    shots = records(xg_model(spark, str(data_dir / "sf0.1")))
    train_mean = fmean(shot["label"] for shot in shots if shot["split"] == "TRAIN")
    held_out = [shot for shot in shots if shot["split"] == "TEST"]
    model_rmse = math.sqrt(
        fmean((shot["label"] - shot["predicted_xg"]) ** 2 for shot in held_out)
    )
    assert model_rmse <= 0.7 * math.sqrt(
        fmean((shot["label"] - train_mean) ** 2 for shot in held_out)
    )
    assert all(0 <= shot["predicted_xg"] <= 1 for shot in shots)


@pytest.mark.parametrize("labels", [[], [0.3], [0, 1], [0.2, 0.2, 0.6]])
def test_xg_model_is_fit_on_training_shots_only(spark, labels):
    def fit_and_predict(held_out_label: float) -> list:
        shots = [(TRAINING_TIME_OFFSET, label) for label in labels] + [
            (0, held_out_label),
            (0, 7),
        ]
        events = [
            event(
                f"e{n}",
                "GOAL_SCORED",
                second,
                {"coordinates": {"x": 100 - n % 2, "y": 50}, "expected_goals": label},
            )
            for n, (second, label) in enumerate(shots)
        ]
        examples_df = models.shot_examples(create_df(spark, "match_events", events))
        actual = collect_sorted_tuples(
            models.predict_xg(examples_df, models.fit_xg_model(examples_df)),
            "event_id",
            "split",
            "predicted_xg",
        )
        assert [split for _, split, _ in actual] == ["TRAIN"] * len(labels) + [
            "TEST",
            "SCORE",
        ]
        return [prediction for _, _, prediction in actual]

    predictions = fit_and_predict(0.01)
    assert predictions == pytest.approx(fit_and_predict(0.99))
    assert all(0 <= value <= 1 if labels else value is None for value in predictions)


def test_win_probabilities_beat_base_rates_on_held_out_matches(spark, data_dir):
    rows = records(win_probability_model(spark, str(data_dir / "sf0.1")))
    label_counts = Counter(row["label"] for row in rows if row["split"] == "TRAIN")
    held_out = [row for row in rows if row["split"] == "TEST"]
    log_loss = -fmean(math.log(row[f"p_{row['label'].lower()}"]) for row in held_out)
    assert log_loss <= -0.9 * fmean(
        math.log(label_counts[row["label"]] / label_counts.total()) for row in held_out
    )
    leading, trailing = (
        [row["p_home"] for row in rows if row["goal_diff"] * sign > 0]
        for sign in (1, -1)
    )
    assert fmean(leading) > fmean(trailing)


@pytest.mark.parametrize("scheduled", [TRAINING_TIME_OFFSET, 0])
def test_win_probabilities_are_positive_with_little_or_no_training_data(
    spark, scheduled
):
    event_types = ["KICK_OFF", "GOAL_DISALLOWED", *["GOAL_SCORED"] * 50]
    home = {"team": {"side": "HOME"}}
    events = [
        event(f"e{n:02}", kind, n, home | {"match_minute": 9 * n})
        for n, kind in enumerate(event_types)
    ]
    finished_match = fixture(
        status="FINISHED", home_score=50, away_score=0, scheduled_at=at(scheduled)
    )
    examples_df = models.situation_examples(
        create_df(spark, "match_events", events),
        create_df(spark, "match_fixtures", [finished_match]),
    )
    predictions_df = models.predict_outcomes(
        examples_df, models.fit_outcome_model(examples_df)
    )
    rows = collect_sorted_tuples(
        predictions_df, "event_id", "goal_diff", "p_home", "p_draw", "p_away"
    )
    assert [row[1] for row in rows] == [0, *range(51)]
    assert all(min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1) for row in rows)


def test_approx_percentiles_are_within_rank_error_bound(spark, data_dir):
    input_dir = data_dir / "sf0.1"
    latencies_by_group = defaultdict(list)
    for row in run_sql(
        input_dir, STATEMENTS["event_latency_load"] + " WHERE stage = 'TOTAL'"
    ).to_pylist():
        latencies_by_group[row["occurred_day"] // 100, row["event_type"]].append(
            row["latency_ms"]
        )
    actual = collect_sorted_tuples(latency_quantiles_approx(spark, str(input_dir)))
    assert {row[:2]: row[2] for row in actual} == {
        group: len(values) for group, values in latencies_by_group.items()
    }
    for month, event_type, count, *estimates in actual:
        values = sorted(latencies_by_group[month, event_type])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.002) * count), 1)
            max_rank = min(math.ceil((quantile + 0.002) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_estimated_reach_is_within_five_percent(spark, data_dir, awkward_dir):
    for input_dir in (str(data_dir / "sf0.1"), awkward_dir):
        followers, users_by_day, fixture_counts = (
            defaultdict(set),
            defaultdict(set),
            Counter(),
        )
        unmuted_users = run_sql(
            input_dir,
            "FROM user_preferences WHERE notification_level IS DISTINCT FROM 'NONE'",
        )
        for user in unmuted_users.to_pylist():
            for column in ("followed_teams", "followed_competitions", "bet_matches"):
                for entity_id in user[column] or ():
                    followers[entity_id].add(user["user_id"])
        for match in run_sql(input_dir, "FROM match_fixtures").to_pylist():
            day = match["scheduled_at"].date()
            fixture_counts[day] += 1
            for column in (
                "home_team_id",
                "away_team_id",
                "competition_id",
                "match_id",
            ):
                users_by_day[day] |= followers[match[column]]
        assert collect_sorted_tuples(audience_reach_approx(spark, input_dir)) == [
            (day, fixture_counts[day], pytest.approx(len(users_by_day[day]), rel=0.05))
            for day in sorted(fixture_counts)
        ]


def test_daily_reach_is_zero_without_unmuted_followers(spark):
    muted_users_df = create_df(
        spark,
        "user_preferences",
        [{"user_id": "u", "followed_teams": ["H"], "notification_level": "NONE"}],
    )
    assert collect_sorted_tuples(
        estimate_daily_reach(
            create_df(spark, "match_fixtures", [fixture()]), muted_users_df
        )
    ) == [(at(0).date(), 1, 0)]


def test_possession_is_attributed_to_side_that_restarts_play(spark):
    home, away = ({"team": {"side": side}} for side in ("HOME", "AWAY"))
    events = [
        event("1", "KICK_OFF", 0),
        event("2", "FREE_KICK", 60, home),
        event("3", "SUBSTITUTION", 100, away),
        event("4", "GOAL_SCORED", 240, home),
        event("5", "CORNER_KICK", 360, home),
        event("6", "HALF_TIME", 1_000),
        event("7", "FREE_KICK", 1_100, '{"cut'),
    ]
    assert collect_sorted_tuples(
        estimate_possession(create_df(spark, "match_events", events + events)).drop(
            "match_id"
        )
    ) == [
        ("MATCH", at(0), 820_000, 120_000, 820 / 940, 120 / 940),
        ("WINDOW", at(0), 180_000, 60_000, 0.75, 0.25),
        ("WINDOW", at(300), 240_000, 60_000, 0.8, 0.2),
        ("WINDOW", at(600), 300_000, 0, 1.0, 0.0),
        ("WINDOW", at(900), 100_000, 0, 1.0, 0.0),
    ]


def test_long_and_open_intervals_count_in_full_and_unknown_possession_is_null(spark):
    home, away = ({"team": {"side": side}} for side in ("HOME", "AWAY"))
    events = [
        event("1", second=0, data=home),
        event("2", second=1_200, data=away),
        event("3", "SUBSTITUTION", 1_500),
    ]
    actual = collect_sorted_tuples(
        estimate_possession(create_df(spark, "match_events", events)),
        "scope",
        "window_start",
        "home_share",
    )
    assert [share for _, _, share in actual] == [0.8, 1, 1, 1, 1, 0, None]


def test_possession_windows_sum_to_match_totals(spark, awkward_dir):
    totals = defaultdict(Counter)
    for row in records(possession_share(spark, awkward_dir)):
        shares = [row["home_share"], row["away_share"]]
        assert (
            sum(shares) == pytest.approx(1)
            if row["home_ms"] + row["away_ms"]
            else shares == [None, None]
        )
        assert (
            row["scope"] == "MATCH" or 0 <= row["home_ms"] + row["away_ms"] <= 300_000
        )
        totals[row["scope"]].update(
            {(row["match_id"], side): row[side] for side in ("home_ms", "away_ms")}
        )
    assert totals["MATCH"] == totals["WINDOW"]


def test_prices_match_poisson_model_of_past_results_and_remaining_time(spark):
    previous_match = fixture(
        "earlier",
        status="FINISHED",
        home_score=4,
        away_score=0,
        scheduled_at=at(-7 * DAY),
    )
    fixtures = [previous_match, fixture(status="FINISHED", home_score=0, away_score=9)]
    goal = event(
        "goal", "GOAL_SCORED", data={"team": {"side": "AWAY"}, "match_minute": 30}
    )
    rows = records(
        pricing.reprice(
            create_df(spark, "match_events", [goal]),
            create_df(spark, "match_fixtures", fixtures),
        )
    )
    actual = {(row["market"], row["selection"]): row for row in rows}

    def compute_goal_probabilities(side: str, past_goals: int) -> list[float]:
        rate = (past_goals + pricing.PRIOR_GOALS[side] * pricing.PRIOR_MATCHES) / (
            1 + pricing.PRIOR_MATCHES
        )
        mean = rate * (1 - 30 / models.PLAYED_MINUTES)
        return [
            math.exp(-mean) * mean**goals / math.factorial(goals) for goals in range(30)
        ]

    score_probabilities = {
        (h, a + 1): p * q
        for h, p in enumerate(compute_goal_probabilities("home", 4))
        for a, q in enumerate(compute_goal_probabilities("away", 0))
    }
    expected = {
        ("MATCH_RESULT", "HOME"): sum(
            p for (home, away), p in score_probabilities.items() if home > away
        ),
        ("OVER_UNDER", "OVER 2.5"): sum(
            p for (home, away), p in score_probabilities.items() if home + away >= 3
        ),
        ("BOTH_TEAMS_SCORE", "NO"): sum(
            p for (home, _), p in score_probabilities.items() if home == 0
        ),
        ("CORRECT_SCORE", "1-2"): score_probabilities[1, 2],
        ("NEXT_GOAL_SCORER", "NONE"): score_probabilities[0, 1],
    }
    for selection, probability in expected.items():
        assert actual[selection]["probability"] == pytest.approx(probability, abs=1e-6)
        assert actual[selection]["odds"] == pytest.approx(
            1 / probability / (1 + pricing.MARGIN), abs=0.01
        )
    assert {row["reopens_at"] for row in rows} == {at(pricing.SUSPENSION_SECONDS)}


def test_match_result_prices_beat_base_rates(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    results_sql = """SELECT match_id, ['AWAY', 'DRAW', 'HOME'][sign(home_score - away_score) + 2] AS result
                  FROM match_fixtures WHERE status = 'FINISHED' AND result IS NOT NULL"""
    results = {
        row["match_id"]: row["result"]
        for row in run_sql(input_dir, results_sql).to_pylist()
    }
    prices = records(
        odds_repricing(spark, input_dir).filter(
            "market = 'MATCH_RESULT' AND status = 'OPEN'"
        )
    )
    winners = [
        row for row in prices if results.get(row["match_id"]) == row["selection"]
    ]
    win_counts = Counter(row["selection"] for row in winners)
    log_loss = -fmean(math.log(row["probability"]) for row in winners)
    assert log_loss <= -0.9 * fmean(
        math.log(win_counts[row["selection"]] / win_counts.total()) for row in winners
    )


def test_every_trigger_has_complete_book_per_affected_market(spark, awkward_dir):
    books = defaultdict(lambda: defaultdict(list))
    for row in records(odds_repricing(spark, awkward_dir)):
        books[row["event_id"], row["event_type"]][row["market"]].append(
            row["probability"]
        )
        assert (
            (row["status"] != "OPEN")
            == (row["odds"] is None)
            == (row["probability"] in (0, 1, None))
        )
        assert row["status"] != "OPEN" or (
            row["odds"] > 1 and row["event_type"] != "FULL_TIME"
        )
    assert len(books) == run_sql(awkward_dir, STATEMENTS["odds_trigger_job"]).num_rows
    for (_, event_type), markets in books.items():
        assert event_type == "FULL_TIME" or set(markets) == set(
            AFFECTED_MARKETS.get(event_type, DEFAULT_MARKETS)
        )
        assert all(
            set(book) == {None} or sum(book) == pytest.approx(1)
            for book in markets.values()
        )


def test_repricing_handles_penalties_line_moves_scorers_and_closed_markets(spark):
    goal = {"team": {"side": "HOME"}, "scorer": {"player_id": "p"}, "match_minute": 10}
    events = [
        event(
            "penalty",
            "PENALTY_AWARDED",
            0,
            {"team_awarded": {"side": "HOME"}, "match_minute": 90},
        ),
        event("end", "FULL_TIME", 1),
        event("after end", "VAR_DECISION", 2),
        *(
            event(f"goal {n}", "GOAL_SCORED", n, goal, match_id="earlier")
            for n in (1, 2, 3)
        ),
        event("off", "MATCH_ABANDONED", 4, match_id="earlier"),
        event("after off", "RED_CARD", 5, match_id="earlier"),
    ]
    fixtures_df = create_df(
        spark,
        "match_fixtures",
        [fixture(), fixture("earlier", scheduled_at=at(-7 * DAY))],
    )
    rows = records(
        pricing.reprice(create_df(spark, "match_events", events), fixtures_df)
    )
    probabilities = {
        (row["event_id"], row["market"], row["selection"]): row["probability"]
        for row in rows
    }
    assert probabilities["penalty", "MATCH_RESULT", "HOME"] == pytest.approx(
        0.74, abs=0.005
    )
    assert probabilities["penalty", "NEXT_GOAL_SCORER", "p"] == pytest.approx(
        0.77 * 3 / 13, abs=0.005
    )
    assert 0.8 < probabilities["goal 3", "OVER_UNDER", "OVER 3.5"] < 1
    post_match = {
        (row["event_id"], row["status"], row["odds"])
        for row in rows
        if row["event_id"].startswith("after")
    }
    assert post_match == {("after end", "SETTLED", None), ("after off", "VOID", None)}
