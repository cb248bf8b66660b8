"""Match statistics and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import analytics, models, tracking
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import materialize
from pitchwire.sources.tables import Tables
from pitchwire.streaming.analytics import AnalyticsJob, OnTimeWindowJob


def analytics_aggregator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics feed: per-minute statistics, five-minute trends and cumulative expected goals."""
    return run_backlog(AnalyticsJob, spark, data_dir)


def on_time_minute_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return watermarked one-minute window counts alongside the late events that a live run would drop."""
    return run_backlog(OnTimeWindowJob, spark, data_dir)


def match_side_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute home and away statistics for each match."""
    return analytics.side_statistics(Tables(spark, data_dir)["match_events"])


def momentum_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the dominant attacking side per five-minute window and detect momentum shifts."""
    return analytics.momentum(Tables(spark, data_dir)["match_events"])


def possession_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each side's possession per match and five-minute window, based on which side restarts play."""
    return analytics.estimate_possession(Tables(spark, data_dir)["match_events"])


def pitch_heat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a heat map of event locations for each team."""
    return analytics.heat_map(Tables(spark, data_dir)["match_events"])


def shot_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shot with its position, distance and expected goals."""
    return analytics.build_shot_map(Tables(spark, data_dir)["match_events"])


def xg_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an expected goals (xG) model and score every shot with a location, including those with no xG in the feed."""
    shots = materialize(
        models.shot_examples(Tables(spark, data_dir)["match_events"]), "shots"
    )
    return models.predict_xg(shots, models.fit_xg_model(shots))


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict home win, draw and away win probabilities after each decisive event."""
    tables = Tables(spark, data_dir)
    situations = materialize(
        models.situation_examples(tables["match_events"], tables["match_fixtures"]),
        "situations",
    )
    return models.predict_outcomes(situations, models.fit_outcome_model(situations))


def shot_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked shot with its speed, on-target flag and resulting goal, if any."""
    tables = Tables(spark, data_dir)
    return tracking.track_shots(tables["ball_touches"], tables["match_events"])
