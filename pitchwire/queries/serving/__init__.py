"""Serving views for apps and partners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import serving
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.tables import Tables
from pitchwire.streaming.serving import MatchServingJob


def match_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each competition's live, upcoming and finished matches in schedule order."""
    return serving.list_matches(Tables(spark, data_dir)["match_fixtures"])


def match_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's status, score and counts, derived from its events when available."""
    tables = Tables(spark, data_dir)
    return serving.match_details(tables["match_events"], tables["match_fixtures"])


def event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate each match's events for polling clients."""
    return serving.paginate(Tables(spark, data_dir)["match_events"])


def key_event_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the goals, cards and substitutions for each match's summary page."""
    tables = Tables(spark, data_dir)
    return serving.key_events(tables["match_events"], tables["players"])


def daily_goal_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's goals across all matches in chronological order."""
    tables = Tables(spark, data_dir)
    return serving.daily_feed(tables["match_events"], tables["match_fixtures"])


def top_scorers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten scorers in each competition."""
    tables = Tables(spark, data_dir)
    return serving.rank_scorers(
        tables["match_events"], tables["match_fixtures"], tables["players"]
    )


def kickoff_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return upcoming kickoff times for each user's followed teams in the user's time zone."""
    tables = Tables(spark, data_dir)
    return serving.local_kickoffs(tables["user_preferences"], tables["match_fixtures"])


def match_serving_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the serving job and return each match's status, score and statistics from the serving store."""
    return run_backlog(MatchServingJob, spark, data_dir)
