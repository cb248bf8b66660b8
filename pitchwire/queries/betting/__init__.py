"""Odds triggers, market states and prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.maintenance.topics import publish_market_queues, publish_settlements
from pitchwire.plans import odds, pricing
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.tables import Tables
from pitchwire.streaming.match_state import FeedSilenceJob
from pitchwire.streaming.routing import OddsTriggerJob


def odds_trigger_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triggers sent to the odds engine."""
    return run_backlog(OddsTriggerJob, spark, data_dir)


def catalog_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with the event catalog's metadata for its type."""
    return odds.label_from_catalog(Tables(spark, data_dir)["match_events"])


def market_trigger_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trigger processing order for each match and market."""
    return publish_market_queues(
        Tables(spark, data_dir)["match_events"], scratch_path(spark, "market-queues")
    )


def market_state_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each match's markets were open, suspended, settled or void."""
    return odds.market_state_intervals(Tables(spark, data_dir)["match_events"])


def feed_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect feed gaps of over five minutes in live matches, during which betting is unsafe."""
    return run_backlog(FeedSilenceJob, spark, data_dir)


def odds_repricing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds at which the affected markets reopen after each trigger."""
    tables = Tables(spark, data_dir)
    return pricing.reprice(tables["match_events"], tables["match_fixtures"])


def market_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settlement result of each pre-match offer: won, lost, void or still open."""
    tables = Tables(spark, data_dir)
    return publish_settlements(
        tables["match_events"],
        tables["opening_odds"],
        scratch_path(spark, "settlements"),
    )
