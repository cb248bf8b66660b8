"""Live feed delivery and client connections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.plans import live_feed
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.tables import Tables
from pitchwire.streaming.routing import LiveBroadcastJob


def live_broadcast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events sent to each client."""
    return run_backlog(LiveBroadcastJob, spark, data_dir)


def reconnect_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missed events to replay to each reconnecting client."""
    tables = Tables(spark, data_dir)
    return live_feed.missed_events(tables["socket_actions"], tables["match_events"])


def socket_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent subscribers per match, for sizing the feed servers."""
    return live_feed.peak_subscribers(
        live_feed.subscriptions(Tables(spark, data_dir)["socket_actions"])
    )


def active_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clients connected to the live feed over time."""
    return live_feed.connected_clients(Tables(spark, data_dir)["socket_actions"])
