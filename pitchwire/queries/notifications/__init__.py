"""Audiences, notifications and push delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwire.maintenance.push import (
    purge_tokens,
    route_push_attempts,
    write_rendered_texts,
)
from pitchwire.plans import audience, push
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import materialize, scratch_path
from pitchwire.sources.tables import Tables
from pitchwire.streaming.routing import NotificationRouterJob, PushDispatchJob


def notification_router_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users notified of each event, with the routing reason."""
    return run_backlog(NotificationRouterJob, spark, data_dir)


def push_dispatch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the push provider requests for all routed notifications."""
    return run_backlog(PushDispatchJob, spark, data_dir)


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the potential audience size per notifiable event and segment."""
    tables = Tables(spark, data_dir)
    return audience.compute_audience_sizes(
        tables["match_events"], tables["match_fixtures"], tables["user_preferences"]
    )


def throttle_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the notifications suppressed by the rate limit of ten per match and user."""
    tables = Tables(spark, data_dir)
    return audience.count_suppressed(
        tables["match_events"], tables["match_fixtures"], tables["user_preferences"]
    )


def audience_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users reached by each day's matches, for push capacity planning."""
    tables = Tables(spark, data_dir)
    return audience.estimate_daily_reach(
        tables["match_fixtures"], tables["user_preferences"]
    )


def fantasy_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals, assists and cards for each user's fantasy roster."""
    tables = Tables(spark, data_dir)
    return audience.aggregate_roster_stats(
        tables["match_events"], tables["user_preferences"]
    )


def notification_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each event's push text in every language selected by users."""
    tables = Tables(spark, data_dir)
    texts = push.render_texts(
        tables["match_events"],
        tables["match_fixtures"],
        tables["players"],
        tables["teams"],
    )
    return push.texts_by_user_language(
        write_rendered_texts(texts, scratch_path(spark, "texts")),
        tables["user_preferences"],
    )


def token_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each event's device tokens into as few provider requests as possible."""
    tables = Tables(spark, data_dir)
    routed = audience.route_notifications(
        tables["match_events"], tables["match_fixtures"], tables["user_preferences"]
    )
    notifications = materialize(
        routed.select("event_id", "match_id", "user_id", "language"), "notifications"
    )
    return push.batch_tokens(notifications, tables["device_tokens"])


def expired_event_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each published copy of an event was still within its push TTL."""
    return push.with_ttl_relevance(Tables(spark, data_dir)["match_events"])


def push_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each push's delivery outcome, with the next retry time for those still pending."""
    return route_push_attempts(
        Tables(spark, data_dir)["push_attempts"], scratch_path(spark, "retries")
    )


def stale_token_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token with its current owner and whether it was purged as invalid."""
    tables = Tables(spark, data_dir)
    return purge_tokens(
        tables["device_tokens"], tables["push_attempts"], scratch_path(spark, "tokens")
    )
