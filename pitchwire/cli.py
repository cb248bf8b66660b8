"""Run pitchwire's streaming jobs, maintenance jobs and queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pitchwire.domain.schemas import BUILT_IN_SCHEMAS
from pitchwire.maintenance import dead_letters, push, retention, stores, topics, wal
from pitchwire.queries.catalog import all_queries
from pitchwire.session import get_or_create_session
from pitchwire.sources.logs import read_log_files
from pitchwire.sources.schema_files import write_schemas
from pitchwire.sources.store import PartitionedTable
from pitchwire.sources.tables import Tables, read_files
from pitchwire.streaming import (
    analytics,
    chain,
    dedup,
    match_state,
    records,
    routing,
    serving,
    signals,
    tables,
)
from pitchwire.streaming.job import Job, Schedule

STREAMING_JOBS: dict[str, type[Job]] = {
    "edge-gateway": signals.EdgeGatewayJob,
    "eager-fusion": signals.EagerFusionJob,
    "goal-line": signals.GoalLineConfirmationJob,
    "signal-to-push": chain.SignalToPushJob,
    "dead-letters": records.DeadLetterJob,
    "analytics-store": records.AnalyticsStoreJob,
    "content-dedup": dedup.ContentDedupJob,
    "enrichment": match_state.EnrichmentJob,
    "match-state": match_state.MatchStateJob,
    "card-counts": match_state.CardCountJob,
    "feed-silence": match_state.FeedSilenceJob,
    "odds-triggers": routing.OddsTriggerJob,
    "notification-router": routing.NotificationRouterJob,
    "push-dispatch": routing.PushDispatchJob,
    "live-broadcast": routing.LiveBroadcastJob,
    "analytics": analytics.AnalyticsJob,
    "on-time-windows": analytics.OnTimeWindowJob,
    "throughput": analytics.ThroughputJob,
    "delivery-rates": analytics.DeliveryRateJob,
    "match-summary": tables.MatchSummaryJob,
    "match-timeline": tables.MatchTimelineJob,
    "live-matches": tables.LiveMatchJob,
    "video-reviews": tables.VideoReviewJob,
    "match-serving": serving.MatchServingJob,
}
_GATEWAY_OPTIONS = (
    "sources",
    "lateness_seconds",
    "window_seconds",
    "ttl_seconds",
    "eager",
    "min_confidence",
)
# Job-specific options, mapped to the streaming jobs that accept them.
_JOBS_BY_OPTION = dict.fromkeys(
    _GATEWAY_OPTIONS, ("edge-gateway", "signal-to-push")
) | {"schemas": ("dead-letters",)}

_PATH_ARGUMENT_HELP = {
    "input": "Parquet file or folder to read",
    "output": "folder to write beneath",
    "restart": "folder for what the job needs to resume",
    "tables": "folder with tables named <table>.parquet",
    "store": "folder of a partitioned table",
    "queue": "output folder of the dead-letters job",
    "schemas": "folder of JSON Schema files",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, job_or_query in (STREAMING_JOBS | all_queries()).items():
            print(
                f"{'stream' if name in STREAMING_JOBS else 'query':6} {name:32} {job_or_query.__doc__.splitlines()[0]}"
            )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pitchwire").setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    options.run(
        get_or_create_session(f"pitchwire {options.command}", spark_conf), options
    )


def _run_streaming_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its last checkpoint."""
    lookup_tables = Tables(spark, options.tables) if options.tables else None
    job_kwargs = {
        name: value
        for name in _JOBS_BY_OPTION
        if (value := getattr(options, name)) is not None
    }
    for name in job_kwargs:
        if options.job not in _JOBS_BY_OPTION[name]:
            raise SystemExit(
                f"--{name.replace('_', '-')} applies only to {' and '.join(_JOBS_BY_OPTION[name])}"
            )
    job = STREAMING_JOBS[options.job](
        spark, options.output, options.restart, lookup_tables, **job_kwargs
    )
    job.run(
        options.input, Schedule(options.every, options.complete, options.files_per_load)
    )


def _list_obsolete_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the directories that a streaming job no longer needs."""
    for path in STREAMING_JOBS[options.job](
        spark, options.output, options.restart
    ).superseded():
        print(path)


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show a query's first rows, or write the full result as Parquet to a new directory."""
    result_df = all_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _recover_wal(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish unacknowledged events from the write-ahead logs."""
    wal.recover(_read_wal_lines(spark, options), options.output, options.restart)


def _compact_wal(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the write-ahead logs, dropping acknowledged and corrupt lines."""
    wal.compact(_read_wal_lines(spark, options), options.output)


def _load_warm_store(spark: SparkSession, options: argparse.Namespace) -> None:
    """Insert events into the warm store, enforcing its constraints."""
    fixtures_df = Tables(spark, options.tables)["match_fixtures"]
    stores.WarmStore(spark, options.output).insert(
        _read_events(spark, options), fixtures_df
    )


def _load_latencies(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load full days of events into the latency table."""
    stores.load_latencies(_read_events(spark, options), options.output)


def _republish_events(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish stored events as keyed JSON records."""
    topics.republish(_read_events(spark, options), options.output)


def _publish_market_queues(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish odds triggers for stored events, keyed by market."""
    topics.publish_market_queues(_read_events(spark, options), options.output)


def _purge_tokens(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rewrite the device token table, dropping invalid tokens and superseded registrations."""
    source_tables = Tables(spark, options.tables)
    push.purge_tokens(
        source_tables["device_tokens"], source_tables["push_attempts"], options.output
    )


def _route_push_attempts(spark: SparkSession, options: argparse.Namespace) -> None:
    """Route push attempts to the retry and dead-letter outputs."""
    push.route_push_attempts(
        read_files(spark, "push_attempts", options.input), options.output
    )


def _apply_retention(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a retention policy to a table and print the directories that can now be deleted."""
    policy = retention.RETENTION_POLICIES[options.retention]
    table = PartitionedTable(spark, options.store, policy.partition_by, policy.sort_by)
    retention.sweep(table, policy, options.as_of or datetime.now(UTC))
    for path in table.superseded():
        print(path)


def _settle_markets(spark: SparkSession, options: argparse.Namespace) -> None:
    """Settle betting offers for finished matches and void those for abandoned matches."""
    topics.publish_settlements(
        _read_events(spark, options),
        Tables(spark, options.tables)["opening_odds"],
        options.output,
    )


def _export_schemas(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the built-in event schemas as JSON Schema files for editing."""
    write_schemas(spark, BUILT_IN_SCHEMAS, options.output)


def _replay_dead_letters(spark: SparkSession, options: argparse.Namespace) -> None:
    """Republish dead-letter records that pass validation against the updated schemas."""
    dead_letters.replay_dead_letters(
        spark, options.queue, options.schemas, options.output
    )


def _read_wal_lines(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        read_log_files(spark, options.input)
        if options.text
        else read_files(spark, "wal_lines", options.input)
    )


def _read_events(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return read_files(spark, "match_events", options.input)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pitchwire", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the streaming jobs and the queries.")

    def add_command(name: str, handler, *path_args: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="NAME=VALUE",
            help="a Spark setting",
        )
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
            )
        return subparser

    stream_parser = add_command(
        "stream", _run_streaming_job, "input", "output", "restart"
    )
    stream_parser.add_argument("job", choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--tables",
        help=f"{_PATH_ARGUMENT_HELP['tables']}, for jobs that look something up",
    )
    stream_parser.add_argument(
        "--files-per-load", type=int, help="read at most this many files at a time"
    )
    stream_parser.add_argument(
        "--sources",
        nargs="+",
        help="the signal feeds that the gateway reads; by default all",
    )
    stream_parser.add_argument(
        "--lateness-seconds",
        type=int,
        help="how long the gateway waits for delayed signals",
    )
    stream_parser.add_argument(
        "--window-seconds",
        type=int,
        help="how long after its first signal an event takes others",
    )
    stream_parser.add_argument(
        "--ttl-seconds",
        type=int,
        help="how long the gateway drops further reports of a fact",
    )
    stream_parser.add_argument(
        "--eager",
        action="store_true",
        default=None,
        help="publish certain events without waiting",
    )
    stream_parser.add_argument(
        "--min-confidence",
        type=float,
        help="the confidence at which one signal is certain",
    )
    stream_parser.add_argument(
        "--schemas",
        help=f"{_PATH_ARGUMENT_HELP['schemas']} to validate records against",
    )
    schedule_group = stream_parser.add_mutually_exclusive_group()
    schedule_group.add_argument(
        "--every",
        help='keep running and look for input at this interval, such as "30 seconds"',
    )
    schedule_group.add_argument(
        "--complete",
        action="store_true",
        help="no more input will come: close all open windows",
    )

    add_command("superseded", _list_obsolete_dirs, "output", "restart").add_argument(
        "job", choices=STREAMING_JOBS
    )

    query_parser = add_command("query", _run_query, "tables")
    query_parser.add_argument("name", choices=all_queries(), metavar="name")
    query_parser.add_argument("--output", help="new folder for the result as Parquet")

    recover_parser = add_command(
        "recover-wal", _recover_wal, "input", "output", "restart"
    )
    for wal_parser in (
        recover_parser,
        add_command("compact-wal", _compact_wal, "input", "output"),
    ):
        wal_parser.add_argument(
            "--text",
            action="store_true",
            help="read JSON lines from folders gateway_id=<id>",
        )
    add_command("settle-markets", _settle_markets, "input", "tables", "output")
    add_command("export-schemas", _export_schemas, "output")
    add_command(
        "replay-dead-letters", _replay_dead_letters, "queue", "schemas", "output"
    )
    add_command("load-warm-store", _load_warm_store, "input", "tables", "output")
    add_command("load-latencies", _load_latencies, "input", "output")
    add_command("republish", _republish_events, "input", "output")
    add_command("queue-markets", _publish_market_queues, "input", "output")
    add_command("purge-tokens", _purge_tokens, "tables", "output")
    add_command("settle-pushes", _route_push_attempts, "input", "output")
    sweep_parser = add_command("sweep", _apply_retention, "store")
    sweep_parser.add_argument("retention", choices=retention.RETENTION_POLICIES)
    sweep_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time with an offset; by default now",
    )
    return parser
