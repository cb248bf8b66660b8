"""Match state and relationships between events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pitchwire.maintenance.drills import replay_with_restart
from pitchwire.plans import incidents, match_state
from pitchwire.queries.backlog import run_backlog
from pitchwire.sources.folders import scratch_path
from pitchwire.sources.tables import Tables
from pitchwire.streaming.match_state import CardCountJob, EnrichmentJob, MatchStateJob
from pitchwire.streaming.tables import VideoReviewJob


def enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each event with player and team details and the post-event score, period and minute."""
    return run_backlog(EnrichmentJob, spark, data_dir)


def match_state_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's live state after stopping `MatchStateJob` halfway and restarting it."""
    scratch_dir = scratch_path(spark, "restart-drill")
    job_factory = partial(
        MatchStateJob, spark, f"{scratch_dir}/output", f"{scratch_dir}/restart"
    )
    return replay_with_restart(
        Tables(spark, data_dir)["match_events"], job_factory, f"{scratch_dir}/topic"
    ).result()


def running_cards_and_substitutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card and substitution with running counts."""
    return run_backlog(CardCountJob, spark, data_dir)


def event_resequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign new, gapless sequence numbers for matches whose counter reset or skipped values."""
    return match_state.resequence(Tables(spark, data_dir)["match_events"])


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sequence numbers, which indicate lost events."""
    return match_state.missing_sequence_ranges(Tables(spark, data_dir)["match_events"])


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each match's computed score with the feed's reported score and the official result."""
    tables = Tables(spark, data_dir)
    return match_state.reconcile_scores(
        tables["match_events"], tables["match_fixtures"]
    )


def live_match_gauge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches in play over time, as points for a step chart."""
    return match_state.count_matches_in_play(Tables(spark, data_dir)["match_events"])


def disallowed_goal_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each disallowance to the goal it cancels, with the elapsed time between them."""
    return incidents.link_disallowed_goals(Tables(spark, data_dir)["match_events"])


def var_review_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video review with its incident and its decision, if any."""
    return run_backlog(VideoReviewJob, spark, data_dir)


def causation_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each event's causation chain."""
    return incidents.resolve_root_causes(Tables(spark, data_dir)["match_events"])


def correlation_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered events of each incident."""
    return incidents.build_correlation_chains(Tables(spark, data_dir)["match_events"])
