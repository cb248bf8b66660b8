"""Reading the event topic as facts: one row per event, however often it was delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, min_by, struct, when

from pitchwire.functions.json_fields import JsonField, with_json_fields
from pitchwire.operators.joins import semi_join_with_pushdown, union_all

_UNPUBLISHED_RANK = 2**63 - 1


def publish_rank() -> Column:
    """Orders the copies of an event: earliest published first, unpublished last."""
    return expr(f"coalesce(unix_micros(published_at), {_UNPUBLISHED_RANK})")


def select_deduplicated_events(
    events: DataFrame,
    /,
    *columns: str | Column,
    where: Column | None = None,
    count_as: str | None = None,
    **fields: JsonField,
) -> DataFrame:
    """`event_id`, `columns` and the payload `fields` of each event's earliest-published copy.

    Payloads are read before the shuffle, so only the values asked for travel, and copies already collapse on
    the map side. `where` tests envelope columns, and reaches the scan of the payloads. As copies may differ, it
    applies to the winning copy, so a second, narrow scan supplies the id and rank of the rows that fail it.
    `count_as` names a column for the number of the event's copies.
    """
    # Joins infer this filter. Stated here, it keeps all uses of the result alike, so they share one shuffle.
    events = events.filter("event_id IS NOT NULL")
    wanted = events if where is None else events.filter(where)
    if fields:
        wanted = with_json_fields(wanted, "data", **fields)
    rank = publish_rank().alias("_rank")
    ranked = wanted.select("event_id", rank, struct(*columns, *fields).alias("_fact"))
    if where is not None:
        ranked = union_all(
            ranked, events.filter(~where.eqNullSafe(True)).select("event_id", rank)
        )
    copies = [count("*").alias(count_as)] if count_as else []
    first = ranked.groupBy("event_id").agg(
        min_by("_fact", "_rank").alias("_fact"), *copies
    )
    return first.filter("_fact IS NOT NULL").select("*", "_fact.*").drop("_fact")


def deduplicate_events(events: DataFrame, where: Column | None = None) -> DataFrame:
    """`event_facts` with all the columns."""
    return select_deduplicated_events(
        events, *(name for name in events.columns if name != "event_id"), where=where
    )


def filter_by_match(events: DataFrame, match_id: str | None) -> DataFrame:
    """The events of one match, or all for None. Only rows with that match's event ids are read and shuffled."""
    if match_id is None:
        return events
    own = col("match_id") == match_id
    return deduplicate_events(
        semi_join_with_pushdown(events, events.filter(own).select("event_id")), own
    )


def scan_payloads_where(events: DataFrame, where: Column) -> DataFrame:
    """Like `keep_payloads`, but as two scans, so that the condition reaches the one that reads payloads."""
    return union_all(
        events.filter(where), events.filter(~where.eqNullSafe(True)).drop("data")
    )


def keep_payloads_where(events: DataFrame, where: Column) -> DataFrame:
    """Blank the payloads of all other events, which then count in `event_facts` without being parsed."""
    return events.withColumn("data", when(where, col("data")))
