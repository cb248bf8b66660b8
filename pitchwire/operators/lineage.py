"""Root resolution for parent-child hierarchies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from pitchwire.operators.joins import union_all
from pitchwire.sources.folders import materialize


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's `root` and `depth` (edges to the root), given (`node`, `parent`) edges.

    A root is a parent with no parent edge of its own. Root and depth are null if the path leads into a cycle.

    Uses pointer jumping: each iteration advances unresolved nodes to their ancestor's ancestor, so a path of length
    n takes about log n iterations. Resolved nodes drop out, and if an iteration resolves none, only cycles remain.
    """
    initial_df = edges_df.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS done", "false AS carried"
    )
    paths_df = materialize(initial_df, "lineage")
    resolved_dfs = []
    unresolved_count = paths_df.count()
    while unresolved_count:
        unresolved_df = paths_df.filter("NOT done")
        # Carry forward only the resolved nodes that an unresolved node points to; later iterations reach no others.
        ancestors_df = unresolved_df.selectExpr("ancestor AS node").distinct()
        carried_df = (
            paths_df.filter("done")
            .join(ancestors_df, "node", "left_semi")
            .withColumn("carried", lit(True))
        )
        extended_df = _extend_paths(
            _extend_paths(unresolved_df, paths_df), paths_df
        ).withColumn("carried", lit(False))
        paths_df = materialize(extended_df.unionByName(carried_df), "lineage")
        resolved_dfs.append(paths_df.filter("done AND NOT carried"))
        previous_count = unresolved_count
        unresolved_count = paths_df.filter("NOT done").count()
        if unresolved_count == previous_count:
            break
    return union_all(*resolved_dfs, paths_df.filter("NOT done")).selectExpr(
        "node",
        "if(done, ancestor, NULL) AS root",
        "cast(if(done, depth, NULL) AS int) AS depth",
    )


def _extend_paths(paths_df: DataFrame, known_paths_df: DataFrame) -> DataFrame:
    """Extend each path by the known path from its ancestor; an ancestor without one is a root."""
    ancestor_paths_df = known_paths_df.select(
        col("node").alias("ancestor"),
        struct("ancestor", "depth", "done").alias("onward"),
    )
    return paths_df.join(ancestor_paths_df, "ancestor", "left").selectExpr(
        "node",
        "coalesce(onward.ancestor, ancestor) AS ancestor",
        "depth + coalesce(onward.depth, 0) AS depth",
        "coalesce(onward.done, true) AS done",
    )
