"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation with a map-side combine and a join whose skewed partitions Spark can split, so there is
no limit on node degree. The number of steps is logarithmic in the size of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from pitchwire.llm.cluster import MaterializeFn
from pitchwire.llm.corpus import join_groups


def connected_components(pairs_df: DataFrame, materialize: MaterializeFn) -> DataFrame:
    """Given edges as two id columns, return each `node` with its `component_id`, the smallest reachable id.

    The smallest node in each component is omitted from the result.
    """
    id_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("parent")
    )
    edges_df = materialize(oriented_df.filter("node != parent").distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "component_id")


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    return join_groups(edges_df, grandparents_df, ["parent"], "left").selectExpr(
        "node", "coalesce(lowest, parent) AS parent"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined_df = join_groups(edges_df, _min_parents(edges_df), ["node"])
    return joined_df.selectExpr(
        "if(parent = lowest, node, parent) AS node", "lowest AS parent"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, parent, false) AS (id, has_parent)"
    )
    convergence_df = endpoints_df.groupBy("id").agg(
        expr("bool_or(has_parent) AND count(*) > 1").alias("unsettled")
    )
    return convergence_df.filter("unsettled").count() == 0
