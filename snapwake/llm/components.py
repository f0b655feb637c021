"""Connected components for graphs made up mostly of star subgraphs, some of them very large."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from snapwake.sources.scratch import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its component's root (the smallest node) as `group`.

    Every edge must point from a `source` to a smaller `target`. In each iteration, a node keeps
    the edge to its smallest neighbour and reattaches its other edges to that neighbour (hooking),
    then every edge is redirected to its target's parent (pointer jumping). Only aggregations and
    joins on materialized tables are used, so a high-degree node's edges are never collected in a
    single task.
    """
    source = col("source")
    target = col("target")
    parent = col("parent")
    graph = materialize(
        edges_df.select(source, target).distinct(), "edges", moved=count("*")
    )
    while graph.measures["moved"]:
        min_targets_df = graph.rows.groupBy("source").agg(F.min(target).alias("parent"))
        parents = materialize(min_targets_df, "parents")
        hooked_df = graph.rows.join(parents.rows, "source").select(
            when(target == parent, source).otherwise(target).alias("source"),
            parent.alias("target"),
            (target != parent).alias("moved"),
        )
        with_parent_df = hooked_df.join(
            parents.rows.toDF("target", "parent"), "target", "left"
        )
        compressed_df = with_parent_df.groupBy(
            source, coalesce(parent, target).alias("target")
        ).agg(F.max(col("moved") | parent.isNotNull()).alias("moved"))
        previous = graph
        graph = materialize(compressed_df, "edges", moved=count_if("moved"))
        previous.folder.remove()
        parents.folder.remove()
    return graph.rows.select(source.alias("node"), target.alias("group"))
