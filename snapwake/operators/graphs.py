"""Graph algorithms over linked keys that converge in a logarithmic number of iterations.

Each iteration is materialized to shared storage, so losing an executor only requires recomputing
part of one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

from snapwake.functions.columns import get_columns
from snapwake.operators.keys import all_not_null
from snapwake.operators.skew import HotKeys, lookup, with_group_totals
from snapwake.sources.scratch import ScratchTable, materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow `successor` from each `node` to the end of its chain. Expects one row per node.

    Returns `node`, the `last` node of its chain and the number of `hops`; the latter two are null
    if the chain enters a cycle. Pointer jumping doubles the distance covered in each iteration.
    While any acyclic chain is unresolved, every iteration resolves at least one, so an iteration
    without progress means that only cycles remain.
    """
    ended = col("ended")
    initial_chains = links.select(
        "node",
        col("successor").alias("last"),
        lit(1).cast("bigint").alias("hops"),
        lit(False).alias("ended"),
    )
    chains = materialize(initial_chains, "chains", still_open=count_if(~ended))
    previous_open_count = None
    while chains.measures["still_open"] not in (0, previous_open_count):
        previous_open_count = chains.measures["still_open"]
        next_chains = materialize(
            _jump_pointers(chains), "chains", still_open=count_if(~ended)
        )
        chains.folder.remove()
        chains = next_chains
    result_columns = [when(ended, col(name)).alias(name) for name in ("last", "hops")]
    return chains.rows.select("node", *result_columns)


def _jump_pointers(chains: ScratchTable) -> DataFrame:
    """Extend each unresolved chain with the chain that starts at its current `last` node."""
    open_chains = chains.rows.filter(~col("ended"))
    continuations = chains.rows.select(
        col("node").alias("last"), struct("last", "hops", "ended").alias("onward")
    )
    hot = HotKeys.of(open_chains, ["last"], chains.measures["still_open"])
    extended = lookup(open_chains, continuations, ["last"], hot=hot).select(
        "node",
        coalesce("onward.last", "last").alias("last"),
        (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
        coalesce("onward.ended", lit(True)).alias("ended"),
    )
    return extended.unionByName(chains.rows.filter("ended"))


def build_equality_edges(
    df: DataFrame, node_column: str, columns: Sequence[str]
) -> DataFrame:
    """Build edges that connect all nodes with equal, non-null values in `columns`.

    Each node is linked to the smallest node in its group, which takes one edge per row instead of
    one per pair.
    """
    members = df.select(get_columns([node_column, *columns])).filter(
        all_not_null([node_column, *columns])
    )
    with_min = with_group_totals(members, columns, {"_smallest": F.min(node_column)})
    return with_min.select(
        col(node_column).alias("source"), col("_smallest").alias("target")
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `node` with the smallest node and the size of its connected component.

    `edges` has `source` and `target` and is undirected. Returns `node`, `smallest` and `size`.
    Large-star and small-star steps alternate until every component is a star around its smallest
    node (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). The number of
    edges never grows.
    """
    oriented_edges = edges.filter(col("source") != col("target")).select(
        greatest("source", "target").alias("high"),
        least("source", "target").alias("low"),
    )
    stars = materialize(oriented_edges.distinct(), "stars", moved=count("*"))
    while stars.measures["moved"]:
        next_edges = _small_star(
            _large_star(stars.rows, stars.row_count), stars.row_count
        )
        next_stars = materialize(next_edges, "stars", moved=count_if("moved"))
        stars.folder.remove()
        stars = next_stars

    node_roots = stars.rows.select(
        col("high").alias("node"), col("low").alias("smallest")
    )
    components = nodes.select("node").filter(col("node").isNotNull()).distinct()
    components = components.join(node_roots, "node", "left")
    components = components.withColumn("smallest", coalesce("smallest", "node"))
    hot_roots = HotKeys.of(node_roots, ["smallest"], stars.row_count)
    return with_group_totals(components, ["smallest"], {"size": count("*")}, hot_roots)


def _large_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    directions = [
        struct(col(node).alias("node"), col(neighbour).alias("neighbour"))
        for node, neighbour in (("high", "low"), ("low", "high"))
    ]
    symmetric_edges = edges.select(inline(array(*directions)))
    hot_nodes = HotKeys.of(symmetric_edges, ["node"], edge_count)
    with_min = with_group_totals(
        symmetric_edges, ["node"], {"smallest": F.min("neighbour")}, hot_nodes
    )
    return with_min.filter(col("neighbour") > col("node")).select(
        col("neighbour").alias("high"),
        least("node", "smallest").alias("low"),
        (col("smallest") < col("node")).alias("moved"),
    )


def _small_star(edges: DataFrame, edge_count: int) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    hot_nodes = HotKeys.of(edges, ["high"], edge_count)
    with_min = with_group_totals(edges, ["high"], {"smallest": F.min("low")}, hot_nodes)
    points_to_min = col("low") == col("smallest")
    relinked = with_min.select(
        when(points_to_min, col("high")).otherwise(col("low")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | ~points_to_min).alias("moved"),
    )
    return relinked.groupBy("high", "low").agg(F.max("moved").alias("moved"))
