"""Graph algorithms on edge DataFrames.

The algorithms iterate to convergence, with no limit on path length. Each iteration is materialized to
shared storage, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultline.operators.joins import skew_join, with_group_aggregates
from faultline.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``a``-``b`` with its ``component``, the lowest connected node ID.

    Only nodes with an edge to another node are returned. Each iteration contracts every node into its
    lowest-ranked neighbour under a new pseudo-random ordering. This shrinks any graph, including long
    paths and large stars, by a constant factor, giving logarithmically many iterations and linear total work
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges = materialize(_normalize_edges(edges))
    mappings = []
    while not edges.isEmpty():
        mappings.append(materialize(_choose_merge_targets(edges, seed=len(mappings))))
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
                )
            )
        )

    labels = edges.select(F.col("a").alias("node"), F.col("b").alias("target"))
    for mapping in reversed(mappings):
        labels = _relabel_nodes(mapping, "target", labels)
    return with_group_aggregates(
        materialize(labels), ["target"], component=F.min("node")
    ).drop("target")


def connected_components_by_link(
    pairs: DataFrame, node_col: str, link_col: str
) -> DataFrame:
    """Label each node in ``pairs`` with its ``component``, connecting nodes that share a ``link_col`` value.

    The nodes of each link are connected to its lowest node, which needs one edge per node instead of one per pair.
    """
    star_edges = with_group_aggregates(pairs, [link_col], a=F.min(node_col)).select(
        "a", F.col(node_col).alias("b")
    )
    labels = connected_components(star_edges).withColumnRenamed("node", node_col)
    nodes = pairs.select(node_col).distinct().join(labels, node_col, "left")
    return nodes.withColumn("component", F.coalesce("component", node_col))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    def hash_rank(node: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_rank_endpoint = F.when(hash_rank("a") < hash_rank("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_rank_endpoint.alias("target")
    )
    targets = candidates.groupBy("node").agg(
        F.min_by("target", hash_rank("target")).alias("target")
    )
    return _relabel_nodes(targets, "target", targets)


def _relabel_nodes(df: DataFrame, node_col: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its target in ``mapping``, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        F.col("node").alias(node_col), F.col("target").alias("_next")
    )
    return (
        skew_join(df, lookup, [node_col], "left")
        .withColumn(node_col, F.coalesce("_next", node_col))
        .drop("_next")
    )


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``parent``, ``root`` and ``depth`` for each ``node``-``parent`` edge of a forest.

    Uses pointer jumping: each iteration doubles the distance traversed towards the root, and a node leaves
    the active set once its root is resolved. A tree of depth d takes log2(d) iterations.
    """
    active = edges.select(
        "node",
        "parent",
        F.col("parent").alias("root"),
        F.lit(1).cast("long").alias("depth"),
    )
    resolved = active.limit(0)
    while not active.isEmpty():
        all_nodes = active.withColumn("_settled", F.lit(False)).unionByName(
            resolved.withColumn("_settled", F.lit(True))
        )
        ancestors = all_nodes.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "_settled").alias("above"),
        )
        updated = materialize(
            skew_join(active, ancestors, ["root"], "left").select(
                "node",
                "parent",
                F.coalesce("above.root", "root").alias("root"),
                (F.col("depth") + F.coalesce("above.depth", F.lit(0))).alias("depth"),
                F.coalesce("above._settled", F.lit(True)).alias("_settled"),
            )
        )
        resolved = resolved.unionByName(updated.filter("_settled").drop("_settled"))
        active = updated.filter(~F.col("_settled")).drop("_settled")
    return resolved
