"""Compute connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows, and a
path of n nodes converges in about log2(n) iterations. No step collects a node's neighbours: each computes a minimum
per node and joins it back, salting hot keys (high-degree nodes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.operators.skew import HotKeys, estimate_hot_keys
from tillbook.session import run_concurrently
from tillbook.storage.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` in a two-column edge list with its ``component`` (minimum id) and ``size``."""
    star_edges = component_links(edges)
    sizes = star_edges.groupBy("anchor").agg(F.expr("count(*) + 1 AS size"))
    members = salted_join(star_edges, sizes, ["anchor"]).unionByName(
        sizes.withColumn("node", F.col("anchor"))
    )
    return members.selectExpr("node", "anchor AS component", "size")


def component_links(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its component's root (minimum id), as ``anchor``."""
    # Invariant: every edge points from a node to one with a smaller id, its anchor.
    directed_edges = edges.toDF("one", "other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS anchor"
    )
    current_edges = materialize(directed_edges.filter("node != anchor").distinct())
    converged, hot_keys = _check_convergence_and_skew(current_edges)
    while not converged:
        current_edges = materialize(
            _small_star(_large_star(current_edges, hot_keys), hot_keys)
        )
        converged, hot_keys = _check_convergence_and_skew(current_edges)
    return current_edges


def _check_convergence_and_skew(edges: DataFrame) -> tuple[bool, HotKeys]:
    """Return whether the graph has converged (each node has one anchor and isn't itself an anchor) and its hot keys."""
    endpoints = edges.selectExpr("posexplode(array(node, anchor)) AS (is_anchor, id)")
    node_status = endpoints.groupBy("id").agg(
        F.expr("min(is_anchor) = 0 AND count(*) > 1 AS unsettled")
    )
    return tuple(
        run_concurrently(
            edges.sparkSession,
            node_status.filter("unsettled").isEmpty,
            lambda: estimate_hot_keys(endpoints, ["id"]),
        )
    )


def _min_anchors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("anchor").alias("least"))


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Redirect each edge to the minimum anchor of its current anchor, if there is one."""
    joined = salted_join(
        edges, _min_anchors(edges).toDF("anchor", "least"), ["anchor"], "left", hot_keys
    )
    return joined.selectExpr("node", "coalesce(least, anchor) AS anchor")


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Keep only each node's edge to its minimum anchor, and connect its other anchors to that minimum."""
    joined = salted_join(edges, _min_anchors(edges), ["node"], hot=hot_keys)
    return joined.selectExpr(
        "IF(anchor = least, node, anchor) AS node", "least AS anchor"
    ).distinct()
