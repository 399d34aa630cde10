"""Graph algorithms built from joins and aggregations, without collecting adjacency lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, greatest, least, lit, posexplode

from tillhouse.operators.joins import broadcast_if_small, lookup
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two columns, one per endpoint. Alternating large-star and small-star steps
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) rewire the edges until
    every component is a star. The edge count never grows, and each iteration halves path lengths.
    """
    endpoints = edges.columns
    oriented_edges = edges.select(
        greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
    )
    current_edges = materialize(oriented_edges.filter("node != root").distinct())
    while not _has_converged(current_edges):
        current_edges = materialize(_small_star(_large_star(current_edges)))
    return current_edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's minimum neighbor, if that is smaller than the root."""
    min_neighbors = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return lookup(edges, min_neighbors, ["root"], "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    return (
        lookup(edges, min_roots, ["node"])
        .selectExpr("IF(root = smallest, node, root) AS node", "smallest AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one root and is not itself a root."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("as_root", "end"))
    node_status = endpoints.groupBy("end").agg(
        expr("count(*) > 1 AND min(as_root) = 0 AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute the ``score`` of each distinct ``node`` with a fixed number of PageRank iterations.

    ``edges`` has one row per ``source`` and ``target``, with its ``weight``. Dangling nodes (those
    with no outgoing edges) distribute their score uniformly across all nodes.

    A score is ``damping`` times the node's incoming contributions, plus a uniform base score that
    makes the scores sum to 1. Only the contributions are materialized between iterations.
    """
    nodes = materialize(nodes)
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalized_edges = materialize(
        lookup(edges, out_weights, ["source"]).selectExpr(
            "source AS node", "target", "weight / outgoing AS share"
        )
    )

    contributions = nodes.limit(0).withColumn("received", lit(0.0))
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution_sum = expr(
            f"sum(share * ({_page_rank_score_sql(base_score, damping)})) AS received"
        )
        scored_edges = lookup(
            normalized_edges,
            broadcast_if_small(contributions, node_count),
            ["node"],
            "left",
        )
        contributions = materialize(
            scored_edges.groupBy(expr("target AS node")).agg(contribution_sum)
        )
        base_score = (
            1 - damping * (contributions.agg(F.sum("received")).first()[0] or 0)
        ) / node_count
    scores = nodes.join(contributions, "node", "left")
    return scores.selectExpr(
        "node", f"{_page_rank_score_sql(base_score, damping)} AS score"
    )


def _page_rank_score_sql(base_score: float, damping: float) -> str:
    return f"{base_score!r}D + {damping!r}D * coalesce(received, 0D)"
