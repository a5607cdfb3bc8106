"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waitline.operators.partitioning import join_skewed_summary
from waitline.sources.scratch import stage_to_parquet


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``doc_id`` in a two-column edge list to ``component_id``, the smallest id in its component.

    The smallest id itself gets no row. Every step is a per-id minimum and a join, so a node's
    neighbours are never collected in one place. A path of n edges takes about log n iterations.
    """
    edges = (
        edge_list.toDF("a", "b")
        .filter("a <> b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
    )
    while True:
        edges = stage_to_parquet(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(_large_star(edges))


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(key_alias, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed_summary(
        edges, _find_min_neighbours(edges, "low"), "low", "left"
    )
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed_summary(edges, _find_min_neighbours(edges, "high"), "high")
    return joined.selectExpr("if(low = least, high, low) AS high", "least AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller id has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "id")
    )
    return (
        endpoints.groupBy("id")
        .agg(F.expr("max(is_high) = 1 AND count(*) > 1 AS open"))
        .filter("open")
        .isEmpty()
    )
