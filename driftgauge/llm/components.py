"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from driftgauge.llm.frames import Lookup
from driftgauge.session import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node except the smallest in each component.

    ``edge_list`` has two id columns, in either order; ``component`` is the smallest reachable id.
    Each iteration sets a node's parent to its smallest neighbour, shortcuts it to its grandparent,
    and moves its other edges to the parents, until every component is a star. This takes about
    log n iterations (Liu and Tarjan, "Simple Concurrent Labeling Algorithms for Connected
    Components").
    """
    edges = materialize(
        _to_canonical_edges(edge_list.toDF("a", "b").withColumn("moved", lit(True)))
    )
    while edges.agg(bool_or("moved")).first()[0]:
        parents = Lookup.of(edges.groupBy("high").agg(F.min("low")))
        edges_with_parents = parents.attach(edges, "high", ["high_parent"])
        edges_with_parents = parents.attach(edges_with_parents, "low", ["low_parent"])
        is_parent_edge = col("low") == col("high_parent")
        updated_edges = edges_with_parents.select(
            when(is_parent_edge, col("high")).otherwise(col("high_parent")).alias("a"),
            coalesce("low_parent", "low").alias("b"),
            (~is_parent_edge | col("low_parent").isNotNull()).alias("moved"),
        )
        edges = materialize(_to_canonical_edges(updated_edges))
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _to_canonical_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from the larger id to the smaller, drop self-loops, and deduplicate."""
    endpoints = greatest("a", "b").alias("high"), least("a", "b").alias("low")
    non_loop_edges = edges.filter(col("a") != col("b"))
    return non_loop_edges.groupBy(*endpoints).agg(bool_or("moved").alias("moved"))
