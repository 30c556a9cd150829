"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is one
aggregation and one join, so adjacency lists are never collected. The edge count never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.llm.scratch import ScratchDirectory
from wakeline.operators.skew import lookup_join


def connected_components(
    input_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, the smallest node id reachable from it.

    ``input_edges`` has two node id columns and is undirected. Self-loops, duplicates and edges with
    a null endpoint are ignored. A node missing from the result is the smallest in its component.
    """
    oriented_edges = input_edges.toDF("a", "b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = scratch.store(oriented_edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(scratch.store(_large_star(edges))))
    return edges.toDF("node", "component")


def merge_components(
    components: DataFrame, new_edges: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Update a ``connected_components`` result with ``new_edges``."""
    new_edges = scratch.store(new_edges)
    return (
        components
        if new_edges.isEmpty()
        else connected_components(components.union(new_edges), scratch)
    )


def with_components(
    df: DataFrame,
    components: DataFrame,
    node: str = "doc_id",
    name: str = "component_id",
) -> DataFrame:
    """Look up each row's ``node`` in ``components`` and add its component id as column ``name``."""
    joined = lookup_join(df, components.toDF(node, name), [node])
    return joined.withColumn(name, F.coalesce(name, node))


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, ["low"]).selectExpr(
        "high", "ifnull(lowest, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _find_min_neighbours(edges), ["high"], "inner")
    return joined.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").count() == 0
