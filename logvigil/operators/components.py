"""Compute connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and long chains shrink by a constant factor with each pair of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logvigil.operators.joins import lookup_join, estimate_table_bytes
from logvigil.sources.scratch import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to its component's root, which is the smallest node in the component.

    Input edges must point from a ``node`` to a smaller ``parent``. Roots have no output row.
    """
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("node", "parent")
    joined = lookup_join(
        edges, grandparents, ["parent"], "left", size=estimate_table_bytes(edges)
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and link its other parents to that parent."""
    joined = lookup_join(
        edges, _min_parents(edges), ["node"], size=estimate_table_bytes(edges)
    )
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple parents, or both a parent and a child."""
    endpoints = edges.unpivot([], ["node", "parent"], "role", "vertex")
    has_parent = F.bool_or(F.col("role") == "node")
    vertices = endpoints.groupBy("vertex").agg(
        (has_parent & (F.count("*") > 1)).alias("unsettled")
    )
    return not vertices.agg(F.bool_or("unsettled")).first()[0]
