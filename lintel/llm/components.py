"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lintel.operators.lookup import LookupTable
from lintel.support.storage import checkpoint


def _get_min_neighbours(edges: DataFrame, join_key: str) -> LookupTable:
    """Map each vertex that has a smaller neighbour (column `join_key`) to its minimum neighbour (column `least`)."""
    return LookupTable.computed(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("least")),
        [join_key],
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    return (
        _get_min_neighbours(edges, "low")
        .join(edges)
        .select("high", F.coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        _get_min_neighbours(edges, "high")
        .join(edges)
        .select(new_high.alias("high"), F.col("least").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every vertex that has a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "vertex")
    )
    degrees = endpoints.groupBy("vertex").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.filter("is_high = 1 AND degree > 1").isEmpty()


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return `doc_id` and `component_id` (the component's minimum ID) for every vertex except that minimum itself.

    `pairs` has two ID columns, in either order. Self-loops, duplicate edges and edges with a null endpoint are ignored.
    The edge count never grows and no task collects a vertex's neighbours, so one component can safely span most of the
    graph.
    """
    valid_pairs = pairs.toDF("a", "b").filter("a != b")
    edges = checkpoint(
        valid_pairs.select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = checkpoint(_large_star(_small_star(edges)).distinct())
    return edges.select(
        F.col("high").alias("doc_id"), F.col("low").alias("component_id")
    )
