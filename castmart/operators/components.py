"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and a path of length n needs about log n iterations rather than n. The
minimum node of a large component ends up on all its edges, so both joins are salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from castmart.operators.skew import salted_join
from castmart.session import release_materialized, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its ``component``, identified by its minimum node.

    ``edges`` has two columns, in either order. Duplicate edges and self-loops are ignored.
    """
    src, dst = map(col, edges.columns)
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    current = materialize(edges.filter(src != dst).select(*endpoints).distinct())
    while not _is_star_forest(current):
        previous = current
        current = materialize(_small_star(_large_star(current), count_on=current))
        release_materialized(previous)
    roots = current.select("low", "low").distinct()
    return current.union(roots).toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum lower neighbour, if any."""
    joined = salted_join(edges, _min_neighbours(edges, "low"), ["low"], ["high"])
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame, count_on: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    min_neighbours = _min_neighbours(edges, "high")
    joined = salted_join(edges, min_neighbours, ["high"], ["low"], count_on=count_on)
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(high.alias("high"), col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a lower neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("is_leaf")
    )
    return degrees.filter(col("is_leaf") & (col("links") > 1)).isEmpty()
