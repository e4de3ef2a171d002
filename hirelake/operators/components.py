"""Connected components by alternating large-star and small-star steps.

The method is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never grows, and a chain of any length collapses in a logarithmic number of iterations. A node's
neighbours are never collected in one task, so nodes of arbitrarily high degree are supported.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    some,
    when,
)

from hirelake.operators.balance import is_skewed, salted_join
from hirelake.storage import pin


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), return each `node` with its `component`, identified by the component's smallest node.

    That root node is omitted from the output.
    """
    oriented = edges.filter("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    while True:
        oriented = pin(oriented.distinct())
        status = _check_convergence_and_skew(oriented)
        if not status.has_chains:
            return oriented.select(
                col("high").alias("node"), col("low").alias("component")
            )
        oriented = _small_star(_large_star(oriented, status.has_hubs), status.has_hubs)


def _large_star(edges: DataFrame, has_skew: bool) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = _with_min_neighbour(edges, "low", "high", has_skew)
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, has_skew: bool) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high", "low", has_skew)
    leaf = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(leaf.alias("high"), col("lowest").alias("low"))


def _with_min_neighbour(
    edges: DataFrame, node_col: str, salt_col: str, has_skew: bool
) -> DataFrame:
    """Add `lowest`, the minimum neighbour of the node in `node_col`, or null if it has no smaller neighbour."""
    minima = edges.groupBy(col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )
    return (
        salted_join(edges, minima, [node_col], salt_col, "left")
        if has_skew
        else edges.join(minima, node_col, "left")
    )


def _check_convergence_and_skew(edges: DataFrame) -> Row:
    """Check for non-root nodes with multiple edges (`has_chains`) and for nodes with a skewed degree (`has_hubs`)."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("hangs", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("hangs").alias("hangs"), count("*").alias("links")
    )
    is_chained = (col("hangs") == 1) & (col("links") > 1)
    return degrees.agg(
        some(is_chained).alias("has_chains"), some(is_skewed("links")).alias("has_hubs")
    ).first()
