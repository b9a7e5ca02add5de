"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never increases, and the number of iterations grows logarithmically with path length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from gridmart.operators.joins import lookup_join
from gridmart.workspace import materialize


def with_connected_components(nodes: DataFrame, input_edges: DataFrame) -> DataFrame:
    """Label each distinct ``node`` with its ``component``: the minimum node reachable from it.

    Args:
        input_edges: Undirected edges as two node columns. Nodes may be of any orderable type.
    """
    oriented = input_edges.select(
        greatest(*input_edges.columns), least(*input_edges.columns)
    ).toDF("high", "low")
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    labelled = nodes.join(edges.toDF("node", "component"), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _with_lowest_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``lowest``: the minimum neighbour smaller than the node in ``endpoint_col``, or null."""
    min_neighbours = (
        edges.groupBy("high").agg(F.min("low")).toDF(endpoint_col, "lowest")
    )
    return lookup_join(edges, min_neighbours, [endpoint_col], spread_by=edges.columns)


def _large_star(edges: DataFrame) -> DataFrame:
    joined = _with_lowest_neighbour(edges, "low")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    joined = _with_lowest_neighbour(edges, "high")
    return joined.select(high.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    not_converged = (F.min("side") == 0) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
