"""Connected components of a graph.

Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). A path of n edges converges in about log n iterations, and the edge
count never grows. Each iteration is materialized to shared storage to truncate the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.sizes import materialize_if_large
from forecourt.operators.skew import with_group_totals
from forecourt.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes, and therefore isolated nodes, get no row of their own.
    """
    src, dst = (F.col(name) for name in input_edges.columns)
    edges = materialize(
        input_edges.filter(src != dst)
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize_if_large(_large_star(edges))))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.stack(F.lit(2), "node", "root", "root", "node")
    return edges.select(both_directions.alias("node", "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    neighbours = with_group_totals(
        _symmetrize_edges(edges), ["node"], {"least": F.min("neighbour")}
    )
    return neighbours.filter(F.col("neighbour") > F.col("node")).select(
        F.col("neighbour").alias("node"), F.least("least", "node").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    neighbours = with_group_totals(edges, ["node"], {"least": F.min("root")})
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return neighbours.select(src.alias("node"), F.col("least").alias("root")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    is_unconverged = F.bool_or(F.col("neighbour") < F.col("node")) & (F.count("*") > 1)
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(is_unconverged.alias("is_unsettled"))
    )
    return nodes.filter("is_unsettled").isEmpty()
