"""Connected components by alternating large-star and small-star steps.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows, a path of length n converges in about log(n) iterations,
and the neighbours of a high-degree node are never collected in a single task.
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

from lanewatch.operators.joins import join_lookup
from lanewatch.runtime import materialize_to_parquet


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_with_min = join_lookup(edges, _min_neighbours(edges), {"high": "low"})
    return edges_with_min.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    edges_with_min = join_lookup(edges, _min_neighbours(edges), ["high"])
    return edges_with_min.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    is_unconverged = (F.max("is_high") == 1) & (count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component.

    ``input_edges`` must have two non-null columns of node names.
    """
    endpoint_cols = input_edges.columns
    edges = materialize_to_parquet(
        input_edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
