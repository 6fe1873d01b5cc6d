"""Connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from gridspill.session import materialize


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Given undirected edges ``(a, b)``, return each ``node`` with the minimum id in its component as ``root``.

    Root nodes are omitted. Uses the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014): an iteration never adds edges and roughly halves the longest path. Each one is materialized to
    shared storage, which truncates the lineage and limits recomputation after an executor failure to one iteration.
    """
    a, b = col("a"), col("b")
    edges = materialize(
        _build_edges(input_edges, greatest(a, b), least(a, b)).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _build_edges(df: DataFrame, node: Column, root: Column) -> DataFrame:
    """Build edges from ``node`` to the lower-id ``root``, dropping self-loops."""
    return df.filter(node != root).select(node.alias("node"), root.alias("root"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum lower-id neighbour, if it has one."""
    joined_df = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return _build_edges(joined_df, col("node"), coalesce("lowest", "root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower-id neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    neighbour_edges = _build_edges(
        edges.join(min_neighbours, "node"), col("root"), col("lowest")
    )
    return neighbour_edges.unionByName(
        min_neighbours.withColumnRenamed("lowest", "root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("edges"), F.min("end").alias("end")
    )
    return degrees.filter((col("end") == 0) & (col("edges") > 1)).isEmpty()
