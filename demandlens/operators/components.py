"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic in the length of the longest chain, and the edge count never increases.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    posexplode,
    struct,
    when,
)

from demandlens.operators.joins import with_group_aggregates
from demandlens.scratch import materialize, working_tables


def _edge(node: str, parent: str) -> Column:
    return struct(col(node).alias("node"), col(parent).alias("parent"))


def _with_min_parent(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], ["parent"], least=F.min("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    symmetric_edges = edges.select(
        inline(array(_edge("node", "parent"), _edge("parent", "node")))
    )
    larger_neighbours = _with_min_parent(symmetric_edges).filter(
        col("parent") > col("node")
    )
    return larger_neighbours.select(
        col("parent").alias("node"), least("least", "node").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    return (
        _with_min_parent(edges)
        .select(child.alias("node"), col("least").alias("parent"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("has_parent").alias("has_parent"), count("*").alias("degree")
    )
    return degrees.filter((col("has_parent") == 1) & (col("degree") > 1)).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for a two-column undirected edge list, using the minimum node as the component ID.

    Each component's minimum node and any isolated nodes are omitted.
    """
    left, right = (col(name) for name in edges.columns)
    oriented_edges = edges.filter(left != right).select(
        greatest(left, right).alias("node"), least(left, right).alias("parent")
    )
    # Checkpoints would propagate size estimates, which each join squares until planning takes longer than execution.
    with working_tables(edges.sparkSession) as store:
        stars = store(oriented_edges.distinct())
        while not _is_forest_of_stars(stars):
            stars = store(_small_star(store(_large_star(stars))))
        return materialize(stars.withColumnRenamed("parent", "component"))
