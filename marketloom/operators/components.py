"""Connected components of a graph given as a table of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). The number of iterations is polylogarithmic even for a long chain, and the edge count
never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from marketloom.operators.joins import join_lookup
from marketloom.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge table with the minimum node of its ``component``.

    The minimum node itself has no row in the result.
    """
    non_loop_edges = edges.toDF("one", "other").where(col("one") != col("other"))
    oriented_edges = non_loop_edges.select(
        greatest("one", "other").alias("high"), least("one", "other").alias("low")
    ).distinct()
    while not _is_star_forest(oriented_edges):
        oriented_edges = cut_lineage(_small_star(_large_star(oriented_edges)))
    return oriented_edges.toDF("node", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.toDF("node", "neighbour").union(edges.select("low", "high"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.where((col("least") < col("node")) & (col("degree") > 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node of its neighbourhood, including itself."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return joined.select("high", coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        join_lookup(edges, min_neighbours, ["high"])
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )
