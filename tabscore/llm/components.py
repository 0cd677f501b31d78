"""Distributed connected components, computed without collecting the graph.

A *forest* is an acyclic table of ``node`` to ``root`` pointers; a node missing from it is its own root. All joins are
between materialized tables, so that Spark can split the skewed partition of a root that covers much of the graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tabscore.llm.scratch import Scratch


def compress_paths(forest: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every node of a materialized forest directly at its root. Each pointer-jumping pass halves the paths."""
    while True:
        with_grandparent = scratch.store(with_root(forest, forest, "root", "top"))
        forest = with_grandparent.select("node", col("top").alias("root"))
        if with_grandparent.filter("top != root").isEmpty():
            return forest


def merge_components(
    forest: DataFrame, edges: DataFrame, scratch: Scratch
) -> DataFrame:
    """Merge the trees of a path-compressed forest along ``edges``, a table of ``node`` and ``partner``.

    Each tree is attached to its smallest neighbour, so two passes at least halve the trees that still have an edge.
    """
    while True:
        cross_edges = with_root(
            with_root(edges, forest, "node", "ours"), forest, "partner", "theirs"
        ).filter("ours != theirs")
        edges = cross_edges.select(
            greatest("ours", "theirs").alias("node"),
            least("ours", "theirs").alias("partner"),
        )
        edges = scratch.store(edges.distinct())
        if edges.isEmpty():
            return forest
        new_parents = scratch.store(
            edges.groupBy("node").agg(F.min("partner").alias("root"))
        )
        forest = compress_paths(forest.unionByName(new_parents), scratch)


def with_root(
    df: DataFrame, forest: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    """Add ``root_col`` by looking up ``node_col`` in the forest, defaulting to the node itself."""
    pointers = forest.select(col("node").alias(node_col), col("root").alias(root_col))
    return df.join(pointers, node_col, "left").withColumn(
        root_col, coalesce(root_col, node_col)
    )
