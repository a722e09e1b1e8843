"""Distributed connected components, computed in a logarithmic number of iterations.

A *forest* is a DataFrame of ``node`` and ``parent`` in which roots have no row. Each iteration is
materialized to shared storage, so losing an executor only recomputes part of one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least

from loadlens.execution import materialize
from loadlens.operators.joins import look_up


def compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node at its root using pointer jumping. Each iteration halves the depth."""
    forest = materialize(forest.select("node", "parent"))
    while True:
        with_grandparents = look_up(
            forest, forest.toDF("parent", "grandparent"), ["parent"], "left"
        )
        with_grandparents = materialize(with_grandparents)
        if with_grandparents.filter(isnotnull("grandparent")).isEmpty():
            return forest
        forest = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def replace_with_roots(
    df: DataFrame, flat_forest: DataFrame, *columns: str
) -> DataFrame:
    """Replace the nodes in ``columns`` with their roots."""
    for column in columns:
        joined = look_up(df, flat_forest.toDF(column, "_root"), [column], "left")
        df = joined.withColumn(column, coalesce("_root", column)).select(*df.columns)
    return df


def merge_components(flat_forest: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` (``one``, ``other``) and return a flat forest.

    Each iteration attaches every root to its smallest neighbor with a lower id, then relabels the
    edges with the new roots. Every two iterations at least halve the number of roots with an edge.
    """
    forest = root_mapping = flat_forest
    while True:
        cross_edges = replace_with_roots(edges, root_mapping, "one", "other").filter(
            col("one") != col("other")
        )
        low = least("one", "other")
        high = greatest("one", "other")
        edges = materialize(
            cross_edges.select(low.alias("one"), high.alias("other")).distinct()
        )
        if edges.isEmpty():
            return forest if forest is flat_forest else compress_paths(forest)
        root_mapping = compress_paths(
            edges.groupBy("other").agg(F.min("one")).toDF("node", "parent")
        )
        forest = forest.union(root_mapping)
