"""Connected components, computed within a task in NumPy and across tasks in Spark."""

import functools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.forest import resolve_roots
from aerostrata.sources.scratch import Staged


class LocalComponents:
    """Union-find over the rows of one task, so the task emits one edge per row instead of every pair."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the component of each ``left`` row with that of the corresponding ``right`` row."""
        while (unmerged := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[unmerged]]
            right = self.roots[right[unmerged]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self.roots[self.roots]) != self.roots).any():
                self.roots = grandparents


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``root``, the smallest node reachable from each ``node`` over the undirected ``edges`` (node, other).

    Each iteration attaches every node to its smallest neighbour and contracts the resulting trees to their roots.
    The number of nodes with edges at least halves every two iterations. High-degree nodes add no skew cost: their
    neighbours are only aggregated, or joined on the side that adaptive query execution can split.
    """
    root_mappings = []
    remaining = Staged(_canonicalize_edges(edges))
    while remaining.row_count:
        with remaining as current:
            roots = resolve_roots(
                current.rows.groupBy("node").agg(F.min("other").alias("parent"))
            ).drop("depth")
            remaining = Staged(
                _canonicalize_edges(
                    _relabel_nodes(
                        _relabel_nodes(current.rows, "node", roots), "other", roots
                    )
                )
            )
        root_mappings.append(roots)
    remaining.discard()
    if len(root_mappings) > 1:
        root_mappings = [
            resolve_roots(
                functools.reduce(
                    DataFrame.unionByName, root_mappings
                ).withColumnRenamed("root", "parent")
            )
        ]
    nodes_with_root = nodes.withColumn("root", F.col("node"))
    return (
        _relabel_nodes(nodes_with_root, "root", root_mappings[0])
        if root_mappings
        else nodes_with_root
    )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return edges.filter("node <> other").select(*endpoints).distinct()


def _relabel_nodes(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("root").alias("new_name"))
    return (
        df.join(mapping, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .drop("new_name")
    )
