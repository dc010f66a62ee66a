"""Weighted PageRank over many independent graphs at once."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.sources.scratch import Staged, materialize

_STEPS_PER_WRITE = 12


def pagerank(
    edges_df: DataFrame,
    graph_keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Compute the ``rank`` of every ``node`` to within ``tolerance``. The ranks in each graph sum to 1.

    ``edges_df`` has the graph keys, ``source``, ``target`` and a positive ``weight``, and is read more than once.
    From a dangling node (no outgoing edges), the random walk teleports to any node in the graph.

    Teleportation is uniform, so the ranks are proportional to the solution of ``visits = 1 + damping * inflow``
    and need no per-iteration normalization. Each iteration is a join and a sum. The state is checkpointed
    periodically, and graphs that have converged are excluded from further iterations.
    """
    keys = list(graph_keys)
    outflow_df = edges_df.groupBy(*keys, "source").agg(F.sum("weight").alias("outflow"))
    damped_weight = (damping * F.col("weight") / F.col("outflow")).alias("share")
    links_df = materialize(
        edges_df.join(outflow_df, [*keys, "source"]).select(
            *keys, F.col("source").alias("node"), "target", damped_weight
        )
    )
    nodes_df = edges_df.select(
        *keys, F.explode(F.array("source", "target")).alias("node")
    ).distinct()
    active_df = materialize(nodes_df.withColumn("visits", F.lit(1 / (1 - damping))))

    # Each iteration shrinks the error by at least the damping factor, so the last change bounds the remaining error.
    contraction = damping**_STEPS_PER_WRITE
    error = (
        F.sum(F.abs(F.col("visits") - F.col("before")))
        / F.sum("visits")
        * (contraction / (1 - contraction))
    )
    rank = (F.col("visits") / F.col("all_visits")).alias("rank")
    converged_dfs = []
    while True:
        state_df = materialize(_run_iterations(active_df, links_df, keys))
        totals_df = state_df.groupBy(*keys).agg(
            F.sum("visits").alias("all_visits"), (error < tolerance).alias("settled")
        )
        graphs = Staged(totals_df, {"settled": F.count_if("settled")})
        joined_df = state_df.join(graphs.rows, keys)
        converged_dfs.append(joined_df.filter("settled").select(*keys, "node", rank))
        if graphs.metrics["settled"] == graphs.row_count:
            return reduce(DataFrame.union, converged_dfs)
        active_df = (
            materialize(joined_df.filter("NOT settled"))
            if graphs.metrics["settled"]
            else state_df
        )


def _run_iterations(
    state_df: DataFrame, links_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each node's ``visits`` after ``_STEPS_PER_WRITE`` iterations, with the starting value as ``before``."""
    base_df = state_df.select(
        *keys, "node", F.lit(1.0).alias("visits"), F.col("visits").alias("before")
    )
    for _ in range(_STEPS_PER_WRITE):
        inflow_df = state_df.join(links_df, [*keys, "node"]).selectExpr(
            *keys, "target", "visits * share", "0D"
        )
        state_df = (
            base_df.union(inflow_df)
            .groupBy(*keys, "node")
            .agg(*(F.sum(c).alias(c) for c in ("visits", "before")))
        )
    return state_df
