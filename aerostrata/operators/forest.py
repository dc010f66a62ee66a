"""Resolve the root of each node in a forest by following parent links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.sources.scratch import Staged


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Replace each node's ``parent`` with its ``root`` and its ``depth`` from that root.

    ``edges_df`` must be acyclic, with one row per ``node`` that has a ``parent``; other columns pass through.
    Uses pointer jumping, so a chain of length n takes about log2(n) joins.
    """
    metrics = {"open": F.count_if(~F.col("_at_root"))}
    initial_df = edges_df.withColumnRenamed("parent", "root").withColumns(
        {"depth": F.lit(1), "_at_root": F.lit(False)}
    )
    state = Staged(initial_df, metrics)
    while state.metrics["open"]:
        with state as previous:
            state = Staged(_jump_pointers(previous.rows), metrics)
    return state.rows.drop("_at_root")


def _jump_pointers(state_df: DataFrame) -> DataFrame:
    ancestors_df = state_df.select(
        F.col("node").alias("root"),
        F.struct("root", "depth", "_at_root").alias("_above"),
    )
    updated_df = (
        state_df.filter(~F.col("_at_root"))
        .join(ancestors_df, "root", "left")
        .withColumns(
            {
                "root": F.coalesce("_above.root", "root"),
                "depth": F.col("depth") + F.coalesce("_above.depth", F.lit(0)),
                "_at_root": F.coalesce("_above._at_root", F.lit(True)),
            }
        )
        .drop("_above")
    )
    return state_df.filter("_at_root").unionByName(updated_df)
