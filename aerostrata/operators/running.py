"""Running totals over sequences that may be too large for a single task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.sources.scratch import materialize

# An aggregate function (``F.sum``, ``F.min`` or ``F.max``) and its input expression.
RunningAggregate = tuple[Callable[[str], Column], Column]


def with_reverse_running_totals(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    totals: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Add aggregates over each row and all later rows with the same key. The ascending ``order`` should have no ties.

    A plain window would sort a hot key's entire history in one task. Instead, rows are range-partitioned into
    blocks of similar size, regardless of skew across keys and time. Each block is a separate window partition
    and receives one carry row per key with the totals of all later blocks. The only window over an
    entire key has one row per block.
    """
    # Range boundaries are sampled, so materialize the blocks to ensure both reads below see the same ones.
    blocks_df = materialize(
        df.repartitionByRange(key, *order).withColumn("_block", F.spark_partition_id())
    )
    values_df = blocks_df.withColumns(
        {name: value for name, (_, value) in totals.items()}
    )

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, (agg_fn, _) in totals.items()}

    later_blocks_window = (
        Window.partitionBy(key)
        .orderBy(F.desc("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        values_df.groupBy(key, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in totals.items()))
        .withColumns({"_carried": F.lit(True), **aggregate_over(later_blocks_window)})
    )
    block_window = (
        Window.partitionBy(key, "_block")
        .orderBy(*map(F.desc_nulls_last, ("_carried", *order)))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        values_df.unionByName(carry_df, allowMissingColumns=True)
        .withColumns(aggregate_over(block_window))
        .filter(F.col("_carried").isNull())
        .drop("_block", "_carried")
    )
