"""Exact percentiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all distinct values of a group in one task's memory.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Maps a group's value count to the 1-based rank of the target value in ascending order.
RankFunction = Callable[[Column], Column]

# Bins are logarithmic: each is about 1/64 wider than the previous one.
_BINS_PER_LOG_UNIT = 64


def nearest_rank(percentile: int) -> RankFunction:
    """Return a function that computes the nearest rank, ``ceil(percentile * n / 100)``."""
    return lambda n: F.ceil(n * percentile / 100)


def upper_middle(n: Column) -> Column:
    """Return the rank of the upper median; ``nearest_rank(50)`` gives that of the lower median."""
    return F.floor(n / 2) + 1


def get_values_at_ranks(
    histogram_df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    weight_column: str,
    ranks: Mapping[str, RankFunction],
) -> DataFrame:
    """Return one row per group that has a non-null value, with a column for the value at each of ``ranks``.

    Each histogram row holds a value in ``value_column`` and its frequency in ``weight_column``. Values are first
    counted in coarse bins to locate each rank, and only the matching bins are sorted. Keys must
    not be null. The histogram is read twice, so materialize it first.
    """
    value = F.col(value_column)
    bin_id = F.signum(value) * F.floor(F.log1p(F.abs(value)) * _BINS_PER_LOG_UNIT)
    binned_df = histogram_df.filter(value.isNotNull()).select(
        *keys, value_column, weight_column, bin_id.cast("int").alias("_range")
    )

    window = Window.partitionBy(*keys)
    target_ranks = {name: rank_fn(F.col("_values")) for name, rank_fn in ranks.items()}
    contains_rank = reduce(
        or_,
        (
            rank.between(F.col("_below") + 1, F.col("_through"))
            for rank in target_ranks.values()
        ),
    )
    target_bins_df = (
        binned_df.groupBy(*keys, "_range")
        .agg(F.sum(weight_column).alias("_size"))
        .withColumns(
            {
                "_values": F.sum("_size").over(window),
                "_through": F.sum("_size").over(window.orderBy("_range")),
            }
        )
        .withColumn("_below", F.col("_through") - F.col("_size"))
        .filter(contains_rank)
    )

    max_rank = F.col("_below") + F.sum(weight_column).over(
        Window.partitionBy(*keys, "_range").orderBy(value_column)
    )
    return (
        binned_df.join(target_bins_df, [*keys, "_range"])
        .withColumn("_last_place", max_rank)
        .groupBy(*keys)
        .agg(
            *(
                F.min(F.when(F.col("_last_place") >= rank, value)).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )
