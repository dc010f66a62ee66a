"""Detect distribution drift between new and stored flights, to catch unit changes or missing fields before a merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import known, weighted_mean
from aerostrata.operators.cleaning import clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.operators.running import with_reverse_running_totals
from aerostrata.schema import NUMERIC_FIELDS
from aerostrata.sources.scratch import materialize

_SIDES = ("stored", "new")


def compute_distribution_drift(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Compare stored and new data per airline and numeric field: valid counts, null counts, means and ``ks_distance``.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance, or null if either side has no valid values. Value
    counts are pre-aggregated before the shuffle, and running totals over the distinct values are computed in
    evenly sized blocks, so a high-volume airline is not processed by a single task.
    """

    def unpivot_numeric_fields(flights: DataFrame, side: str) -> DataFrame:
        fields = flights.select(
            "airline", *(known(name).alias(name) for name in NUMERIC_FIELDS)
        )
        return fields.unpivot("airline", None, "column_name", "value").withColumn(
            "side", F.lit(side)
        )

    histogram = materialize(
        unpivot_numeric_fields(silver, "stored")
        .union(
            unpivot_numeric_fields(
                keep_latest_records(clean_records(bronze, NUMERIC_FIELDS)), "new"
            )
        )
        .groupBy("airline", "column_name", "value")
        .agg(*(F.count_if(F.col("side") == side).alias(side) for side in _SIDES))
        .select(F.struct("airline", "column_name").alias("series"), "value", *_SIDES)
    )
    has_value = F.col("value").isNotNull()
    stats = materialize(
        histogram.groupBy("series").agg(
            *(
                F.sum(F.when(has_value, F.col(side)).otherwise(0)).alias(
                    f"{side}_values"
                )
                for side in _SIDES
            ),
            *(
                F.sum(F.when(has_value, 0).otherwise(F.col(side))).alias(
                    f"{side}_nulls"
                )
                for side in _SIDES
            ),
            *(weighted_mean("value", side).alias(f"{side}_mean") for side in _SIDES),
        )
    )
    # Complementary CDFs have the same absolute difference as CDFs, so tail counts give the same KS distance.
    tail_aggs = {f"{side}_tail": (F.sum, F.col(side)) for side in _SIDES}
    stored_ccdf, new_ccdf = (
        F.try_divide(f"{side}_tail", f"{side}_values") for side in _SIDES
    )
    ks_distances = (
        with_reverse_running_totals(
            histogram.filter(has_value), "series", ["value"], tail_aggs
        )
        .join(stats, "series")
        .groupBy("series")
        .agg(F.max(F.abs(stored_ccdf - new_ccdf)).alias("ks_distance"))
    )
    return stats.join(ks_distances, "series", "left").select(
        "series.*", *stats.columns[1:], "ks_distance"
    )
