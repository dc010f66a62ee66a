"""Approximate statistics on raw uploads, using fixed-size sketches to avoid shuffling the flight keys."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.cleaning import clean_records
from aerostrata.schema import FLIGHT_KEY

# 2^14 HyperLogLog registers: at most 16 KB per day, with a standard error of 0.8 percent.
_REGISTER_BITS = 14


def build_daily_flight_sketches(bronze: DataFrame) -> DataFrame:
    """Count the complete rows per ``ingest_date`` and build a mergeable ``sketch`` of their flight keys."""
    return (
        clean_records(bronze, FLIGHT_KEY)
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("complete_rows"),
            F.hll_sketch_agg(F.xxhash64(*FLIGHT_KEY), _REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_distinct_flights_by_day(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct flight counts. The unpartitioned window has only one row per day."""
    cumulative_window = Window.orderBy("ingest_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return sketches.select(
        "ingest_date",
        "complete_rows",
        F.hll_sketch_estimate("sketch").alias("flights_on_day"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "flights_to_date"
        ),
    )


def estimate_distinct_flights_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct ``flights`` ingested from ``start_date`` to ``end_date``, inclusive."""
    in_range = sketches.filter(F.col("ingest_date").between(start_date, end_date))
    return in_range.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flights")
    )


def find_heavy_hitter_flights(
    bronze: DataFrame, inverse_support: int = 2000
) -> DataFrame:
    """Find flights that make up more than ``1 / inverse_support`` of complete rows, e.g. due to a retry loop.

    A frequent-items sketch with ``2 * inverse_support`` counters finds candidates with no false negatives. A
    second scan counts the candidates and puts all other rows in one group, so no step holds more keys than the
    sketch has counters. ``inverse_support`` must be at most 5,000.
    """
    records = clean_records(bronze, FLIGHT_KEY).withColumn(
        "key_hash", F.xxhash64(*FLIGHT_KEY)
    )
    freq_items = records.freqItems(["key_hash"], support=1 / (2 * inverse_support))
    candidates = freq_items.select(
        F.explode("key_hash_freqItems").alias("key_hash"),
        F.lit(True).alias("candidate"),
    )
    return (
        records.join(F.broadcast(candidates), "key_hash", "left")
        .groupBy(
            *(
                F.when(F.col("candidate"), F.col(name)).alias(name)
                for name in FLIGHT_KEY
            )
        )
        .agg(F.count("*").alias("estimated_copies"))
        .withColumn(
            "complete_rows", F.sum("estimated_copies").over(Window.partitionBy())
        )
        .filter(
            F.col("fl_date").isNotNull()
            & (F.col("estimated_copies") * inverse_support > F.col("complete_rows"))
        )
    )
