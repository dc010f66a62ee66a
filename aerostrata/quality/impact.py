"""Dry-run an upsert of raw rows into the silver table and report its impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.operators.cleaning import add_partition_columns, clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.schema import FLIGHT_FIELDS, FLIGHT_KEY


def compute_upsert_impact(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Return monthly counts of the day partitions an upsert would rewrite, and of their flights by change type.

    A flight is ``inserted``, ``changed``, ``resent`` with identical values, or ``carried_over``: rewritten
    only because it is in an affected partition. Only the affected silver partitions are read.
    """
    date_key = F.col("year") * 10_000 + F.col("month") * 100 + F.col("day")
    # Collects only one value per day. Filtering on literals enables partition pruning on silver; a join would not.
    affected_days = (
        add_partition_columns(clean_records(bronze, FLIGHT_KEY))
        .select(date_key)
        .distinct()
        .collect()
    )
    values = F.struct(*(name for name in FLIGHT_FIELDS if name not in FLIGHT_KEY))
    existing = silver.filter(date_key.isin([day for (day,) in affected_days])).select(
        *FLIGHT_KEY, values.alias("old")
    )
    incoming = keep_latest_records(clean_records(bronze)).select(
        *FLIGHT_KEY, values.alias("new")
    )

    old, new = F.col("old"), F.col("new")
    change_types = {
        "inserted": old.isNull(),
        "changed": old != new,
        "resent": old == new,
        "carried_over": new.isNull(),
    }
    daily_counts = (
        existing.join(incoming, list(FLIGHT_KEY), "full")
        .groupBy("fl_date")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in change_types.items()
            )
        )
    )
    return (
        add_partition_columns(daily_counts)
        .groupBy("year", "month")
        .agg(
            F.count("*").cast("int").alias("rewritten_days"),
            *(F.sum(name).alias(name) for name in change_types),
        )
    )
