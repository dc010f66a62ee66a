"""Precomputed metrics for every combination of dashboard filters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import is_cancelled, known

_FILTER_COLUMNS = ("airline", "origin", "month")
_DELAY_COLUMNS = ("arr_delay", "dep_delay")


def build_filter_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of flight, route and cancellation counts and mean delays over airline, origin and month.

    ``grouping_level`` is a bitmask of the rolled-up columns: 4 for airline, 2 for origin and 1 for month. Flights are
    pre-aggregated by airline, route and month, so only those totals are expanded into the eight grouping sets.
    """
    totals = silver.groupBy(*_FILTER_COLUMNS, "dest").agg(
        F.count("*").alias("flights"),
        F.count_if(is_cancelled()).alias("cancellations"),
        *(F.sum(known(delay)).alias(f"{delay}_sum") for delay in _DELAY_COLUMNS),
        *(F.count(known(delay)).alias(f"{delay}_count") for delay in _DELAY_COLUMNS),
    )
    aggregations = {
        "total_flights": F.sum("flights"),
        "routes": F.count_distinct("origin", "dest"),
        "cancelled_flights": F.sum("cancellations"),
        **{
            f"avg_{delay}": F.try_divide(F.sum(f"{delay}_sum"), F.sum(f"{delay}_count"))
            for delay in _DELAY_COLUMNS
        },
    }
    return (
        totals.cube(*_FILTER_COLUMNS)
        .agg(
            F.grouping_id().cast("int").alias("grouping_level"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select("grouping_level", *_FILTER_COLUMNS, *aggregations)
    )
