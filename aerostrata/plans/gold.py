"""The five gold tables and the additive totals they are computed from.

Totals are sums and counts, never means, so they can be rolled up from any finer grain: individual flights, the
stored daily summary, or one scan's totals per airline, route and month. Each table accepts any of these as input.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import known, percent, rounded_mean
from aerostrata.schema import DELAY_CAUSES, TOTAL_TYPES

# Minimum flight count for a route to be ranked, and maximum number of routes to publish.
MIN_ROUTE_FLIGHTS = 10
MAX_PUBLISHED_ROUTES = 20

_CAUSE_TOTAL_COLUMNS = {
    column: f"{column.removeprefix('delay_due_')}_minutes" for column in DELAY_CAUSES
}
_STACKED_MEASURES = (
    "avg_arr_delay",
    "avg_dep_delay",
    "total_flights",
    "total_cancelled",
    "cancellation_rate_pct",
    "total_delay_minutes",
)


def select_flight_measures(silver: DataFrame) -> DataFrame:
    """Select the additive measures for each flight. Column pruning skips those a query does not use."""
    measures = {"total_flights": F.lit(1), "total_cancelled": known("cancelled")}
    for delay_col in ("arr_delay", "dep_delay"):
        measures[f"{delay_col}_sum"] = known(delay_col)
        measures[f"{delay_col}_count"] = known(delay_col).isNotNull().cast("int")
    measures |= {
        total_col: known(cause_col)
        for cause_col, total_col in _CAUSE_TOTAL_COLUMNS.items()
    }
    return silver.withColumns(measures).select(
        "fl_date", "year", "month", "airline", "origin", "dest", *TOTAL_TYPES
    )


def roll_up_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Roll up totals to the coarser grain defined by ``keys``."""
    return totals.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in TOTAL_TYPES)
    )


def daily_route_summary(silver: DataFrame) -> DataFrame:
    """Aggregate totals per day, airline and route, used to refresh gold incrementally by day."""
    return roll_up_totals(
        select_flight_measures(silver),
        "fl_date",
        "year",
        "month",
        "airline",
        "origin",
        "dest",
    )


def aggregate_gold_totals(totals: DataFrame) -> DataFrame:
    """Aggregate to the coarsest grain that supports all five tables. Row count scales with routes, not flights."""
    return roll_up_totals(totals, "airline", "origin", "dest", "month")


def avg_delay_by_airline(totals: DataFrame) -> DataFrame:
    """Return mean arrival and departure delay per airline, highest arrival delay first."""
    means = roll_up_totals(totals, "airline").select(
        "airline", _mean("arr_delay"), _mean("dep_delay"), "total_flights"
    )
    return means.orderBy(F.desc_nulls_last("avg_arr_delay"), "airline")


def cancellation_by_airline(totals: DataFrame) -> DataFrame:
    """Return the cancellation count and rate per airline, highest rate first."""
    rate = F.round(percent("total_cancelled", "total_flights"), 2).alias(
        "cancellation_rate_pct"
    )
    rates = roll_up_totals(totals, "airline").select(
        "airline", "total_flights", "total_cancelled", rate
    )
    return rates.orderBy(F.desc_nulls_last("cancellation_rate_pct"), "airline")


def delay_cause_breakdown(totals: DataFrame) -> DataFrame:
    """Return rounded total delay minutes per cause, largest first. The total is null for a cause with no values."""
    minutes = [
        F.round(F.sum(_CAUSE_TOTAL_COLUMNS[column])).alias(label)
        for column, label in DELAY_CAUSES.items()
    ]
    return (
        totals.agg(*minutes)
        .unpivot([], list(DELAY_CAUSES.values()), "delay_cause", "total_delay_minutes")
        .orderBy(F.desc_nulls_last("total_delay_minutes"), "delay_cause")
    )


def most_delayed_routes(
    totals: DataFrame,
    min_flights: int = MIN_ROUTE_FLIGHTS,
    routes: int = MAX_PUBLISHED_ROUTES,
) -> DataFrame:
    """Return the top directed routes by mean arrival delay, among those with at least ``min_flights`` flights."""
    return (
        roll_up_totals(totals, "origin", "dest")
        .filter(F.col("total_flights") >= min_flights)
        .select("origin", "dest", _mean("arr_delay"), "total_flights")
        .orderBy(F.desc_nulls_last("avg_arr_delay"), "origin", "dest")
        .limit(routes)
    )


def monthly_delay_trend(totals: DataFrame, merge_years: bool = True) -> DataFrame:
    """Return mean delays per month in calendar order. By default, each month is aggregated across years."""
    keys = ["month"] if merge_years else ["year", "month"]
    means = roll_up_totals(totals, *keys).select(
        *keys, _mean("arr_delay"), _mean("dep_delay"), "total_flights"
    )
    return means.orderBy(*keys)


def overall_delay_kpi(totals: DataFrame) -> DataFrame:
    """Return one row with the mean delays across all flights and the sample size of each mean."""
    return (
        roll_up_totals(totals)
        .fillna(0, ["total_flights", "dep_delay_count", "arr_delay_count"])
        .select(
            "total_flights",
            F.col("dep_delay_count").alias("dep_delay_flights"),
            F.col("arr_delay_count").alias("arr_delay_flights"),
            _mean("dep_delay"),
            _mean("arr_delay"),
        )
    )


def build_gold_tables(totals: DataFrame) -> dict[str, DataFrame]:
    """Return the five tables by name. Each reads ``totals``, so pass a persisted ``aggregate_gold_totals`` result."""
    builders = (
        avg_delay_by_airline,
        cancellation_by_airline,
        delay_cause_breakdown,
        most_delayed_routes,
        monthly_delay_trend,
    )
    return {builder.__name__: builder(totals) for builder in builders}


def route_label() -> Column:
    return F.concat_ws(">", "origin", "dest")


def union_gold_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all gold tables, keyed by ``gold_table`` and ``group_key``, for export or comparison."""
    group_keys = {
        "avg_delay_by_airline": F.col("airline"),
        "cancellation_by_airline": F.col("airline"),
        "delay_cause_breakdown": F.col("delay_cause"),
        "most_delayed_routes": route_label(),
        "monthly_delay_trend": F.col("month").cast("string"),
    }
    keyed_tables = [
        tables[name].withColumns({"gold_table": F.lit(name), "group_key": key})
        for name, key in group_keys.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), keyed_tables
    )
    return unioned.select("gold_table", "group_key", *_STACKED_MEASURES)


def _mean(delay_col: str) -> Column:
    return rounded_mean(f"{delay_col}_sum", f"{delay_col}_count").alias(
        f"avg_{delay_col}"
    )
