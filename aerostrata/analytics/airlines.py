"""Airline performance metrics over time, by route and relative to competitors.

Flights are aggregated first, so window functions run over days, months, routes or airlines, never individual flights.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    is_cancelled,
    is_completed,
    known,
    percent,
    weighted_mean,
)
from aerostrata.operators.percentiles import (
    nearest_rank,
    upper_middle,
    get_values_at_ranks,
)
from aerostrata.plans.gold import MIN_ROUTE_FLIGHTS
from aerostrata.sources.scratch import materialize

# Minimum distances, in miles, for medium-haul and long-haul flights.
MEDIUM_HAUL_MILES, LONG_HAUL_MILES = 500, 1500

# Labels for the cancellation codes used in US on-time performance reporting.
CANCELLATION_REASONS = {"A": "Carrier", "B": "Weather", "C": "NAS", "D": "Security"}


def compute_monthly_scorecard(silver: DataFrame) -> DataFrame:
    """Compute each airline's monthly on-time rate and rank, with its rates one month and one year earlier."""
    delay = known("arr_delay")
    history_window = Window.partitionBy("airline").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.desc_nulls_last("on_time_pct")
    )
    return (
        silver.groupBy("airline", "year", "month")
        .agg(
            F.count("*").alias("total_flights"),
            F.count(delay).alias("arrivals"),
            F.count_if(delay < LATE_THRESHOLD_MINUTES).alias("on_time"),
            percent(F.count_if(delay < LATE_THRESHOLD_MINUTES), F.count(delay)).alias(
                "on_time_pct"
            ),
            F.avg(delay).alias("avg_arr_delay"),
        )
        .withColumns(
            {
                "rank_no": F.when(F.col("arrivals") > 0, F.rank().over(rank_window)),
                "prev_month_pct": F.max("on_time_pct").over(
                    history_window.rangeBetween(-1, -1)
                ),
                "prev_year_pct": F.max("on_time_pct").over(
                    history_window.rangeBetween(-12, -12)
                ),
            }
        )
    )


def compute_rolling_delay(silver: DataFrame) -> DataFrame:
    """Compute each airline's rolling 7- and 28-day flight counts and mean delays, and 28-day cancellation rate."""

    def rolling_sum(column: str, days: int) -> Column:
        date_window = Window.partitionBy("airline").orderBy("day_number")
        return F.sum(column).over(date_window.rangeBetween(1 - days, Window.currentRow))

    return (
        silver.groupBy("airline", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_cancelled()).alias("cancellations"),
            F.sum(known("arr_delay")).alias("minutes"),
            F.count(known("arr_delay")).alias("arrivals"),
        )
        .withColumn("day_number", F.unix_date("fl_date"))
        .select(
            "airline",
            "fl_date",
            "flights",
            rolling_sum("flights", 7).alias("flights_7d"),
            rolling_sum("flights", 28).alias("flights_28d"),
            F.try_divide(rolling_sum("minutes", 7), rolling_sum("arrivals", 7)).alias(
                "avg_arr_delay_7d"
            ),
            F.try_divide(rolling_sum("minutes", 28), rolling_sum("arrivals", 28)).alias(
                "avg_arr_delay_28d"
            ),
            percent(rolling_sum("cancellations", 28), rolling_sum("flights", 28)).alias(
                "cancelled_pct_28d"
            ),
        )
    )


def compute_cancellation_rates_by_reason(silver: DataFrame) -> DataFrame:
    """Compute each airline's cancellation rate by reason, to separate carrier issues from bad weather.

    Missing or unknown codes are labelled 'Unstated'. Airlines with no cancellations are omitted.
    """
    labels = (
        F.when(F.col("cancellation_code") == code, label)
        for code, label in CANCELLATION_REASONS.items()
    )
    reason = F.when(is_cancelled(), F.coalesce(*labels, F.lit("Unstated")))
    flights = F.col("count")
    cancelled = F.col("reason").isNotNull()
    airline_window = Window.partitionBy("airline")
    return (
        silver.groupBy("airline", reason.alias("reason"))
        .count()
        .select(
            "airline",
            "reason",
            flights.alias("cancelled_flights"),
            percent(flights, F.sum(flights).over(airline_window)).alias(
                "pct_of_flights"
            ),
            percent(
                flights, F.sum(F.when(cancelled, flights)).over(airline_window)
            ).alias("pct_of_cancellations"),
        )
        .filter(cancelled)
    )


def compute_in_air_recovery(silver: DataFrame) -> DataFrame:
    """Compute the minutes that late departures recovered before arrival, per airline and distance band."""
    keys = ["airline", "distance_band"]
    distance = known("distance")
    recovery = known("dep_delay") - known("arr_delay")
    band = (
        F.when(distance < MEDIUM_HAUL_MILES, "short")
        .when(distance < LONG_HAUL_MILES, "medium")
        .otherwise("long")
    )
    histogram = materialize(
        silver.filter(is_completed() & (F.col("dep_delay") >= LATE_THRESHOLD_MINUTES))
        .filter(recovery.isNotNull() & distance.isNotNull())
        .groupBy("airline", band.alias("distance_band"), recovery.alias("recovery"))
        .agg(
            F.count("*").alias("flights"),
            F.count_if(F.col("arr_delay") < LATE_THRESHOLD_MINUTES).alias("on_time"),
        )
    )
    totals = histogram.groupBy(*keys).agg(
        F.sum("flights").alias("late_departures"),
        F.sum(F.when(F.col("recovery") > 0, F.col("flights")).otherwise(0)).alias(
            "recovered_flights"
        ),
        F.sum("on_time").alias("arrived_on_time"),
        weighted_mean("recovery", "flights").alias("avg_recovery"),
    )
    median_bounds = get_values_at_ranks(
        histogram,
        keys,
        "recovery",
        "flights",
        {"lower": nearest_rank(50), "upper": upper_middle},
    )
    median = (F.col("lower") + F.col("upper")) / 2
    return totals.join(
        median_bounds.select(*keys, median.alias("median_recovery")), keys
    )


def compute_route_adjusted_delay(silver: DataFrame) -> DataFrame:
    """Compare each airline's mean arrival delay with that of its competitors on the same routes.

    An unadjusted mean penalises carriers that serve congested airports. Single-carrier routes are not compared.
    """

    def sum_over_competitors(column: str) -> Column:
        # Sum the preceding and following rows, since subtracting from the route total could lose precision.
        route_window = Window.partitionBy("origin", "dest").orderBy("airline")
        preceding_sum = F.sum(column).over(
            route_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        following_sum = F.sum(column).over(
            route_window.rowsBetween(1, Window.unboundedFollowing)
        )
        return F.coalesce(preceding_sum + following_sum, preceding_sum, following_sum)

    has_benchmark = F.col("benchmark").isNotNull()
    return (
        silver.filter(known("arr_delay").isNotNull())
        .groupBy("origin", "dest", "airline")
        .agg(F.count("*").alias("flights"), F.sum("arr_delay").alias("minutes"))
        .withColumn(
            "benchmark",
            F.try_divide(
                sum_over_competitors("minutes"), sum_over_competitors("flights")
            ),
        )
        .withColumn("own", F.when(has_benchmark, F.col("minutes") / F.col("flights")))
        .groupBy("airline")
        .agg(
            F.sum("flights").alias("arrivals"),
            F.sum(F.when(has_benchmark, F.col("flights")).otherwise(0)).alias(
                "compared_flights"
            ),
            weighted_mean("own", "flights").alias("avg_arr_delay"),
            weighted_mean("benchmark", "flights").alias("avg_benchmark"),
        )
        .withColumn("excess_delay", F.col("avg_arr_delay") - F.col("avg_benchmark"))
    )


def worst_routes(
    silver: DataFrame, top_n: int = 5, min_flights: int = MIN_ROUTE_FLIGHTS
) -> DataFrame:
    """Return each airline's most delayed routes, with exact median and p90 to show whether outliers skew the mean."""
    keys = ["airline", "origin", "dest"]
    histogram = materialize(
        silver.groupBy(*keys, known("arr_delay").alias("delay")).count()
    )
    rank_window = Window.partitionBy("airline").orderBy(
        F.desc("avg_arr_delay"), "origin", "dest"
    )
    top_routes = materialize(
        histogram.groupBy(*keys)
        .agg(
            F.sum("count").alias("total_flights"),
            F.round(weighted_mean("delay", "count"), 2).alias("avg_arr_delay"),
        )
        .filter(
            (F.col("total_flights") >= min_flights) & F.col("avg_arr_delay").isNotNull()
        )
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
    )
    ranks = {"median_arr_delay": nearest_rank(50), "p90_arr_delay": nearest_rank(90)}
    percentiles = get_values_at_ranks(
        histogram.join(top_routes, keys, "left_semi"), keys, "delay", "count", ranks
    )
    return top_routes.join(percentiles, keys).select(
        "airline", "rank_no", "origin", "dest", "total_flights", "avg_arr_delay", *ranks
    )
