"""Delay and disruption metrics by departure airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import (
    LATE_THRESHOLD_MINUTES,
    is_cancelled,
    known,
    percent,
    positive_or_null,
)
from aerostrata.functions.times import hour_of_day
from aerostrata.schema import DELAY_CAUSES

# Below this many daily departures, the sample is too small to classify an airport as disrupted.
MIN_DISRUPTED_DEPARTURES = 3

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_hourly_delay(silver: DataFrame) -> DataFrame:
    """Aggregate departure delay and taxi time by airport, weekday (Monday is 1) and scheduled hour (-1 if invalid)."""
    weekday = F.weekday("fl_date") + 1
    hour = hour_of_day("crs_dep_time")
    return silver.groupBy(
        "origin", weekday.alias("weekday"), hour.alias("dep_hour")
    ).agg(
        F.count("*").alias("departures"),
        F.count_if(is_cancelled()).alias("cancelled_flights"),
        F.count_if(known("dep_delay") >= LATE_THRESHOLD_MINUTES).alias(
            "delayed_flights"
        ),
        F.avg(known("dep_delay")).alias("avg_dep_delay"),
        F.avg(known("taxi_out")).alias("avg_taxi_out"),
    )


def compute_delay_cause_mix(silver: DataFrame) -> DataFrame:
    """Compute each cause's delay minutes and share per airport and month, and flag the leading cause."""
    keys = ["origin", "year", "month"]
    causes = [
        F.struct(
            F.lit(label).alias("delay_cause"),
            F.count(positive_or_null(column)).alias("flights"),
            F.sum(positive_or_null(column)).alias("delay_minutes"),
        )
        for column, label in DELAY_CAUSES.items()
    ]
    rank_window = Window.partitionBy(*keys).orderBy(
        F.desc("delay_minutes"), "delay_cause"
    )
    total_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        silver.groupBy(*keys)
        .agg(F.array(*causes).alias("causes"))
        .select(*keys, F.inline("causes"))
        .filter(F.col("flights") > 0)
        .withColumns(
            {
                "share_pct": percent(
                    "delay_minutes", F.sum("delay_minutes").over(total_window)
                ),
                "is_leading": F.row_number().over(rank_window) == 1,
            }
        )
    )


def find_disruption_episodes(silver: DataFrame) -> DataFrame:
    """Find runs of consecutive days on which at least half of an airport's departures were cancelled or late."""
    aggregations = {
        "flights": F.count("*"),
        "hit_flights": F.count_if(
            is_cancelled() | (known("dep_delay") >= LATE_THRESHOLD_MINUTES)
        ),
        "cancelled_flights": F.count_if(is_cancelled()),
        "weather_minutes": F.coalesce(F.sum(known("delay_due_weather")), F.lit(0.0)),
    }
    # Gaps and islands: the date minus its row number among an airport's disrupted days is constant within an episode.
    episode_id = F.unix_date("fl_date") - F.row_number().over(
        Window.partitionBy("origin").orderBy("fl_date")
    )
    return (
        silver.groupBy("origin", "fl_date")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(
            (F.col("flights") >= MIN_DISRUPTED_DEPARTURES)
            & (2 * F.col("hit_flights") >= F.col("flights"))
        )
        .withColumn("episode", episode_id)
        .groupBy("origin", "episode")
        .agg(
            F.min("fl_date").alias("start_date"),
            F.max("fl_date").alias("end_date"),
            F.count("*").cast("int").alias("episode_days"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .drop("episode")
    )


def compute_delay_quantiles(silver: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 arrival delay per airport (scope 'origin') and overall (scope 'all')."""
    estimates = F.percentile_approx(
        "delay", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    is_grand_total = F.col("overall") == 1
    return (
        silver.select("origin", known("arr_delay").alias("delay"))
        .dropna(subset="delay")
        .rollup("origin")
        .agg(
            F.grouping("origin").alias("overall"),
            F.count("*").alias("arrivals"),
            estimates.alias("estimates"),
        )
        .select(
            F.when(is_grand_total, "all").otherwise("origin").alias("scope"),
            F.when(is_grand_total, "").otherwise(F.col("origin")).alias("origin"),
            "arrivals",
            *(
                F.col("estimates")[index].alias(name)
                for index, name in enumerate(_QUANTILES)
            ),
        )
    )
