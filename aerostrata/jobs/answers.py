"""Run the predefined analyst queries against the catalog tables."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.functions.measures import finite_or_null_sql
from aerostrata.plans import reports
from aerostrata.plans.gold import route_label
from aerostrata.sources.catalog import (
    SILVER_TABLE,
    register_lake,
    read_registered_gold,
    quote_identifier,
)

_METRIC_COLUMNS = (
    "avg_arr_delay",
    "avg_dep_delay",
    "total_flights",
    "cancellation_rate_pct",
    "total_delay_minutes",
)

_DAILY_AIRLINE_METRICS_SQL = f"""
SELECT airline,
       round(avg({finite_or_null_sql("double(arr_delay)")}), 2) AS avg_arr_delay,
       round(avg({finite_or_null_sql("double(dep_delay)")}), 2) AS avg_dep_delay,
       count(*) AS total_flights
FROM IDENTIFIER(:silver)
WHERE year = :year AND month = :month AND day = :day
GROUP BY airline
"""


def register_and_run_queries(
    spark: SparkSession,
    database: str,
    silver_path: str,
    gold_path: str,
    day: date,
    grain: str = "day",
) -> DataFrame:
    """Register the lake in ``database`` and union eight query results, keyed by ``question`` and ``group_key``.

    Both steps run in one session, so this also works with a process-local catalog. Seven queries read only gold,
    and the last reads only the silver files for ``day``. Metrics that a query does not produce are null.
    """
    register_lake(spark, database, silver_path, gold_path, grain)
    gold = read_registered_gold(spark, database)
    airline = F.col("airline")
    month = F.col("month").cast("string")
    results = {
        "top_delayed_airlines": (reports.top_delayed_airlines(gold), airline),
        "top_cancelling_airlines": (reports.top_cancelling_airlines(gold), airline),
        "delay_causes": (reports.delay_cause_share(gold), F.col("delay_cause")),
        "worst_routes": (reports.worst_routes(gold), route_label()),
        "worst_months": (reports.worst_months(gold), month),
        "avg_delay_by_airline": (gold["avg_delay_by_airline"], airline),
        "monthly_delay_trend": (gold["monthly_delay_trend"], month),
        "silver_day": (query_daily_airline_metrics(spark, database, day), airline),
    }
    keyed_dfs = [
        df.withColumns({"question": F.lit(name), "group_key": key})
        for name, (df, key) in results.items()
    ]
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), keyed_dfs
    )
    return union_df.select("question", "group_key", "rank_no", *_METRIC_COLUMNS)


def query_daily_airline_metrics(
    spark: SparkSession, database: str, day: date
) -> DataFrame:
    """Return mean delays and flight counts per airline from one day's partition of the registered silver table."""
    params = {
        "silver": quote_identifier(database, SILVER_TABLE),
        "year": day.year,
        "month": day.month,
        "day": day.day,
    }
    return spark.sql(_DAILY_AIRLINE_METRICS_SQL, args=params)
