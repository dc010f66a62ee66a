"""Status summary of a data lake, read from its stored tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.monitoring.runs import get_current_runs
from aerostrata.schema import AUDIT_ENTRY, GOLD_SCHEMAS, SILVER, TABLE_SCHEMAS
from aerostrata.sources.lake import Lake
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.tables import table_path


def get_latest_run(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the audit record of the lake's most recently started run, or an empty DataFrame if there is none."""
    audit = ParquetTable(spark, table_path(lake.audit, "run_audit")).read(
        TABLE_SCHEMAS["run_audit"]
    )
    return (
        get_current_runs(audit.filter(F.col("output_path") == lake.gold))
        .orderBy(F.desc("start_time"))
        .limit(1)
    )


def read_load_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the ``run_id`` and ``LOAD_COUNTS`` of each of the lake's incremental loads from the audit log."""
    audit = ParquetTable(spark, table_path(lake.audit, "run_audit")).read(AUDIT_ENTRY)
    return (
        audit.filter(F.col("output_path") == lake.gold)
        .dropna(subset="counts")
        .select("run_id", "counts.*")
    )


def get_lake_status(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return one row with the latest run, its status, silver and gold flight counts, and gold's most delayed airline.

    The two flight counts differ if gold lags behind silver. Tables that were never written have a count of 0.
    """

    def read_gold(name: str) -> DataFrame:
        return ParquetTable(spark, f"{lake.gold}/{name}").read(GOLD_SCHEMAS[name])

    worst_df = (
        read_gold("avg_delay_by_airline")
        .orderBy(F.desc_nulls_last("avg_arr_delay"), "airline")
        .limit(1)
    )
    summaries = [
        get_latest_run(spark, lake).select("run_id", "status"),
        ParquetTable(spark, lake.silver)
        .read(SILVER)
        .agg(F.count("*").alias("silver_rows")),
        read_gold("monthly_delay_trend")
        .agg(F.sum("total_flights").alias("gold_flights"))
        .fillna(0),
        worst_df.select(
            F.col("airline").alias("worst_airline"),
            F.col("avg_arr_delay").alias("worst_avg_arr_delay"),
        ),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), summaries
    )
    return combined.agg(*(F.max(name).alias(name) for name in combined.columns))
