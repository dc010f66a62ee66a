"""Dry runs of the jobs against the tables in a data directory.

Each function builds an isolated lake in the shared scratch directory and returns its output, so that a
merge, layout or catalog can be inspected before it is applied to the real tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.jobs.answers import register_and_run_queries
from aerostrata.jobs.compaction import compact_silver, summarize_monthly_layout
from aerostrata.jobs.gold import build_gold, refresh_gold, update_daily_summary
from aerostrata.jobs.silver import (
    LoadOptions,
    publish_silver,
    read_with_merge_actions,
    upsert_silver,
)
from aerostrata.jobs.withdrawal import withdraw_upload
from aerostrata.operators.cleaning import clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.plans.gold import union_gold_tables
from aerostrata.schema import SILVER_SQL_COLUMNS, SILVER_VALUE_COLUMNS, TABLE_SCHEMAS
from aerostrata.sources.audit_log import now
from aerostrata.sources.catalog import describe_lake, register_lake, trial_database
from aerostrata.sources.gold import read_gold
from aerostrata.sources.scratch import materialize, new_scratch_path
from aerostrata.sources.silver import copy_silver, read_day, read_silver
from aerostrata.sources.tables import resolve_table_path, read_table


def _write_silver(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "silver")
    copy_silver(spark, data_dir, path)
    return path


def _write_gold(spark: SparkSession, data_dir: str) -> str:
    path = new_scratch_path(spark, "gold")
    build_gold(spark, resolve_table_path(spark, data_dir, "silver_flights"), path)
    return path


def silver_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver partitioned by day and read it back."""
    return read_silver(spark, _write_silver(spark, data_dir)).select(
        *TABLE_SCHEMAS["silver_flights"].names
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the five gold tables from silver and return their union."""
    return union_gold_tables(read_gold(spark, _write_gold(spark, data_dir)))


def daily_route_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the additive totals by day, airline and route, from which gold can be rebuilt."""
    silver_path = resolve_table_path(spark, data_dir, "silver_flights")
    return update_daily_summary(
        spark, silver_path, new_scratch_path(spark, "gold")
    ).drop("year", "month")


def silver_upload_withdrawal(
    spark: SparkSession, data_dir: str, upload_id: int | None = None
) -> DataFrame:
    """Load the raw rows, withdraw one upload (the largest by default) and return the resulting silver table."""
    raw = read_table(spark, data_dir, "bronze_flights")
    silver_path = new_scratch_path(spark, "silver")
    publish_silver(
        keep_latest_records(clean_records(raw)),
        silver_path,
        LoadOptions(allow_empty=True),
    )
    if upload_id is None:
        largest_upload = (
            raw.groupBy("upload_id")
            .count()
            .orderBy(F.desc("count"), "upload_id")
            .first()
        )
        upload_id = largest_upload.upload_id if largest_upload else 0
    silver = withdraw_upload(raw, silver_path, upload_id)
    return silver.select(*SILVER_VALUE_COLUMNS, "ingest_date", "upload_id", "restored")


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows into silver and return every flight with its merge action."""
    silver_path = _write_silver(spark, data_dir)
    run_time = now()
    upsert_silver(
        spark,
        read_table(spark, data_dir, "bronze_flights"),
        silver_path,
        run_time=run_time,
    )
    return read_with_merge_actions(spark, silver_path, run_time).select(
        *SILVER_VALUE_COLUMNS, "merge_action"
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw rows into silver and refresh gold from the affected days only."""
    silver_path = _write_silver(spark, data_dir)
    gold_path = new_scratch_path(spark, "gold")
    refresh_gold(spark, silver_path, gold_path)
    upsert_silver(spark, read_table(spark, data_dir, "bronze_flights"), silver_path)
    refresh_gold(spark, silver_path, gold_path)
    return union_gold_tables(read_gold(spark, gold_path))


def silver_month_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact silver from daily into monthly partitions and summarize the new layout."""
    compacted_path = new_scratch_path(spark, "silver")
    compact_silver(spark, _write_silver(spark, data_dir), compacted_path)
    return summarize_monthly_layout(spark, compacted_path)


def catalog_registration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register silver and gold as external tables in a new database and describe the registered tables."""
    with trial_database(spark) as database:
        register_lake(
            spark,
            database,
            _write_silver(spark, data_dir),
            _write_gold(spark, data_dir),
        )
        return materialize(describe_lake(spark, database))


def catalog_analyst_sql(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 1)
) -> DataFrame:
    """Run the eight standard analyst SQL queries against the catalog tables."""
    silver_path = _write_silver(spark, data_dir)
    gold_path = _write_gold(spark, data_dir)
    with trial_database(spark) as database:
        return materialize(
            register_and_run_queries(spark, database, silver_path, gold_path, day)
        )


def silver_day_slice(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 1)
) -> DataFrame:
    """Write silver partitioned by day and read one day's flights, scanning only that partition."""
    return read_day(spark, _write_silver(spark, data_dir), day).select(
        *SILVER_SQL_COLUMNS
    )
