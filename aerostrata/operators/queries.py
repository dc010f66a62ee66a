"""Queries that run each cleaning step on a data directory's ``bronze_flights``, to trace how a load changes a row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.operators import cleaning
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.schema import DEFAULT_DATA_SOURCE, FLIGHT_KEY, NUMERIC_FIELDS
from aerostrata.sources.audit_log import now
from aerostrata.sources.tables import read_table


def _read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_flights")


def parse_date_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's raw and parsed flight date."""
    dates_df = _read_bronze(spark, data_dir).select(
        "row_id", F.col("fl_date").alias("fl_date_text"), "fl_date"
    )
    return cleaning.cast_fields(dates_df, ["fl_date"])


def cast_numeric_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's 23 numeric fields to floats. Values that are not finite decimal numbers become null."""
    return cleaning.cast_fields(
        _read_bronze(spark, data_dir).select("row_id", *NUMERIC_FIELDS), NUMERIC_FIELDS
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's cancelled and diverted flags, defaulting to 0 if missing or unparseable."""
    flags_df = _read_bronze(spark, data_dir).select("row_id", *cleaning.FLAG_COLUMNS)
    return cleaning.fill_defaults(cleaning.cast_fields(flags_df, cleaning.FLAG_COLUMNS))


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``row_id`` and typed key of each row with a complete flight key."""
    return cleaning.clean_records(
        _read_bronze(spark, data_dir).select("row_id", *FLIGHT_KEY), FLIGHT_KEY
    )


def dedup_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cleaned record for each flight, with its source row and upload IDs."""
    return keep_latest_records(cleaning.clean_records(_read_bronze(spark, data_dir)))


def add_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data source and silver partition columns for each row with a complete key."""
    silver_df = cleaning.to_silver_rows(
        drop_missing_keys(spark, data_dir), now(), DEFAULT_DATA_SOURCE
    )
    return silver_df.select("row_id", "fl_date", "data_source", "year", "month", "day")
