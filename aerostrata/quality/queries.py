"""Data quality reports over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from aerostrata.operators.cleaning import clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.operators.expectations import LOAD_RULE_FIELDS, LOAD_RULES
from aerostrata.quality import drift, impact, intake, revisions, sketches, stored
from aerostrata.schema import FLIGHT_KEY_BY_CODE
from aerostrata.sources.publishing import publish
from aerostrata.sources.tables import read_table


def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's raw rows by outcome: dropped as incomplete, dropped as duplicate, or kept."""
    return intake.reconcile_row_counts(read_table(spark, data_dir, "bronze_flights"))


def validate_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the load rules on cleaned, deduplicated rows, without writing or failing on violations."""
    cleaned = clean_records(
        read_table(spark, data_dir, "bronze_flights"), LOAD_RULE_FIELDS
    )
    return stored.check_rules(keep_latest_records(cleaned), [], LOAD_RULES)


def bronze_reject_quarantine(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write the full rejected rows to a quarantine table and return their IDs and rejection reasons."""
    quarantine = publish(
        intake.get_rejected_rows(read_table(spark, data_dir, "bronze_flights")),
        output_path,
    )
    return quarantine.select(
        "row_id", "upload_id", "ingest_date", "reason", "kept_row_id"
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, unparsable and valid values in each raw field."""
    return intake.profile_columns(read_table(spark, data_dir, "bronze_flights"))


def load_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift between new and stored flights, per airline and numeric field."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bronze_flights", "silver_flights")
    )
    return drift.compute_distribution_drift(*tables)


def upload_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find upload events with no landed data, and landed uploads with no event."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("upload_events", "bronze_flights", "csv_drops")
    )
    return intake.reconcile_uploads(*tables)


def repeated_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploaded files with duplicate content."""
    return intake.find_duplicate_uploads(read_table(spark, data_dir, "csv_drops"))


def silver_upsert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of bronze into silver and report what it would insert, update and rewrite."""
    bronze, silver = (
        read_table(spark, data_dir, name)
        for name in ("bronze_flights", "silver_flights")
    )
    return impact.compute_upsert_impact(bronze, silver)


def dedup_by_airline_code(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = FLIGHT_KEY_BY_CODE
) -> DataFrame:
    """Return the first record for each flight, identifying carriers by code instead of name."""
    return revisions.get_first_records(
        read_table(spark, data_dir, "bronze_flights"), keys
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights with conflicting duplicate records and list the fields that differ."""
    return revisions.find_conflicting_records(
        read_table(spark, data_dir, "bronze_flights")
    )


def flight_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each flight with its validity interval."""
    return revisions.build_revision_history(
        read_table(spark, data_dir, "bronze_flights")
    )


def gold_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each month's metrics changed between loads."""
    return revisions.compute_restatements(read_table(spark, data_dir, "bronze_flights"))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each airline's ingestion lag and settling time in days."""
    return revisions.compute_ingestion_lags(
        read_table(spark, data_dir, "bronze_flights")
    )


def silver_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count load rule violations and inconsistent times in the silver table, by month."""
    return stored.check_rules(
        read_table(spark, data_dir, "silver_flights"), ["year", "month"]
    )


def airline_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airline names and codes that do not map one-to-one."""
    return stored.find_code_conflicts(read_table(spark, data_dir, "silver_flights"))


def airline_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an airline has no records."""
    return stored.find_coverage_gaps(read_table(spark, data_dir, "silver_flights"))


def airline_thin_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an airline reported far fewer flights than on the same weekday in nearby weeks."""
    return stored.find_low_volume_days(read_table(spark, data_dir, "silver_flights"))


def approx_distinct_flights(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write one HyperLogLog sketch per ingestion date and use them to estimate the silver row count."""
    daily_sketches = sketches.build_daily_flight_sketches(
        read_table(spark, data_dir, "bronze_flights")
    )
    return sketches.estimate_distinct_flights_by_day(
        publish(daily_sketches, output_path)
    )


def approx_resent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently re-sent flights, such as those from a sender stuck in a retry loop."""
    return sketches.find_heavy_hitter_flights(
        read_table(spark, data_dir, "bronze_flights")
    )
