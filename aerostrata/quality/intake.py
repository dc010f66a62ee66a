"""Ingestion quality reports: dropped row counts, rejected rows, and values set to null during cleaning.

The input is the ``bronze_flights`` table: the flight fields as strings, with ``row_id``, ``upload_id`` and
``ingest_date``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.parsing import blank_to_null, parse_date, parse_number
from aerostrata.operators.cleaning import clean_records, has_complete_key, cast_fields
from aerostrata.operators.dedup import keep_latest_records, with_kept_row_id
from aerostrata.operators.expectations import LOAD_RULE_FIELDS, violation_counts
from aerostrata.schema import FLIGHT_FIELDS, FLIGHT_KEY, NUMERIC_FIELDS

# Rejection reason for each key field. The first missing or invalid field determines the reason.
_KEY_REJECT_REASONS = {
    "fl_date": "bad_fl_date",
    "airline": "missing_airline",
    "fl_number": "bad_fl_number",
    "origin": "missing_origin",
    "dest": "missing_dest",
}


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count loaded, incomplete, duplicate and retained rows, and rule violations, per ``ingest_date``.

    The duplicate count is derived as complete rows minus retained rows, to avoid shuffling discarded duplicates.
    """
    violations = violation_counts()
    loaded_counts = (
        cast_fields(bronze, FLIGHT_KEY)
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(~has_complete_key()).alias("dropped_incomplete"),
        )
    )
    deduped_counts = (
        keep_latest_records(clean_records(bronze, LOAD_RULE_FIELDS))
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("rows_kept"),
            *(count.alias(name) for name, count in violations.items()),
        )
    )
    duplicate_count = (
        F.col("rows_loaded") - F.col("dropped_incomplete") - F.col("rows_kept")
    )
    return (
        loaded_counts.join(deduped_counts, "ingest_date", "left")
        .fillna(0)
        .select(
            *loaded_counts.columns,
            duplicate_count.alias("dropped_duplicate"),
            "rows_kept",
            *violations,
        )
    )


def get_rejected_rows(bronze: DataFrame) -> DataFrame:
    """Return the raw rows rejected during cleaning, unchanged, with a ``reason`` so producers can correct them.

    The reason identifies the first missing or invalid key field, or is 'duplicate', in which case
    ``kept_row_id`` identifies the retained row.
    """
    raw_key_cols = {f"_raw_{name}": name for name in FLIGHT_KEY}
    typed = cast_fields(
        bronze.withColumns(
            {alias: F.col(name) for alias, name in raw_key_cols.items()}
        ),
        FLIGHT_KEY,
    )
    reason = F.coalesce(
        *(
            F.when(F.col(name).isNull(), reason_code)
            for name, reason_code in _KEY_REJECT_REASONS.items()
        ),
        F.when(F.col("kept_row_id") != F.col("row_id"), "duplicate"),
    )
    return (
        with_kept_row_id(typed)
        .withColumn("reason", reason)
        .dropna(subset="reason")
        .drop(*FLIGHT_KEY)
        .withColumnsRenamed(raw_key_cols)
        .select(*bronze.columns, "reason", "kept_row_id")
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each flight field: missing, unparsable, valid and distinct counts, maximum length and numeric range.

    Value counts are aggregated first, so each distinct string is parsed only once.
    """
    column_name = F.col("column_name")
    text = blank_to_null("text")
    placeholder_rows = bronze.sparkSession.range(1).select(
        F.explode(F.lit(list(FLIGHT_FIELDS))).alias("column_name"),
        F.lit("").alias("text"),
        F.lit(0).alias("count"),
    )
    value_counts = (
        bronze.unpivot([], list(FLIGHT_FIELDS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
        .unionByName(placeholder_rows)
        .withColumn(
            "number", F.when(column_name.isin(*NUMERIC_FIELDS), parse_number("text"))
        )
    )
    is_valid = (
        F.when(column_name.isin(*NUMERIC_FIELDS), F.col("number").isNotNull())
        .when(column_name == "fl_date", parse_date("text").isNotNull())
        .otherwise(text.isNotNull())
    )
    checks = {
        "missing_count": text.isNull(),
        "unparsable_count": text.isNotNull() & ~is_valid,
        "valid_count": is_valid,
    }
    return value_counts.groupBy("column_name").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(metric)
            for metric, condition in checks.items()
        ),
        F.count(text).alias("distinct_values"),
        F.max(F.length(text)).alias("max_length"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def reconcile_uploads(
    events: DataFrame, bronze: DataFrame, csv_drops: DataFrame
) -> DataFrame:
    """Reconcile each upload's notification events with landed data as 'matched', 'not_announced' or 'not_landed'."""
    event_stats = (
        events.dropna(subset="upload_id")
        .groupBy("upload_id")
        .agg(
            F.count_distinct("event_id").alias("notices"),
            F.min("event_time").alias("first_notice_at"),
        )
    )
    bronze_counts = bronze.groupBy("upload_id").agg(F.count("*").alias("bronze_rows"))
    csv_uploads = csv_drops.select("upload_id", F.lit(True).alias("has_drop"))
    outcome = (
        F.when(F.col("notices") == 0, "not_announced")
        .when((F.col("bronze_rows") > 0) | F.col("has_drop"), "matched")
        .otherwise("not_landed")
    )
    return (
        event_stats.unionByName(bronze_counts, allowMissingColumns=True)
        .unionByName(csv_uploads, allowMissingColumns=True)
        .groupBy("upload_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("notices", "first_notice_at", "bronze_rows", "has_drop")
            )
        )
        .fillna({"notices": 0, "bronze_rows": 0, "has_drop": False})
        .withColumn("outcome", outcome)
    )


def find_duplicate_uploads(csv_drops: DataFrame) -> DataFrame:
    """Find file contents uploaded more than once, with the first upload and redundant byte count for each.

    Each duplicate triggers a run that is either a no-op or overwrites corrections with stale values.
    Files are compared by SHA-256 hash to avoid shuffling their contents.
    """
    first_upload = F.min(F.struct("uploaded_at", "upload_id"))
    return (
        csv_drops.groupBy(F.sha2("body", 256).alias("content_hash"))
        .agg(
            first_upload["upload_id"].alias("first_upload_id"),
            first_upload["uploaded_at"].alias("first_uploaded_at"),
            F.max("uploaded_at").alias("last_uploaded_at"),
            F.count("*").alias("uploads"),
            ((F.count("*") - 1) * F.max(F.octet_length("body"))).alias(
                "repeated_bytes"
            ),
        )
        .filter(F.col("uploads") > 1)
    )
