"""Streaming upload monitoring: per-upload data quality metrics and sessionized refresh requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostrata.functions.times import WEEK_SECONDS, period_number, seconds_between
from aerostrata.jobs.merge import merge_into
from aerostrata.monitoring.timeline import get_upload_triggers
from aerostrata.operators.cleaning import add_provenance, has_complete_key, cast_fields
from aerostrata.operators.expectations import (
    FAIL,
    LOAD_RULE_FIELDS,
    WARN,
    has_violations,
    violation_counts,
)
from aerostrata.quality.revisions import LATE_AFTER_DAYS
from aerostrata.schema import DATE, FLIGHT_KEY, LONG, STRING, TIMESTAMP, build_schema
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.scratch import Staged
from aerostrata.streaming.runner import Progress, start_foreach_batch, start_upserts

UPLOAD_QUALITY_SCHEMA = build_schema(
    upload_id=LONG,
    rows_seen=LONG,
    incomplete_rows=LONG,
    negative_distance=LONG,
    cancelled_with_air_time=LONG,
    late_rows=LONG,
    first_fl_date=DATE,
    last_fl_date=DATE,
    alert=STRING,
)
REFRESH_REQUESTS_SCHEMA = build_schema(
    workflow_name=STRING,
    first_event_at=TIMESTAMP,
    last_event_at=TIMESTAMP,
    triggers=LONG,
    total_bytes=LONG,
)

# Consecutive uploads within this gap belong to the same session and share one refresh.
SESSION_GAP_SECONDS = 600

# Upload IDs per partition of the quality table. Nearby IDs arrive together, so they are partitioned by range.
_UPLOADS_PER_BLOCK = 1 << 10

# Sentinel partition for sessions near a week boundary, which may span several weeks. Never a real week number.
_CROSS_WEEK_PARTITION = 999_999_999


def start_upload_quality(
    raw: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Start a stream that upserts violation counts and an ``alert`` level for each upload.

    The table at ``path`` follows ``UPLOAD_QUALITY_SCHEMA``.
    """
    ingest_lag_days = F.datediff("ingest_date", "fl_date")
    alert = (
        F.when(has_violations(FAIL), "error")
        .when(has_violations(WARN), "warn")
        .otherwise("ok")
    )
    metrics = (
        add_provenance(cast_fields(raw, (*FLIGHT_KEY, *LOAD_RULE_FIELDS)))
        .groupBy("upload_id")
        .agg(
            F.count("*").alias("rows_seen"),
            F.count_if(~has_complete_key()).alias("incomplete_rows"),
            *(count.alias(name) for name, count in violation_counts().items()),
            F.count_if(ingest_lag_days > LATE_AFTER_DAYS).alias("late_rows"),
            F.min("fl_date").alias("first_fl_date"),
            F.max("fl_date").alias("last_fl_date"),
        )
        .withColumns(
            {"alert": alert, "block": F.floor(F.col("upload_id") / _UPLOADS_PER_BLOCK)}
        )
    )
    return start_upserts(
        metrics,
        progress,
        ParquetTable(raw.sparkSession, path, ("block",), ("upload_id",)),
    )


def start_refresh_requests(
    events: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Start a stream that maintains one refresh request per workflow and upload session.

    The table at ``path`` follows ``REFRESH_REQUESTS_SCHEMA``.

    Deduplicated events are stored under the checkpoint path, partitioned by week. Each micro-batch recomputes
    sessions only for the affected weeks, which lets a late event merge two sessions. Partial sessions near a week
    boundary (at most two per workflow and week) are stored separately and then merged across weeks.
    """
    spark = events.sparkSession
    events_table = ParquetTable(
        spark, f"{progress.checkpoint_path}/notices", ("week",), ("event_id",)
    )
    boundary_table = ParquetTable(spark, f"{progress.checkpoint_path}/edges", ("week",))
    requests_table = ParquetTable(spark, path, ("week",))
    padded_start = F.unix_seconds("first_event_at") - SESSION_GAP_SECONDS
    padded_end = F.unix_seconds("last_event_at") + SESSION_GAP_SECONDS
    near_boundary = F.floor(padded_start / WEEK_SECONDS) != F.floor(
        padded_end / WEEK_SECONDS
    )

    def write_sessions(affected_events: DataFrame) -> None:
        with Staged(
            _sessionize(_aggregate_time_buckets(affected_events)),
            {"weeks": requests_table.partition_set()},
        ) as staged:
            boundary_table.overwrite_partitions(staged.rows.filter(near_boundary))
            cross_week_sessions = _sessionize(
                boundary_table.read(staged.rows.schema).withColumn(
                    "week", F.lit(_CROSS_WEEK_PARTITION)
                )
            )
            weeks = [tuple(week) for week in staged.metrics["weeks"]]
            requests_table.replace_partitions(
                weeks,
                staged.rows.filter(~near_boundary).unionByName(cross_week_sessions),
            )

    def process_batch(batch: DataFrame) -> None:
        triggers = get_upload_triggers(batch).withColumn(
            "week", period_number("event_time", WEEK_SECONDS)
        )
        merge_into(
            events_table,
            triggers,
            lambda existing, new: existing.unionByName(new).dropDuplicates(
                ["event_id"]
            ),
            write_sessions,
        )

    return start_foreach_batch(events, progress, process_batch)


def _aggregate_time_buckets(events: DataFrame) -> DataFrame:
    """Pre-aggregate events into buckets one session gap wide, giving at most 1,008 rows per workflow and week."""
    return events.groupBy(
        "week", "workflow_name", period_number("event_time", SESSION_GAP_SECONDS)
    ).agg(
        F.min("event_time").alias("first_event_at"),
        F.max("event_time").alias("last_event_at"),
        F.count("*").alias("triggers"),
        F.sum("size_bytes").alias("total_bytes"),
    )


def _sessionize(partial_sessions: DataFrame) -> DataFrame:
    """Merge consecutive partial sessions that are within the session gap, per workflow and week."""
    window = Window.partitionBy("week", "workflow_name").orderBy("first_event_at")
    gap_seconds = seconds_between(F.lag("last_event_at").over(window), "first_event_at")
    return (
        partial_sessions.withColumn("opens_burst", gap_seconds > SESSION_GAP_SECONDS)
        .withColumn("burst", F.count_if("opens_burst").over(window))
        .groupBy("week", "workflow_name", "burst")
        .agg(
            F.min("first_event_at").alias("first_event_at"),
            F.max("last_event_at").alias("last_event_at"),
            F.sum("triggers").alias("triggers"),
            F.sum("total_bytes").alias("total_bytes"),
        )
        .drop("burst")
    )
