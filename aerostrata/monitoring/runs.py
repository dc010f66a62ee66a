"""Run status reports derived from the audit log (the ``run_audit`` table)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.json_text import extract_string_field
from aerostrata.functions.measures import percent
from aerostrata.functions.parsing import parse_utc_timestamp
from aerostrata.functions.times import seconds_between
from aerostrata.operators.dedup import keep_first_per_key
from aerostrata.sources.audit_log import FAILED

RUN_KEY = ("workflow_name", "run_id")


def get_current_runs(audit: DataFrame) -> DataFrame:
    """Return the latest audit entry for each run, with parsed start and end timestamps and ``duration_seconds``."""
    return (
        keep_first_per_key(audit, RUN_KEY, [F.desc("event_time"), F.desc("entry_id")])
        .withColumns(
            {name: parse_utc_timestamp(name) for name in ("start_time", "end_time")}
        )
        .withColumn("duration_seconds", seconds_between("start_time", "end_time"))
    )


def build_run_status(audit: DataFrame) -> DataFrame:
    """Build the current-status table: one record per run, with its count of distinct audit entries."""
    entry_counts = audit.groupBy(*RUN_KEY).agg(
        F.count_distinct("entry_id").alias("entries")
    )
    return (
        get_current_runs(audit)
        .join(entry_counts, list(RUN_KEY))
        .select(
            *RUN_KEY,
            "status",
            "event_time",
            "start_time",
            "end_time",
            "duration_seconds",
            "input_path",
            "output_path",
            "error_message",
            "entries",
        )
    )


def summarize_run_status(runs: DataFrame) -> DataFrame:
    """Summarize run count, percentage of the workflow's runs and durations per workflow and status."""
    share_pct = percent("runs", F.sum("runs").over(Window.partitionBy("workflow_name")))
    duration_aggs = {
        "timed_runs": F.count,
        "avg_duration_seconds": F.avg,
        "max_duration_seconds": F.max,
    }
    return (
        runs.groupBy("workflow_name", "status")
        .agg(
            F.count("*").alias("runs"),
            *(
                agg_fn("duration_seconds").alias(name)
                for name, agg_fn in duration_aggs.items()
            ),
        )
        .select(
            "workflow_name",
            "status",
            "runs",
            share_pct.alias("share_pct"),
            *duration_aggs,
        )
    )


def summarize_failure_causes(runs: DataFrame) -> DataFrame:
    """Summarize failed runs by error type and job. Truncated or malformed messages are reported as 'unreadable'."""
    message = F.col("error_message")
    return (
        runs.filter(F.col("status") == FAILED)
        .withColumns(
            {
                "error_type": extract_string_field(message, "Error"),
                "cause": extract_string_field(message, "Cause"),
            }
        )
        .withColumn("job_name", extract_string_field(F.col("cause"), "JobName"))
        .fillna({"error_type": "unreadable", "job_name": "unknown"})
        .groupBy("error_type", "job_name")
        .agg(
            F.count("*").alias("failed_runs"),
            F.count_distinct("workflow_name").alias("workflows"),
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )
