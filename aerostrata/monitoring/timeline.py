"""Timeline reports on runs and uploads. Each uses a single sweep-line pass to avoid a self-join.

``runs`` is the output of ``aerostrata.monitoring.runs.get_current_runs``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.times import seconds_between
from aerostrata.monitoring.runs import RUN_KEY
from aerostrata.operators.running import with_reverse_running_totals
from aerostrata.sources.audit_log import FAILED, SUCCEEDED


def get_upload_triggers(events: DataFrame) -> DataFrame:
    """Return the deduplicated upload events that trigger a refresh: those for non-empty CSV files in bronze."""
    object_key = F.col("detail.object_key")
    return (
        events.filter(
            (F.col("detail.size_bytes") > 0)
            & object_key.startswith("bronze/")
            & object_key.endswith(".csv")
        )
        .select(
            "event_id", "event_time", "workflow_name", "upload_id", "detail.size_bytes"
        )
        .dropDuplicates(["event_id"])
    )


def find_outages(runs: DataFrame) -> DataFrame:
    """Find sequences of consecutive failed runs per workflow, with the time to the next success, if any.

    Failures belong to the same outage if they share the same next successful run.
    """
    finished_runs = runs.filter(F.col("status").isin(SUCCEEDED, FAILED))
    audit_entry = F.struct("event_time", "entry_id", "run_id")
    runs_with_recovery = with_reverse_running_totals(
        finished_runs.select(*RUN_KEY, "status", "event_time", "entry_id"),
        key="workflow_name",
        order=["event_time", "entry_id"],
        totals={"recovery": (F.min, F.when(_is_successful(), audit_entry))},
    )
    return (
        runs_with_recovery.filter(F.col("status") == FAILED)
        .groupBy("workflow_name", "recovery")
        .agg(F.min(audit_entry).alias("first"), F.count("*").alias("failed_runs"))
        .select(
            "workflow_name",
            F.col("first.run_id").alias("first_run_id"),
            F.col("first.event_time").alias("began_at"),
            "failed_runs",
            F.col("recovery.event_time").alias("recovered_at"),
            seconds_between("first.event_time", "recovery.event_time").alias(
                "recovery_seconds"
            ),
        )
    )


def find_overlapping_runs(runs: DataFrame) -> DataFrame:
    """Find runs that wrote to the same output path concurrently.

    A run is ``overtaken`` if a successful run started after it and ended before it; the slower run may then
    have overwritten newer results. The overlap count is the number of other runs that end after this run starts,
    minus those that start at or after its end, so two running counts replace a pairwise comparison.
    """
    is_start = F.col("is_start")
    endpoints = (
        runs.filter(F.col("end_time") > F.col("start_time"))
        .withColumn("is_start", F.explode(F.lit([True, False])))
        .withColumn(
            "moment", F.when(is_start, F.col("start_time")).otherwise(F.col("end_time"))
        )
        .select(*RUN_KEY, "output_path", "status", "moment", "is_start", "end_time")
    )
    # On timestamp ties, sort ends before starts (back-to-back runs do not overlap), then shorter runs first.
    endpoints_with_totals = with_reverse_running_totals(
        endpoints,
        key="output_path",
        order=["moment", "is_start", "end_time", *RUN_KEY],
        totals={
            "later_ends": (F.sum, (~is_start).cast("bigint")),
            "later_starts": (F.sum, is_start.cast("bigint")),
            "quickest_success": (
                F.min,
                F.when(is_start & _is_successful(), F.col("end_time")),
            ),
        },
    )
    overlap_delta = F.when(is_start, F.col("later_ends") - 1).otherwise(
        -F.col("later_starts")
    )
    is_overtaken = is_start & (F.col("quickest_success") < F.col("end_time"))
    return (
        endpoints_with_totals.groupBy(*RUN_KEY, "output_path")
        .agg(
            F.sum(overlap_delta).alias("overlap_count"),
            (F.count_if(is_overtaken) > 0).alias("overtaken"),
        )
        .filter(F.col("overlap_count") > 0)
    )


def compute_publication_latency(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the time from each upload to the earliest completion of a successful run started at or after it."""
    successful_runs = (
        runs.filter(_is_successful())
        .dropna(subset=["start_time", "end_time"])
        .select(
            "workflow_name",
            F.col("start_time").alias("event_time"),
            F.struct("end_time", "run_id").alias("run"),
        )
    )
    timeline = (
        get_upload_triggers(events)
        .drop("size_bytes")
        .unionByName(successful_runs, allowMissingColumns=True)
    )
    timeline_with_publisher = with_reverse_running_totals(
        timeline.withColumn("is_run", F.col("run").isNotNull()),
        key="workflow_name",
        order=["event_time", "is_run", "event_id", "run"],
        totals={"publisher": (F.min, F.col("run"))},
    )
    return timeline_with_publisher.filter(~F.col("is_run")).select(
        "event_id",
        "workflow_name",
        "upload_id",
        "publisher.run_id",
        F.col("publisher.end_time").alias("published_at"),
        seconds_between("event_time", "publisher.end_time").alias("latency_seconds"),
    )


def _is_successful() -> Column:
    return F.col("status") == SUCCEEDED
