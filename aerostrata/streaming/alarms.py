"""Generate alarms from the audit log stream and write them to tables. Notification is left to consumers."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostrata.functions.parsing import parse_utc_timestamp
from aerostrata.functions.times import (
    WEEK_SECONDS,
    minute_start,
    period_number,
    utc_date,
)
from aerostrata.jobs.merge import rewrite_partitions, read_partitions_for_rewrite
from aerostrata.monitoring.runs import RUN_KEY
from aerostrata.operators.dedup import replace_by_key
from aerostrata.operators.layout import bucket_id
from aerostrata.schema import LONG, PARTITION_GRAINS, STRING, TIMESTAMP, build_schema
from aerostrata.sources.audit_log import FAILED, RUNNING, SUCCEEDED
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.scratch import Staged
from aerostrata.streaming.runner import Progress, start_foreach_batch, start_upserts

FAILURE_ALARMS_SCHEMA = build_schema(
    workflow_name=STRING,
    minute_start=TIMESTAMP,
    failed_runs=LONG,
    first_run_id=STRING,
    error_message=STRING,
)
OVERDUE_RUNS_SCHEMA = build_schema(
    workflow_name=STRING,
    run_id=STRING,
    started_at=TIMESTAMP,
    finished_at=TIMESTAMP,
    final_status=STRING,
)

RUN_DEADLINE_MINUTES = 60


def start_failure_alarms(
    audit_df: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain a ``FAILURE_ALARMS_SCHEMA`` table at ``path``: one alarm per workflow and minute with a failure.

    Streaming aggregations do not support distinct counts, so the query stores each run's first failure per minute
    and recomputes the alarms from those rows for the months affected by each micro-batch.
    """
    spark = audit_df.sparkSession
    partition_columns = PARTITION_GRAINS["month"]
    group_keys = ("workflow_name", "minute_start")
    event_date = utc_date("minute_start")
    failed_runs_df = (
        audit_df.filter(F.col("status") == FAILED)
        .withColumn("minute_start", minute_start("event_time"))
        .groupBy(*group_keys, "run_id")
        .agg(
            F.min(F.struct("event_time", "entry_id", "run_id", "error_message")).alias(
                "entry"
            )
        )
        .withColumns({"year": F.year(event_date), "month": F.month(event_date)})
    )

    def write_alarms(affected_months_df: DataFrame) -> None:
        alarms_df = affected_months_df.groupBy(*partition_columns, *group_keys).agg(
            F.count("*").alias("failed_runs"),
            F.min("entry")["run_id"].alias("first_run_id"),
            F.min("entry")["error_message"].alias("error_message"),
        )
        ParquetTable(spark, path, partition_columns).overwrite_partitions(alarms_df)

    failed_runs_table = ParquetTable(
        spark,
        f"{progress.checkpoint_path}/failed_runs",
        partition_columns,
        (*group_keys, "run_id"),
    )
    return start_upserts(
        failed_runs_df, progress, failed_runs_table, afterwards=write_alarms
    )


def start_overdue_runs(
    audit_df: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain an ``OVERDUE_RUNS_SCHEMA`` table at ``path``: runs with no terminal status by their deadline.

    Deadlines are checked against the maximum event time seen. The state store holds each run's earliest start and end
    events, regardless of arrival order. A tracking table holds unfinished and late runs, partitioned by the week in
    their run ID. Each micro-batch processes only the weeks it changed and those with a pending deadline.
    """
    status = F.col("status")
    end_event = F.when(
        status.isin(SUCCEEDED, FAILED), F.struct("event_time", "entry_id", "status")
    )
    runs_df = (
        audit_df.groupBy(*RUN_KEY)
        .agg(
            F.min(F.when(status == RUNNING, F.col("event_time"))).alias("started_at"),
            F.min(end_event)["event_time"].alias("finished_at"),
            F.min(end_event)["status"].alias("final_status"),
            F.max(F.unix_micros("event_time")).alias("clock"),
        )
        .withColumn("week", _week_of_run())
    )
    spark = audit_df.sparkSession
    tracking_table = ParquetTable(
        spark, f"{progress.checkpoint_path}/watched_runs", ("week",), RUN_KEY
    )
    finished_micros = F.unix_micros("finished_at")

    def process_batch(batch_df: DataFrame) -> None:
        previous_state = json.loads(
            tracking_table.note("clock") or '{"clock": null, "waiting": []}'
        )
        max_event_time = F.greatest(F.max("clock"), F.lit(previous_state["clock"]))
        with Staged(
            batch_df, {"clock": max_event_time, "weeks": tracking_table.partition_set()}
        ) as changes:
            if not changes.row_count:
                return
            weeks = sorted(
                set(map(tuple, [*changes.metrics["weeks"], *previous_state["waiting"]]))
            )
            is_overdue = _is_past_deadline(
                F.coalesce(finished_micros, F.lit(changes.metrics["clock"]))
            )
            merged_df = replace_by_key(
                read_partitions_for_rewrite(tracking_table, weeks, batch_df.schema),
                changes.rows,
                RUN_KEY,
            )
            pending_weeks_metric = {
                "waiting": F.collect_set(F.when(~is_overdue, F.array("week")))
            }
            with rewrite_partitions(
                tracking_table,
                weeks,
                merged_df.filter(finished_micros.isNull() | is_overdue),
                metrics=pending_weeks_metric,
            ) as tracked_runs:
                overdue_df = tracked_runs.rows.filter(is_overdue).select(
                    *OVERDUE_RUNS_SCHEMA.names, "week"
                )
                ParquetTable(spark, path, ("week",)).replace_partitions(
                    weeks, overdue_df
                )
        tracking_table.set_note(
            "clock",
            json.dumps(
                {
                    "clock": changes.metrics["clock"],
                    "waiting": tracked_runs.metrics["waiting"],
                }
            ),
        )

    return start_foreach_batch(runs_df, progress, process_batch, output_mode="update")


def _week_of_run() -> Column:
    """Derive the week from the run ID, which is its start time. Other IDs are bucketed into negative week numbers."""
    return F.coalesce(
        period_number(parse_utc_timestamp("run_id"), WEEK_SECONDS),
        -1 - bucket_id(F.col("run_id")),
    )


def _is_past_deadline(timestamp_micros: Column) -> Column:
    return (
        timestamp_micros - F.unix_micros("started_at")
        > RUN_DEADLINE_MINUTES * 60_000_000
    )
