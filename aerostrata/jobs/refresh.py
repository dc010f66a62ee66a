"""Refresh the lake from bronze to gold as one audited run."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aerostrata.errors import LakeError
from aerostrata.jobs.gold import GoldReport, build_gold, refresh_gold
from aerostrata.jobs.silver import (
    LoadOptions,
    LoadReport,
    MergeReport,
    build_silver,
    merge_latest_records,
    publish_silver,
    upsert_silver,
)
from aerostrata.plans.drops import extract_flights
from aerostrata.schema import SILVER
from aerostrata.sources.audit_log import GOLD_JOB, SILVER_JOB, Attempt, RunLog, now
from aerostrata.sources.bronze import read_bronze
from aerostrata.sources.lake import Lake
from aerostrata.sources.silver import silver_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Run settings: the workflow name for the audit log, the retry policy and the silver load options."""

    workflow_name: str = "flights"
    retries: int = 1
    retry_wait_seconds: float = 60
    load: LoadOptions = LoadOptions()


class RunFailed(LakeError):
    """Raised when a job exhausts its retries, after the run's FAILED record has been written."""

    def __init__(self, run: RunLog):
        self.run = run
        last_attempt = run.attempts[-1]
        super().__init__(
            f"run {run.run_id} failed in {last_attempt.job_name}: {last_attempt.error}"
        )


_Job = Callable[[], LoadReport | MergeReport | GoldReport]


def refresh_lake(
    spark: SparkSession, lake: Lake, options: RunOptions = RunOptions()
) -> RunLog:
    """Run a full refresh: rebuild silver from all of bronze, then gold from silver."""
    silver_job = partial(build_silver, spark, lake.bronze, lake.silver, options.load)
    return _run_pipeline(
        spark,
        lake,
        options,
        silver_job,
        partial(build_gold, spark, lake.silver, lake.gold),
    )


def refresh_from_drops(
    drops: DataFrame, lake: Lake, options: RunOptions = RunOptions()
) -> RunLog:
    """Rebuild silver and gold from all loadable files. Nothing is quarantined, so one invalid row fails the run."""
    spark = drops.sparkSession
    silver_job = partial(
        publish_silver, extract_flights(drops), lake.silver, options.load
    )
    return _run_pipeline(
        spark,
        lake,
        options,
        silver_job,
        partial(build_gold, spark, lake.silver, lake.gold),
    )


def refresh_incrementally(
    spark: SparkSession,
    read_rows: Callable[[], DataFrame],
    lake: Lake,
    options: RunOptions = RunOptions(),
) -> RunLog:
    """Merge newly landed raw rows, matching the result of ``refresh_lake`` but processing only the affected days.

    ``read_rows`` is called inside the run, so that an unreadable file is audited like any other failure.
    """

    def merge() -> MergeReport:
        return merge_latest_records(spark, read_rows(), lake.silver, options.load)

    return _run_pipeline(
        spark,
        lake,
        options,
        merge,
        partial(refresh_gold, spark, lake.silver, lake.gold),
    )


def apply_corrections(
    spark: SparkSession, path: str, lake: Lake, options: RunOptions = RunOptions()
) -> RunLog:
    """Upsert the CSV files under ``path``, replacing existing flights regardless of recency, and refresh gold."""

    def upsert() -> MergeReport:
        raw = read_bronze(spark, path, options.load.layout, with_source=True)
        return upsert_silver(spark, raw, lake.silver, options.load)

    gold_job = partial(refresh_gold, spark, lake.silver, lake.gold)
    return _run_pipeline(spark, replace(lake, bronze=path), options, upsert, gold_job)


def run_audited_upsert(
    raw: DataFrame, lake: Lake, options: RunOptions = RunOptions()
) -> RunLog:
    """Upsert raw rows into silver without refreshing gold. The final audit record accounts for every row."""
    spark = raw.sparkSession
    return _run_pipeline(
        spark,
        lake,
        options,
        partial(upsert_silver, spark, raw, lake.silver, options.load),
    )


def _run_pipeline(
    spark: SparkSession, lake: Lake, options: RunOptions, *jobs: _Job
) -> RunLog:
    """Run the silver job, followed by the gold job if one is given."""
    run = RunLog(spark, lake.audit, options.workflow_name, lake.bronze, lake.gold)
    run.record_start()
    succeeded = all(
        _run_job_with_retries(run, name, job, options)
        for name, job in zip((SILVER_JOB, GOLD_JOB), jobs)
    )
    if run.counts:
        run.counts["silver_rows"] = (
            silver_table(spark, lake.silver).read(SILVER).count()
        )
    run.record_end()
    if not succeeded:
        raise RunFailed(run) from run.attempts[-1].error
    return run


def _run_job_with_retries(
    run: RunLog, name: str, job: _Job, options: RunOptions
) -> bool:
    """Run a job with retries and return whether it succeeded. Every attempt is recorded in the run log."""
    for attempt_no in range(1, options.retries + 2):
        if attempt_no > 1:
            logger.warning("trying %s again in %g s", name, options.retry_wait_seconds)
            time.sleep(options.retry_wait_seconds)
        started_at = now()
        try:
            report = job()
        except Exception as error:
            logger.error("%s failed: %s", name, error)
            run.attempts.append(
                Attempt(name, attempt_no, started_at, now(), error=error)
            )
        else:
            run.attempts.append(
                Attempt(
                    name,
                    attempt_no,
                    started_at,
                    now(),
                    report.rows_read,
                    report.rows_written,
                )
            )
            if isinstance(report, MergeReport):
                run.counts = report.counts()
            return True
    return False
