"""Operational reports over the tables in a data directory, such as a lake's audit directory."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.monitoring import attempts, runs, storage, timeline
from aerostrata.sources.publishing import publish
from aerostrata.sources.tables import read_table


def _read_current_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.get_current_runs(read_table(spark, data_dir, "run_audit"))


def run_audit_latest(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Publish and return the latest audit record for each run."""
    return publish(
        runs.build_run_status(read_table(spark, data_dir, "run_audit")), output_path
    )


def run_audit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize run counts, percentages and durations by workflow and status."""
    return runs.summarize_run_status(_read_current_runs(spark, data_dir))


def run_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize failed runs by error type and failing job."""
    return runs.summarize_failure_causes(_read_current_runs(spark, data_dir))


def failure_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequences of consecutive failed runs and their time to recovery."""
    return timeline.find_outages(_read_current_runs(spark, data_dir))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that wrote to the same output path concurrently."""
    return timeline.find_overlapping_runs(_read_current_runs(spark, data_dir))


def upload_to_gold_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from each upload to its publication in the gold layer."""
    return timeline.compute_publication_latency(
        read_table(spark, data_dir, "upload_events"),
        _read_current_runs(spark, data_dir),
    )


def job_attempt_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily attempts, failures, retries and durations for each job."""
    return attempts.compute_daily_metrics(read_table(spark, data_dir, "job_attempts"))


def silent_success_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs reported as successful in which a job processed no data."""
    return attempts.find_silent_successes(
        _read_current_runs(spark, data_dir), read_table(spark, data_dir, "job_attempts")
    )


def small_files_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report small files in silver per workflow and month, with the target file count after compaction."""
    return storage.small_files(read_table(spark, data_dir, "lake_objects"))


def partition_pruning_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the partition pruning savings for a single-day query under daily and monthly partitioning."""
    return storage.compute_pruning_savings(read_table(spark, data_dir, "lake_objects"))


def split_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find day partitions whose files are split across inconsistently named directories."""
    return storage.find_split_partitions(read_table(spark, data_dir, "lake_objects"))


def storage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each workflow's storage usage, separating data from failed-write leftovers, markers and empty files."""
    return storage.build_inventory(read_table(spark, data_dir, "lake_objects"))
