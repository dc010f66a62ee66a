"""Reports on individual job attempts (the ``job_attempts`` table)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import weighted_mean
from aerostrata.functions.times import seconds_between, utc_date
from aerostrata.monitoring.runs import RUN_KEY
from aerostrata.operators.dedup import keep_first_per_key
from aerostrata.operators.percentiles import nearest_rank, get_values_at_ranks
from aerostrata.sources.audit_log import FAILED, GOLD_JOB, SILVER_JOB, SUCCEEDED
from aerostrata.sources.scratch import materialize


def compute_daily_metrics(attempts: DataFrame) -> DataFrame:
    """Compute attempts, failures, retries, successful retries, and mean and p95 duration per job and UTC day."""
    keys = ["job_name", "start_date"]
    state = F.col("job_state")
    is_retry = F.col("attempt_no") > 1
    duration = F.when(
        F.col("ended_at") >= F.col("started_at"),
        seconds_between("started_at", "ended_at"),
    )
    counts = {
        "attempts": F.count("*"),
        "failures": F.count_if(state.isin(FAILED, "TIMEOUT")),
        "retries": F.count_if(is_retry),
        "rescued": F.count_if(is_retry & (state == SUCCEEDED)),
    }
    histogram = materialize(
        attempts.withColumns(
            {"start_date": utc_date("started_at"), "seconds": duration}
        )
        .groupBy(*keys, "seconds")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    totals = histogram.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in counts),
        weighted_mean("seconds", "attempts").alias("avg_seconds")
    )
    p95_durations = get_values_at_ranks(
        histogram, keys, "seconds", "attempts", {"p95_seconds": nearest_rank(95)}
    )
    return totals.join(p95_durations, keys, "left")


def find_silent_successes(runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find no-op jobs in successful runs, with the reason: 'no_attempt', 'empty_script' or 'no_rows_written'."""
    job_key = [*RUN_KEY, "job_name"]
    expected_jobs = runs.filter(F.col("status") == SUCCEEDED).select(
        *RUN_KEY, F.explode(F.lit([SILVER_JOB, GOLD_JOB])).alias("job_name")
    )
    successful_attempts = attempts.filter(F.col("job_state") == SUCCEEDED)
    last_success = keep_first_per_key(
        successful_attempts, job_key, [F.desc("started_at"), F.desc("attempt_id")]
    )
    reason = (
        F.when(F.col("attempt_id").isNull(), "no_attempt")
        .when(F.col("script_bytes") == 0, "empty_script")
        .when(F.col("metrics.rows_written") == 0, "no_rows_written")
    )
    flagged = expected_jobs.join(last_success, job_key, "left").select(
        *job_key, "attempt_id", reason.alias("reason")
    )
    return flagged.dropna(subset="reason")
