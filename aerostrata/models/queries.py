"""Model entry points that fit on the ``silver_flights`` table of a data directory.

Models and evaluation reports are saved under ``output_path``, which defaults to a new directory in the shared
scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerostrata.models import (
    DEFAULT_CUTOFF,
    airport_clusters,
    anomalies,
    forecast,
    regression,
)
from aerostrata.models.timetable_risk import CANCELLATION, LATE_ARRIVAL, train_and_test
from aerostrata.sources.scratch import new_scratch_path
from aerostrata.sources.tables import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_flights")


def arrival_delay_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay, taxi time and distance for each airline."""
    return regression.fit_arrival_delay_models(_read_silver(spark, data_dir))


def late_arrival_classifier(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each held-out flight arrives at least 15 minutes late."""
    path = output_path or new_scratch_path(spark, "late-arrival-model")
    return train_and_test(_read_silver(spark, data_dir), LATE_ARRIVAL, cutoff, path)


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each held-out flight is cancelled."""
    path = output_path or new_scratch_path(spark, "cancellation-model")
    return train_and_test(_read_silver(spark, data_dir), CANCELLATION, cutoff, path)


def airport_delay_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their mix of delay causes."""
    return airport_clusters.cluster_airports(_read_silver(spark, data_dir))


def daily_delay_forecast(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return day-ahead forecasts of each airport's mean departure delay alongside the actual values."""
    return forecast.backtest(
        _read_silver(spark, data_dir),
        cutoff,
        output_path or new_scratch_path(spark, "forecast"),
    )


def flight_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each flight by its deviation from the baseline for its route."""
    silver = _read_silver(spark, data_dir)
    return anomalies.score_flights(silver, anomalies.fit_baselines(silver))
