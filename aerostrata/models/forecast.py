"""Forecast each airport's mean departure delay one day ahead.

A single linear model covers all airports. Its features are the airport's historical mean, rolling means for the
airport and the whole network, and weekday and month averages. Daily means are right-skewed, so the model is
fitted with Huber loss to predict a typical day and limit the influence of outliers.
"""

import logging
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerostrata.functions.measures import known, weighted_mean
from aerostrata.sources.publishing import publish
from aerostrata.sources.scratch import Staged

logger = logging.getLogger(__name__)

# Minimum number of days with data before the cutoff required to forecast an airport.
MIN_HISTORY_DAYS = 30

_ROLLING_WINDOW_DAYS = (1, 7, 28)

# Pseudo-count of flights used to shrink rolling means towards the airport's baseline.
_PRIOR_FLIGHTS = 10

# Keep the Huber loss close to absolute error; Spark requires epsilon > 1.
_HUBER_EPSILON = 1.05

_FEATURES = [
    "baseline_delay",
    "thin_baseline",
    "weekday_level",
    "month_level",
    *(
        f"{scope}_{days}d"
        for scope in ("airport", "network")
        for days in _ROLLING_WINDOW_DAYS
    ),
]


def backtest(silver: DataFrame, cutoff: date, path: str) -> DataFrame:
    """Train on days before ``cutoff`` and produce a one-day-ahead forecast for each remaining day.

    ``baseline_delay`` is the naive benchmark: the unweighted mean of the airport's daily delays before the cutoff.
    Writes the ``forecasts`` and ``errors`` of both the model and the baseline under ``path``.
    """
    delay = known("dep_delay")
    is_train = F.col("fl_date") < cutoff
    daily_delays = (
        silver.filter(delay.isNotNull())
        .groupBy("origin", "fl_date")
        .agg(
            F.count("*").alias("flights"),
            F.sum(delay).alias("minutes"),
            F.avg(delay).alias("actual_delay"),
        )
    )
    with Staged(daily_delays) as staged_delays, Staged(
        _with_features(staged_delays.rows, is_train)
    ) as examples:
        vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
            examples.rows
        )
        if examples.row_count:
            regression = LinearRegression(
                labelCol="actual_delay",
                predictionCol="forecast_delay",
                weightCol="flights",
                loss="huber",
                epsilon=_HUBER_EPSILON,
            )
            predictions = regression.fit(vectors.filter(is_train)).transform(
                vectors.filter(~is_train)
            )
        else:
            predictions = vectors.withColumn("forecast_delay", F.col("baseline_delay"))
        columns = [
            "origin",
            "fl_date",
            "flights",
            "actual_delay",
            "baseline_delay",
            "forecast_delay",
        ]
        forecasts = publish(predictions.select(*columns), f"{path}/forecasts")
    metrics = publish(evaluate_forecasts(forecasts), f"{path}/errors").first()
    logger.info("daily delay forecasts from %s: %s", cutoff, metrics.asDict())
    return forecasts


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the flight-weighted mean absolute error (MAE) of the forecast and the baseline."""
    actual = F.col("actual_delay")
    errors = {
        f"{name}_error": F.abs(F.col(f"{name}_delay") - actual)
        for name in ("forecast", "baseline")
    }
    return forecasts.withColumns(errors).agg(
        F.count("*").alias("airport_days"),
        *(weighted_mean(name, "flights").alias(name) for name in errors),
    )


def _with_features(daily_delays: DataFrame, is_train: Column) -> DataFrame:
    """Add features using only the training period and the days preceding each row, to avoid test data leakage."""
    airport_window = Window.partitionBy("origin")
    baseline = F.col("baseline_delay")
    excess_minutes = F.col("minutes") - F.col("flights") * baseline

    def rolling_excess_delay(days: int) -> Column:
        window = _trailing_window(airport_window, days)
        return F.coalesce(
            F.sum(excess_minutes).over(window)
            / (F.sum("flights").over(window) + _PRIOR_FLIGHTS),
            F.lit(0.0),
        )

    airport_features = (
        daily_delays.withColumns(
            {
                "history_days": F.count_if(is_train).over(airport_window),
                "baseline_delay": F.avg(F.when(is_train, F.col("actual_delay"))).over(
                    airport_window
                ),
                "usual_flights": F.avg(F.when(is_train, F.col("flights"))).over(
                    airport_window
                ),
            }
        )
        .filter(F.col("history_days") >= MIN_HISTORY_DAYS)
        # With fewer flights per day, the typical daily mean falls further below the long-run mean.
        .withColumn("thin_baseline", baseline / F.sqrt("usual_flights"))
        .withColumns(
            {
                f"airport_{days}d": rolling_excess_delay(days)
                for days in _ROLLING_WINDOW_DAYS
            }
        )
    )
    return airport_features.join(
        _compute_network_mean_delays(daily_delays, is_train), "fl_date"
    )


def _compute_network_mean_delays(
    daily_delays: DataFrame, is_train: Column
) -> DataFrame:
    """Compute network-wide seasonal and rolling mean delays. The windows process only one row per calendar day."""
    global_window = Window.partitionBy()

    def mean_delay(window: WindowSpec, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("minutes"))).over(window) / F.sum(
            F.when(condition, F.col("flights"))
        ).over(window)

    features = {
        "weekday_level": mean_delay(Window.partitionBy(F.weekday("fl_date")), is_train),
        "month_level": mean_delay(Window.partitionBy(F.month("fl_date")), is_train),
        **{
            f"network_{days}d": mean_delay(
                _trailing_window(global_window, days), F.lit(True)
            )
            for days in _ROLLING_WINDOW_DAYS
        },
    }
    return (
        daily_delays.groupBy("fl_date")
        .agg(F.sum("flights").alias("flights"), F.sum("minutes").alias("minutes"))
        .select(
            "fl_date",
            *(
                F.coalesce(expr, mean_delay(global_window, is_train)).alias(name)
                for name, expr in features.items()
            ),
        )
    )


def _trailing_window(window: WindowSpec, days: int) -> WindowSpec:
    return window.orderBy(F.unix_date("fl_date")).rangeBetween(-days, -1)
