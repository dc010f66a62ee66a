"""Detect anomalous flight records by scoring them against per-route baselines.

Baselines use the median and interquartile range (IQR) of each metric per route, both of which are robust to the
outliers being detected. Delays themselves are not scored, because a long delay does not indicate a data quality
problem.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.measures import known
from aerostrata.functions.times import minute_of_day
from aerostrata.schema import FLIGHT_KEY
from aerostrata.sources.scratch import materialize

# Records with a robust z-score at or above this threshold are flagged.
ANOMALY_THRESHOLD = 8.0

# Minimum number of non-null values a route needs to get its own baseline for a metric.
MIN_ROUTE_VALUES = 8

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class Metric:
    """A per-record metric, in miles, miles per hour or minutes.

    ``least_spread`` is a floor on the standard deviation for near-constant values. A ``network_wide`` metric is
    comparable across routes, so low-volume routes fall back to the network baseline.
    """

    name: str
    value: Callable[[], Column]
    least_spread: float
    network_wide: bool


def _time_zone_offset() -> Column:
    offset = (
        minute_of_day("crs_arr_time")
        - minute_of_day("crs_dep_time")
        - known("crs_elapsed_time")
    )
    return F.pmod(offset + 720, F.lit(1440)) - 720


def _elapsed_time_residual() -> Column:
    return (
        known("elapsed_time") - known("taxi_out") - known("air_time") - known("taxi_in")
    )


def _arrival_delay_residual() -> Column:
    return (
        known("arr_delay")
        - known("dep_delay")
        - known("elapsed_time")
        + known("crs_elapsed_time")
    )


METRICS = (
    Metric("distance", lambda: known("distance"), 5, network_wide=False),
    Metric("air_time", lambda: known("air_time"), 6, network_wide=False),
    Metric(
        "crs_elapsed_time", lambda: known("crs_elapsed_time"), 8, network_wide=False
    ),
    Metric("time_zone_shift", _time_zone_offset, 15, network_wide=False),
    Metric(
        "speed",
        lambda: F.try_divide(60 * known("distance"), known("air_time")),
        50,
        network_wide=True,
    ),
    Metric("taxi_out", lambda: known("taxi_out"), 15, network_wide=True),
    Metric("taxi_in", lambda: known("taxi_in"), 10, network_wide=True),
    Metric("unaccounted_time", _elapsed_time_residual, 1, network_wide=True),
    Metric("unexplained_delay", _arrival_delay_residual, 1, network_wide=True),
)


@dataclass(frozen=True)
class Baselines:
    """The ``median`` and ``spread`` of each metric, per route (as a map column) and network-wide."""

    routes: DataFrame
    network: dict[str, tuple[float, float]]


def fit_baselines(silver: DataFrame) -> Baselines:
    """Fit baselines in a single scan. Quartiles come from bounded-size sketches with a relative rank error of 1e-4."""
    route_key = ["origin", "dest"]
    metric_values = (
        silver.select(
            *route_key, *(metric.value().alias(metric.name) for metric in METRICS)
        )
        .unpivot(route_key, None, "measure", "value")
        .dropna(subset="value")
    )
    quartiles = F.percentile_approx("value", [0.25, 0.5, 0.75])
    baseline = F.struct(
        quartiles[1].alias("median"),
        ((quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV).alias("spread"),
    )
    baselines = materialize(
        metric_values.groupingSets(
            [[*route_key, "measure"], ["measure"]], *route_key, "measure"
        )
        .agg(baseline.alias("norm"), F.count("*").alias("values"))
        .filter(F.col("values") >= MIN_ROUTE_VALUES)
        .groupBy(*route_key)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("measure", "norm"))).alias(
                "norms"
            )
        )
    )
    network_row = baselines.filter(F.col("origin").isNull()).first()
    return Baselines(
        baselines.dropna(subset="origin"), network_row.norms if network_row else {}
    )


def score_flights(
    flights: DataFrame, baselines: Baselines, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return each flight's ``anomaly_score`` (its largest robust z-score) with the corresponding metric and values.

    Flights with no scorable metric get a score of 0.
    """
    max_deviation = F.col("worst")
    score = F.coalesce(max_deviation["score"], F.lit(0.0))
    return (
        flights.join(baselines.routes, ["origin", "dest"], "left")
        .withColumn(
            "worst",
            F.greatest(*(_robust_z_score(metric, baselines) for metric in METRICS)),
        )
        .select(
            *FLIGHT_KEY,
            score.alias("anomaly_score"),
            (score >= threshold).alias("is_anomaly"),
            *(
                max_deviation[name].alias(name)
                for name in ("measure", "observed", "expected")
            ),
        )
    )


def _robust_z_score(metric: Metric, baselines: Baselines) -> Column:
    median, spread = (
        F.col("norms")[metric.name][field] for field in ("median", "spread")
    )
    if metric.network_wide and metric.name in baselines.network:
        network_median, network_spread = baselines.network[metric.name]
        median = F.coalesce(median, F.lit(network_median))
        spread = F.coalesce(spread, F.lit(network_spread))
    observed = metric.value()
    return F.struct(
        (
            F.abs(observed - median) / F.greatest(spread, F.lit(metric.least_spread))
        ).alias("score"),
        F.lit(metric.name).alias("measure"),
        observed.alias("observed"),
        median.alias("expected"),
    )
