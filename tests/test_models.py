"""Test models against reference solutions or by their accuracy on held-out flights."""

from datetime import date
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerostrata.models import DEFAULT_CUTOFF, anomalies, forecast, timetable_risk
from aerostrata.models.airport_clusters import cluster_airports
from aerostrata.models.regression import fit_arrival_delay_models
from aerostrata.models.timetable_risk import CANCELLATION, LATE_ARRIVAL, train_and_test
from aerostrata.operators.expected_sql import SILVER
from aerostrata.schema import DELAY_CAUSES, FLIGHT_KEY
from aerostrata.sources.tables import read_table
from tests.awkward_tables import NAN
from tests.support import query_duckdb, make_silver_df, values


@pytest.fixture
def silver(spark, sample_dir):
    return read_table(spark, sample_dir, "silver_flights")


def values_by_flight(df, column):
    return [row[-1] for row in values(df, *FLIGHT_KEY, column)]


def test_regression_matches_numpy_least_squares(spark, data_dir):
    training_data = query_duckdb(
        data_dir,
        f"""
        SELECT airline, list([1, dep_delay, taxi_out, distance / 1000]), list(arr_delay) FROM {SILVER}
        WHERE cancelled = 0 AND diverted = 0 AND dep_delay + taxi_out + distance + arr_delay IS NOT NULL
        GROUP BY airline HAVING count(*) >= 30
        """,
    )
    expected = {}
    for airline, features, delays in training_data:
        coefficients, (squared_error,), *_ = np.linalg.lstsq(features, delays)
        rmse = np.sqrt(squared_error / len(delays))
        expected[airline] = pytest.approx([len(delays), *coefficients, rmse], abs=1e-8)
    fits = fit_arrival_delay_models(
        read_table(spark, data_dir, "silver_flights")
    ).collect()
    assert expected and {airline: fit for airline, *fit in fits} == expected


def test_singular_fit_is_null_and_perfect_fit_has_zero_error(spark):
    def make_flight(airline, n, taxi_out, distance):
        features = {"dep_delay": n, "taxi_out": taxi_out, "distance": distance}
        return features | {"airline": airline, "arr_delay": 2 * n + taxi_out - 5}

    rows = [make_flight("one route", n, n % 7, 733) for n in range(30)]
    rows += [make_flight("taxi follows delay", n, 3 * n + 1, n * n) for n in range(30)]
    rows += [make_flight("perfect", n, n % 7, n * n) for n in range(30)]
    rows += [make_flight("too few", n, n % 7, n * n) for n in range(29)]
    assert {
        airline: fit
        for airline, *fit in fit_arrival_delay_models(
            make_silver_df(spark, rows)
        ).collect()
    } == {
        "one route": [30, *[None] * 5],
        "taxi follows delay": [30, *[None] * 5],
        "perfect": pytest.approx([30, -5, 2, 1, 0, 0], abs=1e-9),
    }


@pytest.mark.parametrize(
    "outcome", [LATE_ARRIVAL, CANCELLATION], ids=lambda outcome: outcome.label
)
def test_risk_model_auc_and_calibration_on_holdout(
    spark, large_sample_dir, tmp_path, outcome
):
    silver_df = read_table(spark, large_sample_dir, "silver_flights")
    scores = (
        train_and_test(silver_df, outcome, DEFAULT_CUTOFF, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    labels = scores[outcome.label]
    probabilities = scores[outcome.probability]
    area_under_roc = (probabilities.rank()[labels].mean() - (labels.sum() + 1) / 2) / (
        ~labels
    ).sum()

    assert probabilities.between(0, 1).all()
    assert area_under_roc > 0.65
    assert probabilities.mean() == pytest.approx(labels.mean(), rel=0.2)
    metrics = spark.read.parquet(str(tmp_path / "quality")).first()
    assert (metrics.flights, metrics.area_under_roc) == (
        len(scores),
        pytest.approx(area_under_roc, abs=1e-3),
    )
    assert metrics.converged


def test_training_reports_non_convergence_at_max_passes(silver, tmp_path, caplog):
    assert timetable_risk.train(
        silver, LATE_ARRIVAL, str(tmp_path), max_passes=2
    ) == timetable_risk.FitSummary(2, False)
    assert "without converging" in caplog.text


@pytest.mark.parametrize(
    "outcome", [LATE_ARRIVAL, CANCELLATION], ids=lambda outcome: outcome.label
)
def test_holdout_outcomes_do_not_leak_into_predictions(silver, tmp_path, outcome):
    is_holdout = F.col("fl_date") >= DEFAULT_CUTOFF
    outcome_cols = ("arr_delay", "dep_delay", "dep_time", "taxi_out", "cancelled")
    modified_df = silver.withColumns(
        {c: F.when(is_holdout, 1 - F.col(c)).otherwise(F.col(c)) for c in outcome_cols}
    )
    before, after = (
        values_by_flight(
            train_and_test(df, outcome, DEFAULT_CUTOFF, str(tmp_path / name)),
            outcome.probability,
        )
        for name, df in (("before", silver), ("after", modified_df))
    )
    assert after == pytest.approx(before, abs=1e-6)


@pytest.mark.parametrize("training_flights", [0, 50])
def test_saved_model_trained_without_cancellations_scores_unseen_flights(
    spark, tmp_path, training_flights
):
    timetable_risk.train(
        make_silver_df(spark, [{}] * training_flights), CANCELLATION, str(tmp_path)
    )
    unseen_df = make_silver_df(
        spark, [{"airline": "Newcomer", "origin": "NEW", "crs_dep_time": NAN}]
    )
    scored_df = timetable_risk.score(
        timetable_risk.load_model(str(tmp_path)), unseen_df, CANCELLATION
    )
    assert 0 < scored_df.first().cancel_probability <= 0.5


def test_forecasts_outperform_historical_mean_baseline(
    spark, large_sample_dir, tmp_path
):
    silver_df = read_table(spark, large_sample_dir, "silver_flights")
    forecasts = (
        forecast.backtest(silver_df, DEFAULT_CUTOFF, str(tmp_path))
        .toArrow()
        .to_pandas()
    )
    model_mae, baseline_mae = (
        np.average(
            (forecasts[column] - forecasts["actual_delay"]).abs(),
            weights=forecasts["flights"],
        )
        for column in ("forecast_delay", "baseline_delay")
    )
    assert model_mae < 0.95 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert tuple(metrics) == pytest.approx((len(forecasts), model_mae, baseline_mae))


def test_forecasts_cover_known_airports_without_lookahead(silver, sample_dir, tmp_path):
    spike_date = date(2023, 2, 1)
    modified_df = silver.withColumn(
        "dep_delay",
        F.col("dep_delay") + F.when(F.col("fl_date") == spike_date, 500).otherwise(0),
    )
    before, after = (
        forecast.backtest(df, DEFAULT_CUTOFF, str(tmp_path / name))
        .orderBy("fl_date", "origin")
        .collect()
        for name, df in (("before", silver), ("after", modified_df))
    )
    changed_dates = [
        old.fl_date
        for old, new in zip(before, after)
        if abs(old.forecast_delay - new.forecast_delay) > 1e-6
    ]
    assert min(changed_dates) == date(2023, 2, 2)

    expected_sql = f"""
        WITH daily AS (
            SELECT origin, fl_date, count(*) AS flights, avg(dep_delay) AS delay FROM {SILVER}
            WHERE dep_delay IS NOT NULL GROUP BY ALL
        ), usual AS (
            SELECT origin, avg(delay) FROM daily WHERE fl_date < '2023-01-01' GROUP BY ALL HAVING count(*) >= 30
        )
        SELECT * FROM daily JOIN usual USING (origin) WHERE fl_date >= '2023-01-01' ORDER BY fl_date, origin
    """
    for row, expected_row in zip(
        before, query_duckdb(sample_dir, expected_sql), strict=True
    ):
        assert row[:3] == expected_row[:3] and row[3:5] == pytest.approx(
            expected_row[3:]
        )


def test_insufficient_history_returns_no_forecasts(spark, tmp_path):
    assert forecast.backtest(
        make_silver_df(spark, [{"dep_delay": 5}]), DEFAULT_CUTOFF, str(tmp_path)
    ).isEmpty()


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    airports = (
        cluster_airports(read_table(spark, data_dir, "silver_flights"))
        .orderBy("origin")
        .toPandas()
    )
    points = airports.filter(like="_share").to_numpy()
    labels = airports["cluster_no"].to_numpy()
    sum_exprs = ", ".join(f"sum(greatest({cause}, 0))" for cause in DELAY_CAUSES)
    minutes = np.array(
        query_duckdb(
            data_dir,
            f"SELECT {sum_exprs} FROM {SILVER} GROUP BY origin ORDER BY origin",
        )
    )
    minutes = minutes[minutes.any(axis=1)]
    assert np.allclose(points, minutes / minutes.sum(axis=1, keepdims=True))

    assert list(dict.fromkeys(labels)) == [1, 2, 3, 4]
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert np.allclose(
        airports["centre_distance"], distances[np.arange(len(points)), labels - 1]
    )
    assert np.allclose(airports["centre_distance"], distances.min(axis=1))


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    causes = {
        "A": "delay_due_nas",
        "B": "delay_due_weather",
        "C": "delay_due_nas",
        "D": "arr_delay",
    }
    silver_df = make_silver_df(
        spark, [{"origin": origin, cause: 20} for origin, cause in causes.items()]
    )
    clusters = values(
        cluster_airports(silver_df), "origin", "cluster_no", "centre_distance"
    )
    assert clusters == [("A", 1, 0), ("B", 2, 0), ("C", 1, 0)]


def test_flags_injected_anomalies_but_not_valid_long_delay(spark):
    rng = Random(1)

    def make_flight(dep_delay=0, **overrides):
        air_time = round(rng.gauss(100, 6))
        taxi_out = rng.randint(8, 30)
        elapsed = air_time + taxi_out + 6
        times = {
            "air_time": air_time,
            "taxi_out": taxi_out,
            "taxi_in": 6,
            "elapsed_time": elapsed,
        }
        delays = {"dep_delay": dep_delay, "arr_delay": dep_delay + elapsed - 125}
        return times | delays | {"distance": 700, "crs_elapsed_time": 125} | overrides

    baselines = anomalies.fit_baselines(
        make_silver_df(spark, [make_flight() for _ in range(200)])
    )
    anomalous_rows = [
        make_flight(distance=1127),
        make_flight(arr_delay=600),
        make_flight(dest="NEW", distance=7000),
    ]
    normal_rows = [
        make_flight(dep_delay=900),
        {"air_time": NAN},
        *(make_flight() for _ in range(100)),
    ]
    scores_df = anomalies.score_flights(
        make_silver_df(spark, anomalous_rows + normal_rows), baselines
    )
    assert scores_df.count() == 105
    flagged = values(scores_df.where("is_anomaly"), "fl_number", "measure")
    assert flagged == [(0, "distance"), (1, "unexplained_delay"), (2, "speed")]


def test_route_baseline_supports_extreme_values(spark):
    flights_df = make_silver_df(
        spark, [{"distance": 700_000}] * 20 + [{"distance": 20_000}]
    )
    scores_df = anomalies.score_flights(flights_df, anomalies.fit_baselines(flights_df))
    assert values(scores_df.where("is_anomaly"), "observed", "expected") == [
        (20_000, 700_000)
    ]


def test_flags_kilometre_distances_injected_into_sample_data(spark, large_sample_dir):
    is_injected = F.xxhash64(*FLIGHT_KEY) % 200 == 0
    silver_df = read_table(spark, large_sample_dir, "silver_flights")
    modified_df = silver_df.withColumn(
        "distance", F.col("distance") * F.when(is_injected, 1.609).otherwise(1)
    )
    scores_df = anomalies.score_flights(
        modified_df, anomalies.fit_baselines(modified_df)
    )
    anomaly_rates = dict(
        scores_df.groupBy(is_injected)
        .agg(F.avg(F.col("is_anomaly").cast("int")))
        .collect()
    )
    assert anomaly_rates[True] > 0.9 and anomaly_rates[False] < 0.05
