"""Check approximate and non-deterministic queries against exact results, within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest

from aerostrata.analytics.queries import airport_hub_rank, approx_delay_percentiles
from aerostrata.operators.expected_sql import KEY_COLUMNS, CLEANED_BRONZE, SILVER
from aerostrata.plans.queries import silver_preview
from aerostrata.quality.queries import approx_distinct_flights, approx_resent_flights
from aerostrata.quality.sketches import estimate_distinct_flights_between
from aerostrata.schema import FLIGHT_KEY
from aerostrata.sources.tables import read_table
from tests.support import query_duckdb, compute_exact_pagerank, values


def test_delay_percentile_rank_error_is_within_half_percent(spark, data_dir):
    delays_by_group = defaultdict(list)
    for origin, delay in query_duckdb(
        data_dir, f"SELECT origin, arr_delay FROM {SILVER} ORDER BY arr_delay"
    ):
        if delay is not None:
            delays_by_group["origin", origin].append(delay)
            delays_by_group["all", ""].append(delay)

    estimates = approx_delay_percentiles(spark, data_dir).collect()
    assert sorted((row.scope, row.origin) for row in estimates) == sorted(
        delays_by_group
    )
    for row in estimates:
        sorted_delays = delays_by_group[row.scope, row.origin]
        n = len(sorted_delays)
        assert row.arrivals == n
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            max_rank = min(math.ceil((quantile + 0.005) * n) + 1, n)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_distinct_flight_estimates_are_within_five_percent_across_date_ranges(
    spark, data_dir, tmp_path
):
    keys_by_day = defaultdict(list)
    for day, *key in query_duckdb(
        data_dir, f"SELECT ingest_date, {KEY_COLUMNS} FROM {CLEANED_BRONZE}"
    ):
        keys_by_day[day].append(tuple(key))

    def expected_distinct(days):
        return pytest.approx(
            len({key for day in days for key in keys_by_day[day]}), rel=0.05, abs=2
        )

    days = sorted(keys_by_day)
    sketch_path = str(tmp_path / "sketches")
    estimates_df = approx_distinct_flights(spark, data_dir, sketch_path)
    expected = [
        (
            day,
            len(keys_by_day[day]),
            expected_distinct([day]),
            expected_distinct(days[: n + 1]),
        )
        for n, day in enumerate(days)
    ]
    assert values(estimates_df, *estimates_df.columns) == expected
    range_estimate_df = estimate_distinct_flights_between(
        spark.read.parquet(sketch_path), days[1], days[-2]
    )
    assert range_estimate_df.first().flights == expected_distinct(days[1:-1])


def test_resent_flights_match_exact_heavy_hitters(spark, data_dir):
    key_counts = Counter(
        query_duckdb(data_dir, f"SELECT {KEY_COLUMNS} FROM {CLEANED_BRONZE}")
    )
    total = key_counts.total()
    expected = sorted(
        (*key, count, total)
        for key, count in key_counts.items()
        if count > total / 2000
    )
    resent_df = approx_resent_flights(spark, data_dir)
    assert expected and values(resent_df, *resent_df.columns) == expected


def test_hub_ranks_match_exact_monthly_pagerank(spark, data_dir):
    routes_sql = "SELECT year, month, origin, dest FROM silver_flights WHERE cancelled = 0 AND origin != dest"
    routes_by_month = defaultdict(Counter)
    for year, month, origin, dest in query_duckdb(data_dir, routes_sql):
        routes_by_month[year, month][origin, dest] += 1

    expected = []
    for month, routes in sorted(routes_by_month.items()):
        departures, arrivals = (
            Counter(route[endpoint] for route in routes.elements())
            for endpoint in (0, 1)
        )
        for airport, rank in compute_exact_pagerank(routes, damping=0.85).items():
            expected.append(
                (
                    *month,
                    airport,
                    departures[airport],
                    arrivals[airport],
                    pytest.approx(rank, abs=1e-10),
                )
            )
    ranks_df = airport_hub_rank(spark, data_dir)
    assert (
        values(
            ranks_df, "year", "month", "airport", "departures", "arrivals", "hub_rank"
        )
        == expected
    )


def test_each_preview_contains_ten_silver_flights(spark, data_dir):
    previews_df = silver_preview(spark, data_dir)
    flights_df = previews_df.drop("preview")
    assert (
        values(previews_df.dropDuplicates(["preview", *FLIGHT_KEY]), "preview")
        == ["all"] * 10 + ["day"] * 10
    )
    assert set(values(previews_df.filter("preview = 'day'"), "fl_date")) == {
        date(2023, 1, 1)
    }
    assert flights_df.subtract(
        read_table(spark, data_dir, "silver_flights").select(*flights_df.columns)
    ).isEmpty()


def test_day_preview_is_empty_for_date_without_flights(spark, awkward_dir):
    assert (
        values(silver_preview(spark, awkward_dir, date(1999, 1, 1)), "preview")
        == ["all"] * 10
    )
