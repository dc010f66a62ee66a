"""Compare each query that has a SQL equivalent against that SQL, on realistic and edge-case data."""

from importlib import import_module

import pytest

from aerostrata.cli import discover_queries
from tests.support import assert_matches_sql

# These queries have no unique correct result or cannot be expressed in SQL. Each is tested separately.
QUERIES_WITHOUT_SQL = {
    "airport_delay_clusters",
    "airport_hub_rank",
    "approx_delay_percentiles",
    "approx_distinct_flights",
    "approx_resent_flights",
    "arrival_delay_regression",
    "cancellation_risk_model",
    "daily_delay_forecast",
    "flight_anomaly_scores",
    "late_arrival_classifier",
    "silver_preview",
}
QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_expected_sql(spark, data_dir, name):
    sql_module = import_module(
        QUERIES[name].__module__.replace(".queries", ".expected_sql")
    )
    assert_matches_sql(
        QUERIES[name](spark, data_dir), getattr(sql_module, name.upper()), data_dir
    )
