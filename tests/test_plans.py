"""Test physical plan properties that affect performance at scale."""

import re
from datetime import date

import pytest

from aerostrata.cli import discover_queries
from aerostrata.operators.cleaning import clean_records
from aerostrata.operators.dedup import apply_corrections, keep_latest_records
from aerostrata.sources.silver import read_day, silver_table
from aerostrata.sources.tables import read_table
from tests.support import list_data_files, get_physical_plan, make_silver_df, values

QUERIES = discover_queries()


def operators(result) -> list[str]:
    """Return the physical plan's operator names, ordered from the scans to the root."""
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(result), re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("avg_delay_by_airline", {"airline", "arr_delay", "dep_delay"}),
        ("cancellation_by_airline", {"airline", "cancelled"}),
        ("most_delayed_routes", {"origin", "dest", "arr_delay"}),
        ("monthly_delay_trend", {"month", "arr_delay", "dep_delay"}),
        ("top_delayed_airlines", {"airline", "arr_delay"}),
        (
            "drop_missing_keys",
            {"row_id", "fl_date", "airline", "fl_number", "origin", "dest"},
        ),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, sample_dir, name, columns):
    (schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(QUERIES[name](spark, sample_dir))
    )
    assert set(re.findall(r"(\w+):", schema)) == columns


def test_most_delayed_routes_avoids_global_sort(spark, sample_dir):
    plan = operators(QUERIES["most_delayed_routes"](spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "Sort" not in plan


def test_duplicates_are_dropped_before_single_shuffle(spark, sample_dir):
    cleaned_df = clean_records(read_table(spark, sample_dir, "bronze_flights"))
    existing_df = read_table(spark, sample_dir, "silver_flights")
    for plan in map(
        operators,
        (keep_latest_records(cleaned_df), apply_corrections(existing_df, cleaned_df)),
    ):
        assert plan.count("Exchange") == 1
        assert plan.index("WindowGroupLimit") < plan.index("Exchange")


@pytest.mark.parametrize(
    "name", ["cast_numeric_lenient", "add_lineage", "csv_drop_scan", "csv_header_drift"]
)
def test_parsing_avoids_shuffles_and_python_udfs(spark, sample_dir, name):
    plan = operators(QUERIES[name](spark, sample_dir))
    assert not [
        operator for operator in plan if operator == "Exchange" or "Python" in operator
    ]


def test_read_day_prunes_other_partitions(spark, lake):
    days = [date(2023, 1, 1), date(2023, 1, 2)]
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [{"fl_date": day} for day in days])
    )
    (other_day_file,) = list_data_files(f"{lake.silver}/year=2023/month=1/day=2")
    other_day_file.write_text("made unreadable for the test")

    day_df = read_day(spark, lake.silver, days[0])
    assert re.search(r"PartitionFilters: .*\(day#\d+ = 1\)", get_physical_plan(day_df))
    assert values(day_df, "fl_date") == days[:1]


@pytest.mark.parametrize("grain", ["day", "month"])
def test_read_day_handles_both_partition_grains_and_empty_days(spark, lake, grain):
    days = [date(2023, 1, 1), date(2023, 1, 2), date(2023, 1, 3), date(2023, 2, 1)]
    silver_table(spark, lake.silver, grain).overwrite(
        make_silver_df(spark, [{"fl_date": day} for day in days[:2]])
    )
    assert [read_day(spark, lake.silver, day).count() for day in days] == [1, 1, 0, 0]
