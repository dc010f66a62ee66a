"""Tests that no task holds an entire large partition or row group during silver writes, before or after the shuffle."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from aerostrata.jobs import queries
from aerostrata.operators import layout
from aerostrata.session import with_settings
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.tables import read_table
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_large_day_df,
    silver_flight,
    collect_stage_metrics,
    values,
)

FLIGHTS, DAY = 260_000, date(2023, 5, 1)

# With short_tasks, each day gets its own write task. Spark sorts rows in memory above 200 shuffle partitions.
DAYS, DAILY_FLIGHTS = 210, 60


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("busy")
    make_large_day_df(spark, FLIGHTS, parts=4).write.parquet(
        f"{data_dir}/silver_flights.parquet"
    )
    return str(data_dir)


def run_with_size_based_splits(spark, query, *args):
    """Run a query with scans split only by size, as they are for a large table, and return its result."""
    session = with_settings(spark, {"spark.sql.files.minPartitionNum": "1"})
    results = []
    stages = collect_stage_metrics(spark, lambda: results.append(query(session, *args)))
    (scan_stage,) = (
        stage for stage in stages if stage.shuffleWriteRecords() == FLIGHTS
    )
    (write_stage,) = (stage for stage in stages if stage.outputRecords() == FLIGHTS)
    assert scan_stage.numTasks() > 1 and write_stage.numTasks() == 2
    return results[0]


def test_analyst_sql_reads_partition_written_by_multiple_tasks(spark, busy_dir):
    result_df = run_with_size_based_splits(
        spark, queries.catalog_analyst_sql, busy_dir, DAY
    )
    assert values(
        result_df.filter("question = 'silver_day'"), "group_key", "total_flights"
    ) == [("Alder Air", FLIGHTS)]


def test_day_written_by_multiple_tasks_registers_as_one_partition(spark, busy_dir):
    tables_df = run_with_size_based_splits(
        spark, queries.catalog_registration, busy_dir
    )
    assert ("silver_flights", FLIGHTS, 19, 1) in values(tables_df, *tables_df.columns)


def test_day_slice_reads_all_files_of_large_partition(spark, busy_dir):
    flights_df = run_with_size_based_splits(
        spark, queries.silver_day_slice, busy_dir, DAY
    )
    assert (flights_df.count(), len(flights_df.inputFiles())) == (FLIGHTS, 2)


def test_roundtrip_preserves_partition_written_by_multiple_tasks(spark, busy_dir):
    flights_df = run_with_size_based_splits(spark, queries.silver_roundtrip, busy_dir)
    assert (
        flights_df.count() == FLIGHTS
        and make_large_day_df(spark, FLIGHTS, parts=4).exceptAll(flights_df).isEmpty()
    )


@pytest.fixture(scope="module")
def one_row_group_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("one_row_group")
    days = [DAY + timedelta(offset) for offset in range(DAYS)]
    flights = [
        silver_flight(fl_date=day, fl_number=number)
        for number in range(DAILY_FLIGHTS)
        for day in days
    ]
    pq.write_table(
        make_arrow_table("silver_flights", flights), data_dir / "silver_flights.parquet"
    )
    return str(data_dir)


def run_with_short_scan_tasks(spark, query, *args):
    """Return a query's result, asserting that small scan tasks feed its writers and staged data is cleaned up."""
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    results = []
    staged_before = set(checkpoint_dir.glob("staged-*"))
    stages = collect_stage_metrics(spark, lambda: results.append(query(spark, *args)))
    (scan_stage,) = (
        stage for stage in stages if stage.shuffleWriteRecords() == DAYS * DAILY_FLIGHTS
    )
    assert scan_stage.numTasks() == DAYS * DAILY_FLIGHTS / layout.ROWS_PER_TASK
    assert set(checkpoint_dir.glob("staged-*")) == staged_before
    return results[0]


@pytest.mark.usefixtures("short_tasks")
def test_registers_all_partitions_from_large_row_group(spark, one_row_group_dir):
    tables_df = run_with_short_scan_tasks(
        spark, queries.catalog_registration, one_row_group_dir
    )
    assert ("silver_flights", DAYS * DAILY_FLIGHTS, 19, DAYS) in values(
        tables_df, *tables_df.columns
    )


@pytest.mark.usefixtures("short_tasks")
def test_day_slice_reads_one_file_when_source_row_group_interleaves_days(
    spark, one_row_group_dir
):
    flights_df = run_with_short_scan_tasks(
        spark, queries.silver_day_slice, one_row_group_dir, DAY
    )
    assert values(flights_df, "fl_date") == [DAY] * DAILY_FLIGHTS
    assert flights_df.selectExpr("input_file_name()").distinct().count() == 1
    assert (
        sum(
            stage.inputRecords()
            for stage in collect_stage_metrics(spark, flights_df.collect)
        )
        == DAILY_FLIGHTS
    )


@pytest.mark.usefixtures("short_tasks")
def test_large_row_group_roundtrip_preserves_duplicates_and_null_partitions(
    spark, tmp_path
):
    flights = [
        silver_flight(fl_date=DAY + timedelta(offset), arr_delay=float("nan"))
        for offset in range(DAYS - 1)
    ]
    flights.append(
        silver_flight(
            airline=" Alder Air ", remarks="", year=None, month=None, day=None
        )
    )
    pq.write_table(
        make_arrow_table("silver_flights", flights * DAILY_FLIGHTS),
        tmp_path / "silver_flights.parquet",
    )
    stored_df = run_with_short_scan_tasks(
        spark, queries.silver_roundtrip, str(tmp_path)
    )
    assert_same_rows(stored_df, read_table(spark, str(tmp_path), "silver_flights"))


@pytest.mark.usefixtures("short_tasks")
@pytest.mark.parametrize(
    ("days", "scans"), [(20, 1), (DAYS, 30)], ids=["few_writers", "short_scans"]
)
def test_skips_staging_when_no_task_would_buffer_too_many_rows(
    spark, tmp_path, days, scans
):
    row_count = days * DAILY_FLIGHTS
    df = spark.range(0, row_count, 1, scans).selectExpr("id", f"id % {days} AS day")
    table = ParquetTable(spark, str(tmp_path / "table"), ("day",), ("id",))
    assert (
        sum(
            stage.outputRecords()
            for stage in collect_stage_metrics(
                spark, lambda: table.overwrite(df, row_count)
            )
        )
        == row_count
    )
