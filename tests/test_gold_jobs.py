"""Tests for publishing, refreshing and registering the gold tables."""

import os
import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from aerostrata.errors import EmptyInputError, LakeError
from aerostrata.jobs.answers import query_daily_airline_metrics
from aerostrata.jobs.gold import build_gold, refresh_gold
from aerostrata.jobs.reconciliation import reconcile_gold
from aerostrata.jobs.silver import LoadOptions, build_silver, upsert_silver
from aerostrata.plans.gold import union_gold_tables
from aerostrata.plans.reports import top_delayed_airlines
from aerostrata.schema import GOLD_SCHEMAS
from aerostrata.sources.audit_log import now
from aerostrata.sources.catalog import (
    describe_lake,
    register_lake,
    read_registered_gold,
    trial_database,
)
from aerostrata.sources.gold import read_gold, write_gold
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.silver import silver_table
from aerostrata.sources.tables import table_path
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    write_bronze_csv,
    get_physical_plan,
    raw_flight,
    make_silver_df,
    values,
)

# Sort column and direction for each table (1 = ascending, -1 = descending).
SORT_ORDERS = {
    "avg_delay_by_airline": ("avg_arr_delay", -1),
    "cancellation_by_airline": ("cancellation_rate_pct", -1),
    "delay_cause_breakdown": ("total_delay_minutes", -1),
    "most_delayed_routes": ("avg_arr_delay", -1),
    "monthly_delay_trend": ("month", 1),
}
# Nine flights on a single route, one below the minimum for the route to be ranked.
FLIGHTS = [{"arr_delay": 100}, *[{"fl_date": date(2023, 5, 2), "arr_delay": 10}] * 8]
CORRECTIONS = [
    raw_flight(fl_number="0", arr_delay="20"),
    raw_flight(fl_date="2023-06-01", arr_delay="0"),
]


def test_writes_one_sorted_snappy_file_per_table_with_shared_timestamp(
    spark, lake, awkward_dir
):
    silver_path = table_path(awkward_dir, "silver_flights")
    assert (
        build_gold(spark, silver_path, lake.gold).rows_read
        == pq.read_metadata(silver_path).num_rows
    )

    timestamps = set()
    for name, (column, direction) in SORT_ORDERS.items():
        (file,) = list_data_files(f"{lake.gold}/{name}")
        table = pq.read_table(file)
        sort_values = table[column].to_pylist()
        assert table.column_names == GOLD_SCHEMAS[name].names
        assert sort_values == sorted(
            sort_values, key=lambda value: (value is None, direction * (value or 0))
        )
        assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"
        timestamps.update(table["ingestion_timestamp"].to_pylist())
    assert len(timestamps) == 1


def test_missing_or_empty_silver_publishes_nothing(spark, lake):
    with pytest.raises(EmptyInputError, match="no silver table"):
        build_gold(spark, lake.silver, lake.gold)
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, []))
    with pytest.raises(EmptyInputError, match="is empty"):
        build_gold(spark, lake.silver, lake.gold)
    assert not Path(lake.gold).exists()


@pytest.mark.parametrize("grain", ["day", "month"])
def test_repeated_refresh_matches_full_rebuild(spark, lake, tmp_path, grain):
    silver_table(spark, lake.silver, grain).overwrite(make_silver_df(spark, FLIGHTS))
    refresh_gold(spark, lake.silver, lake.gold)
    for _ in range(2):
        upsert_silver(
            spark,
            make_bronze_df(spark, CORRECTIONS),
            lake.silver,
            LoadOptions(grain=grain),
        )
        refresh_gold(spark, lake.silver, lake.gold)

    rebuilt_path = str(tmp_path / "rebuilt")
    build_gold(spark, lake.silver, rebuilt_path)
    assert_same_rows(
        union_gold_tables(read_gold(spark, lake.gold)),
        union_gold_tables(read_gold(spark, rebuilt_path)),
    )


def test_refresh_does_not_read_unchanged_partitions(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    refresh_gold(spark, lake.silver, lake.gold)
    assert read_gold(spark, lake.gold)["most_delayed_routes"].isEmpty()
    (unchanged_file,) = list_data_files(f"{lake.silver}/year=2023/month=5/day=2")
    # Corrupt the file so any read fails, but preserve its size and mtime so it still counts as unchanged.
    file_stat = unchanged_file.stat()
    unchanged_file.write_bytes(bytes(file_stat.st_size))
    os.utime(unchanged_file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    upsert_silver(spark, make_bronze_df(spark, CORRECTIONS), lake.silver)
    refresh_gold(spark, lake.silver, lake.gold)
    routes_df = read_gold(spark, lake.gold)["most_delayed_routes"]
    assert values(routes_df, "avg_arr_delay", "total_flights") == [(10, 10)]


def test_refresh_includes_all_loads_since_previous_refresh(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    refresh_gold(spark, lake.silver, lake.gold)
    for day in ("2023-07-01", "2023-08-01"):
        upsert_silver(
            spark, make_bronze_df(spark, [raw_flight(fl_date=day)]), lake.silver
        )
    assert refresh_gold(spark, lake.silver, lake.gold).rows_read == 11

    for flight_count in (1, 2):
        write_bronze_csv(
            lake.bronze,
            f"2023-09-0{flight_count}",
            [raw_flight(fl_number=str(flight_count))],
        )
        build_silver(spark, lake.bronze, lake.silver)
        assert refresh_gold(spark, lake.silver, lake.gold).rows_read == flight_count


def test_refresh_detects_changes_by_external_writers(spark, lake):
    def refresh_and_count_rows():
        return refresh_gold(spark, lake.silver, lake.gold).rows_read

    silver = silver_table(spark, lake.silver)
    silver.overwrite(make_silver_df(spark, FLIGHTS[:1]))
    assert refresh_and_count_rows() == 1
    silver.overwrite(make_silver_df(spark, FLIGHTS))
    assert refresh_and_count_rows() == 9
    make_silver_df(spark, [{"fl_date": date(2023, 6, 1)}]).write.parquet(
        lake.silver, "append", list(silver.partition_by)
    )
    assert refresh_and_count_rows() == 10
    for partition in ("month=6", "month=5/day=2"):
        shutil.rmtree(f"{lake.silver}/year=2023/{partition}")
    assert refresh_and_count_rows() == 1
    make_silver_df(spark, [{"fl_number": 7}]).write.parquet(
        f"{lake.silver}/year=2023/month=05/day=01"
    )
    assert refresh_and_count_rows() == 2
    assert set(values(reconcile_gold(spark, lake.silver, lake.gold), "status")) == {
        "ok"
    }


def test_failed_write_leaves_all_gold_tables_unchanged(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    build_gold(spark, lake.silver, lake.gold)
    files_before = list_data_files(lake.gold)
    tables = read_gold(spark, lake.gold)
    tables["monthly_delay_trend"] = tables["monthly_delay_trend"].filter(
        F.raise_error(F.lit("disk full")).isNull()
    )
    with pytest.raises(Exception, match="disk full"):
        write_gold(spark, tables, lake.gold, now())
    assert list_data_files(lake.gold) == files_before


def test_reconcile_reports_unpublished_gold_as_missing(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    assert set(values(reconcile_gold(spark, lake.silver, lake.gold), "status")) == {
        "missing"
    }


def test_refresh_rebuilds_partially_written_summary(spark, lake, monkeypatch):
    def fail_mid_overwrite(summary, *_):
        shutil.rmtree(f"{summary.path}/year=2023/month=5")
        raise OSError("lost the connection")

    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    refresh_gold(spark, lake.silver, lake.gold)
    upsert_silver(spark, make_bronze_df(spark, CORRECTIONS), lake.silver)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_partitions", fail_mid_overwrite)
        refresh_gold(spark, lake.silver, lake.gold)
    assert refresh_gold(spark, lake.silver, lake.gold).rows_read == 10


def test_reregistering_discovers_new_partitions_without_changing_files(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    build_gold(spark, lake.silver, lake.gold)
    register_lake(spark, "registered", lake.silver, lake.gold)
    upsert_silver(spark, make_bronze_df(spark, CORRECTIONS), lake.silver)
    files_before = list_data_files(lake.silver) | list_data_files(lake.gold)
    register_lake(spark, "registered", lake.silver, lake.gold)

    assert list_data_files(lake.silver) | list_data_files(lake.gold) == files_before
    tables_df = describe_lake(spark, "registered")
    assert ("silver_flights", 10, 19, 3) in values(tables_df, *tables_df.columns)
    top_delayed_df = top_delayed_airlines(read_registered_gold(spark, "registered"))
    assert values(top_delayed_df, "rank_no", "airline", "avg_arr_delay") == [
        (1, "Alder Air", 20)
    ]
    day_df = spark.sql(
        "SELECT * FROM registered.silver_flights WHERE year = 2023 AND month = 5 AND day = 2"
    )
    assert day_df.count() == 8


def test_catalog_query_prunes_partitions_and_database_cleanup_keeps_files(spark, lake):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, FLIGHTS))
    build_gold(spark, lake.silver, lake.gold)
    (pruned_file,) = list_data_files(f"{lake.silver}/year=2023/month=5/day=1")
    pruned_file.write_text("made unreadable for the test")
    files_before = list_data_files(lake.silver) | list_data_files(lake.gold)
    with trial_database(spark) as database:
        register_lake(spark, database, lake.silver, lake.gold)
        metrics_df = query_daily_airline_metrics(spark, database, date(2023, 5, 2))
        assert re.search(
            r"PartitionFilters: .*\(day#\d+ = 2\)", get_physical_plan(metrics_df)
        )
        assert values(metrics_df, "avg_arr_delay", "total_flights") == [(10, 8)]
    assert not spark.catalog.databaseExists(database)
    assert list_data_files(lake.silver) | list_data_files(lake.gold) == files_before


def test_registering_never_drops_a_managed_table(spark, lake):
    spark.sql("CREATE DATABASE occupied")
    spark.range(3).write.saveAsTable("occupied.avg_delay_by_airline")
    with pytest.raises(LakeError, match="not an external table"):
        register_lake(spark, "occupied", lake.silver, lake.gold)
    assert spark.table("occupied.avg_delay_by_airline").count() == 3
