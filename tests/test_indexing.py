"""Tests for indexing data lake files into tables."""

from datetime import date

import pytest

from aerostrata.jobs.indexing import index_bronze
from aerostrata.jobs.silver import build_silver
from aerostrata.operators.queries import dedup_flights
from aerostrata.quality.intake import get_rejected_rows
from aerostrata.schema import REQUIRED_FIELDS, TABLE_SCHEMAS
from aerostrata.sources.silver import read_silver
from aerostrata.sources.tables import table_path
from tests.support import list_data_files, write_bronze_csv, raw_flight, values


@pytest.fixture
def small_blocks(spark):
    """Lower the input split size so that even small files are read by multiple tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.usefixtures("small_blocks")
def test_row_ids_follow_ingest_order_across_files_and_splits(spark, lake, tmp_path):
    for ingest_date, numbers in (
        ("2023-05-03", range(3, 500)),
        ("2023-05-02", range(3)),
    ):
        write_bronze_csv(
            lake.bronze,
            ingest_date,
            [raw_flight(fl_number=str(n)) for n in numbers],
            header=REQUIRED_FIELDS,
        )
    indexed_df = index_bronze(spark, lake.bronze, str(tmp_path / "lines"))

    assert indexed_df.schema == TABLE_SCHEMAS["bronze_flights"]
    assert values(indexed_df, "row_id", "fl_number") == [
        (number, str(number)) for number in range(500)
    ]
    upload_counts_df = indexed_df.groupBy("upload_id", "ingest_date").count()
    assert values(upload_counts_df, "ingest_date", "count") == [
        (date(2023, 5, 2), 3),
        (date(2023, 5, 3), 497),
    ]


def test_reindexing_is_append_only_and_consistent_with_silver(spark, lake, tmp_path):
    path = table_path(tmp_path, "bronze_flights")
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(arr_delay="5"), raw_flight(arr_delay="500")],
        "second name.csv",
    )
    index_bronze(spark, lake.bronze, path)
    files_before = list_data_files(path)
    assert (
        index_bronze(spark, lake.bronze, path).count() == 2
        and list_data_files(path) == files_before
    )

    write_bronze_csv(
        lake.bronze, "2023-05-02", [raw_flight(arr_delay="70")], "first name.csv"
    )
    indexed_df = index_bronze(spark, lake.bronze, path)
    assert files_before < list_data_files(path)
    assert values(indexed_df, "row_id", "upload_id", "arr_delay") == [
        (0, 0, "5"),
        (1, 0, "500"),
        (2, 1, "70"),
    ]

    build_silver(spark, lake.bronze, lake.silver)
    assert values(read_silver(spark, lake.silver), "arr_delay") == [5]
    assert values(dedup_flights(spark, str(tmp_path)), "arr_delay") == [5]
    assert values(get_rejected_rows(indexed_df), "arr_delay") == ["500", "70"]
