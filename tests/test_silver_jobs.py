"""Test how loads, merges and compaction affect the stored silver table."""

import os
import shutil
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from aerostrata.errors import EmptyInputError, LakeError, ValidationError
from aerostrata.jobs.compaction import compact_silver, summarize_monthly_layout
from aerostrata.jobs.gold import build_gold
from aerostrata.jobs.silver import (
    LoadOptions,
    build_silver,
    load_drop_files,
    build_load_manifest,
    merge_latest_records,
    publish_silver,
    upsert_silver,
)
from aerostrata.jobs.withdrawal import withdraw_upload
from aerostrata.operators.cleaning import clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.schema import FLIGHT_FIELDS, REQUIRED_FIELDS, TABLE_SCHEMAS
from aerostrata.sources import files
from aerostrata.sources.bronze import CsvLayout, read_bronze_files
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.silver import read_silver, silver_table
from tests.awkward_tables import NAN, bronze_flights
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    list_data_files,
    write_bronze_csv,
    raw_flight,
    make_silver_df,
    values,
)

MAY_1 = date(2023, 5, 1)
MAY_2 = date(2023, 5, 2)
JUNE_1 = date(2023, 6, 1)


@pytest.fixture
def stored(spark, lake):
    """Seed the silver table with flights 0 and 1 on one day and flight 2 on the next."""
    flights_df = make_silver_df(
        spark, [{"arr_delay": NAN}, {"arr_delay": 5}, {"fl_date": MAY_2}]
    )
    silver_table(spark, lake.silver).overwrite(flights_df)
    return flights_df


def test_load_reports_row_counts_and_logs_warnings(spark, lake, caplog):
    rows = [
        raw_flight(),
        raw_flight(fl_number="01"),
        raw_flight(fl_date="2023-06-01", cancelled="1", air_time="30"),
        raw_flight(airline="", distance="-1"),
    ]
    write_bronze_csv(lake.bronze, "2023-06-02", rows)
    report = build_silver(spark, lake.bronze, lake.silver)

    assert (report.rows_read, report.rows_complete, report.rows_written) == (4, 3, 2)
    assert report.violations == {"negative_distance": 0, "cancelled_with_air_time": 1}
    assert "cancelled_with_air_time in 1 row(s)" in caplog.text
    partition_dirs = {
        str(file.parent.relative_to(lake.silver))
        for file in list_data_files(lake.silver)
    }
    assert partition_dirs == {"year=2023/month=5/day=1", "year=2023/month=6/day=1"}
    first_ts, second_ts = values(read_silver(spark, lake.silver), "ingestion_timestamp")
    assert first_ts is not None and first_ts == second_ts


def test_load_overwrites_entire_table(spark, lake, stored):
    write_bronze_csv(lake.bronze, "2023-06-02", [raw_flight(fl_date="2023-06-01")])
    build_silver(
        spark,
        lake.bronze,
        lake.silver,
        LoadOptions(data_source="resend", grain="month"),
    )
    assert values(read_silver(spark, lake.silver), "fl_date", "day", "data_source") == [
        (JUNE_1, 1, "resend")
    ]
    assert {file.parent.name for file in list_data_files(lake.silver)} == {"month=6"}


@pytest.mark.parametrize(
    ("row", "error"),
    [
        (raw_flight(distance="-1"), ValidationError),
        (raw_flight(origin=""), EmptyInputError),
    ],
)
def test_rejected_load_preserves_existing_table(spark, lake, stored, row, error):
    files_before = list_data_files(lake.silver)
    write_bronze_csv(lake.bronze, "2023-06-02", [row])
    with pytest.raises(error):
        build_silver(spark, lake.bronze, lake.silver)
    assert list_data_files(lake.silver) == files_before


def test_failed_write_preserves_existing_table_and_leaves_no_staging_files(
    spark, lake, stored, tmp_path
):
    files_before = list_data_files(tmp_path)
    # This setting makes Spark reject ancient dates, and the error is raised only inside the write task.
    spark.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION")
    try:
        with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
            publish_silver(
                clean_records(
                    make_bronze_df(spark, [raw_flight(fl_date="0223-05-01")])
                ),
                lake.silver,
            )
    finally:
        spark.conf.unset("spark.sql.parquet.datetimeRebaseModeInWrite")
    assert list_data_files(tmp_path) == files_before


def test_next_merge_completes_interrupted_table_swap(
    spark, lake, stored, tmp_path, monkeypatch
):
    def fail_rename_to_silver(spark, source, target, original_rename=files.rename):
        if target == lake.silver:
            raise OSError("lost the connection")
        original_rename(spark, source, target)

    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(fl_number="8")])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", fail_rename_to_silver)
        build_silver(spark, lake.bronze, lake.silver)
    with pytest.raises(LakeError, match="has not finished"):
        build_gold(spark, lake.silver, lake.gold)
    upsert_silver(
        spark, make_bronze_df(spark, [raw_flight(fl_number="9")]), lake.silver
    )

    assert values(read_silver(spark, lake.silver), "fl_number") == [8, 9]
    (archived_path,) = tmp_path.glob("silver/_versions/flights/until-*")
    assert values(read_silver(spark, str(archived_path)), "fl_number") == [0, 1, 2]


@pytest.mark.parametrize(("order_by_name", "survivor"), [(False, 5), (True, 70)])
def test_load_and_merge_break_ties_by_file_then_line_order(
    spark, lake, tmp_path, order_by_name, survivor
):
    early_file = write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(arr_delay="5"), raw_flight(arr_delay="500")],
        "b.csv",
    )
    late_file = write_bronze_csv(
        lake.bronze, "2023-05-02", [raw_flight(arr_delay="70")], "a.csv"
    )
    os.utime(early_file, (1e9, 1e9))
    options = LoadOptions(CsvLayout(order_by_name=order_by_name))
    merged_path = str(tmp_path / "merged")
    build_silver(spark, lake.bronze, lake.silver, options)
    for file in (late_file, early_file):
        merge_latest_records(
            spark, read_bronze_files(spark, [str(file)], options.layout), merged_path
        )
    assert [
        values(read_silver(spark, path), "arr_delay")
        for path in (lake.silver, merged_path)
    ] == [[survivor]] * 2


def test_manifest_lists_every_input_file(spark, lake):
    file = write_bronze_csv(
        lake.bronze, "2023-05-02", [raw_flight(), raw_flight()], "legs [1] é+100%"
    )
    for name in ("_SUCCESS", "more.tmp", "nothing"):
        file.with_name(name).touch()
    assert build_silver(spark, lake.bronze, lake.silver).files_excluded == 2
    manifest_df = build_load_manifest(spark, lake.bronze, lake.silver)
    assert values(manifest_df, *manifest_df.columns) == [
        (MAY_2, "_SUCCESS", "marker", 0, 0),
        (MAY_2, file.name, "loaded", 2, 1),
        (MAY_2, "more.tmp", "unfinished", 0, 0),
        (MAY_2, "nothing", "loaded", 0, 0),
    ]


def test_load_rejects_overlapping_input_and_output_paths(spark, lake, tmp_path):
    file = write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    with pytest.raises(LakeError, match="must not contain each other"):
        build_silver(spark, lake.bronze, str(tmp_path))
    with pytest.raises(LakeError, match="must not contain each other"):
        load_drop_files(
            spark, lake.bronze, lake.silver, quarantine_path=str(tmp_path / "bronze")
        )
    assert file.exists()


def test_corrected_negative_distance_does_not_fail_load(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(distance="-1")])
    write_bronze_csv(lake.bronze, "2023-05-03", [raw_flight(distance="80")])
    build_silver(spark, lake.bronze, lake.silver)
    assert values(read_silver(spark, lake.silver), "distance") == [80]


def test_unknown_columns_are_preserved_and_missing_columns_are_null(spark, lake):
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(**{"gate.no": "B7"})],
        header=[*REQUIRED_FIELDS, "Gate.No"],
    )
    build_silver(spark, lake.bronze, lake.silver)
    flight = read_silver(spark, lake.silver).first()
    assert (flight.extra_fields, flight.arr_delay, flight.cancelled) == (
        {"gate.no": "B7"},
        None,
        0,
    )


def test_load_preserves_date_with_mistyped_century(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(fl_date="0223-05-01")])
    build_silver(spark, lake.bronze, lake.silver)
    assert values(read_silver(spark, lake.silver), "fl_date", "year") == [
        (date(223, 5, 1), 223)
    ]


def test_invalid_drop_files_are_quarantined_in_full(spark, lake, tmp_path):
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(gate="B7")],
        "good.csv",
        ["gate", *FLIGHT_FIELDS],
    )
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(fl_number="2"), raw_flight(distance="-1")],
        "negative.csv",
    )
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(fl_number="3")],
        "narrow.csv",
        FLIGHT_FIELDS[:9],
    )
    write_bronze_csv(lake.bronze, "2023-05-02", [], "header only.csv").with_name(
        "zero bytes.csv"
    ).touch()
    load_drop_files(spark, lake.bronze, lake.silver, str(tmp_path / "quarantine"))

    assert values(
        read_silver(spark, lake.silver), "fl_number", "extra_fields.gate"
    ) == [(1, "B7")]
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert values(quarantine_df, "verdict") == [
        "bad_header",
        "empty",
        "empty",
        "failed",
    ]


def test_upsert_updates_only_affected_partitions_and_timestamps(spark, lake, stored):
    other_day_files = list_data_files(f"{lake.silver}/year=2023/month=5/day=2")
    run_time = datetime(2023, 7, 1, tzinfo=UTC)
    corrections_df = make_bronze_df(
        spark,
        [raw_flight(arr_delay="9"), raw_flight(fl_number="7", fl_date="2023-06-01")],
    )
    report = upsert_silver(spark, corrections_df, lake.silver, run_time=run_time)

    assert report.partitions == [(2023, 5, 1), (2023, 6, 1)]
    assert other_day_files and other_day_files <= list_data_files(lake.silver)
    silver_df = read_silver(spark, lake.silver).select(*stored.columns)
    is_upserted = F.col("ingestion_timestamp") == run_time
    assert values(silver_df.filter(is_upserted), "fl_number", "arr_delay") == [
        (1, 9),
        (7, None),
    ]
    assert_same_rows(silver_df.filter(~is_upserted), stored.filter("fl_number != 1"))


def test_upsert_validates_only_incoming_rows(spark, lake):
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [{"distance": -3}])
    )
    files_before = list_data_files(lake.silver)
    with pytest.raises(ValidationError, match="negative_distance in 1 row"):
        upsert_silver(
            spark, make_bronze_df(spark, [raw_flight(distance="-1")]), lake.silver
        )
    assert list_data_files(lake.silver) == files_before
    report = upsert_silver(spark, make_bronze_df(spark, [raw_flight()]), lake.silver)
    assert (report.rows_written, report.carried_over) == (1, 1)


def test_merge_row_counts_reconcile(spark, lake, stored):
    rows = [
        raw_flight(),
        raw_flight(),
        raw_flight(fl_number="7"),
        raw_flight(fl_number="8"),
        raw_flight(dest=""),
    ]
    assert upsert_silver(spark, make_bronze_df(spark, rows), lake.silver).counts() == {
        "days_touched": 1,
        "rows_read": 5,
        "dropped_incomplete": 1,
        "dropped_duplicate": 1,
        "inserted": 2,
        "replaced": 1,
        "carried_over": 1,
    }


def test_withdrawn_uploads_remain_excluded_and_other_partitions_are_unchanged(
    spark, lake
):
    bronze_df = make_bronze_df(
        spark,
        [
            raw_flight(upload_id=1, arr_delay="1"),
            raw_flight(upload_id=2, arr_delay="2"),
            raw_flight(upload_id=3, fl_date="2023-05-02"),
            raw_flight(upload_id=4, fl_date="2023-05-02", distance="-1"),
        ],
    )
    publish_silver(keep_latest_records(clean_records(bronze_df)), lake.silver)
    other_day_files = list_data_files(f"{lake.silver}/year=2023/month=5/day=2")

    assert values(
        withdraw_upload(bronze_df, lake.silver, 1), "upload_id", "restored"
    ) == [(2, True), (3, False)]
    with pytest.raises(ValidationError, match="negative_distance"):
        withdraw_upload(bronze_df, lake.silver, 3)
    for upload_id in (2, 2, 99):
        assert values(
            withdraw_upload(bronze_df, lake.silver, upload_id), "upload_id", "restored"
        ) == [(3, False)]
    assert list_data_files(lake.silver) == other_day_files


def test_merge_preserves_columns_added_by_another_writer(spark, lake):
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [{}]).withColumn("tail", F.lit("N1"))
    )
    upsert_silver(spark, make_bronze_df(spark, [raw_flight()]), lake.silver)
    assert values(spark.read.parquet(lake.silver), "fl_number", "tail") == [
        (0, "N1"),
        (1, None),
    ]


@pytest.mark.parametrize(
    ("folder", "grain"),
    [
        ("year=2023/month=5", "day"),
        ("year=2023/month=5/day=1", "month"),
        ("year=2023/month=05/day=01", "day"),
    ],
)
def test_merge_rejects_incompatible_partition_layout(spark, lake, folder, grain):
    make_silver_df(spark, [{}]).write.parquet(f"{lake.silver}/{folder}")
    with pytest.raises(LakeError, match="cannot merge"):
        upsert_silver(
            spark,
            make_bronze_df(spark, [raw_flight()]),
            lake.silver,
            LoadOptions(grain=grain),
        )


def test_merging_out_of_order_and_replayed_batches_matches_full_load(spark, lake):
    rows = [row for row in bronze_flights(Random(2)) if row["distance"] != "-5"]
    for batch in (rows[900:], rows[:400], rows[300:1000], rows[900:]):
        merge_latest_records(spark, make_bronze_df(spark, batch), lake.silver)
    expected_df = keep_latest_records(clean_records(make_bronze_df(spark, rows)))
    assert_same_rows(
        read_silver(spark, lake.silver).select(*expected_df.columns), expected_df
    )


def test_next_merge_recovers_from_crash_after_partition_delete(
    spark, lake, stored, monkeypatch
):
    def delete_partition_and_fail(*_):
        shutil.rmtree(Path(lake.silver, "year=2023/month=5/day=1"))
        raise OSError("lost the connection")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(ParquetTable, "overwrite_partitions", delete_partition_and_fail)
        merge_latest_records(
            spark, make_bronze_df(spark, [raw_flight(fl_number="3")]), lake.silver
        )
    with pytest.raises(LakeError, match="has not finished"):
        build_gold(spark, lake.silver, lake.gold)
    merge_latest_records(
        spark, make_bronze_df(spark, [raw_flight(fl_number="4")]), lake.silver
    )
    assert values(read_silver(spark, lake.silver), "fl_number") == [0, 1, 2, 3, 4]


def test_compaction_preserves_data_and_splits_only_large_partitions(
    spark, lake, tmp_path
):
    days = [date(2023, 5, 1 + i % 20) for i in range(300)] + [JUNE_1] * 10
    flights_df = make_silver_df(
        spark, [{"fl_date": day, "arr_delay": NAN, "remarks": " x"} for day in days]
    )
    silver_table(spark, lake.silver).overwrite(flights_df)
    files_before = list_data_files(lake.silver)
    target_path = str(tmp_path / "compacted")

    assert compact_silver(spark, lake.silver, target_path, rows_per_file=50) == 310
    assert list_data_files(lake.silver) == files_before
    assert_same_rows(
        read_silver(spark, target_path).select(*TABLE_SCHEMAS["silver_flights"].names),
        flights_df,
    )
    file_counts = dict(
        values(summarize_monthly_layout(spark, target_path), "month", "file_count")
    )
    assert file_counts[5] > 1 and file_counts[6] == 1


def test_compacting_empty_table_writes_no_partitions(spark, lake, tmp_path):
    silver_table(spark, lake.silver).overwrite(make_silver_df(spark, []))
    assert compact_silver(spark, lake.silver, str(tmp_path / "compacted")) == 0
    assert summarize_monthly_layout(spark, str(tmp_path / "compacted")).isEmpty()


@pytest.mark.parametrize("target", ["", "/inside", "/.."])
def test_compaction_rejects_overlapping_source_and_target_paths(
    spark, lake, stored, target
):
    with pytest.raises(LakeError, match="must not contain each other"):
        compact_silver(spark, lake.silver, lake.silver + target)
