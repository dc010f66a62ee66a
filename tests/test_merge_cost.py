"""Verify that a merge shuffles only the necessary rows and still writes complete day partitions in few files."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from aerostrata.jobs.silver import read_with_merge_actions, upsert_silver
from aerostrata.sources import files
from aerostrata.sources.silver import read_silver, silver_table
from tests.support import (
    LARGE_REMARK_BYTES,
    make_bronze_df,
    make_large_remark,
    make_large_day_df,
    list_data_files,
    raw_flight,
    make_silver_df,
    collect_stage_metrics,
    values,
)


@pytest.mark.usefixtures("short_tasks")
def test_upsert_writes_unchanged_rows_once_without_shuffling_them(spark, lake):
    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [{"remarks": make_large_remark(n)} for n in range(400)])
    )
    updates_df = make_bronze_df(spark, [raw_flight(), raw_flight(fl_number="900")])
    run_time = datetime(2023, 7, 1, tzinfo=UTC)
    stages = collect_stage_metrics(
        spark, lambda: upsert_silver(spark, updates_df, lake.silver, run_time=run_time)
    )

    assert sum(stage.shuffleWriteBytes() for stage in stages) < 40 * LARGE_REMARK_BYTES
    assert sum(stage.outputRecords() for stage in stages) < 410
    assert len(list_data_files(lake.silver)) == 2
    expected = {n: (make_large_remark(n), "kept") for n in range(400)} | {
        1: (None, "replaced"),
        900: (None, "inserted"),
    }
    merged_rows = values(
        read_with_merge_actions(spark, lake.silver, run_time),
        "fl_number",
        "remarks",
        "merge_action",
    )
    assert merged_rows == [(number, *rest) for number, rest in expected.items()]


def test_next_merge_completes_merge_interrupted_between_renames(
    spark, lake, monkeypatch
):
    def rename_with_injected_failure(
        spark, source, target, original_rename=files.rename
    ):
        if target == f"{lake.silver}/year=2023/month=5/day=2":
            raise OSError("lost the connection")
        original_rename(spark, source, target)

    silver_table(spark, lake.silver).overwrite(
        make_silver_df(spark, [{}, {"fl_date": date(2023, 5, 2)}])
    )
    updates_df = make_bronze_df(
        spark,
        [raw_flight(fl_number="2"), raw_flight(fl_number="3", fl_date="2023-05-02")],
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "rename", rename_with_injected_failure)
        upsert_silver(spark, updates_df, lake.silver)
    assert upsert_silver(spark, make_bronze_df(spark, []), lake.silver).rows_read == 0
    assert values(read_silver(spark, lake.silver), "fl_number", "day") == [
        (0, 1),
        (1, 2),
        (2, 1),
        (3, 2),
    ]


def test_large_partition_is_written_and_merged_by_multiple_tasks(spark, lake):
    def get_file_row_counts():
        return [
            pq.read_metadata(file).num_rows for file in list_data_files(lake.silver)
        ]

    silver_table(spark, lake.silver).overwrite(
        make_large_day_df(spark, 300_000, parts=4), 300_000
    )
    assert (
        sum(get_file_row_counts()) == 300_000 and max(get_file_row_counts()) < 160_000
    )
    upsert_silver(
        spark,
        make_bronze_df(spark, [raw_flight(), raw_flight(fl_number="300000")]),
        lake.silver,
    )
    assert (
        sum(get_file_row_counts()) == 300_001 and max(get_file_row_counts()) < 160_000
    )
