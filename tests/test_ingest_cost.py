"""Verify that streaming ingest of a late batch does not shuffle entire day partitions."""

import pytest

from aerostrata.operators import layout
from aerostrata.sources.silver import read_silver
from aerostrata.streaming.ingest import start_silver_ingest
from aerostrata.streaming.runner import Progress
from tests.support import (
    LARGE_REMARK_BYTES,
    make_large_remark,
    make_large_day_df,
    write_bronze_csv,
    raw_flight,
    measure_shuffle_bytes,
    values,
)


@pytest.mark.usefixtures("short_tasks")
def test_late_batch_shuffles_only_rows_with_matching_keys(spark, lake, tmp_path):
    def run_ingest():
        start_silver_ingest(
            spark, lake.bronze, lake.silver, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    write_bronze_csv(
        lake.bronze,
        "2023-05-03",
        [raw_flight(fl_number=n, remarks=make_large_remark(n)) for n in range(400)],
    )
    run_ingest()
    write_bronze_csv(
        lake.bronze, "2023-05-02", [raw_flight(fl_number=1, remarks="older")]
    )
    write_bronze_csv(
        lake.bronze, "2023-05-04", [raw_flight(fl_number=2, remarks="newer")]
    )

    assert 0 < measure_shuffle_bytes(spark, run_ingest) < 40 * LARGE_REMARK_BYTES
    expected = {n: make_large_remark(n) for n in range(400)} | {2: "newer"}
    assert values(read_silver(spark, lake.silver), "fl_number", "remarks") == list(
        expected.items()
    )


def test_batch_does_not_shuffle_multi_file_partition(
    spark, lake, tmp_path, monkeypatch
):
    # The day partition exceeds the per-task row limit, but each of its files is below it.
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10_000)

    def run_ingest():
        start_silver_ingest(
            spark, lake.bronze, lake.silver, Progress(str(tmp_path / "progress"))
        ).awaitTermination()

    existing_df = make_large_day_df(spark, 18_000, parts=3)
    existing_df.write.partitionBy("year", "month", "day").parquet(lake.silver)
    write_bronze_csv(
        lake.bronze, "2023-05-04", [raw_flight(fl_number=2, remarks="newer")]
    )

    assert 0 < measure_shuffle_bytes(spark, run_ingest) < 18_000 * 32
    expected = dict(values(existing_df, "fl_number", "remarks")) | {2: "newer"}
    assert values(read_silver(spark, lake.silver), "fl_number", "remarks") == list(
        expected.items()
    )
