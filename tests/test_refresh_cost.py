"""Test that a refresh does not shuffle an existing daily partition just because it spans multiple files."""

from aerostrata.jobs.refresh import refresh_incrementally
from aerostrata.operators import layout
from aerostrata.sources.gold import read_gold
from tests.support import (
    make_bronze_df,
    make_large_day_df,
    raw_flight,
    measure_shuffle_bytes,
    values,
)


def test_late_arriving_records_do_not_shuffle_multi_file_partition(
    spark, lake, monkeypatch
):
    # The partition exceeds the per-task row limit, but each of its files is below it.
    monkeypatch.setattr(layout, "ROWS_PER_TASK", 10_000)
    make_large_day_df(spark, 18_000, parts=3).write.partitionBy(
        "year", "month", "day"
    ).parquet(lake.silver)
    incoming_df = make_bronze_df(
        spark, [raw_flight(fl_number="1"), raw_flight(fl_number="18000")]
    )

    assert (
        measure_shuffle_bytes(
            spark, lambda: refresh_incrementally(spark, lambda: incoming_df, lake)
        )
        < 18_000 * 32
    )
    assert values(
        read_gold(spark, lake.gold)["avg_delay_by_airline"], "total_flights"
    ) == [18_001]
