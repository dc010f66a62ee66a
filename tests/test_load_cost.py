"""Verify that a full load shuffles non-duplicate records only once, to partition them by day."""

from aerostrata.jobs.silver import build_silver
from aerostrata.sources.silver import read_silver
from tests.support import (
    LARGE_REMARK_BYTES,
    make_large_remark,
    write_bronze_csv,
    raw_flight,
    measure_shuffle_bytes,
    values,
)


def test_only_duplicate_flights_are_shuffled_by_key(spark, lake):
    rows = [raw_flight(fl_number=n, remarks=make_large_remark(n)) for n in range(400)]
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [*rows, raw_flight(fl_number="-0"), raw_flight(fl_number="07")],
    )
    assert (
        measure_shuffle_bytes(
            spark, lambda: build_silver(spark, lake.bronze, lake.silver)
        )
        < 500 * LARGE_REMARK_BYTES
    )
    assert values(read_silver(spark, lake.silver), "fl_number", "remarks") == [
        (n, make_large_remark(n)) for n in range(400)
    ]
