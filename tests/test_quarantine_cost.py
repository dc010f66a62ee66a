"""Test that finding rejected rows does not shuffle the retained rows."""

import pytest

from aerostrata.quality.intake import get_rejected_rows
from tests.support import (
    LARGE_REMARK_BYTES,
    make_bronze_df,
    make_large_remark,
    raw_flight,
    measure_shuffle_bytes,
    values,
)


@pytest.mark.usefixtures("many_tasks")
def test_rows_without_duplicates_are_not_shuffled(spark):
    rows = [
        raw_flight(fl_number=str(n), remarks=make_large_remark(n)) for n in range(400)
    ]
    bronze_df = make_bronze_df(
        spark, [*rows, raw_flight(fl_number="-0"), raw_flight(dest="")]
    )
    assert (
        measure_shuffle_bytes(spark, lambda: get_rejected_rows(bronze_df).collect())
        < 40 * LARGE_REMARK_BYTES
    )
    rejected = values(get_rejected_rows(bronze_df), "row_id", "reason", "kept_row_id")
    assert rejected == [(400, "duplicate", 0), (401, "missing_dest", None)]
