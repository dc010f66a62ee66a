"""Test data quality reports on edge cases that the generated tables may not cover."""

from datetime import date, timedelta

from aerostrata.quality.drift import compute_distribution_drift
from aerostrata.quality.impact import compute_upsert_impact
from aerostrata.quality.queries import bronze_reject_quarantine
from aerostrata.quality.revisions import compute_restatements
from aerostrata.quality.stored import find_low_volume_days
from aerostrata.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    raw_flight,
    make_silver_df,
    values,
)


def test_quarantine_table_preserves_raw_rows(spark, awkward_dir, tmp_path):
    rejected_df = bronze_reject_quarantine(
        spark, awkward_dir, str(tmp_path / "quarantine")
    )
    bronze_df = read_table(spark, awkward_dir, "bronze_flights")
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    expected_df = bronze_df.join(rejected_df.select("row_id"), "row_id", "left_semi")
    assert_same_rows(quarantine_df.drop("reason", "kept_row_id"), expected_df)


def test_low_volume_check_flags_truncated_day_but_not_weekly_seasonality(spark):
    mondays = [date(2023, 5, 1) + timedelta(weeks=week) for week in range(5)]
    daily_counts = (
        {day: 40 for day in mondays}
        | {day + timedelta(days=5): 3 for day in mondays}
        | {mondays[2]: 4}
    )
    silver_df = make_silver_df(
        spark,
        [{"fl_date": day} for day, count in daily_counts.items() for _ in range(count)],
    )
    assert [tuple(row) for row in find_low_volume_days(silver_df).collect()] == [
        ("Alder Air", mondays[2], 4, 40)
    ]


def test_upsert_dry_run_distinguishes_changed_from_resent_rows(spark):
    silver_df = make_silver_df(
        spark, [*[{"distance": 100}] * 3, {"fl_date": date(2023, 5, 2)}]
    )
    incoming_rows = [
        raw_flight(fl_number="0"),
        raw_flight(fl_number="1", arr_delay="5"),
        raw_flight(fl_number="9"),
    ]
    (impact,) = compute_upsert_impact(
        make_bronze_df(spark, incoming_rows), silver_df
    ).collect()
    expected_counts = {"inserted": 1, "changed": 1, "resent": 1, "carried_over": 1}
    assert impact.asDict() == {
        "year": 2023,
        "month": 5,
        "rewritten_days": 1,
        **expected_counts,
    }


def test_corrected_outlier_does_not_affect_later_restatements(spark):
    updates = [
        (2, "1", "0.25"),
        (2, "2", "3e38"),
        (3, "2", "-1e-45"),
        (4, "2", "1e15"),
        (5, "2", "0.5"),
    ]
    rows = [
        raw_flight(ingest_date=date(2023, 5, day), fl_number=n, arr_delay=delay)
        for day, n, delay in updates
    ]
    restatements = (
        compute_restatements(make_bronze_df(spark, rows))
        .orderBy("ingest_date")
        .collect()
    )
    assert [(row.total_flights, row.new_flights) for row in restatements] == [
        (2, 2),
        (2, 0),
        (2, 0),
        (2, 0),
    ]
    assert [restatements[1].avg_arr_delay, restatements[3].avg_arr_delay] == [
        0.125,
        0.375,
    ]


def test_drift_report_detects_unit_changes_and_missing_fields(spark):
    silver_df = make_silver_df(
        spark, [{"distance": miles, "air_time": 50} for miles in (100, 200, 200, 300)]
    )
    incoming_df = make_bronze_df(
        spark, [raw_flight(fl_number=km, distance=km) for km in ("161", "322")]
    )
    drift_df = compute_distribution_drift(incoming_df, silver_df).filter(
        "column_name IN ('air_time', 'distance')"
    )
    assert values(drift_df, "column_name", "new_nulls", "ks_distance") == [
        ("air_time", 2, None),
        ("distance", 0, 0.5),
    ]
