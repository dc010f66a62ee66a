"""Test audited bronze-to-gold runs: success, retry, failure and restart."""

import json
from unittest.mock import DEFAULT, Mock

import pytest

from aerostrata.jobs import refresh
from aerostrata.jobs.refresh import RunFailed, refresh_lake
from aerostrata.monitoring import queries as monitoring
from aerostrata.monitoring.lake_status import get_lake_status, get_latest_run
from aerostrata.sources.tables import read_table
from tests.support import list_data_files, write_bronze_csv, raw_flight, values


@pytest.fixture
def sleep(monkeypatch):
    """Mock time.sleep to record retry delays without waiting."""
    mock_time = Mock()
    monkeypatch.setattr(refresh, "time", mock_time)
    return mock_time.sleep


def attempts(spark, lake):
    return values(
        read_table(spark, lake.audit, "job_attempts"),
        "job_name",
        "attempt_no",
        "job_state",
    )


def test_lake_status_is_available_before_first_run(spark, lake):
    assert tuple(get_lake_status(spark, lake).first()) == (None, None, 0, 0, None, None)


def test_run_writes_start_and_end_audit_entries(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(arr_delay="12")])
    run = refresh_lake(spark, lake)

    start_entry, end_entry = (
        read_table(spark, lake.audit, "run_audit").orderBy("entry_id").collect()
    )
    assert (start_entry.status, start_entry.run_id, start_entry.start_time) == (
        "RUNNING",
        run.run_id,
        run.run_id,
    )
    assert (end_entry.status, end_entry.input_path, end_entry.output_path) == (
        "SUCCEEDED",
        lake.bronze,
        lake.gold,
    )
    assert start_entry.end_time is None and end_entry.end_time > end_entry.start_time
    assert tuple(get_lake_status(spark, lake).first()) == (
        run.run_id,
        "SUCCEEDED",
        1,
        1,
        "Alder Air",
        12,
    )
    assert monitoring.silent_success_runs(spark, lake.audit).isEmpty()


def test_retries_only_failed_job_after_one_minute(spark, lake, monkeypatch, sleep):
    flaky_build_gold = Mock(
        wraps=refresh.build_gold, side_effect=[OSError("the store is busy"), DEFAULT]
    )
    monkeypatch.setattr(refresh, "build_gold", flaky_build_gold)
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    refresh_lake(spark, lake)

    sleep.assert_called_once_with(60)
    assert get_latest_run(spark, lake).first().status == "SUCCEEDED"
    assert attempts(spark, lake) == [
        ("bronze_to_silver", 1, "SUCCEEDED"),
        ("silver_to_gold", 1, "FAILED"),
        ("silver_to_gold", 2, "SUCCEEDED"),
    ]


def test_failed_retry_records_json_error_and_skips_gold(spark, lake, sleep):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(distance="-1")])
    with pytest.raises(RunFailed, match="negative_distance"):
        refresh_lake(spark, lake)

    latest_run = get_latest_run(spark, lake).first()
    assert latest_run.status == "FAILED"
    assert (
        "negative_distance"
        in json.loads(json.loads(latest_run.error_message)["Cause"])["ErrorMessage"]
    )
    assert attempts(spark, lake) == [
        ("bronze_to_silver", 1, "FAILED"),
        ("bronze_to_silver", 2, "FAILED"),
    ]
    causes_df = monitoring.run_failure_causes(spark, lake.audit)
    assert values(causes_df, "error_type", "job_name") == [
        ("ValidationError", "bronze_to_silver")
    ]


def test_restart_succeeds_after_removing_invalid_file(spark, lake, sleep):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    refresh_lake(spark, lake)
    published_files = list_data_files(lake.silver) | list_data_files(lake.gold)

    write_bronze_csv(lake.bronze, "2023-05-03", [raw_flight(fl_number="2")])
    invalid_file = write_bronze_csv(
        lake.bronze, "2023-05-04", [raw_flight(fl_number="3", distance="-1")]
    )
    with pytest.raises(RunFailed):
        refresh_lake(spark, lake)
    assert list_data_files(lake.silver) | list_data_files(lake.gold) == published_files

    invalid_file.unlink()
    refresh_lake(spark, lake)
    assert values(
        get_lake_status(spark, lake), "status", "silver_rows", "gold_flights"
    ) == [("SUCCEEDED", 2, 2)]
