"""Tests for the streaming jobs, restarted from their checkpoints between input batches."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from aerostrata.jobs.refresh import RunOptions
from aerostrata.monitoring.lake_status import get_lake_status, read_load_counts
from aerostrata.schema import FLIGHT_FIELDS
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.silver import read_silver
from aerostrata.sources.tables import read_table, stream_table, table_path
from aerostrata.streaming.airline_gold import AIRLINE_METRICS_SCHEMA, start_airline_gold
from aerostrata.streaming.alarms import (
    FAILURE_ALARMS_SCHEMA,
    OVERDUE_RUNS_SCHEMA,
    start_failure_alarms,
    start_overdue_runs,
)
from aerostrata.streaming.ingest import start_refresh_on_upload, start_silver_ingest
from aerostrata.streaming.runner import Progress
from aerostrata.streaming.uploads import (
    REFRESH_REQUESTS_SCHEMA,
    UPLOAD_QUALITY_SCHEMA,
    start_refresh_requests,
    start_upload_quality,
)
from tests.support import (
    make_arrow_table,
    list_data_files,
    write_bronze_csv,
    raw_flight,
    values,
)

NOON = datetime(2023, 5, 1, 12, tzinfo=UTC)
WEEK_MINUTES = 7 * 24 * 60


def timestamp_at_minute(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def delete_last_commit(config: Progress) -> None:
    """Delete the latest checkpoint commit to simulate a crash between a batch's last write and its commit."""
    last_commit = max(
        Path(config.checkpoint_path, "commits").glob("[0-9]*"),
        key=lambda file: int(file.name),
    )
    for file in last_commit.parent.iterdir():
        if file.name.strip(".").split(".")[0] == last_commit.name:
            file.unlink()


@pytest.fixture
def progress(tmp_path):
    return Progress(str(tmp_path / "progress"), state_partitions=3)


@pytest.fixture
def feed(spark, tmp_path, progress):
    """Factory for runners that write input rows, run the job, optionally replay the batch, and return the output."""

    def make_runner(table, start_query, schema):
        source_dir = Path(table_path(tmp_path, table))
        output_path = str(tmp_path / "result")
        source_dir.mkdir()

        def run_query():
            start_query(
                stream_table(spark, str(tmp_path), table), output_path, progress
            ).awaitTermination()
            return values(ParquetTable(spark, output_path).read(schema), *schema.names)

        def run_batch(rows, replay=False):
            pq.write_table(
                make_arrow_table(table, rows),
                source_dir / f"{len(list_data_files(source_dir))}.parquet",
            )
            output_rows = run_query()
            if replay:
                delete_last_commit(progress)
                assert run_query() == output_rows
            return output_rows

        return run_batch

    return make_runner


def test_silver_ingest_is_idempotent_and_ignores_stale_updates(spark, lake, progress):
    def run_ingest():
        start_silver_ingest(
            spark, lake.bronze, lake.silver, progress
        ).awaitTermination()
        return values(
            read_silver(spark, lake.silver),
            "fl_number",
            "arr_delay",
            "ingestion_timestamp",
        )

    write_bronze_csv(
        lake.bronze,
        "2023-05-09",
        [raw_flight(arr_delay="9"), raw_flight(fl_number="2", fl_date="2023-05-02")],
    )
    first_result = run_ingest()
    other_partition_files = list_data_files(f"{lake.silver}/year=2023/month=5/day=2")

    write_bronze_csv(
        lake.bronze,
        "2023-05-03",
        [raw_flight(arr_delay="99"), raw_flight(fl_number="3")],
    )
    second_result = run_ingest()
    assert second_result[:2] == first_result and len(second_result) == 3
    assert other_partition_files <= list_data_files(lake.silver)

    delete_last_commit(progress)
    assert run_ingest() == second_result
    files_before = list_data_files(lake.silver)
    assert (
        run_ingest() == second_result and list_data_files(lake.silver) == files_before
    )


def test_negative_distance_fails_ingest_before_write(spark, lake, progress):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(distance="-1")])
    with pytest.raises(StreamingQueryException, match="negative_distance"):
        start_silver_ingest(
            spark, lake.bronze, lake.silver, progress
        ).awaitTermination()
    assert not list_data_files(lake.silver)


@pytest.fixture
def watch(spark, lake, progress):
    """Return a function that processes pending uploads and returns the lake status."""

    def run_refresh():
        start_refresh_on_upload(
            spark, lake, progress, RunOptions(retry_wait_seconds=0)
        ).awaitTermination()
        return tuple(
            get_lake_status(spark, lake)
            .select("status", "silver_rows", "gold_flights")
            .first()
        )

    return run_refresh


def test_each_upload_triggers_one_run_and_pending_files_carry_over(spark, lake, watch):
    Path(lake.bronze, "year=2023/month=05/day=01").mkdir(parents=True)
    assert watch() == (None, 0, 0)
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    assert watch() == ("SUCCEEDED", 1, 1)
    write_bronze_csv(
        lake.bronze,
        "2023-05-03",
        [raw_flight(distance="-1"), raw_flight(fl_date="2023-04-01")],
    )
    assert watch() == ("FAILED", 1, 1)
    write_bronze_csv(lake.bronze, "2023-05-04", [])
    assert watch() == ("FAILED", 1, 1)
    write_bronze_csv(lake.bronze, "2023-05-05", [raw_flight(distance="80")])
    assert watch() == ("SUCCEEDED", 2, 2)

    statuses = values(read_table(spark, lake.audit, "run_audit"), "status")
    assert statuses == ["FAILED", *["RUNNING"] * 3, *["SUCCEEDED"] * 2]
    assert values(
        read_load_counts(spark, lake), "rows_read", "inserted", "replaced"
    ) == [(1, 1, 0), (3, 1, 1)]


@pytest.mark.parametrize(
    "bad_file",
    [
        {"rows": [raw_flight(distance="-1")]},
        {"rows": [raw_flight()], "header": FLIGHT_FIELDS[::-1]},
    ],
    ids=["negative distance", "other header"],
)
def test_refresh_recovers_after_invalid_file_is_deleted(lake, watch, bad_file):
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(fl_number=str(number)) for number in range(2, 5)],
    )
    assert watch() == ("SUCCEEDED", 3, 3)
    write_bronze_csv(
        lake.bronze, "2023-05-03", [raw_flight(fl_number="5")], "good [1] 100%.csv"
    )
    bad_file_path = write_bronze_csv(lake.bronze, "2023-05-03", **bad_file)
    assert watch() == ("FAILED", 3, 3)
    bad_file_path.unlink()
    write_bronze_csv(lake.bronze, "2023-05-04", [raw_flight(fl_number="6")])
    assert watch() == ("SUCCEEDED", 5, 5)


def test_flight_correction_retracts_previous_values_from_aggregates(feed):
    def make_bronze_row(row_id, ingest_day, **overrides):
        return raw_flight(
            row_id=row_id,
            upload_id=1,
            ingest_date=date(2023, 5, ingest_day),
            **overrides,
        )

    run_batch = feed("bronze_flights", start_airline_gold, AIRLINE_METRICS_SCHEMA)
    initial_rows = [
        make_bronze_row(1, 5, cancelled="1"),
        make_bronze_row(2, 5, fl_date="2023-01-01", arr_delay="10"),
    ]
    assert run_batch(initial_rows) == [("Alder Air", 2, 1, 50, 10, None)]
    corrected_and_stale = [
        make_bronze_row(3, 6, arr_delay="30"),
        make_bronze_row(4, 2, fl_date="2023-01-01", arr_delay="999"),
    ]
    assert run_batch(corrected_and_stale, replay=True) == [
        ("Alder Air", 2, 0, 0, 20, None)
    ]


def test_upload_quality_updates_as_rows_arrive(feed):
    run_batch = feed("bronze_flights", start_upload_quality, UPLOAD_QUALITY_SCHEMA)
    upload_fields = {"upload_id": 7, "ingest_date": date(2023, 5, 8)}
    day_before = date(2023, 4, 30)
    day = date(2023, 5, 1)
    assert run_batch([raw_flight(**upload_fields)]) == [
        (7, 1, 0, 0, 0, 0, day, day, "ok")
    ]
    invalid_row = raw_flight(
        fl_date="2023-04-30", airline="", distance="-1", **upload_fields
    )
    assert run_batch([invalid_row], replay=True) == [
        (7, 2, 1, 1, 0, 1, day_before, day, "error")
    ]


def make_upload_event(event_id, minute, key="bronze/legs.csv"):
    detail = {"object_key": key, "size_bytes": 5}
    return {
        "event_id": event_id,
        "event_time": timestamp_at_minute(minute),
        "workflow_name": "main",
        "detail": detail,
    }


def test_upload_session_can_span_week_boundaries(feed):
    # Weeks are counted from the Unix epoch, which was a Thursday.
    week_start = (datetime(2023, 5, 4, tzinfo=UTC) - NOON) / timedelta(minutes=1)
    run_batch = feed("upload_events", start_refresh_requests, REFRESH_REQUESTS_SCHEMA)
    full_week_events = [make_upload_event(i, week_start + 10 * i) for i in range(1010)]
    assert (
        len(run_batch([make_upload_event(-2, week_start - 20), *full_week_events])) == 2
    )
    assert run_batch([make_upload_event(-1, week_start - 10)]) == [
        (
            "main",
            timestamp_at_minute(week_start - 20),
            timestamp_at_minute(week_start + 10_090),
            1012,
            5060,
        )
    ]


def test_late_event_merges_sessions_and_duplicate_counts_once(feed):
    run_batch = feed("upload_events", start_refresh_requests, REFRESH_REQUESTS_SCHEMA)
    assert (
        len(
            run_batch(
                [
                    make_upload_event(1, 0),
                    make_upload_event(2, 20),
                    make_upload_event(3, 10, key="bronze/"),
                ]
            )
        )
        == 2
    )
    assert run_batch(
        [make_upload_event(4, 10), make_upload_event(2, 20)], replay=True
    ) == [("main", timestamp_at_minute(0), timestamp_at_minute(20), 3, 15)]


def entry(entry_id, minute, run_id, status, error_message=None):
    run_fields = {
        "workflow_name": "main",
        "run_id": run_id,
        "status": status,
        "error_message": error_message,
    }
    return run_fields | {
        "entry_id": entry_id,
        "event_time": timestamp_at_minute(minute),
    }


def test_failures_in_same_minute_raise_one_alarm(feed):
    run_batch = feed("run_audit", start_failure_alarms, FAILURE_ALARMS_SCHEMA)
    assert run_batch([entry(1, 0, "a", "RUNNING")]) == []
    assert run_batch([entry(3, 0.5, "a", "FAILED", "second")]) == [
        ("main", timestamp_at_minute(0), 1, "a", "second")
    ]
    late_entries = [
        entry(3, 0.5, "a", "FAILED", "second"),
        entry(2, 0.1, "b", "FAILED"),
        entry(4, 1, "a", "FAILED"),
    ]
    assert run_batch(late_entries, replay=True) == [
        ("main", timestamp_at_minute(0), 2, "b", None),
        ("main", timestamp_at_minute(1), 1, "a", None),
    ]


def test_overdue_run_is_cleared_when_late_event_shows_on_time_completion(feed):
    run_batch = feed("run_audit", start_overdue_runs, OVERDUE_RUNS_SCHEMA)
    assert (
        run_batch([entry(1, 0, "quiet", "RUNNING"), entry(2, 60, "slow", "FAILED")])
        == []
    )
    assert run_batch([entry(3, 61, "next", "RUNNING")]) == [
        ("main", "quiet", timestamp_at_minute(0), None, None)
    ]
    late_entries = [entry(4, 60, "quiet", "SUCCEEDED"), entry(5, -1, "slow", "RUNNING")]
    assert run_batch(late_entries, replay=True) == [
        ("main", "slow", timestamp_at_minute(-1), timestamp_at_minute(60), "FAILED")
    ]


def weekly_run(week):
    return entry(
        week,
        week * WEEK_MINUTES,
        f"{timestamp_at_minute(week * WEEK_MINUTES):%Y-%m-%dT%H:%M:%SZ}",
        "RUNNING",
    )


@pytest.mark.parametrize(
    ("table", "start", "schema", "record", "rows"),
    [
        (
            "bronze_flights",
            start_upload_quality,
            UPLOAD_QUALITY_SCHEMA,
            lambda n: raw_flight(upload_id=2000 * n),
            21,
        ),
        (
            "upload_events",
            start_refresh_requests,
            REFRESH_REQUESTS_SCHEMA,
            lambda n: make_upload_event(n, n * WEEK_MINUTES),
            21,
        ),
        ("run_audit", start_overdue_runs, OVERDUE_RUNS_SCHEMA, weekly_run, 20),
    ],
    ids=["upload quality", "refresh requests", "overdue runs"],
)
def test_new_record_does_not_rewrite_historical_files(
    feed, tmp_path, table, start, schema, record, rows
):
    run_batch = feed(table, start, schema)
    run_batch([record(i) for i in range(20)])
    files_before = list_data_files(tmp_path / "result")
    assert len(run_batch([record(20)])) == rows
    assert len(files_before) == rows - 1 and files_before < list_data_files(
        tmp_path / "result"
    )


def test_state_partition_count_is_independent_of_session_shuffle_partitions(
    spark, feed, progress
):
    feed("run_audit", start_failure_alarms, FAILURE_ALARMS_SCHEMA)(
        [entry(1, 0, "a", "FAILED")]
    )
    assert (
        len(list(Path(progress.checkpoint_path, "state", "0").glob("[0-9]*")))
        == progress.state_partitions
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_uses_checkpoint_dir_configured_after_session_start(
    spark, feed, tmp_path
):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    SparkSession.builder.config(
        "spark.checkpoint.dir", str(tmp_path / "named-later")
    ).getOrCreate()
    try:
        feed("run_audit", start_failure_alarms, FAILURE_ALARMS_SCHEMA)(
            [entry(1, 0, "a", "FAILED")]
        )
    finally:
        SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
    assert (tmp_path / "named-later").exists()
