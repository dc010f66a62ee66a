"""End-to-end tests for the command-line interface."""

import pytest

from aerostrata.cli import main
from aerostrata.sources.silver import read_silver
from tests.support import write_bronze_csv, raw_flight, values


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, exit_code=0):
        assert main([str(arg) for arg in args], spark) == exit_code
        return capsys.readouterr().out

    return run_command


def test_refresh_correct_register_and_query_workflow(run, lake, tmp_path):
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(arr_delay="12"), raw_flight(airline="NA")],
    )
    run("refresh", tmp_path, "--null-token", "NA")
    assert "SUCCEEDED" in run("status", tmp_path)

    write_bronze_csv(
        tmp_path / "corrections", "2023-05-03", [raw_flight(arr_delay="34.5")]
    )
    run("correct", tmp_path, tmp_path / "corrections")
    report = run("report", tmp_path, "top_delayed_airlines")
    assert "34.5" in report and "NA" not in report
    assert "silver_flights" in run("register", tmp_path, "from_the_command_line")
    assert "silver_day" in run("ask", tmp_path, "flights", "2023-05-01")
    assert "34.5" in run(
        "sql", tmp_path, "flights", "SELECT * FROM flights.monthly_delay_trend"
    )
    assert "100.0" in run("query", tmp_path, "run_audit_summary")
    assert "34.5" in run("query", tmp_path, "overall_delay_kpi")

    run("index", tmp_path, "--null-token", "NA")
    assert "missing_airline" in run("query", tmp_path, "bronze_reject_quarantine")
    assert "2023" in run("query", tmp_path, "small_files_report")


def test_watch_propagates_new_files_to_gold(run, lake, tmp_path):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(arr_delay="56.5")])
    run("watch", tmp_path)
    assert "56.5" in run("report", tmp_path, "dashboard_headlines")


def test_load_reconcile_and_withdraw_workflow(spark, run, lake, tmp_path):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(arr_delay="56.5")])
    run("refresh", tmp_path)
    bad_file = write_bronze_csv(
        lake.bronze, "2023-05-03", [raw_flight(arr_delay="78.5")], "sent in error.csv"
    )
    run("silver", lake.bronze, lake.silver, "--manifest", tmp_path / "manifest")
    assert values(spark.read.parquet(str(tmp_path / "manifest")), "rows_kept") == [0, 1]
    assert "78.5" in run("reconcile", tmp_path)
    run("withdraw", tmp_path, bad_file)
    assert "56.5" in run("report", tmp_path, "worst_months")


def test_standalone_jobs_accept_explicit_paths(spark, run, lake, tmp_path):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    run("drops", lake.bronze, lake.silver, tmp_path / "quarantine")
    run("silver", lake.bronze, lake.silver, "--data-source", "by hand")
    run(
        "ingest",
        lake.bronze,
        lake.silver,
        tmp_path / "progress",
        "--files-per-batch",
        1,
    )
    run("compact", lake.silver, tmp_path / "months")
    run("gold", tmp_path / "months", lake.gold, "--incremental")
    run("report", tmp_path, "worst_months", "--output", tmp_path / "answer")

    assert values(read_silver(spark, str(tmp_path / "months")), "data_source") == [
        "by hand"
    ]
    assert values(
        spark.read.parquet(str(tmp_path / "answer")), "month", "total_flights"
    ) == [(5, 1)]


def test_rejected_load_exits_nonzero_and_triggers_alarm(
    spark, run, lake, tmp_path, caplog
):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(distance="-1")])
    run("refresh", tmp_path, "--retries", "0", exit_code=1)
    assert "negative_distance" in caplog.text
    run(
        "stream",
        lake.audit,
        tmp_path / "alarms",
        tmp_path / "progress",
        "failure_alarms",
    )
    assert values(
        spark.read.parquet(str(tmp_path / "alarms")), "workflow_name", "failed_runs"
    ) == [("flights", 1)]
