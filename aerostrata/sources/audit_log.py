"""Append-only audit log of runs and job attempts.

The audit directory holds ``run_audit`` and ``job_attempts`` in the format the monitoring queries expect.
"""

import json
import time
from dataclasses import dataclass, field
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aerostrata.schema import AUDIT_ENTRY, TABLE_SCHEMAS
from aerostrata.sources.tables import table_path

RUNNING = "RUNNING"
SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"
SILVER_JOB = "bronze_to_silver"
GOLD_JOB = "silver_to_gold"


def now() -> datetime:
    return datetime.now(UTC)


@dataclass(frozen=True)
class Attempt:
    """A single job attempt, with ``error`` set on failure and row counts set on success."""

    job_name: str
    attempt_no: int
    started_at: datetime
    ended_at: datetime
    rows_read: int | None = None
    rows_written: int | None = None
    error: Exception | None = None


@dataclass
class RunLog:
    """Audit log for a single run. The run ID is its start timestamp."""

    spark: SparkSession
    audit_path: str
    workflow_name: str
    input_path: str
    output_path: str
    started_at: datetime = field(default_factory=now)
    attempts: list[Attempt] = field(default_factory=list)
    counts: dict[str, int] | None = None

    @property
    def run_id(self) -> str:
        return _format_timestamp(self.started_at)

    def record_start(self) -> None:
        self._append_entry(RUNNING)

    def record_end(self) -> None:
        """Write the attempts, then the final entry: FAILED if the last attempt failed, else SUCCEEDED."""
        self._append(
            "job_attempts", [_attempt_to_row(attempt) for attempt in self.attempts]
        )
        last_attempt = self.attempts[-1]
        end_time = _format_timestamp(now())
        if last_attempt.error is None:
            self._append_entry(SUCCEEDED, end_time=end_time)
        else:
            self._append_entry(
                FAILED, end_time=end_time, error_message=_serialize_error(last_attempt)
            )

    def _append_entry(self, status: str, **outcome: str) -> None:
        entry = {
            "entry_id": time.time_ns(),
            "event_time": now(),
            "status": status,
            "start_time": self.run_id,
            "input_path": self.input_path,
            "output_path": self.output_path,
            "counts": self.counts,
        }
        self._append("run_audit", [entry | outcome])

    def _append(self, table: str, records: list[dict]) -> None:
        run_fields = {"workflow_name": self.workflow_name, "run_id": self.run_id}
        schema = AUDIT_ENTRY if table == "run_audit" else TABLE_SCHEMAS[table]
        arrow_table = pa.Table.from_pylist(
            [run_fields | record for record in records], to_arrow_schema(schema)
        )
        writer = self.spark.createDataFrame(arrow_table, schema).coalesce(1).write
        writer.parquet(table_path(self.audit_path, table), mode="append")


def _attempt_to_row(attempt: Attempt) -> dict:
    return {
        "attempt_id": round(attempt.started_at.timestamp() * 1e6),
        "job_name": attempt.job_name,
        "attempt_no": attempt.attempt_no,
        "job_state": SUCCEEDED if attempt.error is None else FAILED,
        "started_at": attempt.started_at,
        "ended_at": attempt.ended_at,
        "metrics": {
            "rows_read": attempt.rows_read,
            "rows_written": attempt.rows_written,
        },
    }


def _serialize_error(attempt: Attempt) -> str:
    cause = {
        "JobName": attempt.job_name,
        "Attempt": attempt.attempt_no,
        "ErrorMessage": str(attempt.error),
    }
    return json.dumps(
        {"Error": type(attempt.error).__name__, "Cause": json.dumps(cause)}
    )


def _format_timestamp(timestamp: datetime) -> str:
    return (
        timestamp.astimezone(UTC)
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )
