"""Test helpers for building small inputs and comparing results against DuckDB."""

import csv
import math
import uuid
from collections.abc import Callable
from contextlib import suppress
from datetime import UTC, date, datetime
from pathlib import Path
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from aerostrata.schema import FLIGHT_FIELDS, TABLE_SCHEMAS

LARGE_REMARK_BYTES = 2000

_DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def raw_flight(**overrides) -> dict:
    """Return a raw flight record with valid defaults and ``overrides`` applied."""
    defaults = {
        "fl_date": "2023-05-01",
        "airline": "Alder Air",
        "fl_number": "1",
        "origin": "AAA",
        "dest": "BBB",
    }
    return defaults | {"distance": "100"} | overrides


def silver_flight(**overrides) -> dict:
    """Return a silver flight record with year, month and day derived from its flight date."""
    day = overrides.get("fl_date", date(2023, 5, 1))
    key = {
        "fl_date": day,
        "airline": "Alder Air",
        "fl_number": 1,
        "origin": "AAA",
        "dest": "BBB",
    }
    metadata = {
        "ingestion_timestamp": datetime(2023, 6, 1, tzinfo=UTC),
        "data_source": "archive",
    }
    return (
        key
        | metadata
        | {
            "cancelled": 0,
            "diverted": 0,
            "year": day.year,
            "month": day.month,
            "day": day.day,
        }
        | overrides
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def make_df(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named table. Omitted columns are null."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def make_bronze_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a bronze DataFrame, defaulting to sequential row IDs and a single ingest date."""
    defaults = {"upload_id": 1, "ingest_date": date(2023, 5, 2)}
    return make_df(
        spark,
        "bronze_flights",
        [defaults | {"row_id": index} | row for index, row in enumerate(rows)],
    )


def make_silver_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Create a silver DataFrame, defaulting to a unique flight number per row."""
    flights = [
        silver_flight(**{"fl_number": index} | row) for index, row in enumerate(rows)
    ]
    return make_df(spark, "silver_flights", flights)


def make_large_day_df(spark: SparkSession, row_count: int, parts: int) -> DataFrame:
    """Create one day of silver flights in equal partitions, with synthetic, incompressible 128-byte remarks."""
    unique_columns = {
        "fl_number": F.col("id").cast("float"),
        "remarks": F.sha2(F.col("id").cast("string"), 512),
    }
    replicated_df = spark.range(0, row_count, 1, parts).crossJoin(
        F.broadcast(make_silver_df(spark, [{}]))
    )
    return replicated_df.withColumns(unique_columns).drop("id")


def write_bronze_csv(
    bronze,
    ingest_date: str,
    rows: list[dict],
    name: str = "legs.csv",
    header=FLIGHT_FIELDS,
) -> Path:
    """Write raw records to one CSV file in the partition directory for ``ingest_date`` (ISO format)."""
    partition_dir = Path(
        bronze, "year={}/month={}/day={}".format(*ingest_date.split("-"))
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    with open(partition_dir / name, "w", newline="", encoding="utf-8") as file:
        lines = [[row.get(column.strip().lower()) for column in header] for row in rows]
        csv.writer(file, lineterminator="\n").writerows([header, *lines])
    return partition_dir / name


def list_data_files(path) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    rows = _sorted_rows(df.select(*columns).toArrow())
    return rows if len(columns) > 1 else [value for (value,) in rows]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, including full scan details."""
    return df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def collect_stage_metrics(spark: SparkSession, job: Callable[[], object]) -> list:
    """Run a job and return the input, shuffle and output metrics for each of its Spark stages."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    status_store, stages = jvm_sc.statusStore(), {}
    for job_info in map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    ):
        for stage_id in job_info.stageIds:
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        # In a long session Spark evicts skipped stages first, however recent. Executed stages must all be present.
        assert (
            len(set(job_info.stageIds) - set(stages))
            <= status_store.job(job_info.jobId).numSkippedStages()
        )
    return list(stages.values())


def measure_shuffle_bytes(spark: SparkSession, job: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, job))


def make_large_remark(seed: int) -> str:
    """Generate ``LARGE_REMARK_BYTES`` bytes of incompressible text, so shuffle size shows which rows were shuffled."""
    return Random(seed).randbytes(LARGE_REMARK_BYTES // 2).hex()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each table in ``data_dir`` registered as a view."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def query_duckdb(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def compute_exact_pagerank(
    weights: dict[tuple[str, str], int], damping: float
) -> dict[str, float]:
    """Return PageRank scores in node order by solving the linear system for the full transition matrix."""
    nodes = sorted({node for edge in weights for node in edge})
    transitions = np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes],
        float,
    )
    transitions[~transitions.any(axis=1)] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame matches the DuckDB query's columns, types and rows, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        types = [
            _DUCKDB_TYPES.get(str(dtype), str(dtype).lower())
            for dtype in expected.types
        ]
        assert actual.dtypes == list(zip(expected.columns, types))
        _assert_same_tables(actual.toArrow(), pa.table(expected))


def assert_same_rows(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    _assert_same_tables(actual.toArrow(), expected.toArrow())


def _assert_same_tables(actual: pa.Table, expected: pa.Table) -> None:
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def sort_key(value) -> tuple:
        if value is None or value != value:
            return (1, value is None)
        return (0, round(value, 6) if isinstance(value, float) else value)

    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
