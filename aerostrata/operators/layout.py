"""Repartition rows so that a partitioned write produces a small number of evenly sized files."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About 100 MB of compressed flight rows.
ROWS_PER_FILE = 4_000_000

# About 100 MB of flight rows in memory, where a task sorts them by table partition before writing.
ROWS_PER_TASK = 250_000

# Multiple of ROWS_PER_TASK that a scan task may buffer. A typical million-row row group is not worth copying.
_SCAN_ALLOWANCE = 5

# Below this row count, shuffling is cheaper than keeping a separate file.
_ROWS_WORTH_A_FILE = 5_000

# Rows per chunk when checking a Parquet file for colocation, roughly one row group.
_STRETCH_ROWS = 1 << 20


def bucket_id(key: Column, num_buckets: int = 16) -> Column:
    """Return a hash bucket ID for tables that have no date column to partition by."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def repartition_for_write(
    rows: DataFrame,
    partition_keys: Sequence[str],
    row_key: Sequence[str],
    row_count: int,
    rows_per_file: int = ROWS_PER_FILE,
    split_scan: Callable[[DataFrame, int], DataFrame] | None = None,
) -> DataFrame:
    """Shuffle ``row_count`` rows into as few evenly sized files per table partition as ``rows_per_file`` allows.

    A small partition is written by one task, and a large one is split across tasks by hashing the unique
    ``row_key``. All cores are used even for small inputs, since opening hundreds of files sequentially takes
    longer than writing them. Each task writes one file, or several totalling at most ``ROWS_PER_TASK`` rows.
    Inputs too large for one task need an extra scan to count the rows per partition.

    ``split_scan`` returns the same rows split into tasks of a given row count. It is called only if a scan task
    would otherwise buffer too many rows in memory.
    """
    spark = rows.sparkSession
    rows_per_task = min(ROWS_PER_TASK, rows_per_file)
    num_cores = spark.sparkContext.defaultParallelism
    if row_count <= rows_per_task:
        return rows.repartition(num_cores, *partition_keys)
    # Join on the hash rather than the keys, so that partitions with null keys also match.
    partition_hash = F.xxhash64(F.struct(*partition_keys))
    # Safe to collect: one row per partition is less than any reader of the table has to list.
    sizes = sorted(rows.groupBy(partition_hash).count().collect())
    plan, num_tasks = _assign_tasks(
        sizes, rows_per_file, min(rows_per_task, math.ceil(row_count / num_cores))
    )
    if (
        split_scan
        and _max_buffered_rows(rows, num_tasks) > _SCAN_ALLOWANCE * ROWS_PER_TASK
    ):
        rows = split_scan(rows, ROWS_PER_TASK)
    assigned_df = rows.join(
        F.broadcast(spark.createDataFrame(plan)),
        partition_hash == F.col("_folder"),
        "left",
    )
    task_id = F.col("_first_task") + F.pmod(F.xxhash64(*row_key), F.col("_files"))
    return assigned_df.repartitionById(num_tasks, task_id.cast("int")).drop(
        *plan.column_names
    )


def _assign_tasks(
    sizes: Sequence[tuple[int, int]], rows_per_file: int, rows_per_task: int
) -> tuple[pa.Table, int]:
    """Return a write plan with each table partition's hash, file count and first task ID, plus the task count."""
    plan, num_tasks, remaining_capacity = [], 0, 0
    for partition_hash, size in sizes:
        num_files = math.ceil(size / rows_per_file)
        if size > remaining_capacity:
            num_tasks = num_tasks + num_files
            remaining_capacity = rows_per_task
        remaining_capacity -= size
        plan.append(
            {
                "_folder": partition_hash,
                "_files": num_files,
                "_first_task": num_tasks - num_files,
            }
        )
    return pa.Table.from_pylist(plan), num_tasks


def _max_buffered_rows(rows: DataFrame, num_reducers: int) -> int:
    """Return the maximum rows a task buffers in a shuffle, or 0 if ``num_reducers`` is low enough to bypass sorting."""
    if num_reducers <= int(
        rows.sparkSession.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    ):
        return 0
    return rows.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def with_chunk_id(df: DataFrame) -> DataFrame:
    """Add a chunk ID (``_stretch``) to a Parquet scan, identifying a contiguous range of rows in one file."""
    metadata = df.metadataColumn("_metadata")
    return df.withColumn(
        "_stretch",
        F.xxhash64(
            metadata["file_path"], F.floor(metadata["row_index"] / _STRETCH_ROWS)
        ),
    )


def find_colocated_chunks(rows: DataFrame, partition_keys: Sequence[str]) -> list[int]:
    """Return hashes of the (partition, chunk) pairs holding most of a partition's rows, or enough for a separate file.

    The list has at most one entry per output file. It is empty if all rows fit in a single task.
    """
    sizes_df = rows.groupBy(*partition_keys, "_stretch").count()
    size = F.col("count")
    partition_size = F.sum("count").over(Window.partitionBy(*partition_keys))
    chunk_hash = F.when(
        (size >= _ROWS_WORTH_A_FILE) | (2 * size > partition_size),
        _partition_chunk_hash(partition_keys),
    )
    row_count, chunks = (
        sizes_df.withColumn("id", chunk_hash)
        .agg(F.zeroifnull(F.sum(size)), F.collect_set("id"))
        .first()
    )
    return chunks if row_count > ROWS_PER_TASK else []


def repartition_scattered_rows(
    rows: DataFrame,
    partition_keys: Sequence[str],
    colocated_chunks: Sequence[int],
    more: DataFrame | None = None,
) -> DataFrame:
    """Shuffle by table partition only the rows outside ``colocated_chunks``, plus any extra rows in ``more``."""
    colocated_df, scattered_df = rows.limit(0), rows
    if colocated_chunks:
        # Broadcast the hashes: as literals, a large table's thousands of chunks would bloat every plan and task.
        chunks_df = F.broadcast(
            rows.sparkSession.createDataFrame(pa.table({"_gathered": colocated_chunks}))
        )
        condition = _partition_chunk_hash(partition_keys) == F.col("_gathered")
        colocated_df = rows.join(chunks_df, condition, "left_semi")
        scattered_df = rows.join(chunks_df, condition, "left_anti")
    scattered_df = scattered_df if more is None else scattered_df.unionByName(more)
    return (
        scattered_df.drop("_stretch")
        .hint("rebalance", *partition_keys)
        .unionByName(colocated_df.drop("_stretch"))
    )


def _partition_chunk_hash(partition_keys: Sequence[str]) -> Column:
    return F.xxhash64(*partition_keys, "_stretch")
