"""A Parquet table that supports full and partition-level overwrites."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.operators.layout import (
    ROWS_PER_TASK,
    repartition_for_write,
    with_chunk_id,
)
from aerostrata.schema import INT, LONG, build_schema
from aerostrata.session import with_settings
from aerostrata.sources import files
from aerostrata.sources.publishing import StagedVersion
from aerostrata.sources.scratch import Staged

Partition = tuple[int, ...]

_PLACEHOLDER_SCHEMA = build_schema(folder=INT, value=INT)

_EVEN_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "16k",
}

# The open cost equals the split size, so no two files share a task however well they are compressed.
_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.files.openCostInBytes": "128m",
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema.toNullable()).alias("row"))
        .select("row.*")
        .limit(0)
    )


def scan_in_even_splits(
    spark: SparkSession, scan: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Run ``scan`` with input splits of up to 16 MB, however small the files are.

    By default a task reads up to 128 MB, which is too much to sort without spilling, but never more than 32 files.
    """
    return _scan_with_settings(spark, _EVEN_SPLIT_SETTINGS, scan)


def _limit_rows_per_task(
    stack: ExitStack, rows: DataFrame, rows_per_task: int
) -> DataFrame:
    """Stage ``rows`` and read them back with at most ``rows_per_task`` per task. Closing ``stack`` deletes the copy.

    Smaller splits would not help, since a Parquet row group is read by a single task regardless of its size.
    """
    staged = stack.enter_context(Staged(rows, rows_per_file=rows_per_task))
    return _scan_with_settings(
        rows.sparkSession,
        _FILE_PER_TASK_SETTINGS,
        lambda session: session.read.schema(rows.schema).parquet(staged.path),
    )


def _scan_with_settings(
    spark: SparkSession,
    settings: Mapping[str, str],
    scan: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    df = scan(with_settings(spark, settings))
    # The scan keeps its own session's split settings, while the union belongs to the session of its left operand.
    return create_empty_df(spark, df.schema).union(df)


@dataclass(frozen=True)
class ParquetTable:
    """A Snappy-compressed Parquet table at ``path``, partitioned by the integer columns in ``partition_by``.

    ``key`` lists the columns that uniquely identify a row. Each file is written by one task and read by one task
    during a merge, so ``rows_per_file`` defaults to the target number of rows per task.
    """

    spark: SparkSession
    path: str
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    rows_per_file: int = ROWS_PER_TASK

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def read(self, schema: StructType) -> DataFrame:
        """Read the table, returning an empty DataFrame if it does not exist."""
        if not self.exists():
            return create_empty_df(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)

    def partitions_of(self, rows: DataFrame) -> list[Partition]:
        """Collect the distinct partition values in ``rows``. The result is bounded by the table's partition count."""
        return sorted(
            tuple(values)
            for values in rows.select(*self.partition_by).distinct().collect()
        )

    def partition_set(self) -> Column:
        """Return the aggregate equivalent of ``partitions_of``, which can be observed during a write."""
        return F.collect_set(F.array(*self.partition_by))

    def read_partitions(
        self,
        partitions: Sequence[Partition],
        schema: StructType,
        undeclared_too: bool = False,
        stretches: bool = False,
    ) -> DataFrame:
        """Read the given partitions without listing or opening any others.

        ``undeclared_too`` enables schema merging to include columns outside ``schema``, so that a rewrite
        preserves columns added by other writers. ``stretches`` adds the chunk ID column from ``with_chunk_id``.
        """
        partition_paths = self._existing_folders(partitions)
        # Stop at the first data file. Spark lists the remaining directories itself, in parallel if there are many.
        if not any(map(self._holds_data, partition_paths)):
            return create_empty_df(
                self.spark,
                (
                    StructType([*schema, *build_schema(_stretch=LONG)])
                    if stretches
                    else schema
                ),
            )
        reader = self.spark.read.option("basePath", self.path)
        df = (
            reader.option("mergeSchema", True)
            if undeclared_too
            else reader.schema(schema)
        ).parquet(*partition_paths)
        df = with_chunk_id(df) if stretches else df
        return (
            df.unionByName(
                create_empty_df(self.spark, schema), allowMissingColumns=True
            )
            if undeclared_too
            else df
        )

    def overwrite(self, rows: DataFrame, row_count: int | None = None) -> None:
        """Overwrite the whole table. ``rows`` must not read from it.

        Pass ``row_count`` when ``rows`` is materialized and cheap to scan: if the table has a key, its files
        are then sized by row count. Otherwise Spark sizes them by shuffle bytes.
        """
        self._write(rows, row_count, "static")

    def overwrite_partitions(
        self, rows: DataFrame | StagedVersion, row_count: int | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched.

        If ``rows`` is a staged version of this table, its partitions are moved into place instead of rewritten.
        """
        if isinstance(rows, StagedVersion):
            rows.swap_folders("/".join(f"{name}=*" for name in self.partition_by))
        else:
            self._write(rows, row_count, "dynamic")

    def replace_partitions(
        self, partitions: Sequence[Partition], rows: DataFrame
    ) -> None:
        """Overwrite the given partitions with ``rows``, truncating any that receive no rows."""
        partitions_to_truncate = sorted(set(partitions) - set(self.partitions_of(rows)))
        self.overwrite_partitions(rows)
        self.empty_partitions(partitions_to_truncate)

    def empty_partitions(self, partitions: Sequence[Partition]) -> None:
        """Truncate the given partitions. The empty write is partitioned so that it produces no data file."""
        for partition_path in filter(
            self._holds_data, self._existing_folders(partitions)
        ):
            ParquetTable(self.spark, partition_path, ("folder",)).overwrite(
                create_empty_df(self.spark, _PLACEHOLDER_SCHEMA)
            )

    def note(self, name: str) -> str:
        """Read a sidecar metadata file from the table directory, returning '' if it does not exist."""
        return files.read_text_file(self.spark, f"{self.path}/_{name}")

    def set_note(self, name: str, text: str) -> None:
        """Write a sidecar metadata file that table scans ignore. ``overwrite`` deletes all sidecar files."""
        files.write_text_file(self.spark, f"{self.path}/_{name}", text)

    def _existing_folders(self, partitions: Sequence[Partition]) -> list[str]:
        candidates = [self._folder(values) for values in partitions]
        return [
            f"{self.path}/{folder}"
            for folder in files.find_existing_folders(self.spark, self.path, candidates)
        ]

    def _holds_data(self, partition_path: str) -> bool:
        return files.glob_exists(self.spark, f"{partition_path}/[^_.]*")

    def _folder(self, partition: Partition) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=True)
        )

    def _write(
        self, rows: DataFrame, row_count: int | None, overwrite_mode: str
    ) -> None:
        with ExitStack() as stack:
            if row_count is None or not self.key:
                repartitioned_df = rows.hint("rebalance", *self.partition_by)
            else:
                limit_task_rows = partial(_limit_rows_per_task, stack)
                repartitioned_df = repartition_for_write(
                    rows,
                    self.partition_by,
                    self.key,
                    row_count,
                    self.rows_per_file,
                    limit_task_rows,
                )
            repartitioned_df.write.option(
                "partitionOverwriteMode", overwrite_mode
            ).parquet(
                self.path,
                mode="overwrite",
                partitionBy=list(self.partition_by),
                compression="snappy",
            )
