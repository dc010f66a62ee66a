"""Stream bronze files into silver, or through to gold, as they land."""

import logging
from collections.abc import Callable
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerostrata.errors import HeaderError
from aerostrata.jobs.refresh import RunFailed, RunOptions, refresh_incrementally
from aerostrata.jobs.silver import LoadOptions, merge_latest_records
from aerostrata.sources import files
from aerostrata.sources.bronze import (
    CsvLayout,
    add_line_numbers,
    read_bronze_files,
    stream_landed_files,
    stream_bronze,
)
from aerostrata.sources.lake import Lake
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.streaming.runner import Progress, start_foreach_batch

logger = logging.getLogger(__name__)


def start_silver_ingest(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    config: Progress,
    options: LoadOptions = LoadOptions(),
) -> StreamingQuery:
    """Merge each micro-batch into the affected silver partitions. Violating a ``fail`` rule stops the stream."""
    raw_df = stream_bronze(spark, bronze_path, options.layout, config.files_per_batch)
    return start_foreach_batch(
        raw_df,
        config,
        lambda batch_df: merge_latest_records(
            spark, add_line_numbers(batch_df), silver_path, options
        ),
    )


def start_refresh_on_upload(
    spark: SparkSession,
    lake: Lake,
    config: Progress,
    options: RunOptions = RunOptions(),
) -> StreamingQuery:
    """Run an audited incremental refresh from bronze to gold whenever new files land.

    A failed run does not stop the stream. Its files are recorded in a retry table under the checkpoint path and
    reprocessed by every later run until one succeeds, once the bad rows are corrected or their file is removed.
    """
    retry_table = ParquetTable(spark, f"{config.checkpoint_path}/held")

    def process_batch(new_files_df: DataFrame) -> None:
        read_rows = _make_file_reader(spark, new_files_df, options.load.layout)
        if _is_empty(read_rows):
            return
        retry_files_df = retry_table.read(new_files_df.schema)
        if has_retry_files := not retry_files_df.isEmpty():
            read_rows = _make_file_reader(
                spark,
                retry_files_df.union(new_files_df).distinct(),
                options.load.layout,
            )
        try:
            refresh_incrementally(spark, read_rows, lake, options)
        except RunFailed as exc:
            logger.error("%s; its files are held for the next run", exc)
            new_files_df.hint("rebalance").write.parquet(
                retry_table.path, mode="append"
            )
        else:
            if has_retry_files:
                retry_table.overwrite(new_files_df.limit(0))

    return start_foreach_batch(
        stream_landed_files(spark, lake.bronze, config.files_per_batch),
        config,
        process_batch,
    )


def _make_file_reader(
    spark: SparkSession, files_df: DataFrame, layout: CsvLayout
) -> Callable[[], DataFrame]:
    """Return a memoized reader for the listed files that still exist. Paths are fetched one partition at a time."""

    @cache
    def read_rows() -> DataFrame:
        paths = (
            row.path
            for row in files_df.toLocalIterator()
            if files.exists(spark, row.path)
        )
        return read_bronze_files(spark, paths, layout)

    return read_rows


def _is_empty(read_rows: Callable[[], DataFrame]) -> bool:
    try:
        return read_rows().isEmpty()
    except (HeaderError, PySparkException, Py4JJavaError):
        # Let the run proceed: it will hit the same error and record it in the audit log.
        return False
