"""Rewrite silver into fewer, larger files."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.errors import LakeError
from aerostrata.functions.measures import known
from aerostrata.jobs.merge import require_no_pending_merge
from aerostrata.operators.layout import ROWS_PER_FILE
from aerostrata.sources import files
from aerostrata.sources.silver import read_silver, silver_table


def compact_silver(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    grain: str = "month",
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Copy silver, with every stored column, to ``target_path``, partitioned at the given grain.

    A small partition becomes one file; a large one is split across tasks and files. The source is unchanged,
    and row counts are validated after the write. Returns the number of rows written.
    """
    files.require_disjoint_paths(spark, source_path, target_path)
    require_no_pending_merge(silver_table(spark, source_path))
    source_df = read_silver(spark, source_path)
    if not source_df.isEmpty():
        source_df = spark.read.parquet(source_path, mergeSchema=True)
    expected_count = source_df.count()
    target_table = replace(
        silver_table(spark, target_path, grain), rows_per_file=rows_per_file
    )
    target_table.overwrite(source_df, expected_count)
    written_count = read_silver(spark, target_path).count()
    if written_count != expected_count:
        raise LakeError(
            f"the compacted table has {written_count} rows instead of {expected_count}"
        )
    return written_count


def summarize_monthly_layout(spark: SparkSession, silver_path: str) -> DataFrame:
    """Count a silver table's rows, flight days and data files per month, with total arrival delay as a checksum."""
    return (
        read_silver(spark, silver_path)
        .withColumn("file", F.input_file_name())
        .groupBy("year", "month", "day", "file")
        .agg(F.count("*").alias("rows"), F.sum(known("arr_delay")).alias("delay"))
        .groupBy("year", "month")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("day").cast("int").alias("flight_days"),
            F.sum("delay").alias("total_arr_delay"),
            F.count_distinct("file").cast("int").alias("file_count"),
        )
    )
