"""Verify that write task sizes stay bounded as a partitioned table grows."""

import pytest
from pyspark.sql import functions as F

from aerostrata.operators.layout import repartition_for_write
from tests.support import assert_same_rows, values


@pytest.mark.parametrize("row_count", [3_000_000, 30_000_000])
def test_rows_per_write_task_are_bounded(spark, row_count):
    df = spark.range(row_count).withColumn("day", F.col("id") % 1000)
    task_sizes_df = (
        repartition_for_write(df, ["day"], ["id"], row_count)
        .groupBy(F.spark_partition_id())
        .count()
    )
    total_rows, max_task_rows = task_sizes_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    assert total_rows == row_count and max_task_rows < 750_000


def test_partitions_are_not_combined_beyond_task_row_limit(spark):
    df = spark.range(8_000_000).withColumn("day", F.col("id") % 40)
    task_sizes_df = (
        repartition_for_write(df, ["day"], ["id"], 8_000_000)
        .groupBy(F.spark_partition_id())
        .count()
    )
    assert values(task_sizes_df, "count") == [200_000] * 40


def test_preserves_rows_with_null_partition_key(spark):
    df = spark.range(900).withColumn("day", F.nullif(F.col("id") % 3, F.lit(0)))
    assert_same_rows(
        repartition_for_write(df, ["day"], ["id"], 900, rows_per_file=200).select(
            "id", "day"
        ),
        df,
    )
