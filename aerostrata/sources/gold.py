"""Read and write the five gold tables, each a small, sorted Parquet file in a directory named after the table."""

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from aerostrata.schema import GOLD_SCHEMAS
from aerostrata.sources.publishing import new_version


def write_single_file(df: DataFrame, path: str) -> int:
    """Write a small DataFrame to a single file, preserving row order, and return the row count."""
    observation = Observation()
    observed_df = df.coalesce(1).observe(observation, F.count(F.lit(1)).alias("rows"))
    observed_df.write.parquet(path, compression="snappy")
    return observation.get["rows"]


def write_gold(
    spark: SparkSession, tables: Mapping[str, DataFrame], path: str, run_time: datetime
) -> int:
    """Stage the tables stamped with ``run_time``, publish once all are written, and return the total row count."""

    def write_table(name: str, staging_path: str) -> int:
        return write_single_file(
            tables[name].withColumn("ingestion_timestamp", F.lit(run_time)),
            staging_path,
        )

    with ExitStack() as stack, ThreadPoolExecutor(len(tables)) as pool:
        staging_paths = {
            name: stack.enter_context(new_version(spark, f"{path}/{name}"))
            for name in tables
        }
        futures = [
            pool.submit(inheritable_thread_target(spark)(write_table), *args)
            for args in staging_paths.items()
        ]
        return sum(future.result() for future in futures)


def read_gold(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read the five published gold tables, keyed by name."""
    return {
        name: spark.read.schema(schema).parquet(f"{path}/{name}")
        for name, schema in GOLD_SCHEMAS.items()
    }
