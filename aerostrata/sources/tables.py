"""Batch and streaming readers for the named Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from aerostrata.schema import TABLE_SCHEMAS
from aerostrata.sources import files
from aerostrata.sources.lake import Lake


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the table's path in the lake rooted at ``data_dir`` if it exists, falling back to ``table_path``."""
    lake = Lake.under(data_dir)
    lake_path = (
        lake.silver if name == "silver_flights" else table_path(lake.audit, name)
    )
    return lake_path if files.exists(spark, lake_path) else table_path(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, which may be a file or a directory, with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream, picking up new files in its directory recursively."""
    return file_stream_reader(spark, TABLE_SCHEMAS[name], files_per_batch).parquet(
        resolve_table_path(spark, data_dir, name)
    )


def file_stream_reader(
    spark: SparkSession, schema: StructType, files_per_batch: int | None
) -> DataStreamReader:
    """Return a stream reader that processes each file under a directory once, regardless of modification time.

    By default Spark ignores a new file that is over a week older than the newest one, such as a restored copy.
    """
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
