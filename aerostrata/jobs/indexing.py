"""Index a lake's files into the tables used by the quality and storage reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.operators.running import with_reverse_running_totals
from aerostrata.schema import SILVER, TABLE_SCHEMAS
from aerostrata.sources import files
from aerostrata.sources.bronze import CsvLayout, list_landed_files, read_bronze_files
from aerostrata.sources.lake import Lake
from aerostrata.sources.parquet_table import ParquetTable, create_empty_df
from aerostrata.sources.scratch import Staged, materialize

_INDEX_SCHEMA = StructType([*TABLE_SCHEMAS["bronze_flights"], SILVER["source_file"]])
_BLOCK_ORDER = ["ingest_date", "landed_at", "source_file", "source_block"]


def index_bronze(
    spark: SparkSession,
    bronze_path: str,
    index_path: str,
    layout: CsvLayout = CsvLayout(),
) -> DataFrame:
    """Append the lines of unindexed CSV files to the ``bronze_flights`` table at ``index_path`` and return the table.

    Lines get a sequential ``row_id`` and files a sequential ``upload_id``, both from 0 in arrival order. The table
    is append-only, so a stream reading it sees each line once.
    """
    files.require_disjoint_paths(spark, bronze_path, index_path)
    table = ParquetTable(spark, index_path)
    index_df = table.read(_INDEX_SCHEMA)
    indexed_files_df = (
        index_df.select("source_file")
        .distinct()
        .select(files.uri_to_path(F.col("source_file")).alias("path"))
    )
    new_files_df = list_landed_files(spark, bronze_path).join(
        indexed_files_df, "path", "left_anti"
    )
    raw_df = read_bronze_files(
        spark, (file.path for file in new_files_df.toLocalIterator()), layout
    )
    with Staged(
        raw_df.drop("row_id", "upload_id").unionByName(
            create_empty_df(spark, _INDEX_SCHEMA), allowMissingColumns=True
        )
    ) as staged:
        if staged.row_count:
            next_row_id, next_upload_id = index_df.select(
                F.count("*"), F.zeroifnull(F.max("upload_id") + 1)
            ).first()
            blocks_df = materialize(
                _assign_block_ids(staged.rows, next_row_id, next_upload_id)
            )
            numbered_df = staged.rows.drop("upload_id").join(
                blocks_df, ["source_file", "source_block"]
            )
            numbered_df = numbered_df.withColumn(
                "row_id", F.col("source_line") + F.col("_shift")
            )
            numbered_df.select(*_INDEX_SCHEMA.names).write.parquet(
                index_path, mode="append"
            )
    return table.read(TABLE_SCHEMAS["bronze_flights"])


def list_objects(spark: SparkSession, lake: Lake, workflow_name: str) -> DataFrame:
    """List the silver and gold files as a ``lake_objects`` table, without reading their contents.

    Spark skips hidden and empty files. To include them, use the object store's own inventory.
    """
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([lake.silver, lake.gold])
    )
    return files_df.select(
        F.col("path").alias("object_path"),
        F.lit(workflow_name).alias("workflow_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _assign_block_ids(
    lines_df: DataFrame, next_row_id: int, next_upload_id: int
) -> DataFrame:
    """Compute each block's ``upload_id`` and the offset (``_shift``) from its consecutive line numbers to row IDs."""
    sizes_df = lines_df.groupBy(*_BLOCK_ORDER).agg(
        F.count("*").alias("lines"), F.min("source_line").alias("first_line")
    )
    is_last_block = F.col("source_block") == F.max("source_block").over(
        Window.partitionBy("source_file")
    )
    blocks_df = materialize(
        sizes_df.withColumns({"files": is_last_block.cast("long"), "lake": F.lit(0)})
    )
    total_lines, total_files = blocks_df.select(F.sum("lines"), F.sum("files")).first()
    running_aggs = {
        "lines_left": (F.sum, F.col("lines")),
        "files_left": (F.sum, F.col("files")),
    }
    return with_reverse_running_totals(
        blocks_df, "lake", _BLOCK_ORDER, running_aggs
    ).select(
        "source_file",
        "source_block",
        (next_upload_id + total_files - F.col("files_left")).alias("upload_id"),
        (next_row_id + total_lines - F.col("lines_left") - F.col("first_line")).alias(
            "_shift"
        ),
    )
