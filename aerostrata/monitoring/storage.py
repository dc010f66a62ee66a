"""Reports on the lake's file layout, based on an object store listing (the ``lake_objects`` table)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.evaluation import once
from aerostrata.functions.measures import percent

SMALL_FILE_BYTES = 1 << 20
TARGET_FILE_BYTES = 128 << 20

# Excludes marker files, checksums and files left by failed writes.
_DATA_FILE = (
    r"/silver/flights/(year=\d{1,4}/month=\d{1,4}/day=\d{1,4})/[^/._][^/]*\.parquet\z"
)


def filter_silver_data_files(objects: DataFrame) -> DataFrame:
    """Filter the listing to silver data files and add their ``year``, ``month`` and ``day`` partition values."""
    partition_values = F.str_to_map("folder", F.lit("/"), F.lit("="))
    return (
        objects.withColumn(
            "folder", once(F.regexp_extract("object_path", _DATA_FILE, 1))
        )
        .filter(F.col("folder") != "")
        .withColumns(
            {
                name: partition_values[name].cast("int")
                for name in ("year", "month", "day")
            }
        )
    )


def small_files(objects: DataFrame) -> DataFrame:
    """Count small and empty files per workflow and month, with the target file count after compaction."""
    size = F.col("size_bytes")
    return (
        filter_silver_data_files(objects)
        .groupBy("workflow_name", "year", "month")
        .agg(
            F.count_distinct("day").cast("int").alias("day_partitions"),
            F.count("*").alias("files"),
            F.count_if(size < SMALL_FILE_BYTES).alias("small_files"),
            F.count_if(size == 0).alias("empty_files"),
            F.sum(size).alias("total_bytes"),
        )
        .withColumn(
            "target_files",
            F.greatest(F.ceil(F.col("total_bytes") / TARGET_FILE_BYTES), F.lit(1)),
        )
    )


def compute_pruning_savings(objects: DataFrame) -> DataFrame:
    """Compute the percentage of table bytes a single-day query skips under daily and monthly partitioning.

    Returns one row per workflow and day.
    """
    table_bytes = F.col("table_bytes")
    return (
        filter_silver_data_files(objects)
        .groupBy("workflow_name", "year", "month", "day")
        .agg(F.sum("size_bytes").alias("day_bytes"))
        .withColumn(
            "table_bytes", F.sum("day_bytes").over(Window.partitionBy("workflow_name"))
        )
        .withColumn(
            "month_bytes",
            F.sum("day_bytes").over(
                Window.partitionBy("workflow_name", "year", "month")
            ),
        )
        .select(
            "workflow_name",
            "year",
            "month",
            "day",
            "day_bytes",
            "month_bytes",
            "table_bytes",
            percent(table_bytes - F.col("day_bytes"), table_bytes).alias(
                "day_saving_pct"
            ),
            percent(table_bytes - F.col("month_bytes"), table_bytes).alias(
                "month_saving_pct"
            ),
        )
    )


def find_split_partitions(objects: DataFrame) -> DataFrame:
    """Find day partitions split across inconsistently named directories, such as ``month=7`` and ``month=07``.

    Readers see every variant, but a partition overwrite replaces only the directory in Spark's own format, so
    corrected flights would be duplicated. Compaction merges each day back into one directory.
    """
    return (
        filter_silver_data_files(objects)
        .groupBy("workflow_name", "year", "month", "day")
        .agg(
            F.count_distinct("folder").cast("int").alias("folders"),
            F.count("*").alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
        )
        .filter(F.col("folders") > 1)
    )


def build_inventory(objects: DataFrame) -> DataFrame:
    """Summarize object counts and bytes per workflow, layer and kind to show the storage used by non-data files.

    The kinds are 'abandoned' (left by a failed write), 'marker', 'checksum', 'empty_data', 'data' and 'other'.
    """
    path = F.col("object_path")
    file_name = F.substring_index("object_path", "/", -1)
    layer = (
        F.when(path.contains("/silver/"), "silver")
        .when(path.contains("/gold/"), "gold")
        .otherwise("other")
    )
    kind = (
        F.when(
            path.contains("/_temporary/") | path.contains("/.spark-staging-"),
            "abandoned",
        )
        .when((file_name == "") | file_name.startswith("_"), "marker")
        .when(file_name.endswith(".crc"), "checksum")
        .when(file_name.startswith(".") | ~file_name.endswith(".parquet"), "other")
        .when(F.col("size_bytes") == 0, "empty_data")
        .otherwise("data")
    )
    return objects.groupBy(
        "workflow_name", layer.alias("layer"), kind.alias("kind")
    ).agg(
        F.count("*").alias("objects"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )
