"""The silver table: one typed row per flight, stored as Parquet and partitioned by flight date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from aerostrata.errors import EmptyInputError, LakeError
from aerostrata.schema import FLIGHT_KEY, PARTITION_GRAINS, SILVER
from aerostrata.sources import files
from aerostrata.sources.parquet_table import ParquetTable, scan_in_even_splits
from aerostrata.sources.tables import read_table


def silver_table(spark: SparkSession, path: str, grain: str = "day") -> ParquetTable:
    """Return the silver table at ``path``, partitioned by ``day`` or ``month``."""
    if grain not in PARTITION_GRAINS:
        raise ValueError(
            f"grain must be one of {', '.join(PARTITION_GRAINS)}, not {grain!r}"
        )
    return ParquetTable(spark, path, PARTITION_GRAINS[grain], FLIGHT_KEY)


def get_silver_merge_target(spark: SparkSession, path: str, grain: str) -> ParquetTable:
    """Return the silver table at ``path``, raising if its partitions use another grain or zero-padded values.

    A merge would neither read nor overwrite those partitions, and would duplicate their flights.
    """
    other_grain_pattern = (
        "year=*/month=*/*.parquet" if grain == "day" else "year=*/month=*/day=*"
    )
    for pattern in (
        other_grain_pattern,
        "*.parquet",
        "year=*/month=0*",
        "year=*/month=*/day=0*",
    ):
        if files.glob_exists(spark, f"{path}/{pattern}"):
            raise LakeError(
                f"cannot merge by {grain} into {path}, which holds {pattern}; compact it to that grain"
            )
    return silver_table(spark, path, grain)


def copy_silver(spark: SparkSession, data_dir: str, path: str) -> None:
    """Copy the silver flights from ``data_dir`` to ``path``, partitioned by day."""
    # With more than 200 shuffle partitions, a map task buffers all its rows in memory to sort them.
    silver_df = scan_in_even_splits(
        spark, lambda session: read_table(session, data_dir, "silver_flights")
    )
    silver_table(spark, path).overwrite(silver_df, silver_df.count())


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read a silver table of either partition grain with its declared schema."""
    table = silver_table(spark, path)
    if not table.exists():
        raise EmptyInputError(f"there is no silver table at {path}")
    return table.read(SILVER)


def read_day(spark: SparkSession, path: str, day: date) -> DataFrame:
    """Read one day's flights from a silver table of either partition grain, without listing other months."""
    month_df = silver_table(spark, path, "month").read_partitions(
        [(day.year, day.month)], SILVER
    )
    return filter_flights_by_day(month_df, day)


def filter_flights_by_day(silver_df: DataFrame, day: date) -> DataFrame:
    """Return one day's flights, filtering on the partition columns to enable partition pruning."""
    return silver_df.filter(
        f"year = {day.year} AND month = {day.month} AND day = {day.day}"
    )


def preview(df: DataFrame, num_rows: int = 10) -> DataFrame:
    """Eagerly fetch up to ``num_rows`` arbitrary rows.

    Spark only stops scanning early when the limit is the last operator in the plan. Inside a larger plan,
    the same limit launches a task for every file.
    """
    return df.sparkSession.createDataFrame(df.limit(num_rows).toArrow(), df.schema)
