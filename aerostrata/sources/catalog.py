"""Register the silver and gold directories as external tables so that analysts can query them by name."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerostrata.errors import LakeError
from aerostrata.schema import GOLD_SCHEMAS, PARTITION_GRAINS, SILVER, SILVER_SQL_COLUMNS
from aerostrata.sources import files
from aerostrata.sources.scratch import new_scratch_path

SILVER_TABLE = "silver_flights"


@contextmanager
def trial_database(spark: SparkSession) -> Iterator[str]:
    """Create a temporary database, yield its name and drop it on exit. External table data is preserved."""
    database = f"flights_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE DATABASE {database} {_location_clause(spark, new_scratch_path(spark, 'database'))}"
    )
    try:
        yield database
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def register_lake(
    spark: SparkSession,
    database: str,
    silver_path: str,
    gold_path: str,
    grain: str = "day",
) -> None:
    """Register the five gold tables, the silver table and its partitions in ``database``.

    No data is read or changed. Run it again after a load adds new flight dates.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(database)}")
    for name, schema in GOLD_SCHEMAS.items():
        _create_external_table(
            spark, quote_identifier(database, name), schema, f"{gold_path}/{name}"
        )
    silver_identifier = quote_identifier(database, SILVER_TABLE)
    silver_schema = StructType([SILVER[name] for name in SILVER_SQL_COLUMNS])
    _create_external_table(
        spark, silver_identifier, silver_schema, silver_path, PARTITION_GRAINS[grain]
    )
    spark.catalog.recoverPartitions(silver_identifier)


def read_registered_gold(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """Read the five gold tables from the catalog, keyed by table name."""
    return {
        name: spark.sql(f"SELECT * FROM {quote_identifier(database, name)}")
        for name in GOLD_SCHEMAS
    }


def describe_lake(spark: SparkSession, database: str) -> DataFrame:
    """Return the row, column and registered partition counts for each of the six catalog tables."""

    def describe_table(name: str) -> DataFrame:
        identifier = quote_identifier(database, name)
        table = spark.table(identifier)
        partition_count = (
            spark.sql(f"SHOW PARTITIONS {identifier}").count()
            if name == SILVER_TABLE
            else 0
        )
        return table.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(table.columns)).alias("column_count"),
            F.lit(partition_count).cast("bigint").alias("partition_count"),
        )

    return reduce(
        DataFrame.unionByName, map(describe_table, (SILVER_TABLE, *GOLD_SCHEMAS))
    )


def _create_external_table(
    spark: SparkSession,
    identifier: str,
    schema: StructType,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    if spark.catalog.tableExists(identifier):
        # Dropping an external table removes only its metadata; dropping a managed table deletes its data.
        if spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise LakeError(f"{identifier} already exists and is not an external table")
        spark.sql(f"DROP TABLE {identifier}")
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    )
    spark.sql(
        f"CREATE TABLE {identifier} ({schema.toDDL()}) USING parquet OPTIONS (compression 'snappy') "
        f"{partition_clause} {_location_clause(spark, path)}"
    )


def _location_clause(spark: SparkSession, path: str) -> str:
    escaped = files.qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"


def quote_identifier(*parts: str) -> str:
    """Return a backtick-quoted database name or qualified table name."""
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)
