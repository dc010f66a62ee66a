"""Reconcile the published gold metrics against values recomputed from the current silver table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.plans.gold import (
    select_flight_measures,
    build_gold_tables,
    aggregate_gold_totals,
    union_gold_tables,
)
from aerostrata.schema import GOLD_SCHEMAS
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.sources.scratch import materialize
from aerostrata.sources.silver import read_silver

_METRIC_KEY = ["gold_table", "group_key", "measure"]


def reconcile_gold(spark: SparkSession, silver_path: str, gold_path: str) -> DataFrame:
    """Return one row per published or expected metric, with both values and a ``status``.

    The status is 'missing' if the row is only expected, 'surplus' if it is only published, 'stale' if the values
    differ, and 'ok' otherwise. A gold table that was never written is treated as empty. Silver is scanned once,
    and neither layer is modified.
    """
    published = {
        name: ParquetTable(spark, f"{gold_path}/{name}").read(schema)
        for name, schema in GOLD_SCHEMAS.items()
    }
    expected = build_gold_tables(
        materialize(
            aggregate_gold_totals(
                select_flight_measures(read_silver(spark, silver_path))
            )
        )
    )
    status = (
        F.when(F.col("published").isNull(), "missing")
        .when(F.col("expected").isNull(), "surplus")
        .when(F.col("published_value").eqNullSafe(F.col("expected_value")), "ok")
        .otherwise("stale")
    )
    joined = _unpivot_metrics(published, "published").join(
        _unpivot_metrics(expected, "expected"), _METRIC_KEY, "full"
    )
    return joined.select(
        *_METRIC_KEY, "published_value", "expected_value", status.alias("status")
    )


def _unpivot_metrics(tables: Mapping[str, DataFrame], side: str) -> DataFrame:
    valid_measures = [
        f"{name}.{column}"
        for name, schema in GOLD_SCHEMAS.items()
        for column in schema.names
    ]
    return (
        union_gold_tables(tables)
        .unpivot(["gold_table", "group_key"], None, "measure", f"{side}_value")
        .filter(F.concat_ws(".", "gold_table", "measure").isin(valid_measures))
        .withColumn(side, F.lit(True))
    )
