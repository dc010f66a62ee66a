"""Publish the five gold tables from silver, by full rebuild or by incremental refresh of the changed days."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.errors import EmptyInputError
from aerostrata.jobs.merge import require_no_pending_merge
from aerostrata.plans.gold import (
    daily_route_summary,
    select_flight_measures,
    build_gold_tables,
    aggregate_gold_totals,
)
from aerostrata.schema import DAILY_SUMMARY, PARTITION_GRAINS, SILVER
from aerostrata.sources.audit_log import now
from aerostrata.sources.gold import write_gold
from aerostrata.sources.parquet_table import ParquetTable, Partition
from aerostrata.sources.scratch import Staged
from aerostrata.sources.silver import read_silver, silver_table
from aerostrata.sources.versions import (
    WHOLE_TABLE,
    find_changed_partitions,
    get_current_versions,
    save_versions,
    load_versions,
)

logger = logging.getLogger(__name__)

# Records the silver versions the daily summary was built from. The marker is empty while the summary is being written.
_SILVER_VERSIONS_MARKER = "silver_versions"


@dataclass(frozen=True)
class GoldReport:
    """The number of silver rows that gold now covers, and the total row count of the five gold tables."""

    rows_read: int
    rows_written: int


def build_gold(spark: SparkSession, silver_path: str, gold_path: str) -> GoldReport:
    """Rebuild the five gold tables from one scan of silver. Raises if silver is missing or empty."""
    require_no_pending_merge(silver_table(spark, silver_path))
    return publish_gold(
        select_flight_measures(read_silver(spark, silver_path)), gold_path
    )


def refresh_gold(spark: SparkSession, silver_path: str, gold_path: str) -> GoldReport:
    """Produce the same result as ``build_gold``, reading only the silver days changed since the last refresh."""
    return publish_gold(update_daily_summary(spark, silver_path, gold_path), gold_path)


def publish_gold(totals_df: DataFrame, gold_path: str) -> GoldReport:
    """Overwrite the five gold tables from additive totals at any grain, scanning the input once."""
    with Staged(
        aggregate_gold_totals(totals_df), {"flights": F.sum("total_flights")}
    ) as staged:
        flight_count = staged.metrics["flights"]
        if not flight_count:
            raise EmptyInputError(
                "the silver table is empty, so gold was left as it is"
            )
        logger.info("publishing gold for %d silver rows to %s", flight_count, gold_path)
        return GoldReport(
            flight_count,
            write_gold(
                totals_df.sparkSession, build_gold_tables(staged.rows), gold_path, now()
            ),
        )


def update_daily_summary(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Incrementally update the daily summary under ``gold_path`` from silver and return the stored table.

    Days whose files were changed by any writer are recomputed rather than adjusted, so the update is idempotent.
    All days are recomputed on the first run and after an interrupted update.
    """
    silver = silver_table(spark, silver_path)
    require_no_pending_merge(silver)
    if not silver.exists():
        raise EmptyInputError(f"there is no silver table at {silver_path}")
    summary = ParquetTable(
        spark, f"{gold_path}/daily_route_summary", PARTITION_GRAINS["month"]
    )
    versions = get_current_versions(silver)
    changed_partitions = find_changed_partitions(
        load_versions(summary, _SILVER_VERSIONS_MARKER), versions
    )
    if WHOLE_TABLE in changed_partitions:
        summary.overwrite(daily_route_summary(read_silver(spark, silver_path)))
    elif changed_partitions:
        with Staged(
            _recompute_changed_months(summary, silver_path, changed_partitions)
        ) as staged:
            summary.set_note(_SILVER_VERSIONS_MARKER, "")
            summary.replace_partitions(
                [partition[:2] for partition in changed_partitions], staged.rows
            )
    save_versions(summary, _SILVER_VERSIONS_MARKER, versions)
    return summary.read(DAILY_SUMMARY)


def _recompute_changed_months(
    summary: ParquetTable, silver_path: str, partitions: Sequence[Partition]
) -> DataFrame:
    """Return the full, updated summary for each month that contains one of the changed silver ``partitions``."""
    grain = "month" if len(partitions[0]) == len(summary.partition_by) else "day"
    silver = silver_table(summary.spark, silver_path, grain)
    recomputed_df = daily_route_summary(silver.read_partitions(partitions, SILVER))
    if grain == "month":
        return recomputed_df
    existing_df = summary.read_partitions(
        sorted({day[:2] for day in partitions}), DAILY_SUMMARY
    )
    return recomputed_df.unionByName(
        existing_df.filter(~F.col("fl_date").isin([date(*day) for day in partitions]))
    )
