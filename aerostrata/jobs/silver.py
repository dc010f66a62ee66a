"""Load raw flight rows into the silver table, as a full load or as a merge into the affected partitions.

Every load first writes to a staging location, counting data quality violations during the write. Silver is modified
only after validation passes, so a failed or rejected load leaves the existing table unchanged.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from aerostrata.errors import EmptyInputError
from aerostrata.functions.parsing import parse_partition_date
from aerostrata.jobs.merge import (
    MergeFunction,
    recover_interrupted_merge,
    overwrite_partitions_dynamically,
)
from aerostrata.operators import cleaning
from aerostrata.operators.dedup import (
    apply_corrections,
    flight_key_hash,
    keep_latest_records,
)
from aerostrata.operators.expectations import enforce_rules, violation_counts
from aerostrata.operators.layout import (
    ROWS_PER_TASK,
    repartition_scattered_rows,
    find_colocated_chunks,
    with_chunk_id,
)
from aerostrata.operators.sieve import build_duplicate_filter, split_by_duplicate_filter
from aerostrata.plans.drops import ACCEPTED_VERDICTS, extract_flights, validate_drops
from aerostrata.schema import (
    DEFAULT_DATA_SOURCE,
    FLIGHT_KEY,
    FILE_POSITION_COLUMNS,
    SILVER,
    STRING,
)
from aerostrata.sources import files
from aerostrata.sources.audit_log import now
from aerostrata.sources.bronze import (
    CsvLayout,
    count_excluded_files,
    list_bronze,
    read_bronze,
    read_drops,
)
from aerostrata.sources.parquet_table import (
    ParquetTable,
    Partition,
    scan_in_even_splits,
)
from aerostrata.sources.publishing import new_version, publish
from aerostrata.sources.scratch import Staged
from aerostrata.sources.silver import read_silver, get_silver_merge_target, silver_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadOptions:
    """Settings shared by all loads.

    ``grain`` is silver's partition granularity, 'day' or 'month'. A full load that produces no rows is an error
    unless ``allow_empty`` is set, because it would wipe the table.
    """

    layout: CsvLayout = CsvLayout()
    data_source: str = DEFAULT_DATA_SOURCE
    grain: str = "day"
    allow_empty: bool = False


@dataclass(frozen=True)
class LoadReport:
    """Metrics for a full load.

    ``files_excluded`` counts the marker files and incomplete uploads that were skipped.
    """

    rows_written: int
    violations: dict[str, int]
    rows_read: int | None = None
    rows_complete: int | None = None
    files_excluded: int | None = None


@dataclass(frozen=True)
class MergeReport:
    """Metrics for a merge: row counts by outcome and the rewritten ``partitions``.

    A row counts as a duplicate if another record for the same flight takes precedence. ``carried_over`` counts the
    existing flights in those partitions that were left unchanged.
    """

    partitions: list[Partition]
    days_touched: int
    rows_read: int
    dropped_incomplete: int
    dropped_duplicate: int = 0
    inserted: int = 0
    replaced: int = 0
    carried_over: int = 0

    @property
    def rows_written(self) -> int:
        return self.inserted + self.replaced

    def counts(self) -> dict[str, int]:
        return {
            name: count for name, count in asdict(self).items() if name != "partitions"
        }


def build_silver(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    options: LoadOptions = LoadOptions(),
    tally_path: str | None = None,
) -> LoadReport:
    """Overwrite silver with the cleaned, deduplicated and validated rows of all CSV files in bronze.

    If ``tally_path`` is given, per-file input row counts are written to a new table there for ``build_load_manifest``.
    """
    files.require_disjoint_paths(spark, bronze_path, silver_path)
    typed = cleaning.cast_fields(
        read_bronze(spark, bronze_path, options.layout, with_source=True)
    )
    metric_exprs = {"rows_complete": F.count_if(cleaning.has_complete_key())}
    with Staged(
        cleaning.add_provenance(cleaning.fill_defaults(typed)), metric_exprs
    ) as staged:
        if tally_path:
            _count_rows_by_file(staged.rows).write.parquet(tally_path)
        records = cleaning.drop_incomplete_keys(staged.rows)
        with Staged(build_duplicate_filter(records, flight_key_hash())) as dup_filter:
            unique, dup_candidates = split_by_duplicate_filter(
                records, dup_filter.rows, flight_key_hash()
            )
            report = publish_silver(
                unique.unionByName(keep_latest_records(dup_candidates)),
                silver_path,
                options,
            )
    excluded_count = count_excluded_files(spark, bronze_path)
    report = replace(
        report,
        rows_read=staged.row_count,
        files_excluded=excluded_count,
        **staged.metrics
    )
    logger.info("loaded %s: %s", bronze_path, report)
    return report


def build_load_manifest(
    spark: SparkSession,
    bronze_path: str,
    silver_path: str,
    layout: CsvLayout = CsvLayout(),
    tally_path: str | None = None,
) -> DataFrame:
    """Return the ``disposition``, ``rows_read`` and ``rows_kept`` for each file in a loaded bronze directory.

    Pass the ``tally_path`` used by the load to avoid rereading the files.
    """

    def select_file_counts(counts: DataFrame, alias: str) -> DataFrame:
        return counts.select(
            files.uri_to_path(F.col("source_file")).alias("path"),
            F.col("count").alias(alias),
        )

    if tally_path:
        input_counts = spark.read.parquet(tally_path)
    else:
        input_counts = _count_rows_by_file(
            read_bronze(spark, bronze_path, layout, with_source=True)
        )
    return (
        list_bronze(spark, bronze_path)
        .join(select_file_counts(input_counts, "rows_read"), "path", "left")
        .join(
            select_file_counts(
                _count_rows_by_file(read_silver(spark, silver_path)), "rows_kept"
            ),
            "path",
            "left",
        )
        .select(
            parse_partition_date(F.col("path")).alias("ingest_date"),
            "file_name",
            "disposition",
            "rows_read",
            "rows_kept",
        )
        .fillna(0)
    )


def _count_rows_by_file(df: DataFrame) -> DataFrame:
    return df.groupBy("source_file").count()


def load_drop_files(
    spark: SparkSession,
    drops_path: str,
    silver_path: str,
    quarantine_path: str,
    options: LoadOptions = LoadOptions(),
    manifest: DataFrame | None = None,
) -> LoadReport:
    """Run ``load_drops`` on the CSV files under ``drops_path``, reading each file once. See ``read_drops``."""
    for path_a, path_b in combinations((drops_path, quarantine_path, silver_path), 2):
        files.require_disjoint_paths(spark, path_a, path_b)
    with Staged(read_drops(spark, drops_path, manifest)) as drops:
        return load_drops(drops.rows, silver_path, quarantine_path, options)


def load_drops(
    drops: DataFrame,
    silver_path: str,
    quarantine_path: str,
    options: LoadOptions = LoadOptions(),
) -> LoadReport:
    """Overwrite silver from the accepted files and record rejected files and their verdicts in quarantine."""
    failures = validate_drops(drops).filter(~F.col("verdict").isin(*ACCEPTED_VERDICTS))
    rejected = drops.select("upload_id", "object_key", "uploaded_at").join(
        failures, "upload_id"
    )
    accepted = drops.join(publish(rejected, quarantine_path), "upload_id", "left_anti")
    return publish_silver(extract_flights(accepted), silver_path, options)


def publish_silver(
    flights: DataFrame, silver_path: str, options: LoadOptions = LoadOptions()
) -> LoadReport:
    """Validate cleaned, deduplicated flights and overwrite the entire silver table with them."""
    silver = silver_table(flights.sparkSession, silver_path, options.grain)
    df = cleaning.to_silver_rows(flights, now(), options.data_source).select(
        *SILVER.names
    )
    metric_exprs = {"rows": F.count(F.lit(1)), **violation_counts()}
    observation = Observation()
    rebalanced = df.hint("rebalance", *silver.partition_by)
    observed = rebalanced.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    with new_version(silver.spark, silver_path) as staging_path:
        observed.write.parquet(
            staging_path, partitionBy=list(silver.partition_by), compression="snappy"
        )
        violations = observation.get
        row_count = violations.pop("rows")
        if not row_count and not options.allow_empty:
            raise EmptyInputError("the input holds no flight with a complete key")
        enforce_rules(violations)
    return LoadReport(row_count, violations)


def merge_latest_records(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    options: LoadOptions = LoadOptions(),
) -> MergeReport:
    """Merge raw rows into silver, keeping the latest record for each flight, whether incoming or existing.

    The merge is idempotent and order-independent: however bronze is batched, the result matches ``build_silver``.
    """

    def keep_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return keep_latest_records(
            existing.unionByName(incoming, allowMissingColumns=True)
        )

    return _merge(spark, raw, silver_path, keep_latest, options, now())


def upsert_silver(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    options: LoadOptions = LoadOptions(),
    run_time: datetime | None = None,
) -> MergeReport:
    """Upsert raw rows into silver as corrections: incoming flights replace existing ones regardless of recency.

    Written rows are stamped with ``run_time`` and a ``merge_action``; see ``read_with_merge_actions``.
    """
    return _merge(
        spark,
        raw,
        silver_path,
        apply_corrections,
        options,
        run_time or now(),
        with_actions=True,
    )


def read_with_merge_actions(
    spark: SparkSession, silver_path: str, run_time: datetime
) -> DataFrame:
    """Read silver, marking each row as 'inserted', 'replaced' or 'kept' by the upsert at ``run_time``."""
    schema = StructType([*SILVER, StructField("merge_action", STRING)])
    action = F.when(
        F.col("ingestion_timestamp") == run_time, F.col("merge_action")
    ).otherwise("kept")
    return (
        silver_table(spark, silver_path).read(schema).withColumn("merge_action", action)
    )


def _merge(
    spark: SparkSession,
    raw: DataFrame,
    silver_path: str,
    merge_fn: MergeFunction,
    options: LoadOptions,
    run_time: datetime,
    with_actions: bool = False,
) -> MergeReport:
    silver = get_silver_merge_target(spark, silver_path, options.grain)
    # Set the ingestion timestamp last: a literal here would force the parsing code to be recompiled for each batch.
    typed = cleaning.to_silver_rows(
        cleaning.fill_defaults(cleaning.cast_fields(raw)), None, options.data_source
    )
    with Staged(
        typed, _day_count_aggregates(), rows_per_file=2 * ROWS_PER_TASK
    ) as staged:
        complete_count = staged.metrics["complete"]
        days = staged.metrics["days"]
        partitions = sorted({tuple(day)[: len(silver.partition_by)] for day in days})
        report = MergeReport(
            partitions, len(days), staged.row_count, staged.row_count - complete_count
        )
        recover_interrupted_merge(silver)
        if not partitions:
            return report

        combined = _union_existing_and_incoming(silver, partitions, staged)
        with Staged(build_duplicate_filter(combined, flight_key_hash())) as dup_filter:
            merged = _deduplicate_flights(
                combined, dup_filter.rows, merge_fn, silver.partition_by, with_actions
            )
            merged = merged.withColumn(
                "ingestion_timestamp",
                F.coalesce("ingestion_timestamp", F.lit(run_time)),
            )
            existing_count = combined.filter(~F.col("_new")).count()
            is_new = F.col("ingestion_timestamp") == run_time
            metric_exprs = {"rows": F.count(F.lit(1)), "new": F.count_if(is_new)}
            metrics = overwrite_partitions_dynamically(
                silver, merged, violation_counts(among=is_new), metric_exprs
            )
    new_count = metrics["new"]
    inserted = metrics["rows"] - existing_count
    outcomes = {
        "inserted": inserted,
        "replaced": new_count - inserted,
        "carried_over": metrics["rows"] - new_count,
    }
    return replace(report, dropped_duplicate=complete_count - new_count, **outcomes)


def _day_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count rows with a complete key and collect their distinct flight days."""
    has_key = cleaning.has_complete_key()
    return {
        "complete": F.count_if(has_key),
        "days": F.collect_set(F.when(has_key, F.array("year", "month", "day"))),
    }


def _union_existing_and_incoming(
    silver: ParquetTable, partitions: Sequence[Partition], staged: Staged
) -> DataFrame:
    """Union the existing rows in ``partitions`` with the incoming rows that have a complete key.

    ``_new`` flags the incoming rows, and ``_stretch`` holds each row's chunk ID.
    """

    def scan(spark: SparkSession) -> DataFrame:
        existing = replace(silver, spark=spark).read_partitions(
            partitions, SILVER, undeclared_too=True, stretches=True
        )
        incoming = cleaning.drop_incomplete_keys(
            with_chunk_id(spark.read.schema(staged.rows.schema).parquet(staged.path))
        )
        return existing.withColumn("_new", F.lit(False)).unionByName(
            incoming.withColumn("_new", F.lit(True)), allowMissingColumns=True
        )

    return scan_in_even_splits(silver.spark, scan)


def _deduplicate_flights(
    df: DataFrame,
    dup_filter: DataFrame,
    merge_fn: MergeFunction,
    partition_cols: Sequence[str],
    with_actions: bool,
) -> DataFrame:
    """Return one row per flight, partitioned for writing. Only duplicate candidates are shuffled by flight key."""
    is_new = F.col("_new")
    unique, dup_candidates = split_by_duplicate_filter(
        df, dup_filter, flight_key_hash()
    )
    if with_actions:
        unique = unique.withColumn(
            "merge_action", F.when(is_new, "inserted").otherwise("kept")
        )
    deduped = merge_fn(dup_candidates.filter(~is_new), dup_candidates.filter(is_new))
    unique, deduped = (
        subset.drop("_new", *FILE_POSITION_COLUMNS) for subset in (unique, deduped)
    )
    return repartition_scattered_rows(
        unique, partition_cols, find_colocated_chunks(df, partition_cols), more=deduped
    )
