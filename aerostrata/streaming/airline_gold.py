"""Streaming delay and cancellation metrics per airline."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerostrata.functions.measures import percent, rounded_mean
from aerostrata.jobs.merge import merge_into
from aerostrata.operators.cleaning import add_provenance, clean_records
from aerostrata.operators.dedup import keep_latest_records
from aerostrata.schema import DOUBLE, FLIGHT_KEY, LONG, STRING, build_schema
from aerostrata.sources.parquet_table import ParquetTable
from aerostrata.streaming.runner import Progress, start_foreach_batch

AIRLINE_METRICS_SCHEMA = build_schema(
    airline=STRING,
    total_flights=LONG,
    total_cancelled=DOUBLE,
    cancellation_rate_pct=DOUBLE,
    avg_arr_delay=DOUBLE,
    avg_dep_delay=DOUBLE,
)

_DELAY_COLUMNS = ("arr_delay", "dep_delay")


def start_airline_gold(raw: DataFrame, path: str, progress: Progress) -> StreamingQuery:
    """Maintain an ``AIRLINE_METRICS_SCHEMA`` table at ``path`` from a stream of raw flight records.

    A correction must retract the flight's previous contribution, so the latest record for every flight is kept.
    That is too large for a state store, so they go in a narrow table under the checkpoint path, partitioned by flight
    week. Each micro-batch recomputes the totals for the affected weeks, then aggregates the metrics across all weeks.
    """
    spark = raw.sparkSession
    measure_columns = ("cancelled", *_DELAY_COLUMNS)
    flights_table = ParquetTable(
        spark, f"{progress.checkpoint_path}/valid_reports", ("week",), FLIGHT_KEY
    )
    weekly_totals_table = ParquetTable(
        spark, f"{progress.checkpoint_path}/weekly_totals", ("week",)
    )
    week = F.floor(F.unix_date("fl_date") / 7).cast("int")
    cleaned_df = add_provenance(clean_records(raw, measure_columns)).select(
        *FLIGHT_KEY, *measure_columns, "ingest_date", "row_id", week.alias("week")
    )

    def publish_metrics(affected_weeks_df: DataFrame) -> None:
        totals_df = _aggregate_weekly_totals(affected_weeks_df)
        weekly_totals_table.overwrite_partitions(totals_df)
        ParquetTable(spark, path).overwrite(
            _compute_airline_metrics(weekly_totals_table.read(totals_df.schema))
        )

    def process_batch(batch_df: DataFrame) -> None:
        merge_into(
            flights_table,
            batch_df,
            lambda existing_df, updates_df: keep_latest_records(
                existing_df.unionByName(updates_df)
            ),
            afterwards=publish_metrics,
        )

    return start_foreach_batch(cleaned_df, progress, process_batch)


def _aggregate_weekly_totals(flights_df: DataFrame) -> DataFrame:
    return flights_df.groupBy("airline", "week").agg(
        F.count("*").alias("flights"),
        F.sum("cancelled").alias("cancelled"),
        *(F.sum(column).alias(f"{column}_sum") for column in _DELAY_COLUMNS),
        *(F.count(column).alias(f"{column}_count") for column in _DELAY_COLUMNS),
    )


def _compute_airline_metrics(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy("airline").agg(
        F.sum("flights").alias("total_flights"),
        F.sum("cancelled").alias("total_cancelled"),
        F.round(percent(F.sum("cancelled"), F.sum("flights")), 2).alias(
            "cancellation_rate_pct"
        ),
        *(
            rounded_mean(F.sum(f"{column}_sum"), F.sum(f"{column}_count")).alias(
                f"avg_{column}"
            )
            for column in _DELAY_COLUMNS
        ),
    )
