"""Gold tables, reports and CSV upload checks, computed directly from the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerostrata.plans import drops, gold, reports
from aerostrata.schema import SILVER_SQL_COLUMNS
from aerostrata.sources.scratch import materialize
from aerostrata.sources.silver import filter_flights_by_day, preview
from aerostrata.sources.tables import read_table


def _read_flight_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.select_flight_measures(read_table(spark, data_dir, "silver_flights"))


def avg_delay_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean arrival and departure delay per airline."""
    return gold.avg_delay_by_airline(_read_flight_measures(spark, data_dir))


def cancellation_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cancellation count and rate per airline."""
    return gold.cancellation_by_airline(_read_flight_measures(spark, data_dir))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total delay minutes for each of the five causes."""
    return gold.delay_cause_breakdown(_read_flight_measures(spark, data_dir))


def most_delayed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top twenty routes by mean arrival delay, among those meeting the minimum flight count."""
    return gold.most_delayed_routes(_read_flight_measures(spark, data_dir))


def monthly_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delays and flight counts per calendar month, aggregated across years."""
    return gold.monthly_delay_trend(_read_flight_measures(spark, data_dir))


def year_month_delay_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean delays and flight counts per year and month."""
    return gold.monthly_delay_trend(
        _read_flight_measures(spark, data_dir), merge_years=False
    )


def overall_delay_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean departure and arrival delay across all flights."""
    return gold.overall_delay_kpi(_read_flight_measures(spark, data_dir))


def top_delayed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airlines by mean arrival delay."""
    return reports.top_delayed_airlines(
        {"avg_delay_by_airline": avg_delay_by_airline(spark, data_dir)}
    )


def top_cancelling_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five airlines by cancellation rate."""
    cancellations = cancellation_by_airline(spark, data_dir)
    return reports.top_cancelling_airlines({"cancellation_by_airline": cancellations})


def delay_cause_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the delay causes, with each cause's percentage of total delay minutes."""
    return reports.delay_cause_share(
        {"delay_cause_breakdown": delay_cause_breakdown(spark, data_dir)}
    )


def worst_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five routes by mean arrival delay, among those meeting the minimum flight count."""
    return reports.worst_routes(
        {"most_delayed_routes": most_delayed_routes(spark, data_dir)}
    )


def worst_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank calendar months by mean arrival delay."""
    return reports.worst_months(
        {"monthly_delay_trend": monthly_delay_trend(spark, data_dir)}
    )


def dashboard_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top row of the airline delay, cancellation, cause, month and route reports, scanning silver once."""
    totals = materialize(
        gold.aggregate_gold_totals(_read_flight_measures(spark, data_dir))
    )
    return reports.dashboard_headlines(gold.build_gold_tables(totals))


def silver_preview(
    spark: SparkSession, data_dir: str, day: date = date(2023, 1, 1)
) -> DataFrame:
    """Return ten arbitrary rows from silver and ten for ``day``, without a full table scan."""
    silver = read_table(spark, data_dir, "silver_flights")
    table_preview, day_preview = (
        preview(
            df.select(F.lit(name).alias("preview"), "fl_number", *SILVER_SQL_COLUMNS)
        )
        for name, df in (("all", silver), ("day", filter_flights_by_day(silver, day)))
    )
    return table_preview.unionByName(day_preview)


def csv_drop_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all uploaded CSV files into string records with normalised column names and an ingestion date."""
    return drops.scan_records(read_table(spark, data_dir, "csv_drops"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing, extra, duplicate and reordered columns in each uploaded CSV file."""
    return drops.detect_header_drift(read_table(spark, data_dir, "csv_drops"))


def csv_drop_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load validation result for each uploaded CSV file."""
    return drops.validate_drops(read_table(spark, data_dir, "csv_drops"))
