"""Flight analytics queries over the ``silver_flights`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from aerostrata.analytics import airlines, airports, connections, dashboard, propagation
from aerostrata.sources.tables import read_table


def _read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "silver_flights")


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard metrics for every combination of the airline, origin and month filters."""
    return dashboard.build_filter_cube(_read_silver(spark, data_dir))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airlines by monthly on-time rate, with prior-month and prior-year rates for comparison."""
    return airlines.compute_monthly_scorecard(_read_silver(spark, data_dir))


def rolling_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's rolling 7- and 28-day mean delay and 28-day cancellation rate."""
    return airlines.compute_rolling_delay(_read_silver(spark, data_dir))


def cancellation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's cancellation rate by reported reason."""
    return airlines.compute_cancellation_rates_by_reason(_read_silver(spark, data_dir))


def in_air_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time recovered after late departures, by airline and distance band."""
    return airlines.compute_in_air_recovery(_read_silver(spark, data_dir))


def route_adjusted_airline_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each airline's delay with that of its competitors on the same routes."""
    return airlines.compute_route_adjusted_delay(_read_silver(spark, data_dir))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's five most delayed routes, with median and p90 arrival delay."""
    return airlines.worst_routes(_read_silver(spark, data_dir))


def airport_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate departure delay and taxi time by airport, weekday and hour."""
    return airports.compute_hourly_delay(_read_silver(spark, data_dir))


def airport_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate delay minutes by cause for each airport and month."""
    return airports.compute_delay_cause_mix(_read_silver(spark, data_dir))


def airport_disruption_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days on which at least half of an airport's departures were cancelled or late."""
    return airports.find_disruption_episodes(_read_silver(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 arrival delay, per airport and overall."""
    return airports.compute_delay_quantiles(_read_silver(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections missed due to delays, cancellations or diversions, per airport and airline."""
    return connections.count_missed_connections(_read_silver(spark, data_dir))


def same_day_earliest_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the earliest arrival per day at each airport reachable from the busiest origin."""
    silver = _read_silver(spark, data_dir)
    return connections.compute_earliest_arrivals(
        silver, connections.find_busiest_origin(silver)
    )


def late_aircraft_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delay back through earlier legs to its root cause."""
    return propagation.trace_late_aircraft_chains(_read_silver(spark, data_dir))


def airport_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the monthly route network."""
    return propagation.hub_rank(_read_silver(spark, data_dir))
