"""Impact of delays on multi-leg itineraries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.evaluation import once
from aerostrata.functions.measures import is_cancelled, is_completed, known, percent
from aerostrata.functions.times import minute_of_day
from aerostrata.operators.band_pairs import count_band_pairs
from aerostrata.sources.scratch import Staged

# Minimum time needed to change planes, and the range of scheduled layovers sold as connections, in minutes.
MIN_CONNECTION_MINUTES = 30
SHORTEST_LAYOVER, LONGEST_LAYOVER = 45, 180

_INFINITY = float("inf")


def count_missed_connections(silver: DataFrame) -> DataFrame:
    """Count scheduled and missed same-day connections per airport and airline.

    A connection is missed if either flight is cancelled, the inbound is diverted, or delays leave less than
    the minimum connection time. Connections grow quadratically with a hub's flights, so pairs are counted
    without being materialized. Round trips are not connections, so they are counted separately and subtracted.
    """
    flights = _with_scheduled_minutes(silver)
    dep_time = F.col("leaves")
    arr_time = F.col("lands")

    def to_events(
        df: DataFrame,
        airport_col: str,
        other_airport_col: str,
        position: Column,
        value: Column,
    ) -> DataFrame:
        return df.select(
            F.col(airport_col).alias("airport"),
            "airline",
            "fl_date",
            F.explode(F.array(F.lit(None), other_airport_col)).alias("round_trip_from"),
            position.alias("position"),
            value.alias("value"),
        )

    ready_time = F.when(is_cancelled() | (F.col("diverted") == 1), _INFINITY).otherwise(
        arr_time + MIN_CONNECTION_MINUTES + F.coalesce(known("arr_delay"), F.lit(0.0))
    )
    actual_dep_time = F.when(is_cancelled(), -_INFINITY).otherwise(
        dep_time + F.coalesce(known("dep_delay"), F.lit(0.0))
    )
    counts = count_band_pairs(
        probes=to_events(
            flights.filter(arr_time >= dep_time),
            "dest",
            "origin",
            arr_time + SHORTEST_LAYOVER,
            ready_time,
        ),
        points=to_events(flights, "origin", "dest", dep_time, actual_dep_time),
        keys=["airport", "airline", "fl_date", "round_trip_from"],
        width=LONGEST_LAYOVER - SHORTEST_LAYOVER + 1,
    )
    sign = F.when(F.col("round_trip_from").isNull(), 1).otherwise(-1)
    return (
        counts.groupBy("airport", "airline")
        .agg(
            F.sum(sign * F.col("pairs")).alias("connections"),
            F.sum(sign * F.col("pairs_below")).alias("missed"),
        )
        .filter(F.col("connections") > 0)
        .withColumn("missed_pct", percent("missed", "connections"))
    )


def find_busiest_origin(silver: DataFrame) -> str | None:
    """Return the airport with the most departures, or None if there are no flights."""
    busiest = (
        silver.groupBy("origin").count().orderBy(F.desc("count"), "origin").first()
    )
    return busiest["origin"] if busiest else None


def compute_earliest_arrivals(silver: DataFrame, source: str | None) -> DataFrame:
    """Compute the earliest actual arrival and fewest legs per day for each airport reachable from ``source``.

    Runs a breadth-first search over all days at once. Each iteration adds one leg to the itineraries that improved
    in the previous one, until convergence. The state holds one row per day and airport.
    """
    eligible_flights = (
        _with_scheduled_minutes(
            silver.filter(is_completed() & (F.col("dest") != F.lit(source)))
        )
        .filter(F.col("lands") > F.col("leaves"))
        .withColumns(
            {
                "leaves": F.col("leaves") + known("dep_delay"),
                "lands": F.col("lands") + known("arr_delay"),
            }
        )
        .dropna(subset=["leaves", "lands"])
        .groupBy("fl_date", "origin", "dest", "leaves")
        .agg(F.min("lands").alias("lands"))
    )
    metrics = {"improved": F.count_if("improved")}
    with Staged(eligible_flights) as flights:
        direct_arrivals = _select_arrivals(
            flights.rows.filter(F.col("origin") == F.lit(source)), legs=1
        )
        state, legs = Staged(_keep_earliest_arrivals(direct_arrivals), metrics), 1
        while state.metrics["improved"]:
            legs += 1
            with state as previous_state:
                frontier = previous_state.rows.filter("improved").withColumnRenamed(
                    "airport", "origin"
                )
                next_legs = flights.rows.join(frontier, ["fl_date", "origin"]).filter(
                    F.col("leaves") >= F.col("earliest_minute") + MIN_CONNECTION_MINUTES
                )
                visited = previous_state.rows.withColumn("improved", F.lit(False))
                state = Staged(
                    _keep_earliest_arrivals(
                        visited.unionByName(_select_arrivals(next_legs, legs))
                    ),
                    metrics,
                )
    return state.rows.drop("improved")


def _with_scheduled_minutes(silver: DataFrame) -> DataFrame:
    """Add scheduled departure (``leaves``) and arrival (``lands``) in minutes since midnight, dropping invalid rows."""
    return (
        silver.withColumn("leaves", once(minute_of_day("crs_dep_time")))
        .withColumn("lands", once(minute_of_day("crs_arr_time")))
        .dropna(subset=["leaves", "lands"])
    )


def _select_arrivals(flights: DataFrame, legs: int) -> DataFrame:
    return flights.select(
        "fl_date",
        F.col("dest").alias("airport"),
        F.col("lands").alias("earliest_minute"),
        F.lit(legs).alias("fewest_legs"),
        F.lit(True).alias("improved"),
    )


def _keep_earliest_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep the earliest arrival per day and airport, flagged ``improved`` if new or earlier than the previous best."""
    earliest = F.min("earliest_minute")
    previous_earliest = F.min(
        F.when(F.col("improved"), _INFINITY).otherwise(F.col("earliest_minute"))
    )
    return arrivals.groupBy("fl_date", "airport").agg(
        earliest.alias("earliest_minute"),
        F.min("fewest_legs").alias("fewest_legs"),
        (earliest < previous_earliest).alias("improved"),
    )
