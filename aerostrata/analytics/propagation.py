"""Delay propagation across flight legs and through the hubs of the route network."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.functions.measures import known, positive_or_null
from aerostrata.operators.forest import resolve_roots
from aerostrata.operators.pagerank import pagerank
from aerostrata.schema import DELAY_CAUSES, FLIGHT_KEY
from aerostrata.sources.scratch import materialize

_THROUGH_FLIGHT_KEY = ("fl_date", "airline", "fl_number")


def trace_late_aircraft_chains(silver: DataFrame) -> DataFrame:
    """Trace each leg that inherited delay from an earlier leg back to its root leg and root cause.

    A leg's parent is the latest earlier leg with the same flight number and date that arrived late at its origin.
    A flight's arrival and departure events share one window partition per airport. Flight keys are unique, so
    each partition has at most two rows for each other airport.
    """
    inherits_delay = positive_or_null("delay_due_late_aircraft").isNotNull()
    arrives_late = positive_or_null("arr_delay").isNotNull()
    is_arrival = F.col("arriving")
    events = (
        silver.filter(
            known("crs_dep_time").isNotNull() & (inherits_delay | arrives_late)
        )
        .withColumn("node", F.struct(*FLIGHT_KEY, _largest_cause().alias("cause")))
        .withColumn("arriving", F.explode(F.lit([True, False])))
        .filter(F.when(is_arrival, arrives_late).otherwise(inherits_delay))
        .withColumn(
            "airport", F.when(is_arrival, F.col("dest")).otherwise(F.col("origin"))
        )
    )
    # Departures sort before arrivals on ties, so that a parent is strictly earlier than its child.
    running_window = (
        Window.partitionBy(
            F.xxhash64(*_THROUGH_FLIGHT_KEY, "airport"), *_THROUGH_FLIGHT_KEY, "airport"
        )
        .orderBy("crs_dep_time", "arriving", F.desc("origin"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    edges = (
        events.withColumn(
            "parent",
            F.last(F.when(is_arrival, F.col("node")), ignorenulls=True).over(
                running_window
            ),
        )
        .filter(~is_arrival & F.col("parent").isNotNull())
        .select(
            "node",
            "parent",
            F.col("delay_due_late_aircraft").alias("inherited_minutes"),
        )
    )
    return resolve_roots(edges).select(
        *(f"node.{name}" for name in FLIGHT_KEY),
        "inherited_minutes",
        "depth",
        *(
            F.col(f"root.{name}").alias(f"root_{name}")
            for name in ("origin", "dest", "cause")
        ),
    )


def hub_rank(silver: DataFrame) -> DataFrame:
    """Compute each airport's PageRank in the monthly graph of operated routes, weighted by flight count."""
    month_keys = ["year", "month"]
    routes = materialize(
        silver.filter((F.col("cancelled") == 0) & (F.col("origin") != F.col("dest")))
        .groupBy(
            *month_keys, F.col("origin").alias("source"), F.col("dest").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )

    def count_flights(endpoint: str) -> Column:
        return F.sum(F.when(F.col("end") == endpoint, F.col("weight")).otherwise(0))

    traffic = (
        routes.unpivot([*month_keys, "weight"], ["source", "target"], "end", "airport")
        .groupBy(*month_keys, "airport")
        .agg(
            count_flights("source").alias("departures"),
            count_flights("target").alias("arrivals"),
        )
    )
    ranks = pagerank(routes, month_keys).withColumnsRenamed(
        {"node": "airport", "rank": "hub_rank"}
    )
    return traffic.join(ranks, [*month_keys, "airport"])


def _largest_cause() -> Column:
    """Return the label of the cause with the most delay minutes, or 'None'. Ties follow ``DELAY_CAUSES`` order."""
    causes = (
        F.struct(
            positive_or_null(column).alias("minutes"),
            F.lit(-index).alias("tie"),
            F.lit(label).alias("label"),
        )
        for index, (column, label) in enumerate(DELAY_CAUSES.items())
    )
    no_cause = F.struct(
        F.lit(0.0).alias("minutes"), F.lit(0).alias("tie"), F.lit("None").alias("label")
    )
    return F.greatest(no_cause, *causes)["label"]
