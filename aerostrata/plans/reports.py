"""Business reports implemented in SQL over the gold tables.

Each report takes gold tables keyed by name. They can be computed on the fly, or read from files or the catalog.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerostrata.plans.gold import route_label

GoldTables = Mapping[str, DataFrame]

_TOP_N = 5


def top_delayed_airlines(gold: GoldTables, top: int = _TOP_N) -> DataFrame:
    """Return the airlines with the highest mean arrival delay."""
    return _rank_rows(
        gold["avg_delay_by_airline"],
        columns="airline, avg_arr_delay, total_flights",
        order="avg_arr_delay DESC NULLS LAST, airline",
        top=top,
    )


def top_cancelling_airlines(gold: GoldTables, top: int = _TOP_N) -> DataFrame:
    """Return the airlines with the highest cancellation rate."""
    return _rank_rows(
        gold["cancellation_by_airline"],
        columns="airline, cancellation_rate_pct, total_flights",
        order="cancellation_rate_pct DESC NULLS LAST, airline",
        top=top,
    )


def delay_cause_share(gold: GoldTables) -> DataFrame:
    """Rank the five causes by delay minutes, with each cause's percentage of the total."""
    share_expr = "round(try_divide(100 * total_delay_minutes, sum(total_delay_minutes) OVER ()), 2)"
    return _rank_rows(
        gold["delay_cause_breakdown"],
        columns=f"delay_cause, total_delay_minutes, {share_expr} AS share_pct",
        order="total_delay_minutes DESC NULLS LAST, delay_cause",
    )


def worst_routes(gold: GoldTables, top: int = _TOP_N) -> DataFrame:
    """Return the routes with the highest mean arrival delay."""
    return _rank_rows(
        gold["most_delayed_routes"],
        columns="origin, dest, avg_arr_delay, total_flights",
        order="avg_arr_delay DESC NULLS LAST, origin, dest",
        top=top,
    )


def worst_months(gold: GoldTables) -> DataFrame:
    """Rank all calendar months by mean arrival delay, highest first."""
    return _rank_rows(
        gold["monthly_delay_trend"],
        columns="month, avg_arr_delay, avg_dep_delay, total_flights",
        order="avg_arr_delay DESC NULLS LAST, month",
    )


def dashboard_headlines(gold: GoldTables) -> DataFrame:
    """Return the top-ranked row of each report as ``headline``, ``subject`` and ``figure`` columns."""
    headline_specs = {
        "most_delayed_airline": (
            top_delayed_airlines,
            F.col("airline"),
            "avg_arr_delay",
        ),
        "highest_cancellation_rate": (
            top_cancelling_airlines,
            F.col("airline"),
            "cancellation_rate_pct",
        ),
        "top_delay_cause": (delay_cause_share, F.col("delay_cause"), "share_pct"),
        "worst_month": (worst_months, F.col("month").cast("string"), "avg_arr_delay"),
        "most_delayed_route": (worst_routes, route_label(), "avg_arr_delay"),
    }
    top_rows = [
        report(gold)
        .filter(F.col("rank_no") == 1)
        .select(
            F.lit(headline).alias("headline"),
            subject.alias("subject"),
            F.col(metric_col).alias("figure"),
        )
        for headline, (report, subject, metric_col) in headline_specs.items()
    ]
    return reduce(DataFrame.unionByName, top_rows)


REPORTS = {
    report.__name__: report
    for report in (
        top_delayed_airlines,
        top_cancelling_airlines,
        delay_cause_share,
        worst_routes,
        worst_months,
        dashboard_headlines,
    )
}


def _rank_rows(
    table: DataFrame, columns: str, order: str, top: int | None = None
) -> DataFrame:
    # The unpartitioned window is safe: its input is only the top N rows, five causes or twelve months.
    return table.sparkSession.sql(
        f"""
        SELECT row_number() OVER (ORDER BY {order}) AS rank_no, {columns}
        FROM (SELECT * FROM {{table}} ORDER BY {order} LIMIT {"ALL" if top is None else int(top)})
        ORDER BY rank_no
        """,
        table=table,
    )
