"""Data quality checks on the stored silver table. They report violations without failing the pipeline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerostrata.operators.expectations import ARITHMETIC_RULES, LOAD_RULES, Rule

# A day is compared with the same weekday in this many weeks before and after it.
_COMPARED_WEEKS = 4

# A low-volume day must be more than this many standard deviations below baseline, assuming Poisson counts.
_LOW_VOLUME_STDDEVS = 3


def check_rules(
    flights: DataFrame,
    keys: Sequence[str],
    rules: Sequence[Rule] = (*LOAD_RULES, *ARITHMETIC_RULES),
) -> DataFrame:
    """Count checked rows and violations per group and rule, evaluating all rules in a single scan."""
    results = [
        F.struct(
            F.lit(rule.name).alias("rule_name"),
            F.lit(rule.severity).alias("severity"),
            F.count_if(rule.applies()).alias("checked_rows"),
            F.count_if(rule.broken()).alias("violations"),
        )
        for rule in rules
    ]
    return (
        flights.groupBy(*keys)
        .agg(F.array(*results).alias("results"))
        .select(*keys, F.inline("results"))
    )


def find_code_conflicts(silver: DataFrame) -> DataFrame:
    """Find airline names with multiple codes and codes with multiple names; both distort per-airline aggregates.

    ``usual_name`` is the most frequent name for the code.
    """
    by_name = Window.partitionBy("airline")
    by_code = Window.partitionBy("airline_code")
    return (
        silver.filter(F.col("airline_code") != "")
        .groupBy("airline", "airline_code")
        .agg(
            F.count("*").alias("flights"),
            F.min("fl_date").alias("first_date"),
            F.max("fl_date").alias("last_date"),
        )
        .withColumns(
            {
                "codes_for_name": F.count("*").over(by_name).cast("int"),
                "names_for_code": F.count("*").over(by_code).cast("int"),
                "usual_name": F.first("airline").over(
                    by_code.orderBy(F.desc("flights"), "airline")
                ),
            }
        )
        .filter((F.col("codes_for_name") > 1) | (F.col("names_for_code") > 1))
    )


def find_coverage_gaps(silver: DataFrame) -> DataFrame:
    """Find date gaps between each airline's first and last flight, which may indicate missing uploads."""
    airline_window = Window.partitionBy("airline").orderBy("fl_date")
    next_date = F.lead("fl_date").over(airline_window)
    return (
        silver.groupBy("airline", "fl_date")
        .count()
        .select(
            "airline",
            F.date_add("fl_date", 1).alias("gap_start"),
            F.date_sub(next_date, 1).alias("gap_end"),
            (F.datediff(next_date, "fl_date") - 1).alias("missing_days"),
            F.col("count").alias("flights_before"),
            F.lead("count").over(airline_window).alias("flights_after"),
        )
        .filter(F.col("missing_days") > 0)
    )


def find_low_volume_days(silver: DataFrame) -> DataFrame:
    """Find days when an airline's flight count is nonzero but unusually low, which may indicate a truncated upload.

    The baseline, ``usual_flights``, is the mean for the same weekday in the surrounding weeks, ignoring days with
    no flights. A day is flagged if it is below half the baseline and the shortfall is statistically significant.
    """
    weekday_window = (
        Window.partitionBy("airline", F.weekday("fl_date"))
        .orderBy(F.unix_date("fl_date"))
        .rangeBetween(-7 * _COMPARED_WEEKS, 7 * _COMPARED_WEEKS)
    )
    flights = F.col("flights")
    baseline = F.col("usual_flights")
    mean_of_others = F.try_divide(
        F.sum(flights).over(weekday_window) - flights,
        F.count("*").over(weekday_window) - 1,
    )
    return (
        silver.groupBy("airline", "fl_date")
        .agg(F.count("*").alias("flights"))
        .withColumn("usual_flights", mean_of_others)
        .filter(
            (2 * flights < baseline)
            & (baseline - flights > _LOW_VOLUME_STDDEVS * F.sqrt(baseline))
        )
    )
