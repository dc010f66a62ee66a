"""Arithmetic that treats NaN and infinities as null and never divides by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A flight counts as late when it is at least this many minutes behind schedule.
LATE_THRESHOLD_MINUTES = 15


def finite_or_null_sql(expr: str) -> str:
    """Build SQL that returns the value of the SQL expression ``expr``, or null if it is NaN or infinite.

    ``x - x`` is zero for finite numbers only. Referencing ``x`` twice in the condition also triggers subexpression
    elimination: Spark computes it once, in a separate generated method, which keeps a projection of many such
    columns small enough for the JIT compiler.
    """
    return f"CASE WHEN ({expr}) - ({expr}) = 0 THEN {expr} END"


def known(name: str) -> Column:
    """Cast a measure column to double, returning null for NaN or infinite values."""
    return F.expr(finite_or_null_sql(f"double(`{name}`)"))


def positive_or_null(name: str) -> Column:
    """Cast a measure column to double, returning null unless the value is finite and positive."""
    return F.expr(
        f"CASE WHEN `{name}` > 0 AND `{name}` < float('inf') THEN double(`{name}`) END"
    )


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``100 * part / total``, or null if ``total`` is zero. Multiplying first keeps rounding ties exact."""
    return F.try_divide(F.try_multiply(part, F.lit(100.0)), total)


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean at published precision (two decimals, ties away from zero), or null if there are no values."""
    return F.round(F.try_divide(total, count), 2)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Return an aggregate expression for the mean of the non-null values, weighted by ``weight_col``."""
    effective_weight = F.when(F.col(value_col).isNotNull(), F.col(weight_col))
    return F.try_divide(
        F.sum(F.col(value_col) * F.col(weight_col)), F.sum(effective_weight)
    )


def is_cancelled() -> Column:
    return F.col("cancelled") == 1


def is_completed() -> Column:
    """Return whether the flight reached its planned destination: neither cancelled nor diverted."""
    return (F.col("cancelled") == 0) & (F.col("diverted") == 0)
