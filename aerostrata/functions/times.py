"""Time-of-day and timestamp expressions. None depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEK_SECONDS = 7 * 86_400


def minute_of_day(name: str) -> Column:
    """Convert an HHMM column to minutes after midnight; null unless it is a valid integer time from 0000 to 2359."""
    hhmm = f"try_cast(`{name}` AS INT)"
    is_valid = f"{hhmm} = `{name}` AND {hhmm} BETWEEN 0 AND 2359 AND {hhmm} % 100 < 60"
    return F.expr(
        f"CASE WHEN {is_valid} THEN int({hhmm} DIV 100) * 60 + {hhmm} % 100 END"
    )


def hour_of_day(name: str) -> Column:
    """Return the hour of an HHMM column, or -1 if the time is null or invalid."""
    return F.coalesce((minute_of_day(name) / 60).cast("int"), F.lit(-1))


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``timestamp``, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, 86_400).cast("int"))


def minute_start(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, 60) * 60)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` as signed, fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6
