"""Lenient parsers that return null for any text that does not match the expected format.

Each takes the name of a string column. They are written in SQL because a load applies them to 32 columns in
every batch, and each operation on a ``Column`` object is a round trip to the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aerostrata.functions.measures import finite_or_null_sql

_NUMBER_PATTERN = r" *+[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+ *+"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r"T\d\d:\d\d:\d\d(\.\d{1,6})?Z"
_DATE_PARTITION_PATTERN = r"/year=((?!0000)\d{4}/month=\d\d?/day=\d\d?)/"


def blank_to_null(name: str) -> Column:
    """Convert empty strings to null. All other strings, including whitespace-only ones, are unchanged."""
    return F.expr(f"CASE WHEN `{name}` != '' THEN `{name}` END")


def parse_number(name: str) -> Column:
    """Parse a decimal number, with optional sign, exponent and surrounding spaces, as a finite 32-bit float.

    Spark's cast alone would also accept ``NaN``, ``inf``, ``12f`` and hexadecimal floats.
    """
    return F.expr(finite_or_null_sql(_cast_if_matches(name, _NUMBER_PATTERN, "FLOAT")))


def parse_date(name: str) -> Column:
    """Parse a valid calendar date formatted exactly as ``yyyy-MM-dd``."""
    return F.expr(_cast_if_matches(name, _DATE_PATTERN, "DATE"))


def parse_utc_timestamp(name: str) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ssZ`` UTC timestamp, with up to six fractional digits before the ``Z``."""
    return F.expr(_cast_if_matches(name, _TIMESTAMP_PATTERN, "TIMESTAMP_LTZ"))


def parse_partition_date(path: Column) -> Column:
    """Parse the date from the ``year=/month=/day=`` partition directories of a path."""
    partition_path = F.regexp_extract(
        F.concat(F.lit("/"), path), _DATE_PARTITION_PATTERN, 1
    )
    date_str = F.replace(
        F.replace(partition_path, F.lit("/month="), F.lit("-")),
        F.lit("/day="),
        F.lit("-"),
    )
    return date_str.try_cast("date")


def _cast_if_matches(name: str, pattern: str, sql_type: str) -> str:
    return rf"CASE WHEN `{name}` RLIKE r'\A{pattern}\z' THEN try_cast(`{name}` AS {sql_type}) END"
