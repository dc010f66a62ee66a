"""Parse and validate small CSV uploads ("drops"), each using its own header.

The input has one row per file: ``upload_id``, ``object_key``, ``uploaded_at`` and the file contents as ``body``.
Headers are parsed once per file, before its lines are exploded, so parsing needs no join or shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.functions.csv_text import parse_header_names, split_fields, split_lines
from aerostrata.functions.evaluation import once
from aerostrata.functions.parsing import parse_partition_date
from aerostrata.operators.cleaning import clean_records, has_complete_key, cast_fields
from aerostrata.operators.dedup import keep_first_per_key
from aerostrata.operators.expectations import (
    FAIL,
    LOAD_RULE_FIELDS,
    WARN,
    has_violations,
    violation_counts,
)
from aerostrata.schema import FLIGHT_FIELDS, FLIGHT_KEY, REQUIRED_FIELDS

ACCEPTED_VERDICTS = ("passed", "warned")


def detect_header_drift(uploads_df: DataFrame) -> DataFrame:
    """Report how each file's header differs from the 32 flight fields, and whether the file can be loaded."""
    header = F.col("names")
    expected = F.lit(list(FLIGHT_FIELDS))
    duplicates = F.filter(
        header, lambda name, index: F.array_position(header, name) <= index
    )

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    return _with_header_names(uploads_df).select(
        "upload_id",
        F.size(header).alias("column_count"),
        format_names(F.array_except(expected, header)).alias("missing_columns"),
        format_names(F.array_except(header, expected)).alias("extra_columns"),
        format_names(duplicates).alias("repeated_columns"),
        (
            F.array_intersect(header, expected) != F.array_intersect(expected, header)
        ).alias("reordered"),
        _is_loadable(header).alias("loadable"),
    )


def scan_records(uploads_df: DataFrame) -> DataFrame:
    """Return one row of strings per non-empty data line, mapping fields by each file's own header."""
    records_df = _parse_lines(uploads_df, FLIGHT_FIELDS).filter("is_record")
    return records_df.select(
        "upload_id", "line_no", "ingest_date", "field_count", *FLIGHT_FIELDS
    )


def validate_drops(uploads_df: DataFrame) -> DataFrame:
    """Validate each file independently against the load checks.

    The verdict is the first of 'empty', 'bad_header', 'no_valid_rows', 'failed' and 'warned' that applies,
    otherwise 'passed'. Rules are evaluated on the first line for each flight in the file.
    """
    fields = (*FLIGHT_KEY, *LOAD_RULE_FIELDS)
    is_valid = F.col("is_record") & F.col("loadable") & has_complete_key()
    flights_df = (
        cast_fields(_parse_lines(uploads_df, fields), fields)
        .groupBy("upload_id", "loadable", "is_record", *FLIGHT_KEY)
        .agg(
            F.count("*").alias("lines"),
            *(F.min_by(name, "line_no").alias(name) for name in LOAD_RULE_FIELDS),
        )
    )
    counts_df = flights_df.groupBy("upload_id", "loadable").agg(
        F.sum(F.when(F.col("is_record"), F.col("lines")).otherwise(0)).alias("records"),
        F.count_if(is_valid).alias("kept_rows"),
        *(
            count.alias(name)
            for name, count in violation_counts(among=is_valid).items()
        ),
    )
    verdict = (
        F.when(F.col("records") == 0, "empty")
        .when(~F.col("loadable"), "bad_header")
        .when(F.col("kept_rows") == 0, "no_valid_rows")
        .when(has_violations(FAIL), "failed")
        .when(has_violations(WARN), "warned")
        .otherwise("passed")
    )
    return counts_df.withColumn("verdict", verdict).drop("loadable")


def find_invalid_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the ``upload_id`` of each loadable file where any record, retained or not, violates a ``fail`` rule.

    With these files excluded, no selection from the remaining files can fail a load.
    """
    records_df = _parse_lines(uploads_df, LOAD_RULE_FIELDS).filter(
        "is_record AND loadable"
    )
    return (
        cast_fields(records_df, LOAD_RULE_FIELDS)
        .groupBy("upload_id")
        .agg(*(count.alias(name) for name, count in violation_counts().items()))
        .filter(has_violations(FAIL))
        .select("upload_id")
    )


def extract_flights(uploads_df: DataFrame) -> DataFrame:
    """Return one cleaned row per flight from the loadable files, keeping its first line in the latest upload."""
    cleaned_df = clean_records(
        _parse_lines(uploads_df, FLIGHT_FIELDS).filter("is_record AND loadable")
    )
    latest_df = keep_first_per_key(
        cleaned_df, FLIGHT_KEY, [F.desc("uploaded_at"), F.desc("upload_id"), "line_no"]
    )
    return latest_df.select(*FLIGHT_FIELDS, "ingest_date", "upload_id", "extra_fields")


def _with_header_names(uploads_df: DataFrame) -> DataFrame:
    return uploads_df.withColumn("names", once(parse_header_names(F.col("body"))))


def _is_loadable(header: Column) -> Column:
    missing_fields = F.array_except(F.lit(list(REQUIRED_FIELDS)), header)
    return (F.size(F.array_distinct(header)) == F.size(header)) & (
        F.size(missing_fields) == 0
    )


def _parse_lines(uploads_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each line's ``fields`` as nullable strings. The header line is included, so every file has a row."""
    header, values = F.col("names"), F.col("values")
    extra_names = F.array_except(header, F.lit(list(FLIGHT_FIELDS)))

    def get_indexes(names: Column) -> Column:
        return F.transform(
            names, lambda name: (F.array_position(header, name) - 1).cast("int")
        )

    files_df = _with_header_names(uploads_df).withColumns(
        {
            "ingest_date": parse_partition_date(F.col("object_key")),
            "loadable": _is_loadable(header),
            "indexes": get_indexes(F.lit(list(fields))),
            "extra_indexes": F.when(
                F.size(extra_names) > 0,
                F.map_from_arrays(extra_names, get_indexes(extra_names)),
            ),
        }
    )
    lines_df = files_df.select(
        "*", F.posexplode(split_lines(F.col("body"))).alias("index", "line")
    )
    parsed_values = F.transform(
        split_fields(F.col("line")), lambda value: F.when(value != "", value)
    )
    return lines_df.withColumn("values", once(parsed_values)).select(
        "upload_id",
        "uploaded_at",
        "ingest_date",
        "loadable",
        (F.col("index") + 1).alias("line_no"),
        ((F.col("index") > 0) & (F.col("line") != "")).alias("is_record"),
        F.size(values).alias("field_count"),
        F.transform_values(
            "extra_indexes", lambda _, index: F.get(values, index)
        ).alias("extra_fields"),
        *(
            F.expr(f"get(`values`, get(indexes, {position})) AS {name}")
            for position, name in enumerate(fields)
        ),
    )
