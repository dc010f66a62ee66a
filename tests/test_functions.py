"""Test column expressions against Python's parsers. Malformed inputs are synthetic."""

import csv
import io
import json
import math
import re
from datetime import UTC, date, datetime

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aerostrata.functions.csv_text import parse_header_names, split_fields, split_lines
from aerostrata.functions.json_text import extract_string_field
from aerostrata.functions.measures import known, percent, rounded_mean
from aerostrata.functions.parsing import (
    blank_to_null,
    parse_partition_date,
    parse_date,
    parse_utc_timestamp,
    parse_number,
)
from aerostrata.functions.times import (
    hour_of_day,
    minute_of_day,
    minute_start,
    utc_date,
)
from tests.awkward_tables import (
    BAD_DATES,
    ERRORS,
    INF,
    NAN,
    INVALID_NUMERIC_STRINGS,
    NUMERIC_STRINGS,
)

few_large_examples = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def evaluate(spark):
    """Return a helper that loads inputs into a ``value`` column and evaluates an expression on it."""

    def evaluate_expression(expression, inputs):
        df = spark.createDataFrame(pa.table({"value": list(inputs)}))
        return df.select(expression.alias("result")).toArrow()["result"].to_pylist()

    return evaluate_expression


def expected_number(text):
    if text is None or not re.fullmatch(r"[-+.0-9eE ]+", text):
        return None
    try:
        with np.errstate(over="ignore"):
            number = float(np.float32(text))
    except ValueError:
        return None
    return number if math.isfinite(number) else None


def test_parse_number_accepts_only_numeric_strings(evaluate):
    assert evaluate(parse_number("value"), NUMERIC_STRINGS) == [
        float(text) for text in NUMERIC_STRINGS
    ]
    assert set(
        evaluate(
            parse_number("value"), [*INVALID_NUMERIC_STRINGS, "12\n", "１２", "1_000"]
        )
    ) == {None}


@few_large_examples
@given(
    st.lists(st.text("0123456789.-+eE fx\t", max_size=6), min_size=200, max_size=200)
)
def test_parse_number_matches_python(evaluate, texts):
    assert evaluate(parse_number("value"), texts) == [
        expected_number(text) for text in texts
    ]


def test_parse_date_accepts_only_valid_iso_dates(evaluate):
    assert evaluate(parse_date("value"), ["2024-02-29", "1500-01-01"]) == [
        date(2024, 2, 29),
        date(1500, 1, 1),
    ]
    assert set(
        evaluate(parse_date("value"), [*BAD_DATES, "2023-02-29", "2023-01-01\n"])
    ) == {None}


def test_parse_utc_timestamp_ignores_session_time_zone(evaluate):
    texts = [
        "2023-05-01T10:11:12.345Z",
        "2023-05-01T10:11:12Z",
        "2023-05-01T10:11:12",
        "2023-05-01T24:00:00Z",
    ]
    base_timestamp = datetime(2023, 5, 1, 10, 11, 12, tzinfo=UTC)
    expected = [base_timestamp.replace(microsecond=345_000), base_timestamp, None, None]
    assert evaluate(parse_utc_timestamp("value"), texts) == expected


def test_blank_to_null_converts_only_empty_strings(evaluate):
    assert evaluate(blank_to_null("value"), ["", " ", "NA", None]) == [
        None,
        " ",
        "NA",
        None,
    ]


def test_parse_partition_date_matches_full_path_segments(evaluate):
    dates_by_path = {
        "bronze/year=2023/month=07/day=04/a.csv": date(2023, 7, 4),
        "year=2023/month=7/day=4/a.csv": date(2023, 7, 4),
        "bronze/year=2023/month=02/day=30/a.csv": None,
        "bronze/fiscalyear=2023/month=07/day=04/a.csv": None,
        "bronze/a.csv": None,
    }
    assert evaluate(parse_partition_date(F.col("value")), dates_by_path) == list(
        dates_by_path.values()
    )


def test_hhmm_times_must_be_integers_in_range(evaluate):
    hhmm_times = [0.0, 1435.0, 2359.0, 2400.0, 1275.0, 900.5, -5.0, NAN, INF, None]
    assert evaluate(minute_of_day("value"), hhmm_times) == [0, 875, 1439, *[None] * 7]
    assert evaluate(hour_of_day("value"), hhmm_times) == [0, 14, 23, *[-1] * 7]


def test_timestamps_truncate_to_day_and_minute_in_utc(evaluate):
    timestamps = [
        datetime(2023, 5, 1, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 30, tzinfo=UTC),
    ]
    assert evaluate(utc_date("value"), timestamps) == [ts.date() for ts in timestamps]
    assert evaluate(minute_start("value"), timestamps) == [
        ts.replace(second=0, microsecond=0) for ts in timestamps
    ]


def test_nan_and_infinities_become_null(evaluate):
    assert evaluate(known("value"), [1.5, NAN, INF, -INF, None]) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_rounded_mean_rounds_half_away_from_zero(evaluate):
    assert evaluate(rounded_mean("value", F.lit(200)), [201.0, -201.0, 25.0]) == [
        1.01,
        -1.01,
        0.13,
    ]


def test_percent_is_null_for_zero_denominator(evaluate):
    assert evaluate(percent(F.lit(1), "value"), [8, 0]) == [12.5, None]


@few_large_examples
@given(
    st.lists(
        st.lists(st.text('a é,"\\', max_size=4), min_size=1, max_size=5),
        min_size=60,
        max_size=60,
    )
)
def test_split_fields_round_trips_csv(evaluate, records):
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerows(records)
        assert (
            evaluate(split_fields(F.col("value")), buffer.getvalue().splitlines())
            == records
        )


def test_split_fields_handles_very_long_quoted_field(evaluate):
    remark = 'a "b", ' * 50_000
    line = '1,"{}",2'.format(remark.replace('"', '""'))
    assert evaluate(split_fields(F.col("value")), [line]) == [["1", remark, "2"]]


def test_split_lines_does_not_split_on_bare_carriage_return(evaluate):
    assert evaluate(split_lines(F.col("value")), ["a\r\nb\rc\n\nd"]) == [
        ["a", "b\rc", "", "d"]
    ]


def test_header_names_are_normalised(evaluate):
    file_contents = ['﻿"FL_DATE", Origin \r\n1,2', "", "﻿\r\nrecord"]
    assert evaluate(parse_header_names(F.col("value")), file_contents) == [
        ["fl_date", "origin"],
        [],
        [],
    ]


def test_extract_string_field_matches_python_json(evaluate):
    def extract_error(text):
        try:
            error = json.loads(text)["Error"]
        except (TypeError, ValueError, KeyError):
            return None
        return error if isinstance(error, str) else None

    assert evaluate(extract_string_field(F.col("value"), "Error"), ERRORS) == [
        extract_error(text) for text in ERRORS
    ]
