"""Tests for reading raw CSV files from the bronze layer."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from aerostrata.errors import EmptyInputError, HeaderError
from aerostrata.plans.drops import scan_records
from aerostrata.schema import FLIGHT_FIELDS, REQUIRED_FIELDS
from aerostrata.sources.bronze import (
    CsvLayout,
    count_excluded_files,
    read_bronze,
    read_drops,
)
from tests.support import write_bronze_csv, raw_flight, values


def test_normalises_column_names_and_preserves_values(spark, lake):
    header = [f" {name.upper()} " for name in FLIGHT_FIELDS]
    remark = ' said "late", twice\\ '
    write_bronze_csv(
        lake.bronze,
        "2023-05-02",
        [raw_flight(fl_number=" 012", remarks=remark)],
        header=header,
    )
    bronze_df = read_bronze(spark, lake.bronze)
    assert bronze_df.dtypes == [
        *((name, "string") for name in FLIGHT_FIELDS),
        ("ingest_date", "date"),
    ]
    assert values(bronze_df, "fl_number", "remarks", "ingest_date") == [
        (" 012", remark, date(2023, 5, 2))
    ]


@pytest.mark.parametrize("multi_line", [False, True])
def test_strips_bom_and_crlf(spark, lake, multi_line):
    file = write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(remarks="last")])
    file.write_bytes(b"\xef\xbb\xbf" + file.read_bytes().replace(b"\n", b"\r\n"))
    bronze_df = read_bronze(spark, lake.bronze, CsvLayout(multi_line=multi_line))
    assert values(bronze_df, "fl_date", "remarks") == [("2023-05-01", "last")]


def test_excludes_only_marker_hidden_and_temp_files(spark, lake):
    file = write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    file.with_name("copy.csv.gz").write_bytes(gzip.compress(file.read_bytes()))
    for name in (
        "b.Csv",
        "part-00000",
        "legs.txt",
        "tmp",
        "dump",
        "unfinished.csv.tmp",
        ".hidden",
    ):
        file.with_name(name).write_bytes(file.read_bytes())
    file.with_name("empty.csv").touch()
    Path(lake.bronze, "_SUCCESS").touch()
    assert read_bronze(spark, lake.bronze).count() == 7
    assert count_excluded_files(spark, lake.bronze) == 3


def test_unrelated_file_fails_read(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    Path(lake.bronze, "notes.txt").write_text("not flights")
    with pytest.raises(Exception, match="FAILED_READ_FILE.*notes.txt"):
        read_bronze(spark, lake.bronze).collect()


def test_unpartitioned_file_has_null_ingest_date(spark, lake):
    file = write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    Path(lake.bronze, "by hand.csv").write_bytes(file.read_bytes())
    assert values(read_bronze(spark, lake.bronze), "ingest_date") == [
        date(2023, 5, 2),
        None,
    ]


def test_mismatched_column_order_fails_read(spark, lake):
    swapped_header = [
        {"origin": "dest", "dest": "origin"}.get(name, name) for name in FLIGHT_FIELDS
    ]
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    write_bronze_csv(lake.bronze, "2023-05-03", [raw_flight()], header=swapped_header)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_bronze(spark, lake.bronze).collect()


@pytest.mark.parametrize(
    ("header", "complaint"),
    [
        (REQUIRED_FIELDS[:-1], "lacks air_time"),
        ((*REQUIRED_FIELDS, " origin"), "repeats origin"),
    ],
)
def test_header_error_reports_missing_or_duplicate_column(
    spark, lake, header, complaint
):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()], header=header)
    with pytest.raises(HeaderError, match=complaint):
        read_bronze(spark, lake.bronze)


def test_null_tokens_apply_only_when_configured(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(origin="NA")])
    assert values(read_bronze(spark, lake.bronze), "origin") == ["NA"]
    assert values(
        read_bronze(spark, lake.bronze, CsvLayout(null_tokens=["NA"])), "origin"
    ) == [None]


def test_multi_line_preserves_quoted_newlines(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(remarks="one\ntwo")])
    assert values(
        read_bronze(spark, lake.bronze, CsvLayout(multi_line=True)), "remarks"
    ) == ["one\ntwo"]


@pytest.mark.parametrize("field", ["remarks", "origin_city"])
def test_quoted_newline_fails_read_without_multi_line(spark, lake, field):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight(**{field: "one\ntwo"})])
    with pytest.raises(Exception, match="legs.csv has an unclosed quote.*--multi-line"):
        read_bronze(spark, lake.bronze).select("airline").collect()


def test_short_row_is_padded_with_nulls(spark, lake):
    file = write_bronze_csv(lake.bronze, "2023-05-02", [])
    file.write_text(file.read_text() + '2023-05-01,"Alder, Air"\n')
    assert values(read_bronze(spark, lake.bronze), "airline", "origin") == [
        ("Alder, Air", None)
    ]


def test_missing_bronze_directory_raises(spark, lake):
    with pytest.raises(EmptyInputError, match="no bronze folder"):
        read_bronze(spark, lake.bronze)


def test_drops_resolve_columns_from_each_file_header(spark, lake):
    write_bronze_csv(lake.bronze, "2023-05-02", [raw_flight()])
    write_bronze_csv(
        lake.bronze, "2023-05-03", [raw_flight()], header=REQUIRED_FIELDS[::-1]
    )
    records_df = scan_records(read_drops(spark, lake.bronze))
    expected = [(date(2023, 5, day), "AAA", "BBB") for day in (2, 3)]
    assert values(records_df, "ingest_date", "origin", "dest") == expected
