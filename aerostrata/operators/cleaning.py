"""Row-level transformations from raw flight strings to silver rows. None of them requires a shuffle."""

from collections import Counter
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerostrata.errors import HeaderError
from aerostrata.functions.evaluation import once
from aerostrata.functions.parsing import blank_to_null, parse_date, parse_number
from aerostrata.schema import (
    DATE,
    FLIGHT_FIELDS,
    FLIGHT_KEY,
    FLIGHT_TYPES,
    FLOAT,
    FILE_POSITION_COLUMNS,
    PROVENANCE_TYPES,
    STRING,
    TIMESTAMP,
)

_PARSERS = {DATE: parse_date, FLOAT: parse_number, STRING: blank_to_null}

# These flags default to 0 (not cancelled, not diverted) when missing.
FLAG_COLUMNS = ("cancelled", "diverted")


def normalize_columns(raw_df: DataFrame) -> DataFrame:
    """Trim and lowercase column names. Raise ``HeaderError`` if the result contains duplicates."""
    names = [name.strip().lower() for name in raw_df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise HeaderError(f"the CSV header repeats {', '.join(duplicates)}")
    return raw_df.toDF(*names)


def replace_null_tokens(raw_df: DataFrame, tokens: Sequence[str]) -> DataFrame:
    """Replace the given tokens, such as ``NA``, with null in every flight field."""
    fields = [name for name in raw_df.columns if name in FLIGHT_TYPES]
    return raw_df.replace(list(tokens), None, fields) if tokens else raw_df


def cast_fields(raw_df: DataFrame, fields: Sequence[str] = FLIGHT_FIELDS) -> DataFrame:
    """Cast flight fields to their silver types. Unparseable values and missing columns become null."""
    input_columns = set(raw_df.columns)

    def cast_field(name: str) -> Column:
        data_type = FLIGHT_TYPES[name]
        return (
            _PARSERS[data_type](name)
            if name in input_columns
            else F.lit(None).cast(data_type)
        )

    return raw_df.withColumns({name: cast_field(name) for name in fields})


def has_complete_key() -> Column:
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY))


def drop_incomplete_keys(typed_df: DataFrame) -> DataFrame:
    """Drop rows with a null in any flight key column."""
    return (
        typed_df.withColumn("_complete", once(has_complete_key()))
        .filter("_complete")
        .drop("_complete")
    )


def fill_defaults(typed_df: DataFrame) -> DataFrame:
    """Fill null ``cancelled`` and ``diverted`` flags with 0."""
    return typed_df.fillna(
        0.0, [name for name in FLAG_COLUMNS if name in typed_df.columns]
    )


def clean_records(
    raw_df: DataFrame, fields: Sequence[str] = FLIGHT_FIELDS
) -> DataFrame:
    """Cast fields, drop rows with incomplete keys and fill default flags. Does not deduplicate.

    Flight fields are pruned to the key and ``fields``. All other columns pass through.
    """
    selected_fields = [
        name for name in FLIGHT_FIELDS if name in FLIGHT_KEY or name in fields
    ]
    pruned_df = raw_df.drop(
        *(name for name in FLIGHT_FIELDS if name not in selected_fields)
    )
    return fill_defaults(drop_incomplete_keys(cast_fields(pruned_df, selected_fields)))


def add_provenance(df: DataFrame) -> DataFrame:
    """Cast the provenance columns and move unknown columns into the ``extra_fields`` string map.

    This preserves columns added upstream while keeping the silver schema stable across loads.
    """
    columns = df.columns
    unknown = [
        name
        for name in columns
        if name not in (*FLIGHT_TYPES, *PROVENANCE_TYPES, *FILE_POSITION_COLUMNS)
    ]
    provenance = {
        name: (F.col(name) if name in columns else F.lit(None)).try_cast(data_type)
        for name, data_type in PROVENANCE_TYPES.items()
    }
    if unknown:
        values = [
            F.col(f"`{name.replace('`', '``')}`").cast("string") for name in unknown
        ]
        provenance["extra_fields"] = F.map_from_arrays(F.lit(unknown), F.array(*values))
    return df.withColumns(provenance).drop(*unknown)


def add_lineage(
    flights_df: DataFrame, run_time: datetime | None, data_source: str
) -> DataFrame:
    """Add lineage columns. The timestamp is a literal, so it is stable across task retries and later writes."""
    lineage = {
        "ingestion_timestamp": F.lit(run_time).cast(TIMESTAMP),
        "data_source": F.lit(data_source),
    }
    return flights_df.withColumns(lineage)


def add_partition_columns(flights_df: DataFrame) -> DataFrame:
    """Add the silver partition columns, derived from the flight date."""
    extractors = {"year": F.year, "month": F.month, "day": F.dayofmonth}
    return flights_df.withColumns(
        {name: extract("fl_date") for name, extract in extractors.items()}
    )


def to_silver_rows(
    cleaned_df: DataFrame, run_time: datetime | None, data_source: str
) -> DataFrame:
    """Add the silver table's provenance, lineage and partition columns to cleaned records."""
    return add_partition_columns(
        add_lineage(add_provenance(cleaned_df), run_time, data_source)
    )
