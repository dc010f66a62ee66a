"""Independent DuckDB SQL implementation of the cleaning rules, used as a reference in tests.

The reference queries in other packages build on the fragments defined here.
"""

from aerostrata.schema import FLIGHT_FIELDS, FLIGHT_KEY, NUMERIC_FIELDS

KEY_COLUMNS = ", ".join(FLIGHT_KEY)
FLIGHT_COLUMNS = ", ".join(FLIGHT_FIELDS)
HAS_COMPLETE_KEY = " AND ".join(f"{name} IS NOT NULL" for name in FLIGHT_KEY)
DATE_PARTS = (
    "year(fl_date)::INT AS year, month(fl_date)::INT AS month, day(fl_date)::INT AS day"
)


def _cast_field_sql(name: str) -> str:
    if name == "fl_date":
        is_iso_date = (
            r"regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001'"
        )
        return f"CASE WHEN {is_iso_date} THEN try_cast(fl_date AS DATE) END AS fl_date"
    if name in NUMERIC_FIELDS:
        is_numeric = (
            rf"regexp_full_match({name}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
        )
        value = f"try_cast(trim({name}) AS FLOAT)"
        return (
            f"CASE WHEN {is_numeric} AND isfinite({value}) THEN {value} END AS {name}"
        )
    return f"nullif({name}, '') AS {name}"


def typed(source: str) -> str:
    return f"(SELECT * REPLACE ({', '.join(map(_cast_field_sql, FLIGHT_FIELDS))}) FROM {source})"


def cleaned_sql(source: str) -> str:
    flags = "coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted"
    return f"(SELECT * REPLACE ({flags}) FROM {typed(source)} WHERE {HAS_COMPLETE_KEY})"


def kept(source: str, order_by: str = "ingest_date DESC, row_id") -> str:
    return f"""(
        SELECT *, 'flights_2023_csv' AS data_source, {DATE_PARTS} FROM {cleaned_sql(source)}
        QUALIFY row_number() OVER (PARTITION BY {KEY_COLUMNS} ORDER BY {order_by}) = 1
    )"""


def finite_values_sql(source: str) -> str:
    """Build a subquery that casts numeric fields, except the flight number, to doubles (null if not finite)."""
    names = [name for name in NUMERIC_FIELDS if name != "fl_number"]
    measures = (
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END AS {name}"
        for name in names
    )
    return f"(SELECT * REPLACE ({', '.join(measures)}) FROM {source})"


def round_sql(expression: str, decimals: int = 2) -> str:
    """Build SQL that rounds a double's shortest decimal representation, half away from zero."""
    return f"round(({expression})::VARCHAR::DECIMAL(38, 18), {decimals})::DOUBLE"


TYPED_BRONZE = typed("bronze_flights")
CLEANED_BRONZE = cleaned_sql("bronze_flights")
DEDUPED_BRONZE = kept("bronze_flights")
SILVER = finite_values_sql("silver_flights")

PARSE_DATE_LENIENT = f"SELECT row_id, fl_date AS fl_date_text, {_cast_field_sql('fl_date')} FROM bronze_flights"

CAST_NUMERIC_LENIENT = f"SELECT row_id, {', '.join(NUMERIC_FIELDS)} FROM {TYPED_BRONZE}"

FILL_DEFAULTS = f"SELECT row_id, coalesce(cancelled, 0) AS cancelled, coalesce(diverted, 0) AS diverted FROM {TYPED_BRONZE}"

DROP_MISSING_KEYS = f"SELECT row_id, {KEY_COLUMNS} FROM {CLEANED_BRONZE}"

DEDUP_FLIGHTS = (
    f"SELECT row_id, upload_id, ingest_date, {FLIGHT_COLUMNS} FROM {DEDUPED_BRONZE}"
)

ADD_LINEAGE = f"SELECT row_id, fl_date, 'flights_2023_csv' AS data_source, {DATE_PARTS} FROM {CLEANED_BRONZE}"
