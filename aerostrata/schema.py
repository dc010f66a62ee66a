"""Field lists and schema definitions for the data lake tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DATE = DateType()
TIMESTAMP = TimestampType()
STRING = StringType()
INT = IntegerType()
LONG = LongType()
FLOAT = FloatType()
DOUBLE = DoubleType()


def build_schema(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# The fields of a flight record in file order, with their types in silver.
FLIGHT_TYPES = {
    "fl_date": DATE,
    "airline": STRING,
    "airline_code": STRING,
    "dot_code": FLOAT,
    "fl_number": FLOAT,
    "origin": STRING,
    "origin_city": STRING,
    "dest": STRING,
    "dest_city": STRING,
    "crs_dep_time": FLOAT,
    "dep_time": FLOAT,
    "dep_delay": FLOAT,
    "taxi_out": FLOAT,
    "wheels_off": FLOAT,
    "wheels_on": FLOAT,
    "taxi_in": FLOAT,
    "crs_arr_time": FLOAT,
    "arr_time": FLOAT,
    "arr_delay": FLOAT,
    "cancelled": FLOAT,
    "cancellation_code": STRING,
    "diverted": FLOAT,
    "crs_elapsed_time": FLOAT,
    "elapsed_time": FLOAT,
    "air_time": FLOAT,
    "distance": FLOAT,
    "delay_due_carrier": FLOAT,
    "delay_due_weather": FLOAT,
    "delay_due_nas": FLOAT,
    "delay_due_security": FLOAT,
    "delay_due_late_aircraft": FLOAT,
    "remarks": STRING,
}
FLIGHT_FIELDS = tuple(FLIGHT_TYPES)
NUMERIC_FIELDS = tuple(
    name for name, data_type in FLIGHT_TYPES.items() if data_type == FLOAT
)

# Natural keys for a flight, using either the carrier name or the carrier code.
FLIGHT_KEY = ("fl_date", "airline", "fl_number", "origin", "dest")
FLIGHT_KEY_BY_CODE = ("fl_date", "airline_code", "fl_number", "origin", "dest")

# Columns required in every file: the key, the two flags and the fields checked by the load rules.
REQUIRED_FIELDS = (*FLIGHT_KEY, "cancelled", "diverted", "distance", "air_time")

# The columns that split an arrival delay by cause, with the labels shown in reports.
DELAY_CAUSES = {
    "delay_due_carrier": "Carrier",
    "delay_due_weather": "Weather",
    "delay_due_nas": "NAS",
    "delay_due_security": "Security",
    "delay_due_late_aircraft": "Late Aircraft",
}

# Default data_source value for loaded rows.
DEFAULT_DATA_SOURCE = "flights_2023_csv"

PARTITION_GRAINS = {"day": ("year", "month", "day"), "month": ("year", "month")}

_LOAD_TYPES = {
    "ingestion_timestamp": TIMESTAMP,
    "data_source": STRING,
    "year": INT,
    "month": INT,
    "day": INT,
}

# Provenance columns of a silver row. Each is null if the source does not provide it.
PROVENANCE_TYPES = {
    "ingest_date": DATE,
    "upload_id": LONG,
    "row_id": LONG,
    "landed_at": TIMESTAMP,
    "source_file": STRING,
    "extra_fields": MapType(STRING, STRING),
}

# Sort keys within an ingestion date: the file, then the position in the file. Silver does not store the position.
FILE_POSITION_COLUMNS = ("source_block", "source_line")
LANDING_ORDER = ("landed_at", "source_file", *FILE_POSITION_COLUMNS)

SILVER = build_schema(**FLIGHT_TYPES, **_LOAD_TYPES, **PROVENANCE_TYPES)

# Silver columns that are deterministic for a given input, excluding provenance.
SILVER_VALUE_COLUMNS = (*FLIGHT_FIELDS, "data_source", "year", "month", "day")

# Silver columns exposed to analysts through the SQL catalog.
SILVER_SQL_COLUMNS = (
    "fl_date",
    "airline",
    "airline_code",
    "origin",
    "dest",
    "dep_delay",
    "arr_delay",
    "cancelled",
    "distance",
    *DELAY_CAUSES,
    *_LOAD_TYPES,
)


def _build_gold_schema(**types: DataType) -> StructType:
    return build_schema(**types, ingestion_timestamp=TIMESTAMP)


GOLD_SCHEMAS = {
    "avg_delay_by_airline": _build_gold_schema(
        airline=STRING, avg_arr_delay=DOUBLE, avg_dep_delay=DOUBLE, total_flights=LONG
    ),
    "cancellation_by_airline": _build_gold_schema(
        airline=STRING,
        total_flights=LONG,
        total_cancelled=DOUBLE,
        cancellation_rate_pct=DOUBLE,
    ),
    "delay_cause_breakdown": _build_gold_schema(
        delay_cause=STRING, total_delay_minutes=DOUBLE
    ),
    "most_delayed_routes": _build_gold_schema(
        origin=STRING, dest=STRING, avg_arr_delay=DOUBLE, total_flights=LONG
    ),
    "monthly_delay_trend": _build_gold_schema(
        month=INT, avg_arr_delay=DOUBLE, avg_dep_delay=DOUBLE, total_flights=LONG
    ),
}

# The sums and counts from which every gold table can be computed.
TOTAL_TYPES = {
    "total_flights": LONG,
    "total_cancelled": DOUBLE,
    "arr_delay_sum": DOUBLE,
    "arr_delay_count": LONG,
    "dep_delay_sum": DOUBLE,
    "dep_delay_count": LONG,
    "carrier_minutes": DOUBLE,
    "weather_minutes": DOUBLE,
    "nas_minutes": DOUBLE,
    "security_minutes": DOUBLE,
    "late_aircraft_minutes": DOUBLE,
}

DAILY_SUMMARY = build_schema(
    fl_date=DATE,
    airline=STRING,
    origin=STRING,
    dest=STRING,
    **TOTAL_TYPES,
    year=INT,
    month=INT
)

# Schemas of the tables in a data directory, each stored as ``NAME.parquet``.
TABLE_SCHEMAS = {
    "bronze_flights": build_schema(
        row_id=LONG,
        upload_id=LONG,
        ingest_date=DATE,
        **dict.fromkeys(FLIGHT_FIELDS, STRING)
    ),
    "silver_flights": build_schema(**FLIGHT_TYPES, **_LOAD_TYPES),
    "csv_drops": build_schema(
        upload_id=LONG, object_key=STRING, uploaded_at=TIMESTAMP, body=STRING
    ),
    "upload_events": build_schema(
        event_id=LONG,
        event_time=TIMESTAMP,
        workflow_name=STRING,
        upload_id=LONG,
        detail=build_schema(object_key=STRING, size_bytes=LONG, etag=STRING),
    ),
    "run_audit": build_schema(
        entry_id=LONG,
        event_time=TIMESTAMP,
        workflow_name=STRING,
        run_id=STRING,
        status=STRING,
        start_time=STRING,
        end_time=STRING,
        input_path=STRING,
        output_path=STRING,
        error_message=STRING,
    ),
    "job_attempts": build_schema(
        attempt_id=LONG,
        workflow_name=STRING,
        run_id=STRING,
        job_name=STRING,
        attempt_no=INT,
        job_state=STRING,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        script_bytes=LONG,
        metrics=build_schema(rows_read=LONG, rows_written=LONG),
    ),
    "lake_objects": build_schema(
        object_path=STRING, workflow_name=STRING, size_bytes=LONG, modified_at=TIMESTAMP
    ),
}

# Metrics for an incremental load, including the resulting silver row count.
LOAD_COUNTS = build_schema(
    rows_read=LONG,
    dropped_incomplete=LONG,
    dropped_duplicate=LONG,
    inserted=LONG,
    replaced=LONG,
    days_touched=INT,
    carried_over=LONG,
    silver_rows=LONG,
)

# Schema of the audit entries this library writes. The final entry of an incremental load includes its counts.
AUDIT_ENTRY = StructType(
    [*TABLE_SCHEMAS["run_audit"], StructField("counts", LOAD_COUNTS)]
)
