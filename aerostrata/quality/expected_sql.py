"""Independent DuckDB SQL versions of this package's exact queries, used to compute expected results in tests."""

from aerostrata.operators.expected_sql import (
    HAS_COMPLETE_KEY,
    DEDUPED_BRONZE,
    KEY_COLUMNS,
    CLEANED_BRONZE,
    SILVER,
    TYPED_BRONZE,
)
from aerostrata.schema import DELAY_CAUSES, FLIGHT_FIELDS, NUMERIC_FIELDS

_FLAGGED_ROWS = f"""(
    SELECT *, {HAS_COMPLETE_KEY} AS complete,
           first_value(row_id) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_date DESC, row_id) AS winner
    FROM {TYPED_BRONZE}
)"""

LOAD_ROW_ACCOUNTING = f"""
SELECT ingest_date, count(*) AS rows_loaded, count(*) FILTER (NOT complete) AS dropped_incomplete,
       count(*) FILTER (complete AND NOT won) AS dropped_duplicate, count(*) FILTER (won) AS rows_kept,
       count(*) FILTER (won AND distance < 0) AS negative_distance,
       count(*) FILTER (won AND cancelled = 1 AND air_time > 0) AS cancelled_with_air_time
FROM (SELECT *, complete AND row_id = winner AS won FROM {_FLAGGED_ROWS}) GROUP BY ingest_date
"""

BRONZE_REJECT_QUARANTINE = f"""
SELECT row_id, upload_id, ingest_date,
       CASE WHEN fl_date IS NULL THEN 'bad_fl_date' WHEN airline IS NULL THEN 'missing_airline'
            WHEN fl_number IS NULL THEN 'bad_fl_number' WHEN origin IS NULL THEN 'missing_origin'
            WHEN dest IS NULL THEN 'missing_dest' ELSE 'duplicate' END AS reason,
       CASE WHEN complete THEN winner END AS kept_row_id
FROM {_FLAGGED_ROWS} WHERE NOT complete OR row_id <> winner
"""


def _column_profile_sql(name: str) -> str:
    text = f"nullif(raw.{name}, '')"
    number = f"typed.{name}" if name in NUMERIC_FIELDS else "NULL::FLOAT"
    return f"""
    SELECT '{name}' AS column_name, count(*) - count({text}) AS missing_count,
           count({text}) - count(typed.{name}) AS unparsable_count, count(typed.{name}) AS valid_count,
           count(DISTINCT {text}) AS distinct_values, max(length({text}))::INT AS max_length,
           min({number}) AS min_value, max({number}) AS max_value
    FROM bronze_flights raw JOIN typed USING (row_id)
    """


BRONZE_COLUMN_PROFILE = f"WITH typed AS MATERIALIZED {TYPED_BRONZE} {' UNION ALL '.join(map(_column_profile_sql, FLIGHT_FIELDS))}"

UPLOAD_RECONCILIATION = """
SELECT *, CASE WHEN notices = 0 THEN 'not_announced'
               WHEN bronze_rows > 0 OR has_drop THEN 'matched' ELSE 'not_landed' END AS outcome
FROM (
    SELECT upload_id,
           (SELECT count(DISTINCT event_id) FROM upload_events WHERE upload_id = u.upload_id) AS notices,
           (SELECT min(event_time) FROM upload_events WHERE upload_id = u.upload_id) AS first_notice_at,
           (SELECT count(*) FROM bronze_flights WHERE upload_id = u.upload_id) AS bronze_rows,
           upload_id IN (SELECT upload_id FROM csv_drops) AS has_drop
    FROM (
        SELECT upload_id FROM upload_events WHERE upload_id IS NOT NULL
        UNION SELECT upload_id FROM bronze_flights UNION SELECT upload_id FROM csv_drops
    ) u
)
"""

DEDUP_BY_AIRLINE_CODE = f"""
SELECT row_id, fl_date, airline_code, fl_number, origin, dest, airline, dep_delay, arr_delay, cancelled,
       diverted, count(*) OVER flight AS copies
FROM {CLEANED_BRONZE}
WINDOW flight AS (PARTITION BY fl_date, airline_code, fl_number, origin, dest)
QUALIFY row_id = min(row_id) OVER flight
"""

_COMPARED_FIELDS = sorted(name for name in NUMERIC_FIELDS if name != "fl_number")
_CONFLICTING_FIELDS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in _COMPARED_FIELDS
)

DUPLICATE_CONFLICTS = f"""
SELECT {KEY_COLUMNS}, count(*) AS copies, count(DISTINCT [{", ".join(_COMPARED_FIELDS)}]) AS distinct_versions,
       concat_ws(',', {_CONFLICTING_FIELDS}) AS differing_columns,
       min(arr_delay) AS min_arr_delay, max(arr_delay) AS max_arr_delay
FROM {CLEANED_BRONZE} GROUP BY {KEY_COLUMNS} HAVING distinct_versions > 1
"""

FLIGHT_REVISION_HISTORY = f"""
WITH daily AS (
    SELECT *, [dep_delay, arr_delay, cancelled, diverted] AS outcome FROM {CLEANED_BRONZE}
    QUALIFY row_id = min(row_id) OVER (PARTITION BY {KEY_COLUMNS}, ingest_date)
), starts AS (
    SELECT * FROM daily
    QUALIFY outcome IS DISTINCT FROM lag(outcome) OVER (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_date)
)
SELECT {KEY_COLUMNS}, (row_number() OVER flight)::INT AS version_no, ingest_date AS valid_from,
       lead(ingest_date) OVER flight AS valid_to, dep_delay, arr_delay, cancelled, diverted
FROM starts WINDOW flight AS (PARTITION BY {KEY_COLUMNS} ORDER BY ingest_date)
"""

GOLD_RESTATEMENTS = f"""
WITH reports AS MATERIALIZED (
    SELECT {KEY_COLUMNS}, row_id, ingest_date, cancelled, arr_delay, month(fl_date)::INT AS month FROM {CLEANED_BRONZE}
), seen AS (
    SELECT *, min(ingest_date) OVER (PARTITION BY load_date, {KEY_COLUMNS}) AS first_date
    FROM (SELECT DISTINCT ingest_date AS load_date, month FROM reports) JOIN reports USING (month)
    WHERE ingest_date <= load_date
    QUALIFY row_number() OVER (PARTITION BY load_date, {KEY_COLUMNS} ORDER BY ingest_date DESC, row_id) = 1
)
SELECT load_date AS ingest_date, month, count(*) AS total_flights,
       count(*) FILTER (first_date = load_date) AS new_flights,
       count(*) FILTER (cancelled = 1) AS cancelled_flights, avg(arr_delay) AS avg_arr_delay
FROM seen GROUP BY load_date, month
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT airline, count(*) AS flights, count(*) FILTER (lag > 7) AS late_flights,
       list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag_days,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_days, max(lag) AS max_lag_days,
       list(settle ORDER BY settle)[(99 * count(*) + 99) // 100] AS p99_settle_days
FROM (
    SELECT airline, (min(ingest_date) - fl_date)::INT AS lag, (max(ingest_date) - fl_date)::INT AS settle
    FROM {CLEANED_BRONZE} GROUP BY {KEY_COLUMNS}
)
GROUP BY airline
"""

_ELAPSED_GAP = "abs(elapsed_time - (taxi_out + air_time + taxi_in))"
_DELAY_GAP = "abs(arr_delay - (dep_delay + elapsed_time - crs_elapsed_time))"
_CAUSE_GAP = f"abs(arr_delay - ({' + '.join(DELAY_CAUSES)}))"

# Each rule is (name, severity, expression that is null if the rule cannot be evaluated, violation condition).
_RULES = (
    ("negative_distance", "fail", "distance", "distance < 0"),
    (
        "cancelled_with_air_time",
        "warn",
        "cancelled + air_time",
        "cancelled = 1 AND air_time > 0",
    ),
    ("elapsed_mismatch", "warn", _ELAPSED_GAP, f"{_ELAPSED_GAP} > 1"),
    ("delay_mismatch", "warn", _DELAY_GAP, f"{_DELAY_GAP} > 1"),
    ("cause_mismatch", "warn", _CAUSE_GAP, f"{_CAUSE_GAP} > 1"),
)


def _rule_counts_sql(
    name: str, severity: str, checked_expr: str, violation_condition: str
) -> str:
    return f"""'{name}' AS rule_name, '{severity}' AS severity, count({checked_expr}) AS checked_rows,
               count(*) FILTER ({violation_condition}) AS violations"""


VALIDATE_SILVER = " UNION ALL ".join(
    f"SELECT {_rule_counts_sql(*rule)} FROM {DEDUPED_BRONZE}" for rule in _RULES[:2]
)

SILVER_EXPECTATIONS = " UNION ALL ".join(
    f"SELECT year, month, {_rule_counts_sql(*rule)} FROM {SILVER} GROUP BY year, month"
    for rule in _RULES
)

AIRLINE_CODE_CONFLICTS = """
WITH pairs AS (
    SELECT airline, airline_code, count(*) AS flights, min(fl_date) AS first_date, max(fl_date) AS last_date
    FROM silver_flights WHERE airline_code <> '' GROUP BY ALL
)
SELECT * FROM (
    SELECT *, (SELECT count(*) FROM pairs WHERE airline = p.airline)::INT AS codes_for_name,
           (SELECT count(*) FROM pairs WHERE airline_code = p.airline_code)::INT AS names_for_code,
           (SELECT first(airline ORDER BY flights DESC, airline) FROM pairs
            WHERE airline_code = p.airline_code) AS usual_name
    FROM pairs p
)
WHERE codes_for_name > 1 OR names_for_code > 1
"""

AIRLINE_COVERAGE_GAPS = """
WITH daily AS (SELECT airline, fl_date, count(*) AS flights FROM silver_flights GROUP BY ALL)
SELECT a.airline, a.fl_date + 1 AS gap_start, b.fl_date - 1 AS gap_end,
       (b.fl_date - a.fl_date - 1)::INT AS missing_days, a.flights AS flights_before, b.flights AS flights_after
FROM daily a ASOF JOIN daily b ON a.airline = b.airline AND a.fl_date < b.fl_date
WHERE b.fl_date - a.fl_date > 1
"""

AIRLINE_THIN_DAYS = """
WITH daily AS (SELECT airline, fl_date, count(*) AS flights FROM silver_flights GROUP BY ALL)
SELECT own.*, avg(other.flights) AS usual_flights
FROM daily own JOIN daily other
  ON other.airline = own.airline AND abs(other.fl_date - own.fl_date) IN (7, 14, 21, 28)
GROUP BY own.airline, own.fl_date, own.flights
HAVING 2 * own.flights < usual_flights AND usual_flights - own.flights > 3 * sqrt(usual_flights)
"""

REPEATED_UPLOADS = """
SELECT sha256(body) AS content_hash, first(upload_id ORDER BY uploaded_at, upload_id) AS first_upload_id,
       min(uploaded_at) AS first_uploaded_at, max(uploaded_at) AS last_uploaded_at, count(*) AS uploads,
       (count(*) - 1) * strlen(body) AS repeated_bytes
FROM csv_drops GROUP BY body HAVING count(*) > 1
"""

_SAME_VALUES = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM sent.{name}" for name in FLIGHT_FIELDS
)

SILVER_UPSERT_IMPACT = f"""
WITH sent AS MATERIALIZED {DEDUPED_BRONZE}, fates AS (
    SELECT fl_date, CASE WHEN held.airline IS NULL THEN 'inserted' WHEN sent.airline IS NULL THEN 'carried_over'
                         WHEN {_SAME_VALUES} THEN 'resent' ELSE 'changed' END AS fate
    FROM silver_flights held FULL JOIN sent USING ({KEY_COLUMNS})
)
SELECT year(fl_date)::INT AS year, month(fl_date)::INT AS month, count(DISTINCT fl_date)::INT AS rewritten_days,
       count(*) FILTER (fate = 'inserted') AS inserted, count(*) FILTER (fate = 'changed') AS changed,
       count(*) FILTER (fate = 'resent') AS resent, count(*) FILTER (fate = 'carried_over') AS carried_over
FROM fates WHERE fl_date IN (SELECT fl_date FROM sent) GROUP BY ALL
"""


def _unpivot_numeric_sql(flights: str, is_new: bool) -> str:
    values = ", ".join(
        f"CASE WHEN isfinite({name}) THEN {name}::DOUBLE END" for name in NUMERIC_FIELDS
    )
    return f"""
    SELECT airline, unnest({list(NUMERIC_FIELDS)}) AS column_name, unnest([{values}]) AS value, {is_new} AS is_new
    FROM {flights}
    """


LOAD_DISTRIBUTION_DRIFT = f"""
SELECT airline, column_name,
       count(value) FILTER (NOT is_new) AS stored_values, count(value) FILTER (is_new) AS new_values,
       count(*) FILTER (NOT is_new) - stored_values AS stored_nulls, count(*) FILTER (is_new) - new_values AS new_nulls,
       avg(value) FILTER (NOT is_new) AS stored_mean, avg(value) FILTER (is_new) AS new_mean,
       max(abs(stored_share - new_share)) AS ks_distance
FROM (
    SELECT *,
           count(value) FILTER (NOT is_new) OVER up_to / nullif(count(value) FILTER (NOT is_new) OVER series, 0)
               AS stored_share,
           count(value) FILTER (is_new) OVER up_to / nullif(count(value) FILTER (is_new) OVER series, 0) AS new_share
    FROM ({_unpivot_numeric_sql("silver_flights", False)} UNION ALL {_unpivot_numeric_sql(DEDUPED_BRONZE, True)})
    WINDOW series AS (PARTITION BY airline, column_name), up_to AS (PARTITION BY airline, column_name ORDER BY value)
)
GROUP BY airline, column_name
"""
