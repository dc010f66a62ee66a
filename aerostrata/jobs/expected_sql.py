"""Independent DuckDB reference SQL for this package's queries, used by tests to compute expected results."""

from aerostrata.operators.expected_sql import DEDUPED_BRONZE, KEY_COLUMNS, SILVER, kept
from aerostrata.plans import expected_sql as reports
from aerostrata.plans.expected_sql import (
    CSV_DROP_SCAN,
    mean_delays_sql,
    stacked_gold_sql,
)
from aerostrata.schema import SILVER_SQL_COLUMNS, SILVER_VALUE_COLUMNS

SILVER_VALUES = ", ".join(SILVER_VALUE_COLUMNS)
DROP_RECORDS = f"(SELECT r.*, uploaded_at FROM ({CSV_DROP_SCAN}) r JOIN csv_drops USING (upload_id))"
DROP_PRECEDENCE = "uploaded_at DESC, upload_id DESC, line_no"

SILVER_ROUNDTRIP = "SELECT * FROM silver_flights"

SILVER_TO_GOLD = stacked_gold_sql("silver_flights")

DAILY_ROUTE_SUMMARY = f"""
SELECT fl_date, airline, origin, dest, count(*) AS total_flights, sum(cancelled) AS total_cancelled,
       sum(arr_delay) AS arr_delay_sum, count(arr_delay) AS arr_delay_count,
       sum(dep_delay) AS dep_delay_sum, count(dep_delay) AS dep_delay_count,
       sum(delay_due_carrier) AS carrier_minutes, sum(delay_due_weather) AS weather_minutes,
       sum(delay_due_nas) AS nas_minutes, sum(delay_due_security) AS security_minutes,
       sum(delay_due_late_aircraft) AS late_aircraft_minutes
FROM {SILVER} GROUP BY ALL
"""

SILVER_UPLOAD_WITHDRAWAL = f"""
WITH withdrawn AS (SELECT upload_id FROM bronze_flights GROUP BY upload_id ORDER BY count(*) DESC, upload_id LIMIT 1),
     others AS (SELECT * FROM bronze_flights ANTI JOIN withdrawn USING (upload_id)),
     earlier AS (SELECT {KEY_COLUMNS}, upload_id IN (FROM withdrawn) AS restored FROM {DEDUPED_BRONZE})
SELECT {SILVER_VALUES}, ingest_date, upload_id, restored FROM {kept("others")} JOIN earlier USING ({KEY_COLUMNS})
"""

SILVER_UPSERT = f"""
WITH incoming AS MATERIALIZED {DEDUPED_BRONZE}
SELECT {SILVER_VALUES}, 'kept' AS merge_action FROM silver_flights ANTI JOIN incoming USING ({KEY_COLUMNS})
UNION ALL
SELECT {SILVER_VALUES}, 'replaced' FROM incoming SEMI JOIN silver_flights USING ({KEY_COLUMNS})
UNION ALL
SELECT {SILVER_VALUES}, 'inserted' FROM incoming ANTI JOIN silver_flights USING ({KEY_COLUMNS})
"""

GOLD_INCREMENTAL_REFRESH = stacked_gold_sql(f"({SILVER_UPSERT})")

SILVER_MONTH_COMPACTION = f"""
SELECT year, month, count(*) AS row_count, count(DISTINCT day)::INT AS flight_days,
       sum(arr_delay) AS total_arr_delay, ceil(count(*) / 4000000)::INT AS file_count
FROM {SILVER} GROUP BY year, month
"""

CATALOG_REGISTRATION = f"""
SELECT table_name, count(gold_table) AS row_count, column_count, 0::BIGINT AS partition_count
FROM (
    VALUES ('avg_delay_by_airline', 5), ('cancellation_by_airline', 5), ('delay_cause_breakdown', 3),
           ('most_delayed_routes', 5), ('monthly_delay_trend', 5)
) declared(table_name, column_count)
LEFT JOIN ({SILVER_TO_GOLD}) ON gold_table = table_name
GROUP BY table_name, column_count
UNION ALL
SELECT 'silver_flights', count(*), 19, count(DISTINCT (year, month, day)) FROM silver_flights
"""

_SINGLE_DAY_FLIGHTS = (
    f"(SELECT * FROM {SILVER} WHERE year = 2023 AND month = 1 AND day = 1)"
)
_ANSWERS = " UNION ALL BY NAME ".join(
    f"SELECT '{query_name}' AS question, {key} AS group_key, * FROM ({query_sql})"
    for query_name, key, query_sql in [
        ("top_delayed_airlines", "airline", reports.TOP_DELAYED_AIRLINES),
        ("top_cancelling_airlines", "airline", reports.TOP_CANCELLING_AIRLINES),
        ("delay_causes", "delay_cause", reports.DELAY_CAUSE_SHARE),
        ("worst_routes", "origin || '>' || dest", reports.WORST_ROUTES),
        ("worst_months", "month::VARCHAR", reports.WORST_MONTHS),
        ("avg_delay_by_airline", "airline", reports.AVG_DELAY_BY_AIRLINE),
        ("monthly_delay_trend", "month::VARCHAR", reports.MONTHLY_DELAY_TREND),
        ("silver_day", "airline", mean_delays_sql(_SINGLE_DAY_FLIGHTS, "airline")),
    ]
)
CATALOG_ANALYST_SQL = f"""
SELECT question, group_key, rank_no, avg_arr_delay, avg_dep_delay, total_flights, cancellation_rate_pct,
       total_delay_minutes
FROM ({_ANSWERS})
"""

SILVER_DAY_SLICE = f"""
SELECT {", ".join(SILVER_SQL_COLUMNS)} FROM silver_flights WHERE year = 2023 AND month = 1 AND day = 1
"""
