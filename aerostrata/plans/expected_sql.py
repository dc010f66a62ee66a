"""Independent DuckDB SQL versions of this package's queries, used to compute expected results in tests."""

from aerostrata.operators.expected_sql import (
    KEY_COLUMNS,
    SILVER,
    cleaned_sql,
    finite_values_sql,
    round_sql,
)
from aerostrata.schema import DELAY_CAUSES, FLIGHT_FIELDS, REQUIRED_FIELDS

_AVG_ARR_DELAY = f"{round_sql('avg(arr_delay)')} AS avg_arr_delay"
_AVG_DEP_DELAY = f"{round_sql('avg(dep_delay)')} AS avg_dep_delay"


def mean_delays_sql(flights: str, keys: str) -> str:
    return f"SELECT {keys}, {_AVG_ARR_DELAY}, {_AVG_DEP_DELAY}, count(*) AS total_flights FROM {flights} GROUP BY {keys}"


def _cancellations_sql(flights: str) -> str:
    return f"""
    SELECT airline, count(*) AS total_flights, sum(cancelled) AS total_cancelled,
           {round_sql("100 * sum(cancelled) / count(*)")} AS cancellation_rate_pct
    FROM {flights} GROUP BY airline
    """


def _delay_causes_sql(flights: str) -> str:
    totals = ", ".join(round_sql(f"sum({column})", 0) for column in DELAY_CAUSES)
    return f"""
    SELECT unnest({list(DELAY_CAUSES.values())}) AS delay_cause, unnest([{totals}]) AS total_delay_minutes
    FROM {flights}
    """


def _delayed_routes_sql(flights: str) -> str:
    return f"""
    SELECT origin, dest, {_AVG_ARR_DELAY}, count(*) AS total_flights FROM {flights}
    GROUP BY origin, dest HAVING count(*) >= 10 ORDER BY avg_arr_delay DESC NULLS LAST, origin, dest LIMIT 20
    """


def stacked_gold_sql(source: str) -> str:
    return f"""
    WITH flights AS MATERIALIZED {finite_values_sql(source)}
    SELECT gold_table, group_key, avg_arr_delay, avg_dep_delay, total_flights, total_cancelled,
           cancellation_rate_pct, total_delay_minutes
    FROM (
        SELECT 'avg_delay_by_airline' AS gold_table, airline AS group_key, *
        FROM ({mean_delays_sql("flights", "airline")})
        UNION ALL BY NAME
        SELECT 'cancellation_by_airline' AS gold_table, airline AS group_key, * FROM ({_cancellations_sql("flights")})
        UNION ALL BY NAME
        SELECT 'delay_cause_breakdown' AS gold_table, delay_cause AS group_key, * FROM ({_delay_causes_sql("flights")})
        UNION ALL BY NAME
        SELECT 'most_delayed_routes' AS gold_table, origin || '>' || dest AS group_key, * FROM ({_delayed_routes_sql("flights")})
        UNION ALL BY NAME
        SELECT 'monthly_delay_trend' AS gold_table, month::VARCHAR AS group_key, *
        FROM ({mean_delays_sql("flights", "month")})
    )
    """


def _ranked_sql(table: str, columns: str, order: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order})::INT AS rank_no, {columns} FROM ({table})"


AVG_DELAY_BY_AIRLINE = mean_delays_sql(SILVER, "airline")
CANCELLATION_BY_AIRLINE = _cancellations_sql(SILVER)
DELAY_CAUSE_BREAKDOWN = _delay_causes_sql(SILVER)
MOST_DELAYED_ROUTES = _delayed_routes_sql(SILVER)
MONTHLY_DELAY_TREND = mean_delays_sql(SILVER, "month")
YEAR_MONTH_DELAY_TREND = mean_delays_sql(SILVER, "year, month")

OVERALL_DELAY_KPI = f"""
SELECT count(*) AS total_flights, count(dep_delay) AS dep_delay_flights,
       count(arr_delay) AS arr_delay_flights, {_AVG_DEP_DELAY}, {_AVG_ARR_DELAY}
FROM {SILVER}
"""

TOP_DELAYED_AIRLINES = f"""
{_ranked_sql(AVG_DELAY_BY_AIRLINE, "airline, avg_arr_delay, total_flights", "avg_arr_delay DESC, airline")}
QUALIFY rank_no <= 5
"""

TOP_CANCELLING_AIRLINES = f"""
SELECT row_number() OVER (ORDER BY cancellation_rate_pct DESC, airline)::INT AS rank_no,
       airline, cancellation_rate_pct, total_flights
FROM ({CANCELLATION_BY_AIRLINE}) QUALIFY rank_no <= 5
"""

DELAY_CAUSE_SHARE = _ranked_sql(
    DELAY_CAUSE_BREAKDOWN,
    f"*, {round_sql('100 * total_delay_minutes / nullif(sum(total_delay_minutes) OVER (), 0)')} AS share_pct",
    "total_delay_minutes DESC, delay_cause",
)

WORST_ROUTES = f"{_ranked_sql(MOST_DELAYED_ROUTES, '*', 'avg_arr_delay DESC, origin, dest')} QUALIFY rank_no <= 5"

WORST_MONTHS = _ranked_sql(MONTHLY_DELAY_TREND, "*", "avg_arr_delay DESC, month")

DASHBOARD_HEADLINES = f"""
SELECT headline, subject, figure
FROM (
    SELECT rank_no, 'most_delayed_airline', airline, avg_arr_delay FROM ({TOP_DELAYED_AIRLINES})
    UNION ALL
    SELECT rank_no, 'highest_cancellation_rate', airline, cancellation_rate_pct FROM ({TOP_CANCELLING_AIRLINES})
    UNION ALL
    SELECT rank_no, 'top_delay_cause', delay_cause, share_pct FROM ({DELAY_CAUSE_SHARE})
    UNION ALL
    SELECT rank_no, 'worst_month', month::VARCHAR, avg_arr_delay FROM ({WORST_MONTHS})
    UNION ALL
    SELECT rank_no, 'most_delayed_route', origin || '>' || dest, avg_arr_delay FROM ({WORST_ROUTES})
) leaders(rank_no, headline, subject, figure)
WHERE rank_no = 1
"""


def _split_csv_line_sql(line: str) -> str:
    return f"""[
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""


_FILES = rf"""(
    SELECT *, CASE WHEN lines[1] = '' THEN [] ELSE [lower(trim(name)) FOR name IN {_split_csv_line_sql("lines[1]")}] END AS names
    FROM (
        SELECT upload_id, object_key,
               regexp_split_to_array(regexp_replace(body, '^\x{{FEFF}}', ''), '\r?\n') AS lines
        FROM csv_drops
    )
)"""

_FIELDS_BY_HEADER = ", ".join(
    f"nullif(fields[list_position(names, '{name}')], '') AS {name}"
    for name in FLIGHT_FIELDS
)

CSV_DROP_SCAN = rf"""
SELECT upload_id, line_no::INT AS line_no,
       try_strptime(regexp_extract(object_key, '(^|/)(year=\d+/month=\d+/day=\d+)/', 2),
                    'year=%Y/month=%m/day=%d')::DATE AS ingest_date,
       len(fields)::INT AS field_count, {_FIELDS_BY_HEADER}
FROM (
    SELECT *, {_split_csv_line_sql("line")} AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM {_FILES})
    WHERE line_no > 1 AND line <> ''
)
"""


def _join_names_sql(names: str) -> str:
    return f"coalesce(array_to_string(list_sort(list_distinct({names})), ','), '')"


CSV_HEADER_DRIFT = f"""
SELECT upload_id, len(names)::INT AS column_count,
       {_join_names_sql("[name FOR name IN expected IF NOT list_contains(names, name)]")} AS missing_columns,
       {_join_names_sql("[name FOR name IN names IF NOT list_contains(expected, name)]")} AS extra_columns,
       {_join_names_sql("repeated")} AS repeated_columns,
       places <> list_sort(places) AS reordered,
       len(repeated) = 0 AND list_has_all(names, {list(REQUIRED_FIELDS)}) AS loadable
FROM (
    SELECT *, [name FOR name IN names IF len([other FOR other IN names IF other = name]) > 1] AS repeated,
           [list_position(names, name) FOR name IN expected IF list_contains(names, name)] AS places
    FROM (SELECT upload_id, names, {list(FLIGHT_FIELDS)} AS expected FROM {_FILES})
)
"""

CSV_DROP_VALIDATION = f"""
WITH records AS MATERIALIZED ({CSV_DROP_SCAN}),
     headers AS MATERIALIZED ({CSV_HEADER_DRIFT}),
     kept AS (
         SELECT * FROM {cleaned_sql("records")} WHERE upload_id IN (SELECT upload_id FROM headers WHERE loadable)
         QUALIFY row_number() OVER (PARTITION BY upload_id, {KEY_COLUMNS} ORDER BY line_no) = 1
     )
SELECT * EXCLUDE (loadable),
       CASE WHEN records = 0 THEN 'empty' WHEN NOT loadable THEN 'bad_header'
            WHEN kept_rows = 0 THEN 'no_valid_rows' WHEN negative_distance > 0 THEN 'failed'
            WHEN cancelled_with_air_time > 0 THEN 'warned' ELSE 'passed' END AS verdict
FROM (
    SELECT h.upload_id, loadable,
           (SELECT count(*) FROM records r WHERE r.upload_id = h.upload_id) AS records,
           count(line_no) AS kept_rows,
           count(*) FILTER (distance < 0) AS negative_distance,
           count(*) FILTER (cancelled = 1 AND air_time > 0) AS cancelled_with_air_time
    FROM headers h LEFT JOIN kept USING (upload_id) GROUP BY h.upload_id, loadable
)
"""
