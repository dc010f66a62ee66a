"""What each exact query of this package returns, stated independently in DuckDB SQL for tests to compare with.

The statements are deliberately naive: they list pairs and recurse, where the jobs count and jump.
"""

from aerostrata.operators.expected_sql import SILVER, round_sql
from aerostrata.schema import DELAY_CAUSES


def _minute_of_day_sql(clock: str) -> str:
    valid = f"{clock} BETWEEN 0 AND 2359 AND {clock} = floor({clock}) AND {clock} % 100 < 60"
    return f"CASE WHEN {valid} THEN {clock}::INT // 100 * 60 + {clock}::INT % 100 END"


_SCHEDULED_FLIGHTS = f"""(
    SELECT *, {_minute_of_day_sql("crs_dep_time")} AS leaves, {_minute_of_day_sql("crs_arr_time")} AS lands
    FROM {SILVER} WHERE leaves IS NOT NULL AND lands IS NOT NULL
)"""

DASHBOARD_CUBE = f"""
SELECT grouping(airline, origin, month)::INT AS grouping_level, airline, origin, month,
       count(*) AS total_flights, count(DISTINCT (origin, dest)) AS routes,
       count(*) FILTER (cancelled = 1) AS cancelled_flights,
       avg(arr_delay) AS avg_arr_delay, avg(dep_delay) AS avg_dep_delay
FROM {SILVER} GROUP BY CUBE (airline, origin, month) HAVING count(*) > 0
"""

AIRLINE_MONTHLY_SCORECARD = f"""
WITH monthly AS MATERIALIZED (
    SELECT airline, year, month, count(*) AS total_flights, count(arr_delay) AS arrivals,
           count(*) FILTER (arr_delay < 15) AS on_time, 100 * on_time / nullif(arrivals, 0) AS on_time_pct,
           avg(arr_delay) AS avg_arr_delay
    FROM {SILVER} GROUP BY airline, year, month
)
SELECT *,
       CASE WHEN arrivals > 0 THEN (
           SELECT 1 + count(*) FROM monthly WHERE year = m.year AND month = m.month AND on_time_pct > m.on_time_pct
       )::INT END AS rank_no,
       (SELECT on_time_pct FROM monthly
        WHERE airline = m.airline AND year * 12 + month = m.year * 12 + m.month - 1) AS prev_month_pct,
       (SELECT on_time_pct FROM monthly
        WHERE airline = m.airline AND year = m.year - 1 AND month = m.month) AS prev_year_pct
FROM monthly m
"""

ROLLING_AIRLINE_DELAY = f"""
SELECT airline, d.fl_date, count(*) FILTER (f.fl_date = d.fl_date) AS flights,
       count(*) FILTER (f.fl_date > d.fl_date - 7) AS flights_7d, count(*) AS flights_28d,
       avg(arr_delay) FILTER (f.fl_date > d.fl_date - 7) AS avg_arr_delay_7d, avg(arr_delay) AS avg_arr_delay_28d,
       100 * count(*) FILTER (cancelled = 1) / count(*) AS cancelled_pct_28d
FROM (SELECT DISTINCT airline, fl_date FROM silver_flights) d JOIN {SILVER} f USING (airline)
WHERE f.fl_date BETWEEN d.fl_date - 27 AND d.fl_date GROUP BY airline, d.fl_date
"""

IN_AIR_RECOVERY = f"""
SELECT airline,
       CASE WHEN distance < 500 THEN 'short' WHEN distance < 1500 THEN 'medium' ELSE 'long' END AS distance_band,
       count(*) AS late_departures, count(*) FILTER (dep_delay > arr_delay) AS recovered_flights,
       count(*) FILTER (arr_delay < 15) AS arrived_on_time, avg(dep_delay - arr_delay) AS avg_recovery,
       median(dep_delay - arr_delay) AS median_recovery
FROM {SILVER}
WHERE cancelled = 0 AND diverted = 0 AND dep_delay >= 15 AND arr_delay IS NOT NULL AND distance IS NOT NULL
GROUP BY ALL
"""

ROUTE_ADJUSTED_AIRLINE_DELAY = f"""
WITH arrived AS MATERIALIZED (SELECT airline, origin, dest, arr_delay FROM {SILVER} WHERE arr_delay IS NOT NULL)
SELECT airline, count(*) AS arrivals, count(benchmark) AS compared_flights,
       avg(arr_delay) FILTER (benchmark IS NOT NULL) AS avg_arr_delay, avg(benchmark) AS avg_benchmark,
       avg(arr_delay - benchmark) AS excess_delay
FROM (
    SELECT *, (SELECT avg(arr_delay) FROM arrived
               WHERE origin = f.origin AND dest = f.dest AND airline <> f.airline) AS benchmark
    FROM arrived f
)
GROUP BY airline
"""

WORST_ROUTES_PER_AIRLINE = f"""
SELECT airline, row_number() OVER (PARTITION BY airline ORDER BY avg_arr_delay DESC, origin, dest)::INT AS rank_no,
       * EXCLUDE (airline)
FROM (
    SELECT airline, origin, dest, count(*) AS total_flights, {round_sql("avg(arr_delay)")} AS avg_arr_delay,
           list(arr_delay ORDER BY arr_delay NULLS LAST)[(count(arr_delay) + 1) // 2] AS median_arr_delay,
           list(arr_delay ORDER BY arr_delay NULLS LAST)[(9 * count(arr_delay) + 9) // 10] AS p90_arr_delay
    FROM {SILVER} GROUP BY airline, origin, dest HAVING count(*) >= 10 AND count(arr_delay) > 0
)
QUALIFY rank_no <= 5
"""

AIRPORT_HOURLY_DELAY = f"""
SELECT origin, isodow(fl_date)::INT AS weekday, coalesce({_minute_of_day_sql("crs_dep_time")} // 60, -1) AS dep_hour,
       count(*) AS departures, count(*) FILTER (cancelled = 1) AS cancelled_flights,
       count(*) FILTER (dep_delay >= 15) AS delayed_flights,
       avg(dep_delay) AS avg_dep_delay, avg(taxi_out) AS avg_taxi_out
FROM {SILVER} GROUP BY ALL
"""

AIRPORT_CAUSE_MIX = f"""
SELECT origin, year, month, delay_cause, count(*) AS flights, sum(lost) AS delay_minutes,
       100 * sum(lost) / sum(sum(lost)) OVER (PARTITION BY origin, year, month) AS share_pct,
       row_number() OVER (PARTITION BY origin, year, month ORDER BY sum(lost) DESC, delay_cause) = 1 AS is_leading
FROM (
    SELECT origin, year, month, unnest({list(DELAY_CAUSES.values())}) AS delay_cause,
           unnest([{", ".join(DELAY_CAUSES)}]) AS lost
    FROM {SILVER}
)
WHERE lost > 0 GROUP BY origin, year, month, delay_cause
"""

AIRPORT_DISRUPTION_EPISODES = f"""
WITH disrupted AS (
    SELECT origin, fl_date, count(*) AS flights, count(*) FILTER (cancelled = 1 OR dep_delay >= 15) AS hits,
           count(*) FILTER (cancelled = 1) AS cancellations, sum(delay_due_weather) AS weather,
           fl_date - lag(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) AS step
    FROM {SILVER} GROUP BY origin, fl_date HAVING flights >= 3 AND hits >= flights / 2
)
SELECT origin, min(fl_date) AS start_date, max(fl_date) AS end_date, count(*)::INT AS episode_days,
       sum(flights)::BIGINT AS flights, sum(hits)::BIGINT AS hit_flights,
       sum(cancellations)::BIGINT AS cancelled_flights, coalesce(sum(weather), 0) AS weather_minutes
FROM (SELECT *, count(*) FILTER (step > 1) OVER (PARTITION BY origin ORDER BY fl_date) AS episode FROM disrupted)
GROUP BY origin, episode
"""

MISSED_CONNECTIONS = f"""
WITH flights AS MATERIALIZED {_SCHEDULED_FLIGHTS}
SELECT i.dest AS airport, i.airline, count(*) AS connections,
       count(*) FILTER (
           i.cancelled = 1 OR o.cancelled = 1 OR i.diverted = 1
           OR o.leaves - i.lands + coalesce(o.dep_delay, 0) - coalesce(i.arr_delay, 0) < 30
       ) AS missed,
       100 * missed / connections AS missed_pct
FROM flights i JOIN flights o ON o.airline = i.airline AND o.fl_date = i.fl_date AND o.origin = i.dest
WHERE i.lands >= i.leaves AND o.dest <> i.origin AND o.leaves - i.lands BETWEEN 45 AND 180
GROUP BY i.dest, i.airline
"""

SAME_DAY_EARLIEST_ARRIVAL = f"""
WITH RECURSIVE
busiest AS (SELECT origin FROM silver_flights GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1),
usable AS MATERIALIZED (
    SELECT fl_date, origin, dest, leaves + dep_delay AS left_at, lands + arr_delay AS landed_at
    FROM {_SCHEDULED_FLIGHTS}
    WHERE cancelled = 0 AND diverted = 0 AND lands > leaves AND dep_delay + arr_delay IS NOT NULL
),
journeys(fl_date, airport, landed_at, legs) USING KEY (fl_date, airport, landed_at) AS (
    SELECT DISTINCT fl_date, dest, landed_at, 1 FROM usable SEMI JOIN busiest USING (origin)
    UNION ALL
    SELECT DISTINCT f.fl_date, f.dest, f.landed_at, j.legs + 1
    FROM journeys j JOIN usable f ON f.fl_date = j.fl_date AND f.origin = j.airport AND f.left_at >= j.landed_at + 30
    ANTI JOIN recurring.journeys seen
    ON seen.fl_date = f.fl_date AND seen.airport = f.dest AND seen.landed_at = f.landed_at
)
SELECT fl_date, airport, min(landed_at) AS earliest_minute, min(legs) AS fewest_legs
FROM journeys WHERE airport NOT IN (SELECT origin FROM busiest) GROUP BY ALL
"""

_LARGEST_CAUSE = " ".join(
    f"WHEN {column} > 0 AND {column} = greatest({', '.join(DELAY_CAUSES)}) THEN '{label}'"
    for column, label in DELAY_CAUSES.items()
)

LATE_AIRCRAFT_CHAINS = f"""
WITH RECURSIVE
legs AS MATERIALIZED (
    SELECT *, row_number() OVER () AS leg, CASE {_LARGEST_CAUSE} ELSE 'None' END AS cause FROM {SILVER}
),
parents AS MATERIALIZED (
    SELECT c.leg, first(p.leg ORDER BY p.crs_dep_time DESC, p.origin) AS parent
    FROM legs c JOIN legs p USING (fl_date, airline, fl_number)
    WHERE c.delay_due_late_aircraft > 0 AND p.dest = c.origin AND p.arr_delay > 0
      AND p.crs_dep_time < c.crs_dep_time
    GROUP BY c.leg
),
ancestors(leg, ancestor, depth) AS (
    SELECT leg, parent, 1 FROM parents
    UNION ALL
    SELECT a.leg, p.parent, depth + 1 FROM ancestors a JOIN parents p ON p.leg = a.ancestor
)
SELECT c.fl_date, c.airline, c.fl_number, c.origin, c.dest, c.delay_due_late_aircraft::FLOAT AS inherited_minutes,
       depth, r.origin AS root_origin, r.dest AS root_dest, r.cause AS root_cause
FROM ancestors a JOIN legs c ON c.leg = a.leg JOIN legs r ON r.leg = a.ancestor
WHERE a.ancestor NOT IN (SELECT leg FROM parents)
"""

CANCELLATION_REASONS = """
WITH totals AS (
    SELECT airline, count(*) AS flights, count(*) FILTER (cancelled = 1) AS cancellations
    FROM silver_flights GROUP BY airline
)
SELECT airline,
       CASE cancellation_code WHEN 'A' THEN 'Carrier' WHEN 'B' THEN 'Weather' WHEN 'C' THEN 'NAS'
            WHEN 'D' THEN 'Security' ELSE 'Unstated' END AS reason,
       count(*) AS cancelled_flights, 100 * count(*) / any_value(flights) AS pct_of_flights,
       100 * count(*) / any_value(cancellations) AS pct_of_cancellations
FROM silver_flights JOIN totals USING (airline) WHERE cancelled = 1 GROUP BY ALL
"""
