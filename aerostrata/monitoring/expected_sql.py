"""Independent DuckDB SQL reference implementations of this package's queries, used by tests for expected results.

The queries are deliberately naive: they compare runs pairwise, whereas the Spark jobs use a sweep-line algorithm.
"""


def _parse_timestamp_sql(column: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z"
    return f"CASE WHEN regexp_full_match({column}, '{pattern}') THEN try_cast({column} AS TIMESTAMPTZ) END AS {column}"


def _seconds_between_sql(start: str, end: str) -> str:
    return f"(epoch_us({end}) - epoch_us({start})) / 1e6"


def _json_string_sql(column: str, field: str) -> str:
    return f"try(CASE WHEN json_type({column}, '$.{field}') = 'VARCHAR' THEN {column} ->> '$.{field}' END)"


_RUNS = f"""(
    SELECT *, {_seconds_between_sql("start_time", "end_time")} AS duration_seconds
    FROM (
        SELECT * REPLACE ({_parse_timestamp_sql("start_time")}, {_parse_timestamp_sql("end_time")}),
               count(DISTINCT entry_id) OVER (PARTITION BY workflow_name, run_id) AS entries
        FROM run_audit
        QUALIFY row_number() OVER (PARTITION BY workflow_name, run_id ORDER BY event_time DESC, entry_id DESC) = 1
    )
)"""

TRIGGERS = """(
    SELECT DISTINCT event_id, event_time, workflow_name, upload_id, detail.size_bytes AS size_bytes
    FROM upload_events WHERE detail.size_bytes > 0 AND detail.object_key LIKE 'bronze/%.csv'
)"""

RUN_AUDIT_LATEST = f"""
SELECT workflow_name, run_id, status, event_time, start_time, end_time, duration_seconds, input_path,
       output_path, error_message, entries
FROM {_RUNS}
"""

RUN_AUDIT_SUMMARY = f"""
SELECT workflow_name, status, count(*) AS runs,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY workflow_name) AS share_pct,
       count(duration_seconds) AS timed_runs, avg(duration_seconds) AS avg_duration_seconds,
       max(duration_seconds) AS max_duration_seconds
FROM {_RUNS} GROUP BY workflow_name, status
"""

RUN_FAILURE_CAUSES = f"""
SELECT coalesce({_json_string_sql("error_message", "Error")}, 'unreadable') AS error_type,
       coalesce({_json_string_sql("cause", "JobName")}, 'unknown') AS job_name,
       count(*) AS failed_runs, count(DISTINCT workflow_name) AS workflows,
       min(event_time) AS first_seen, max(event_time) AS last_seen
FROM (SELECT *, {_json_string_sql("error_message", "Cause")} AS cause FROM {_RUNS} WHERE status = 'FAILED')
GROUP BY ALL
"""

FAILURE_OUTAGES = f"""
WITH numbered AS (
    SELECT *, count(*) FILTER (status = 'SUCCEEDED')
              OVER (PARTITION BY workflow_name ORDER BY event_time, entry_id) AS successes
    FROM {_RUNS}
), streaks AS (
    SELECT workflow_name, successes, first(run_id ORDER BY event_time, entry_id) AS first_run_id,
           min(event_time) AS began_at, count(*) AS failed_runs
    FROM numbered WHERE status = 'FAILED' GROUP BY ALL
)
SELECT s.workflow_name, first_run_id, began_at, failed_runs, r.event_time AS recovered_at,
       {_seconds_between_sql("began_at", "r.event_time")} AS recovery_seconds
FROM streaks s LEFT JOIN numbered r
ON r.workflow_name = s.workflow_name AND r.status = 'SUCCEEDED' AND r.successes = s.successes + 1
"""

OVERLAPPING_RUNS = f"""
WITH timed AS MATERIALIZED (SELECT * FROM {_RUNS} WHERE end_time > start_time)
SELECT a.workflow_name, a.run_id, a.output_path, count(*) AS overlap_count,
       bool_or(b.status = 'SUCCEEDED' AND b.start_time > a.start_time AND b.end_time < a.end_time) AS overtaken
FROM timed a JOIN timed b
ON a.output_path = b.output_path AND a.start_time < b.end_time AND b.start_time < a.end_time
WHERE a.workflow_name <> b.workflow_name OR a.run_id <> b.run_id
GROUP BY ALL
"""

UPLOAD_TO_GOLD_LATENCY = f"""
SELECT event_id, t.workflow_name, upload_id, run_id, end_time AS published_at,
       {_seconds_between_sql("t.event_time", "end_time")} AS latency_seconds
FROM {TRIGGERS} t
LEFT JOIN (SELECT * FROM {_RUNS} WHERE status = 'SUCCEEDED' AND end_time IS NOT NULL) r
ON r.workflow_name = t.workflow_name AND r.start_time >= t.event_time
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY end_time, run_id) = 1
"""

JOB_ATTEMPT_METRICS = f"""
SELECT job_name, make_timestamp(epoch_us(started_at))::DATE AS start_date, count(*) AS attempts,
       count(*) FILTER (job_state IN ('FAILED', 'TIMEOUT')) AS failures,
       count(*) FILTER (attempt_no > 1) AS retries,
       count(*) FILTER (attempt_no > 1 AND job_state = 'SUCCEEDED') AS rescued, avg(took) AS avg_seconds,
       list(took ORDER BY took NULLS LAST)[(95 * count(took) + 99) // 100] AS p95_seconds
FROM (
    SELECT *, CASE WHEN ended_at >= started_at THEN {_seconds_between_sql("started_at", "ended_at")} END AS took
    FROM job_attempts
)
GROUP BY ALL
"""

SILENT_SUCCESS_RUNS = f"""
SELECT workflow_name, run_id, job_name, attempt_id,
       CASE WHEN attempt_id IS NULL THEN 'no_attempt' WHEN script_bytes = 0 THEN 'empty_script'
            WHEN metrics.rows_written = 0 THEN 'no_rows_written' END AS reason
FROM (
    SELECT workflow_name, run_id, unnest(['bronze_to_silver', 'silver_to_gold']) AS job_name
    FROM {_RUNS} WHERE status = 'SUCCEEDED'
)
LEFT JOIN (
    SELECT DISTINCT ON (workflow_name, run_id, job_name) * FROM job_attempts WHERE job_state = 'SUCCEEDED'
    ORDER BY started_at DESC, attempt_id DESC
) USING (workflow_name, run_id, job_name)
WHERE reason IS NOT NULL
"""

_DATA_FILES = r"""(
    SELECT workflow_name, size_bytes, parts[-4:-2] AS folder,
           parts[-4][6:]::INT AS year, parts[-3][7:]::INT AS month, parts[-2][5:]::INT AS day
    FROM (SELECT *, string_split(object_path, '/') AS parts FROM lake_objects)
    WHERE regexp_matches(object_path, '/silver/flights/year=\d{1,4}/month=\d{1,4}/day=\d{1,4}/[^/]*$')
      AND parts[-1] LIKE '%.parquet' AND parts[-1][1] NOT IN ('.', '_')
)"""

SMALL_FILES_REPORT = f"""
SELECT workflow_name, year, month, count(DISTINCT day)::INT AS day_partitions, count(*) AS files,
       count(*) FILTER (size_bytes < 1048576) AS small_files, count(*) FILTER (size_bytes = 0) AS empty_files,
       sum(size_bytes)::BIGINT AS total_bytes,
       greatest((sum(size_bytes) + 134217727) // 134217728, 1)::BIGINT AS target_files
FROM {_DATA_FILES} GROUP BY ALL
"""

PARTITION_PRUNING_SAVINGS = f"""
SELECT *, 100 * (table_bytes - day_bytes) / nullif(table_bytes, 0) AS day_saving_pct,
       100 * (table_bytes - month_bytes) / nullif(table_bytes, 0) AS month_saving_pct
FROM (
    SELECT DISTINCT workflow_name, year, month, day,
           (sum(size_bytes) OVER (PARTITION BY workflow_name, year, month, day))::BIGINT AS day_bytes,
           (sum(size_bytes) OVER (PARTITION BY workflow_name, year, month))::BIGINT AS month_bytes,
           (sum(size_bytes) OVER (PARTITION BY workflow_name))::BIGINT AS table_bytes
    FROM {_DATA_FILES}
)
"""

SPLIT_PARTITIONS = f"""
SELECT workflow_name, year, month, day, count(DISTINCT folder)::INT AS folders, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM {_DATA_FILES} GROUP BY ALL HAVING folders > 1
"""

STORAGE_INVENTORY = r"""
SELECT workflow_name,
       CASE WHEN object_path LIKE '%/silver/%' THEN 'silver' WHEN object_path LIKE '%/gold/%' THEN 'gold'
            ELSE 'other' END AS layer,
       CASE WHEN regexp_matches(object_path, '/(_temporary/|\.spark-staging-)') THEN 'abandoned'
            WHEN regexp_matches(object_path, '/(_[^/]*)?$') THEN 'marker'
            WHEN object_path LIKE '%.crc' THEN 'checksum'
            WHEN NOT regexp_matches(object_path, '/[^/.][^/]*\.parquet$') THEN 'other'
            WHEN size_bytes = 0 THEN 'empty_data' ELSE 'data' END AS kind,
       count(*) AS objects, sum(size_bytes)::BIGINT AS total_bytes, max(modified_at) AS last_modified_at
FROM lake_objects GROUP BY ALL
"""
