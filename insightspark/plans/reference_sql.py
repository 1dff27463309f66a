"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each constant is a query over the raw tables registered as views under
their names; tests run it in DuckDB and compare with the Spark job.  They
are written directly from the job definitions, as single-node statements,
and are not used by the jobs themselves.
"""

from __future__ import annotations

# Each stored row once, NaN as null.
_PANEL = """
panel AS (
  SELECT row_id, dataset_id, row_index, obs_time, site, area,
         attendances, admissions, long_waits, handover_delays, staff_on_duty,
         CASE WHEN isnan(wait_minutes) THEN NULL ELSE wait_minutes END AS wait_minutes,
         CASE WHEN isnan(within_4h_pct) THEN NULL ELSE within_4h_pct END AS within_4h_pct,
         CASE WHEN isnan(satisfaction) THEN NULL ELSE satisfaction END AS satisfaction,
         note, loaded_at
  FROM (SELECT DISTINCT ON (row_id) * FROM panel_rows)
)"""

_SERIES = _PANEL + """,
cells AS (
  SELECT dataset_id, row_id, row_index, obs_time, metric, value FROM panel
  UNPIVOT (value FOR metric IN (
    attendances, admissions, long_waits, handover_delays, staff_on_duty,
    wait_minutes, within_4h_pct, satisfaction))
),
numbered AS (
  SELECT dataset_id, metric, row_id, obs_time AS ts, CAST(value AS DOUBLE) AS value,
         row_number() OVER (PARTITION BY dataset_id, metric ORDER BY obs_time, row_index, row_id) - 1 AS seq,
         count(*) OVER (PARTITION BY dataset_id, metric) AS n
  FROM cells WHERE obs_time IS NOT NULL AND value IS NOT NULL
),
series AS (SELECT * FROM numbered WHERE n >= 3)"""

METRIC_SERIES_SQL = "WITH " + _SERIES + """
SELECT dataset_id, metric, row_id, seq, ts, value, n FROM series"""

ZSCORE_OUTLIERS_SQL = "WITH " + _SERIES + """,
stats AS (SELECT dataset_id, metric, avg(value) AS mean, stddev_pop(value) AS sigma
          FROM series WHERE n >= 5 GROUP BY ALL)
SELECT s.dataset_id, s.metric, s.seq, s.value,
       CASE WHEN sigma > 0 THEN abs(s.value - mean) / sigma END AS z_score,
       coalesce(CASE WHEN sigma > 0 THEN abs(s.value - mean) / sigma END > 2.5, false) AS z_flag
FROM series s JOIN stats USING (dataset_id, metric)"""

IQR_OUTLIERS_SQL = "WITH " + _SERIES + """,
q AS (SELECT dataset_id, metric,
             quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3
      FROM series WHERE n >= 5 GROUP BY ALL)
SELECT s.dataset_id, s.metric, s.seq, s.value, q1, median, q3,
       (s.value < q1 - 1.5 * (q3 - q1) OR s.value > q3 + 1.5 * (q3 - q1)) AS iqr_flag
FROM series s JOIN q USING (dataset_id, metric)"""

ANOMALY_SUMMARY_SQL = "WITH " + _SERIES + """,
stats AS (SELECT dataset_id, metric, any_value(n) AS n, avg(value) AS mean, stddev_pop(value) AS sigma,
                 quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
          FROM series WHERE n >= 5 GROUP BY ALL),
flagged AS (
  SELECT s.dataset_id, s.metric,
         coalesce(CASE WHEN sigma > 0 THEN abs(s.value - mean) / sigma END > 2.5, false) AS zf,
         (s.value < q1 - 1.5 * (q3 - q1) OR s.value > q3 + 1.5 * (q3 - q1)) AS qf
  FROM series s JOIN stats USING (dataset_id, metric))
SELECT st.dataset_id, st.metric, st.n,
       count(*) FILTER (WHERE zf OR qf) AS anomaly_count,
       count(*) FILTER (WHERE zf AND qf) AS high_confidence,
       100.0 * count(*) FILTER (WHERE zf OR qf) / st.n AS anomaly_rate
FROM stats st JOIN flagged f USING (dataset_id, metric)
GROUP BY st.dataset_id, st.metric, st.n"""

DATASET_SUMMARY_SQL = "WITH " + _PANEL + """,
counts AS (
  SELECT dataset_id, count(*) AS total_rows,
         [count(obs_time), count(site), count(area), count(attendances), count(admissions),
          count(long_waits), count(handover_delays), count(staff_on_duty), count(wait_minutes),
          count(within_4h_pct), count(satisfaction), count(note)] AS nn,
         min(obs_time) AS start_time, max(obs_time) AS end_time
  FROM panel GROUP BY dataset_id)
SELECT dataset_id, total_rows,
       CAST(len(list_filter(nn, lambda x: x > 0)) AS INTEGER) AS total_columns,
       CAST(len(list_filter(nn[4:11], lambda x: x > 0)) AS INTEGER) AS numeric_columns,
       100.0 * list_sum(list_transform(list_filter(nn, lambda x: x > 0), lambda x: total_rows - x))
         / (total_rows * len(list_filter(nn, lambda x: x > 0))) AS missing_pct,
       start_time, end_time,
       CAST(floor(epoch_us(end_time - start_time) / 86400000000.0) AS BIGINT) AS days_span
FROM counts"""

COLUMN_STATS_SQL = "WITH " + _PANEL + """,
cells AS (
  SELECT dataset_id, 'obs_time' AS column_name, strftime(obs_time, '%Y-%m-%d %H:%M:%S.%f') AS text, NULL::DOUBLE AS num FROM panel WHERE obs_time IS NOT NULL
  UNION ALL SELECT dataset_id, 'site', site, NULL FROM panel WHERE site IS NOT NULL
  UNION ALL SELECT dataset_id, 'area', area, NULL FROM panel WHERE area IS NOT NULL
  UNION ALL SELECT dataset_id, 'note', note, NULL FROM panel WHERE note IS NOT NULL
  UNION ALL SELECT dataset_id, metric, CAST(value AS VARCHAR), CAST(value AS DOUBLE)
  FROM panel UNPIVOT (value FOR metric IN (
    attendances, admissions, long_waits, handover_delays, staff_on_duty,
    wait_minutes, within_4h_pct, satisfaction))),
rows AS (SELECT dataset_id, count(*) AS n FROM panel GROUP BY dataset_id)
SELECT c.dataset_id, column_name, any_value(r.n) - count(*) AS null_count,
       count(DISTINCT text) AS unique_count, min(num) AS min_value, max(num) AS max_value, avg(num) AS mean_value
FROM cells c JOIN rows r USING (dataset_id)
GROUP BY c.dataset_id, column_name"""

CORRELATION_MATRIX_SQL = "WITH " + _PANEL + """,
cols AS (SELECT * FROM (VALUES
  (1, 'attendances'), (2, 'admissions'), (3, 'long_waits'), (4, 'handover_delays'),
  (5, 'staff_on_duty'), (6, 'wait_minutes'), (7, 'within_4h_pct'), (8, 'satisfaction')) t(pos, name)),
cells AS (
  SELECT row_id, dataset_id, metric, CAST(value AS DOUBLE) AS value FROM panel
  UNPIVOT (value FOR metric IN (
    attendances, admissions, long_waits, handover_delays, staff_on_duty,
    wait_minutes, within_4h_pct, satisfaction))),
present AS (SELECT DISTINCT dataset_id, metric FROM cells),
pairs AS (
  SELECT p1.dataset_id, c1.name AS column_1, c2.name AS column_2
  FROM present p1 JOIN cols c1 ON p1.metric = c1.name
  JOIN present p2 ON p1.dataset_id = p2.dataset_id
  JOIN cols c2 ON p2.metric = c2.name AND c1.pos < c2.pos),
joined AS (
  SELECT a.dataset_id, a.metric AS column_1, b.metric AS column_2, a.value AS x, b.value AS y
  FROM cells a JOIN cells b ON a.row_id = b.row_id AND a.dataset_id = b.dataset_id),
stats AS (
  SELECT dataset_id, column_1, column_2, count(*) AS n,
         min(x) = max(x) OR min(y) = max(y) AS flat, corr(y, x) AS r
  FROM joined GROUP BY ALL)
SELECT p.dataset_id, p.column_1, p.column_2, coalesce(s.n, 0) AS pairs,
       CASE WHEN s.n >= 2 AND NOT s.flat THEN s.r END AS r
FROM pairs p LEFT JOIN stats s USING (dataset_id, column_1, column_2)"""

ROW_PREVIEW_SQL = """
SELECT dataset_id, CAST(position AS INTEGER) AS position, row_id, row_index, obs_time, site, area,
       attendances, admissions, long_waits, handover_delays, staff_on_duty,
       wait_minutes, within_4h_pct, satisfaction, note, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY dataset_id ORDER BY row_index, row_id) AS position
      FROM (SELECT DISTINCT ON (row_id) * FROM panel_rows))
WHERE position <= 100"""

EFFECTIVE_LIMITS_SQL = """
SELECT client_id, role_used,
       CAST(coalesce(requests_per_minute, CASE role_used WHEN 'admin' THEN 600 WHEN 'analyst' THEN 180 ELSE 60 END) AS INTEGER) AS requests_per_minute,
       CAST(coalesce(daily_requests_limit, CASE role_used WHEN 'admin' THEN 200000 WHEN 'analyst' THEN 50000 ELSE 10000 END) AS BIGINT) AS daily_requests_limit,
       CAST(coalesce(daily_upload_bytes_limit, CASE role_used WHEN 'admin' THEN 2147483648 WHEN 'analyst' THEN 524288000 ELSE 104857600 END) AS BIGINT) AS daily_upload_bytes_limit,
       CAST(coalesce(daily_analysis_jobs_limit, CASE role_used WHEN 'admin' THEN 5000 WHEN 'analyst' THEN 1000 ELSE 100 END) AS BIGINT) AS daily_analysis_jobs_limit
FROM (SELECT *, CASE WHEN role IN ('admin', 'analyst') THEN role ELSE 'viewer' END AS role_used FROM api_clients)"""

_EVENTS = "events AS (SELECT DISTINCT ON (event_id) * FROM api_requests)"

DAILY_USAGE_SQL = "WITH " + _EVENTS + """
SELECT client_id, CAST(ts AS DATE) AS usage_date,
       count(*) FILTER (WHERE kind IN ('request', 'upload', 'analysis_started')) AS requests,
       CAST(coalesce(sum(greatest(coalesce(bytes, 0), 0)) FILTER (WHERE kind = 'upload' AND status BETWEEN 200 AND 299), 0) AS BIGINT) AS upload_bytes,
       count(*) FILTER (WHERE kind = 'analysis_started' AND status BETWEEN 200 AND 299) AS analysis_jobs
FROM events GROUP BY ALL"""

REQUEST_METRICS_SQL = "WITH " + _EVENTS + """
SELECT count(*) FILTER (WHERE kind IN ('request', 'upload', 'analysis_started')) AS requests_total,
       count(*) FILTER (WHERE kind IN ('request', 'upload', 'analysis_started') AND status BETWEEN 400 AND 499) AS requests_4xx,
       count(*) FILTER (WHERE kind IN ('request', 'upload', 'analysis_started') AND status >= 500) AS requests_5xx,
       count(*) FILTER (WHERE kind = 'upload' AND status BETWEEN 200 AND 299) AS uploads_total,
       CAST(coalesce(sum(greatest(coalesce(bytes, 0), 0)) FILTER (WHERE kind = 'upload' AND status BETWEEN 200 AND 299), 0) AS BIGINT) AS upload_bytes_total,
       count(*) FILTER (WHERE kind = 'analysis_started' AND status BETWEEN 200 AND 299) AS jobs_started,
       count(*) FILTER (WHERE kind = 'analysis_completed') AS jobs_completed,
       count(*) FILTER (WHERE kind = 'analysis_failed') AS jobs_failed,
       CAST(least(count(*) FILTER (WHERE kind IN ('request', 'upload', 'analysis_started') AND status >= 500), 50) AS INTEGER) AS recent_errors_count
FROM events"""

RECENT_ERRORS_SQL = "WITH " + _EVENTS + """
SELECT CAST(rank AS INTEGER) AS rank, event_id, ts, client_id, route, status
FROM (SELECT *, row_number() OVER (ORDER BY ts DESC, event_id DESC) AS rank
      FROM events WHERE kind IN ('request', 'upload', 'analysis_started') AND status >= 500)
WHERE rank <= 50"""

ANALYSIS_JOB_COUNTS_SQL = "WITH " + _EVENTS + """
SELECT dataset_id, CAST(ts AS DATE) AS usage_date,
       count(*) FILTER (WHERE kind = 'analysis_started' AND status BETWEEN 200 AND 299) AS started,
       count(*) FILTER (WHERE kind = 'analysis_completed') AS completed,
       count(*) FILTER (WHERE kind = 'analysis_failed') AS failed
FROM events
WHERE dataset_id IS NOT NULL
  AND ((kind = 'analysis_started' AND status BETWEEN 200 AND 299) OR kind IN ('analysis_completed', 'analysis_failed'))
GROUP BY ALL"""

CONVERSATION_TAIL_SQL = """
WITH m AS (
  SELECT *, coalesce(role, 'user') AS r,
         row_number() OVER (PARTITION BY session_id ORDER BY turn, sent_at, message_id) AS k
  FROM (SELECT DISTINCT ON (message_id) * FROM chat_messages)),
q AS (SELECT session_id, max(k) AS qk FROM m WHERE r = 'user' GROUP BY session_id)
SELECT m.session_id, m.dataset_id, m.message_id AS question_id,
       substring(trim(m.content, E' \\t\\n\\r\\x0b\\x0c'), 1, 1000) AS question_text,
       coalesce((SELECT list({'role': h.r, 'content': substring(h.content, 1, 500)} ORDER BY h.k)
                 FROM m h WHERE h.session_id = m.session_id AND h.k < q.qk AND h.k >= q.qk - 5), []) AS history
FROM m JOIN q ON m.session_id = q.session_id AND m.k = q.qk"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "metric_series": METRIC_SERIES_SQL,
    "zscore_outliers": ZSCORE_OUTLIERS_SQL,
    "iqr_outliers": IQR_OUTLIERS_SQL,
    "anomaly_summary": ANOMALY_SUMMARY_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "column_stats": COLUMN_STATS_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "row_preview": ROW_PREVIEW_SQL,
    "effective_limits": EFFECTIVE_LIMITS_SQL,
    "daily_usage": DAILY_USAGE_SQL,
    "request_metrics": REQUEST_METRICS_SQL,
    "recent_errors": RECENT_ERRORS_SQL,
    "analysis_job_counts": ANALYSIS_JOB_COUNTS_SQL,
}
