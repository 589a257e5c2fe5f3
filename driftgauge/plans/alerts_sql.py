"""DuckDB SQL reference implementations of the alert queries."""

from driftgauge.plans.shared_sql import CURRENT_RUNS, psi_status

DRIFT_ALERTS = f"""
SELECT monitor_id, week, {psi_status('max_psi')} AS severity, max_psi AS value,
       (CASE WHEN max_psi >= 0.2 THEN 0.2 ELSE 0.1 END)::DOUBLE AS threshold
FROM {CURRENT_RUNS} WHERE max_psi >= 0.1"""

PERFORMANCE_ALERTS = f"""
SELECT monitor_id, week, 'CRITICAL' AS severity, f1 AS value, 0.8::DOUBLE AS threshold
FROM {CURRENT_RUNS} WHERE f1 < 0.8"""

DUE_ALERTS = f"""
SELECT *, 'data_drift' AS alert_type FROM ({DRIFT_ALERTS})
UNION ALL SELECT *, 'performance_degradation' FROM ({PERFORMANCE_ALERTS})"""

SCAN_ALERT_LOG = r"""
WITH checked AS (
    SELECT *, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{')
                   THEN line_text END AS body
    FROM alert_lines WHERE regexp_matches(line_text, '\S')),
fields AS (
    SELECT *, json_extract_string(body, ['severity', 'type', 'message', 'action', 'timestamp']) AS f
    FROM checked)
SELECT line_id, monitor_id, body IS NOT NULL AS is_valid, f[1] AS severity, f[2] AS alert_type,
       f[3] AS message, f[4] AS action,
       CASE WHEN regexp_full_match(f[5], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            THEN try_cast(f[5] AS TIMESTAMP) END AS raised_at,
       try_cast(regexp_extract(f[3], '^Week (\d{1,9}):', 1) AS INT) AS week
FROM fields"""

COMPACT_ALERT_LOG = f"""
SELECT monitor_id, week, alert_type, count(*) AS n_lines, max(line_id) AS last_line_id,
       last(severity ORDER BY line_id) AS severity, last(message ORDER BY line_id) AS message,
       min(raised_at) AS first_raised_at, max(raised_at) AS last_raised_at
FROM ({SCAN_ALERT_LOG}) WHERE week IS NOT NULL AND alert_type IS NOT NULL GROUP BY ALL"""

RECONCILE_ALERT_LOG = f"""
SELECT monitor_id, week, alert_type, due.severity AS due_severity,
       logged.severity AS logged_severity,
       CASE WHEN n_lines IS NULL THEN 'not_logged' WHEN run_id IS NULL THEN 'no_result'
            WHEN due.severity IS NULL THEN 'not_due'
            WHEN due.severity = logged.severity THEN 'match'
            ELSE 'severity_differs' END AS finding
FROM ({DUE_ALERTS}) due FULL JOIN ({COMPACT_ALERT_LOG}) logged USING (monitor_id, week, alert_type)
LEFT JOIN {CURRENT_RUNS} USING (monitor_id, week)"""
