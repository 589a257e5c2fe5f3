"""DuckDB SQL reference queries for weekly monitoring results."""

from driftgauge.plans import shared_sql as sql
from driftgauge.plans.drift_sql import TOP_DRIFTED
from driftgauge.plans.shared_sql import finite_or_null, psi, quality, results

_WEEKLY_RESULTS = results(psi(), quality())

MONITORING_RESULTS = (
    f"SELECT week, f1, pr_auc, max_psi, n_drifted, alert_status FROM {_WEEKLY_RESULTS}"
)

RUN_METRICS = f"""
SELECT printf('monitoring_week_%02d', week) AS run_name, week AS step, metric, value
FROM (SELECT week,
             unnest(['f1_score', 'pr_auc', 'max_psi', 'n_drifted_features', 'alert_fired'])
                 AS metric,
             unnest([f1, pr_auc, max_psi, n_drifted, (alert_status <> 'OK')::INT]) AS value
      FROM {_WEEKLY_RESULTS}
      UNION ALL SELECT week, 'psi_' || feature, psi FROM ({TOP_DRIFTED}))"""

REGISTRY_RESULTS = f"""
WITH traffic AS (
    SELECT * FROM (SELECT * EXCLUDE (score) FROM batch_rows)
    JOIN (SELECT DISTINCT * FROM shadow_scores) USING (txn_id)),
models AS (
    SELECT model_id, features, coalesce({finite_or_null('psi_warning')}, 0.1) AS warning,
           coalesce({finite_or_null('psi_critical')}, 0.2) AS critical,
           coalesce({finite_or_null('f1_floor')}, 0.8) AS lowest_f1
    FROM model_registry),
drift AS (
    SELECT model_id, week, warning, critical, lowest_f1, max(n_rows) AS n_rows,
           coalesce(max(psi) FILTER (list_contains(features, feature)), 0) AS max_psi,
           count(*) FILTER (list_contains(features, feature) AND psi > warning) AS n_drifted
    FROM {psi('traffic', 'model_id, week')} JOIN models USING (model_id) GROUP BY ALL)
SELECT model_id, week, n_rows, f1, pr_auc, max_psi, n_drifted,
       CASE WHEN max_psi >= critical OR f1 < lowest_f1 THEN 'CRITICAL'
            WHEN max_psi >= warning THEN 'WARNING' ELSE 'OK' END AS alert_status
FROM drift JOIN {quality('traffic', 'model_id, week')} USING (model_id, week)"""

_CHANNEL_WEEK = "channel, week"
_CHANNEL_PSI = psi("production", _CHANNEL_WEEK, "known", "channel")

CHANNEL_RESULTS = f"""
WITH known AS (SELECT * REPLACE ({sql.CHANNEL} AS channel) FROM baseline_rows),
production AS (SELECT * REPLACE ({sql.CHANNEL} AS channel) FROM batch_rows)
SELECT channel, week, n_rows, coalesce(n_known, 0) AS n_baseline_rows, f1, pr_auc, max_psi,
       n_drifted, alert_status
FROM {results(_CHANNEL_PSI, quality('production', _CHANNEL_WEEK), _CHANNEL_WEEK)}
LEFT JOIN (SELECT channel, count(*) AS n_known FROM known GROUP BY channel) USING (channel)"""

VOLUME_CHECK = """
WITH sizes AS (SELECT week, count(*) AS n FROM batch_rows GROUP BY week),
calendar AS (
    SELECT unnest(generate_series(min(week), max(week)))::INT AS week, median(n) AS median_rows
    FROM sizes)
SELECT week, coalesce(n, 0) AS n_rows, median_rows,
       CASE WHEN n IS NULL THEN 'absent' WHEN n < median_rows / 2 THEN 'low' ELSE 'ok' END AS flag
FROM calendar LEFT JOIN sizes USING (week)"""

ALERT_TRIAGE = f"""
WITH weekly AS {_WEEKLY_RESULTS},
drifting AS (SELECT week FROM weekly WHERE max_psi >= 0.1),
starts AS (SELECT week AS first_week FROM drifting WHERE week - 1 NOT IN (FROM drifting))
SELECT week, alert_status, max_psi, f1, flag = 'low' AS low_volume, drifted_features,
       CASE WHEN max_psi >= 0.1
            THEN week - (SELECT max(first_week) FROM starts WHERE first_week <= week) + 1
            ELSE 0 END AS drift_streak,
       {sql.in_season('week')} AS in_season
FROM weekly JOIN ({VOLUME_CHECK}) USING (week) WHERE alert_status <> 'OK'"""

LATE_ARRIVALS = f"""
SELECT week, event_week, week - event_week AS weeks_late, count(*) AS n_rows,
       count(DISTINCT txn_id) AS n_txns,
       count(*) / sum(count(*)) OVER (PARTITION BY week) AS batch_share
FROM (SELECT *, {sql.EVENT_WEEK} AS event_week FROM batch_rows) GROUP BY week, event_week"""
