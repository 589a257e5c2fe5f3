"""DuckDB SQL reference queries for run history."""

from driftgauge.functions.status import ESCALATION_SCALE
from driftgauge.plans.shared_sql import CURRENT_RUNS, in_season, psi_status

BATCH_STATUS = f"SELECT monitor_id, week, alert_status FROM {CURRENT_RUNS}"

BATCH_LABEL = f"""
SELECT monitor_id, week, printf('week_%02d', week) AS batch_name,
       printf('monitoring_week_%02d', week) AS run_name
FROM {CURRENT_RUNS}"""

_TIMELINE = f"""(SELECT monitor_id, week, f1,
        f1 - lag(f1) OVER (PARTITION BY monitor_id ORDER BY week) AS f1_delta,
        max_psi, n_drifted, {psi_status('max_psi')} AS psi_status, alert_status
    FROM {CURRENT_RUNS})"""

METRIC_TIMELINE = f"SELECT * EXCLUDE (n_drifted) FROM {_TIMELINE}"

METRIC_DELTA = f"SELECT monitor_id, week, f1, f1_delta FROM {_TIMELINE}"

LATEST_KPIS = (
    f"SELECT * FROM {_TIMELINE} QUALIFY week = max(week) OVER (PARTITION BY monitor_id)"
)

BATCHES_BY_STATUS = f"""
SELECT monitor_id, alert_status, count(*) AS n_weeks, list(week ORDER BY week) AS weeks
FROM {CURRENT_RUNS} GROUP BY ALL"""

FIRST_BREACH = f"""
SELECT monitor_id, alert_status, week, max_psi FROM {CURRENT_RUNS} WHERE alert_status <> 'OK'
QUALIFY week = min(week) OVER (PARTITION BY monitor_id, alert_status)"""

DETECTION_LEAD = f"""
SELECT monitor_id, first_drift_week, first_f1_breach_week,
       first_f1_breach_week - first_drift_week AS lead_weeks,
       readings[-1] / nullif(readings[1], 0) AS psi_growth, min_f1, max_f1
FROM (SELECT monitor_id, min(week) FILTER (max_psi >= 0.1) AS first_drift_week,
             min(week) FILTER (f1 < 0.8) AS first_f1_breach_week,
             list(max_psi ORDER BY week) FILTER (max_psi IS NOT NULL) AS readings,
             min(f1) AS min_f1, max(f1) AS max_f1
      FROM {CURRENT_RUNS} GROUP BY monitor_id)"""

DEGRADATION_CAUSE = f"""
WITH runs AS {CURRENT_RUNS}
SELECT breach.monitor_id, breach.week, breach.f1, max(drift.week) AS last_drift_week,
       breach.week - max(drift.week) AS weeks_since_drift,
       CASE WHEN count(drift.week) > 0 THEN 'drift' ELSE 'labels_or_data' END AS cause
FROM runs breach LEFT JOIN runs drift
     ON drift.monitor_id = breach.monitor_id AND drift.week <= breach.week AND drift.max_psi >= 0.1
WHERE breach.f1 < 0.8 GROUP BY breach.monitor_id, breach.week, breach.f1"""

RETRAIN_DECISION = f"""
WITH runs AS {CURRENT_RUNS},
seen AS (
    SELECT r.*, {in_season('r.week')} AS in_season,
           coalesce(r.max_psi >= 0.1 AND later.max_psi < 0.1
                    AND coalesce(earlier.max_psi, 0) < 0.1, false) AS is_spike
    FROM runs r
    LEFT JOIN runs earlier ON earlier.monitor_id = r.monitor_id AND earlier.week = r.week - 1
    LEFT JOIN runs later ON later.monitor_id = r.monitor_id AND later.week = r.week + 1)
SELECT monitor_id, week, in_season, is_spike,
       CASE WHEN alert_status = 'OK' THEN 'none' WHEN in_season THEN 'hold_season'
            WHEN max_psi >= 0.2 AND f1 < 0.8 THEN 'retrain_now' WHEN f1 < 0.8 THEN 'investigate'
            WHEN is_spike THEN 'hold_spike' WHEN max_psi >= 0.2 THEN 'schedule_retraining'
            ELSE 'hold_warning' END AS decision
FROM seen"""

_ACTIONS = " ".join(
    f"WHEN '{band.severity}' THEN '{band.action}'" for band in ESCALATION_SCALE
)

SEVERITY_BANDS = f"""
SELECT monitor_id, week, max_psi,
       CASE WHEN max_psi < 0.1 THEN 'Stable' WHEN max_psi < 0.2 THEN 'Warning'
            WHEN max_psi < 0.25 THEN 'Significant' WHEN max_psi >= 0.25 THEN 'Critical'
       END AS severity,
       CASE severity {_ACTIONS} END AS action
FROM {CURRENT_RUNS}"""

RUN_PARAMS = f"""
SELECT monitor_id, printf('monitoring_week_%02d', week) AS run_name,
       unnest(['week', 'alert_status']) AS param, unnest([week::VARCHAR, alert_status]) AS value
FROM {CURRENT_RUNS}"""
