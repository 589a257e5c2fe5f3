"""DuckDB SQL for the expected output of each streaming job after it has consumed a full table."""

from driftgauge.plans.intake_sql import LATEST_FILES, INGEST_BATCH_FILES
from driftgauge.plans.shared_sql import (
    CHANNEL,
    CURRENT_RUNS,
    EVENT_WEEK,
    psi,
    quality,
    results,
    scored,
    drift_summary,
)

_ROWS_WITH_EVENT_WEEK = f"(SELECT *, {EVENT_WEEK} AS event_week FROM batch_rows)"

LIVE_DRIFT = f"SELECT event_week, feature, n_values, psi FROM {psi(_ROWS_WITH_EVENT_WEEK, 'event_week')}"

CLOSED_WEEKS = f"""
WITH accepted AS (
    SELECT * FROM {_ROWS_WITH_EVENT_WEEK}
    WHERE week <= event_week + 1 AND event_week < (SELECT max(week) FROM batch_rows))
SELECT event_week, n_rows, max_psi, n_drifted
FROM {drift_summary(psi('accepted', 'event_week'), 'event_week')}"""

MODEL_RESULTS = f"""
SELECT week, n_rows, f1, pr_auc, max_psi, n_drifted, alert_status
FROM {results(psi(), quality(scored('batch_rows'), score='model_score'))}"""

PREDICTIONS = f"""
SELECT DISTINCT txn_id, event_ts, model_score, (model_score > 0.5)::INT AS prediction
FROM {scored('batch_rows')}"""

DAILY_VOLUME = f"""
SELECT event_ts::DATE AS event_date, {CHANNEL} AS channel, count(*) AS n_rows,
       count(DISTINCT txn_id) AS n_txns, count(DISTINCT txn_id) FILTER (target = 1) AS n_positive,
       count(DISTINCT txn_id) FILTER (week > event_week) AS n_late
FROM {_ROWS_WITH_EVENT_WEEK} GROUP BY 1, 2"""

LABEL_OUTCOMES = """
SELECT *, ['tn', 'fn', 'fp', 'tp'][2 * prediction + target + 1] AS outcome
FROM (SELECT DISTINCT label_id, txn_id, week, verdict.target,
             (epoch_us(labelled_at) - epoch_us(event_ts)) // 1000000 AS delay_s,
             CASE WHEN isfinite(score) THEN (score > 0.5)::INT END AS prediction
      FROM label_events verdict JOIN batch_rows USING (txn_id)
      WHERE verdict.target IN (0, 1)
        AND labelled_at BETWEEN event_ts AND event_ts + INTERVAL 30 DAY)"""

DELIVERY_LEDGER = f"""
SELECT file_path, delivery.week, n_deliveries, file_id,
       count(*) FILTER (verdict = 'ok') AS n_loaded, count(*) FILTER (verdict <> 'ok') AS n_rejected
FROM {LATEST_FILES} delivery LEFT JOIN ({INGEST_BATCH_FILES}) USING (file_path) GROUP BY ALL"""

SUSTAINED_DRIFT = f"""
WITH runs AS {CURRENT_RUNS},
streaks AS (
    SELECT monitor_id, max(week) AS end_week, count(*)::INT AS length
    FROM (SELECT *, week - row_number() OVER (PARTITION BY monitor_id ORDER BY week) AS island
          FROM runs WHERE max_psi >= 0.1)
    GROUP BY monitor_id, island)
SELECT monitor_id, latest_week,
       coalesce(max(length) FILTER (end_week = latest_week), 0) AS current_streak,
       coalesce(max(length), 0) AS longest_streak, current_streak >= 3 AS sustained
FROM (SELECT monitor_id, max(week) AS latest_week FROM runs GROUP BY monitor_id)
LEFT JOIN streaks USING (monitor_id) GROUP BY monitor_id, latest_week"""
