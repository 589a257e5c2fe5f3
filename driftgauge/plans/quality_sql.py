"""DuckDB SQL reference queries for model quality."""

from driftgauge.plans.drift_sql import ASSIGN_BINS
from driftgauge.plans.shared_sql import LATEST_DATE, FEATURE_NAMES_ARRAY, psi, quality

BATCH_PROFILE = """
SELECT week, count(*) AS n_rows, count(DISTINCT txn_id) AS n_txns,
       count(*) FILTER (target = 1) AS n_positive, count(*) FILTER (target = 0) AS n_negative,
       n_rows - n_positive - n_negative AS n_unlabelled,
       n_positive / nullif(n_positive + n_negative, 0) AS positive_rate,
       n_negative / nullif(n_positive, 0) AS class_weight
FROM batch_rows GROUP BY week"""

MACRO_F1 = f"SELECT week, tp, fp, fn, tn, f1 FROM {quality()}"

AVERAGE_PRECISION = f"SELECT week, n_usable, n_positive, pr_auc FROM {quality()}"

_USABLE_ROWS = "(SELECT * FROM batch_rows WHERE target IN (0, 1) AND isfinite(score))"

PRECISION_RECALL_CURVE = f"""
WITH cuts AS (SELECT DISTINCT week, score AS cut FROM {_USABLE_ROWS} WHERE target = 1),
counted AS (
    SELECT week, cut, count(*) FILTER (target = 1 AND score >= cut) AS tp,
           count(*) FILTER (target = 0 AND score >= cut) AS fp, sum(target) AS positives
    FROM cuts JOIN {_USABLE_ROWS} USING (week) GROUP BY ALL)
SELECT week, row_number() OVER (PARTITION BY week ORDER BY cut DESC) AS step, cut, tp, fp,
       tp / (tp + fp) AS "precision", tp / positives AS recall
FROM counted"""

CLASSIFICATION_REPORT = f"""
WITH predicted AS (
    SELECT week, target, (score > 0.5)::INT AS guess, unnest([0, 1]) AS k FROM {_USABLE_ROWS}),
classes AS (
    SELECT week, ['Legit', 'Fraud'][k + 1] AS label,
           coalesce(avg((target = k)::INT) FILTER (guess = k), 0) AS p,
           coalesce(avg((guess = k)::INT) FILTER (target = k), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1, count(*) FILTER (target = k) AS support
    FROM predicted GROUP BY week, k HAVING bool_or(target = k OR guess = k))
SELECT week, label, p AS "precision", r AS recall, f1, support FROM classes
UNION ALL
SELECT week, 'macro avg', avg(p), avg(r), avg(f1), sum(support)::BIGINT FROM classes GROUP BY week
UNION ALL
SELECT week, 'weighted avg', sum(p * support) / sum(support), sum(r * support) / sum(support),
       sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY week
UNION ALL
SELECT week, 'accuracy', NULL, NULL, avg((guess = target)::INT), count(*)
FROM predicted WHERE k = 0 GROUP BY week"""

MERCHANT_QUALITY = f"""
SELECT merchant_id, n_usable, n_positive, f1, pr_auc, coalesce(f1 < 0.8, false) AS below_floor
FROM {quality(keys='merchant_id')} WHERE merchant_id IS NOT NULL"""

_IN_HOLDOUT = f"event_ts::DATE > {LATEST_DATE} - 14"
_PAIRED_SCORES = f"""(SELECT * FROM {_USABLE_ROWS}
    JOIN (SELECT DISTINCT txn_id, model_id, score AS shadow FROM shadow_scores
          WHERE isfinite(score))
    USING (txn_id) WHERE {_IN_HOLDOUT})"""

COMPARE_MODELS = f"""
SELECT model_id, coalesce(serving.n_usable, 0) AS n_rows, serving.f1 AS current_f1,
       serving.pr_auc AS current_pr_auc, rival.f1 AS candidate_f1, rival.pr_auc AS candidate_pr_auc,
       coalesce(rival.f1 > serving.f1, false) AS promote
FROM model_registry LEFT JOIN {quality(_PAIRED_SCORES, 'model_id')} serving USING (model_id)
LEFT JOIN {quality(_PAIRED_SCORES, 'model_id', 'shadow')} rival USING (model_id)"""

_HOLDOUT_PSI_SQL = psi(f"(SELECT * FROM batch_rows WHERE {_IN_HOLDOUT})", keys="")

COMPARE_MODELS_BY_BIN = f"""
WITH binned AS (
    SELECT model_id, feature, coalesce(slot, -1) AS bin, target, score, shadow
    FROM (SELECT *, unnest({FEATURE_NAMES_ARRAY}) AS feature, unnest(bins) AS slot
          FROM {_PAIRED_SCORES} JOIN ({ASSIGN_BINS}) USING (txn_id, week))
    WHERE feature IN (SELECT feature FROM {_HOLDOUT_PSI_SQL} WHERE psi > 0.1))
SELECT model_id, feature, bin, serving.n_usable AS n_rows, serving.f1 AS current_f1,
       rival.f1 AS candidate_f1
FROM {quality('binned', 'model_id, feature, bin')} serving
JOIN {quality('binned', 'model_id, feature, bin', 'shadow')} rival USING (model_id, feature, bin)"""

ATTACH_LABELS = """
WITH verdicts AS (
    SELECT txn_id, count(DISTINCT label_id) AS n,
           first(label_id ORDER BY labelled_at DESC, label_id DESC) AS label_id,
           first(target ORDER BY labelled_at DESC, label_id DESC) AS verdict
    FROM label_events WHERE target IN (0, 1) GROUP BY txn_id),
payments AS (
    SELECT DISTINCT txn_id, week, CASE WHEN target IN (0, 1) THEN target END AS batch_target
    FROM batch_rows)
SELECT txn_id, week, batch_target, coalesce(n, 0) AS n_verdicts, label_id,
       coalesce(verdict, batch_target) AS target,
       CASE WHEN target IS NULL THEN 'unlabelled' WHEN batch_target IS NULL THEN 'filled'
            WHEN target <> batch_target THEN 'corrected' ELSE 'kept' END AS label_change
FROM payments LEFT JOIN verdicts USING (txn_id)"""

RESTATE_QUALITY = f"""
WITH restated AS (
    SELECT week, score, best.target, best.target IS DISTINCT FROM batch_target AS changed
    FROM batch_rows JOIN ({ATTACH_LABELS}) best USING (txn_id, week))
SELECT week, n_changed, earlier.f1 AS old_f1, earlier.pr_auc AS old_pr_auc, later.f1 AS new_f1,
       later.pr_auc AS new_pr_auc,
       coalesce(earlier.f1 < 0.8 AND later.f1 >= 0.8, false) AS breach_cleared
FROM (SELECT week, count(*) FILTER (changed) AS n_changed FROM restated GROUP BY week)
JOIN {quality()} earlier USING (week) JOIN {quality('restated')} later USING (week)"""
