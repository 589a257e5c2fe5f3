"""DuckDB SQL reference queries for model scoring and stress tests."""

from driftgauge.config import FEATURES
from driftgauge.operators.stress import MAGNITUDES, STRESSED_FEATURES
from driftgauge.plans import shared_sql as sql
from driftgauge.plans.baseline_sql import FEATURE_STDDEV
from driftgauge.plans.shared_sql import psi, quality, scored, values

_PREDICTION = "model_score, (model_score > 0.5)::INT AS prediction"

SCORE_BATCHES = (
    f"SELECT DISTINCT txn_id, week, {_PREDICTION} FROM {scored('batch_rows')}"
)

BASELINE_SCORES = f"SELECT txn_id, {_PREDICTION} FROM {scored('baseline_rows')}"

_SCORE_COLUMNS = ("model_score",)
_SCORE_PSI = sql.psi_of_values(
    values("known", "", _SCORE_COLUMNS),
    values("weekly", "week", _SCORE_COLUMNS),
    "week",
)

SCORE_DRIFT = f"""
WITH known AS {scored('baseline_rows')}, weekly AS {scored('batch_rows')}
SELECT week, mean_score, flagged_rate,
       (SELECT avg((model_score > 0.5)::INT) FROM known) AS baseline_flagged_rate, psi
FROM (SELECT week, avg(model_score) AS mean_score, avg((model_score > 0.5)::INT) AS flagged_rate
      FROM weekly GROUP BY week)
JOIN {_SCORE_PSI} USING (week)"""

DRIFT_BY_IMPORTANCE = f"""
WITH used AS (
    SELECT n.feature, count(*) AS splits, sum(n.gain) / sum(sum(n.gain)) OVER () AS gain_share
    FROM (SELECT unnest(nodes) AS n FROM model_trees) WHERE n.feature IS NOT NULL GROUP BY 1)
SELECT week, feature, coalesce(splits, 0) AS n_splits, coalesce(gain_share, 0) AS importance, psi,
       importance * psi AS weighted_psi
FROM {psi()} LEFT JOIN used USING (feature)"""

_SHIFTED_FEATURES = ", ".join(
    f"""{name} + magnitude * (SELECT coalesce(max(stddev), 0) FROM spread WHERE feature = '{name}')
        AS {name}"""
    for name in STRESSED_FEATURES
)
_SCENARIO_KEYS = "scenario, magnitude"
_STRESSED_QUALITY = quality(
    scored("shifted", "scenario, txn_id"), _SCENARIO_KEYS, "model_score"
)

SHIFT_STRESS_TEST = f"""
WITH spread AS ({FEATURE_STDDEV}),
shifted AS (
    SELECT * REPLACE ({_SHIFTED_FEATURES})
    FROM (SELECT *, unnest(range({len(MAGNITUDES)}))::INT AS scenario,
                 unnest({list(MAGNITUDES)})::DOUBLE AS magnitude FROM baseline_rows))
SELECT scenario, magnitude, f1, pr_auc, max_psi, n_drifted, alert_status
FROM {sql.results(psi('shifted', _SCENARIO_KEYS), _STRESSED_QUALITY, _SCENARIO_KEYS)}"""

DETECTABLE_SHIFT = f"""
WITH spread AS ({FEATURE_STDDEV}),
shifted AS (
    SELECT m, feature, x + m * stddev AS x
    FROM (SELECT *, unnest(range(1, 33)) / 20 AS m
          FROM {values('baseline_rows')} JOIN spread USING (feature)))
SELECT feature, any_value(stddev) AS stddev, min(m) FILTER (psi >= 0.1) AS warning_shift,
       min(m) FILTER (psi >= 0.2) AS critical_shift
FROM {sql.FEATURE_ORDER} LEFT JOIN spread USING (feature)
LEFT JOIN {sql.psi_of_values(values('baseline_rows'), 'shifted', 'm')} USING (feature)
GROUP BY feature"""

_RESTORED_FEATURES = ", ".join(
    f"coalesce(matches['{name}'], {name}) AS {name}" for name in FEATURES
)

DRIFT_IMPACT = f"""
WITH weekly AS {psi()},
ranked AS (
    SELECT DISTINCT txn_id, feature, rank() OVER rising - 1 + count(*) OVER rising AS ranks,
           count(*) OVER (PARTITION BY week, feature) AS m
    FROM {values('batch_rows', 'txn_id, week')} JOIN weekly USING (week, feature)
    WHERE psi > 0.1 AND x IS NOT NULL WINDOW rising AS (PARTITION BY week, feature ORDER BY x)),
known AS (
    SELECT feature, x, row_number() OVER (PARTITION BY feature ORDER BY x) - 1 AS place
    FROM {values('baseline_rows')} WHERE x IS NOT NULL),
matched AS (
    SELECT txn_id, map(list(feature), list(x)) AS matches
    FROM (SELECT *, ranks * n // (2 * m) AS place
          FROM ranked JOIN (SELECT feature, count(*) AS n FROM known GROUP BY 1) USING (feature))
    JOIN known USING (feature, place) GROUP BY txn_id),
restored AS (
    SELECT txn_id, week, target, {_RESTORED_FEATURES} FROM batch_rows LEFT JOIN matched USING (txn_id))
SELECT week, drifted_features, own.f1, own.pr_auc, back.f1 AS restored_f1,
       back.pr_auc AS restored_pr_auc,
       CASE WHEN own.f1 < 0.8 THEN if(back.f1 >= 0.8, 'drift', 'labels_or_data')
            ELSE 'none' END AS cause
FROM {sql.drift_summary('weekly')}
JOIN {quality(scored('batch_rows'), score='model_score')} own USING (week)
JOIN {quality(scored('restored'), score='model_score')} back USING (week)"""
