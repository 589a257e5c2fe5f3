"""DuckDB SQL reference implementations of the two-sample tests.

Statistics are evaluated at every distinct value in either sample.
"""

from driftgauge.config import BINARY_FEATURES, CATEGORICAL_FEATURES
from driftgauge.plans.shared_sql import key_prefix, values

_BOTH_SIDES_NONEMPTY = "n_baseline > 0 AND n_values > 0"


def _unpivot_categories(table: str, keys: str = "") -> str:
    quoted_names = ", ".join(map(repr, CATEGORICAL_FEATURES))
    return f"""(SELECT {key_prefix(keys)}unnest([{quoted_names}]) AS feature,
        unnest([{', '.join(CATEGORICAL_FEATURES)}]) AS x FROM {table})"""


def _paired_value_counts(baseline_values: str, batch_values: str) -> str:
    """Build SQL for each value's baseline (``b``) and batch (``o``) counts per week and feature."""
    return f"""(SELECT *, (sum(b) OVER sides)::BIGINT AS n_baseline,
                          (sum(o) OVER sides)::BIGINT AS n_values
        FROM (SELECT week, feature, x,
                     count(x) FILTER (known) AS b, count(x) FILTER (NOT known) AS o
              FROM (SELECT unnest((SELECT list(DISTINCT week) FROM batch_rows)) AS week, feature, x,
                           true AS known FROM {baseline_values}
                    UNION ALL SELECT week, feature, x, false FROM {batch_values})
              GROUP BY ALL)
        WINDOW sides AS (PARTITION BY week, feature))"""


def _clamp_p_value(p_value: str) -> str:
    return f"[CASE WHEN p < 1e-9 THEN 0 WHEN p > 1 THEN 1 ELSE p END FOR p IN [{p_value}]][1]"


def _chi_square_tail(statistic: str, dof: str) -> str:
    """Build SQL for the chi-square survival function.

    Computed as one minus the power series of the regularized lower incomplete gamma function.
    """
    x, shape = f"({statistic} / 2)", f"({dof} / 2)"
    series = f"""list_sum([exp(({shape} + k) * ln({x}) - {x} - lgamma({shape} + k + 1))
        FOR k IN range(2000)])"""
    return _clamp_p_value(
        f"""CASE WHEN {statistic} IS NULL THEN NULL WHEN {dof} = 0 OR {x} = 0 THEN 1
            WHEN {x} > 2 * {shape} + 100 THEN 0 ELSE 1 - {series} END"""
    )


def _proportion_z(baseline_successes: str, batch_successes: str) -> str:
    pooled_rate = (
        f"(({baseline_successes} + {batch_successes}) / (n_baseline + n_values))"
    )
    return f"""CASE WHEN NOT ({_BOTH_SIDES_NONEMPTY}) THEN NULL WHEN {pooled_rate} IN (0, 1) THEN 0
        ELSE ({batch_successes} / n_values - {baseline_successes} / n_baseline)
             / sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / n_baseline + 1 / n_values)) END"""


def _category_statistics(value_counts: str) -> str:
    return f"""(SELECT *, CASE WHEN {_BOTH_SIDES_NONEMPTY} AND n_unseen > 0 THEN 0
                               ELSE {_chi_square_tail('misfit', 'dof')} END AS chi_p
        FROM (SELECT week, feature, n_baseline, n_values, count(x) AS n_categories,
                count(x) FILTER (b = 0) AS n_unseen,
                greatest(count(x) FILTER (b > 0) - 1, 0) AS dof,
                arg_max(b, x) AS baseline_top, arg_max(o, x) AS batch_top,
                CASE WHEN {_BOTH_SIDES_NONEMPTY} THEN sqrt(greatest(0, sum(
                    CASE WHEN p > 0 THEN p * ln(2 * p / (p + q)) ELSE 0 END
                    + CASE WHEN q > 0 THEN q * ln(2 * q / (p + q)) ELSE 0 END) / 2)) END AS js,
                CASE WHEN {_BOTH_SIDES_NONEMPTY} AND count(x) FILTER (b = 0) = 0
                     THEN sum(pow(o - n_values * p, 2) / (n_values * p)) FILTER (b > 0)
                END AS misfit
              FROM (SELECT *, b / nullif(n_baseline, 0) AS p, o / nullif(n_values, 0) AS q
                    FROM {value_counts})
              GROUP BY week, feature, n_baseline, n_values))"""


_NUMERIC_COUNTS = _paired_value_counts(
    values("baseline_rows"), values("batch_rows", "week")
)
_CATEGORICAL_STATISTICS = _category_statistics(
    _paired_value_counts(
        _unpivot_categories("baseline_rows"), _unpivot_categories("batch_rows", "week")
    )
)

_KOLMOGOROV_TAIL = """CASE WHEN scaled < 0.02 THEN 1 ELSE 2 * list_sum(
    [pow(-1, k - 1) * exp(-2 * pow(k * scaled, 2)) FOR k IN range(1, 400)]) END"""

_DISTANCES = f"""(SELECT *, distance / greatest(stddev, 0.001) AS normed_distance,
        {_clamp_p_value(_KOLMOGOROV_TAIL)} AS ks_p
    FROM (SELECT week, feature, n_baseline, n_values, max(gap) AS statistic,
                 max(gap) * sqrt(n_baseline * n_values / nullif(n_baseline + n_values, 0))
                     AS scaled,
                 sum(gap * coalesce(width, 0)) AS distance
          FROM (SELECT *, lead(x) OVER rising - x AS width,
                       abs(sum(b) OVER rising / nullif(n_baseline, 0)
                           - sum(o) OVER rising / nullif(n_values, 0)) AS gap
                FROM {_NUMERIC_COUNTS} WINDOW rising AS (PARTITION BY week, feature ORDER BY x))
          GROUP BY week, feature, n_baseline, n_values)
    LEFT JOIN (SELECT feature, stddev_pop(x) AS stddev FROM {values('baseline_rows')} GROUP BY 1)
    USING (feature))"""

KS_TEST = f"""
SELECT week, feature, n_baseline, n_values, statistic, ks_p AS p_value,
       coalesce(ks_p < 0.05, false) AS drifted
FROM {_DISTANCES}"""

WASSERSTEIN_DISTANCE = f"""
SELECT week, feature, n_baseline, n_values, distance, normed_distance,
       coalesce(normed_distance >= 0.1, false) AS drifted
FROM {_DISTANCES}"""

JENSEN_SHANNON_DISTANCE = f"""
SELECT week, feature, n_baseline, n_values, n_categories, js AS distance,
       coalesce(js >= 0.1, false) AS drifted
FROM {_CATEGORICAL_STATISTICS}"""

CHI_SQUARE_TEST = f"""
SELECT week, feature, n_baseline, n_values, n_unseen, dof, misfit AS statistic, chi_p AS p_value,
       coalesce(chi_p < 0.05, false) AS drifted
FROM {_CATEGORICAL_STATISTICS}"""

_BINARY_COUNTS = _paired_value_counts(
    values("baseline_rows", features=BINARY_FEATURES),
    values("batch_rows", "week", BINARY_FEATURES),
)

PROPORTION_Z_TEST = f"""
WITH counted AS (
    SELECT week, feature, coalesce(sum(b) FILTER (x IN (0, 1)), 0)::BIGINT AS n_baseline,
           coalesce(sum(o) FILTER (x IN (0, 1)), 0)::BIGINT AS n_values,
           coalesce(sum(b) FILTER (x = 1), 0) AS old_ones,
           coalesce(sum(o) FILTER (x = 1), 0) AS new_ones
    FROM {_BINARY_COUNTS} GROUP BY week, feature),
rates AS (
    SELECT week, feature, n_baseline, n_values, old_ones / nullif(n_baseline, 0) AS baseline_rate,
           new_ones / nullif(n_values, 0) AS batch_rate, {_proportion_z('old_ones', 'new_ones')} AS z
    FROM counted)
SELECT *, coalesce(p_value < 0.05, false) AS drifted
FROM (SELECT *, {_chi_square_tail('(z * z)', '1')} AS p_value FROM rates)"""

COLUMN_DRIFT = f"""
WITH chosen AS (
    SELECT *, {_proportion_z('baseline_top', 'batch_top')} AS z,
           CASE WHEN NOT ({_BOTH_SIDES_NONEMPTY}) THEN NULL
                WHEN n_baseline > 1000 AND n_categories > 5 THEN 'wasserstein'
                WHEN n_baseline > 1000 THEN 'jensen_shannon'
                WHEN n_categories > 5 THEN 'ks' WHEN n_categories > 2 THEN 'chi_square'
                ELSE 'z' END AS test
    FROM {_DISTANCES} JOIN {_category_statistics(_NUMERIC_COUNTS)}
    USING (week, feature, n_baseline, n_values))
SELECT *, coalesce(CASE WHEN test IN ('wasserstein', 'jensen_shannon') THEN drift_score >= 0.1
                        ELSE drift_score < 0.05 END, false) AS drifted
FROM (SELECT week, feature, n_categories AS n_distinct, test,
             CASE test WHEN 'wasserstein' THEN normed_distance WHEN 'jensen_shannon' THEN js
                       WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_p
                       WHEN 'z' THEN {_chi_square_tail('(z * z)', '1')} END AS drift_score
      FROM chosen)"""

DATASET_DRIFT = f"""
SELECT *, coalesce(drifted_share >= 0.5, false) AS drifted
FROM (SELECT week, count(test) AS n_tested, count(*) FILTER (drifted) AS n_drifted,
             n_drifted / nullif(n_tested, 0) AS drifted_share
      FROM ({COLUMN_DRIFT}) GROUP BY week)"""
