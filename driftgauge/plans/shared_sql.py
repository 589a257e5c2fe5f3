"""Shared SQL fragments for the DuckDB reference queries.

These follow the textbook definitions as directly as possible and are not designed to scale, so
they share no optimizations with the Spark operators they validate.
"""

from driftgauge.config import FEATURES

FEATURE_COLUMNS = ", ".join(FEATURES)
FEATURE_NAMES_ARRAY = f"[{', '.join(repr(name) for name in FEATURES)}]"
FEATURE_ORDER = f"(SELECT unnest({FEATURE_NAMES_ARRAY}) AS feature, generate_subscripts({FEATURE_NAMES_ARRAY}, 1) AS pos)"

ALERT_STATUS = """CASE WHEN max_psi >= 0.2 OR f1 < 0.8 THEN 'CRITICAL'
    WHEN max_psi >= 0.1 THEN 'WARNING' ELSE 'OK' END"""
EVENT_WEEK = "(floor((event_ts::DATE - DATE '2024-01-01') / 7) + 1)::INT"
CHANNEL = "coalesce(nullif(lower(trim(channel, ' ')), ''), 'unknown')"
LATEST_DATE = "(SELECT max(event_ts)::DATE FROM batch_rows)"


def finite_or_null(column: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def psi_status(column: str) -> str:
    """Return SQL that classifies a PSI value as OK, WARNING or CRITICAL."""
    return f"""CASE WHEN {column} >= 0.2 THEN 'CRITICAL'
        WHEN {column} >= 0.1 THEN 'WARNING' ELSE 'OK' END"""


def in_season(week: str) -> str:
    """Return a SQL predicate that checks whether a week overlaps any season."""
    return f"""EXISTS (SELECT 1 FROM seasons WHERE first_day <= final_day
        AND first_day <= DATE '2024-01-01' + (7 * {week} - 1)
        AND final_day >= DATE '2024-01-01' + (7 * {week} - 7))"""


def key_prefix(keys: str) -> str:
    """Return the key columns with a trailing comma, or an empty string if there are none."""
    return f"{keys}, " if keys else ""


def values(relation: str, keys: str = "", features: tuple[str, ...] = FEATURES) -> str:
    """Return SQL that unpivots features to long format, with ``x`` null for non-finite values."""
    name_literals = ", ".join(repr(name) for name in features)
    value_exprs = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"""(SELECT {key_prefix(keys)}feature, {finite_or_null('x')} AS x FROM (
        SELECT {key_prefix(keys)}unnest([{name_literals}]) AS feature, unnest([{value_exprs}]) AS x FROM {relation}))"""


def profile(baseline_values: str, segment: str = "") -> str:
    """Return SQL for sorted values ``xs``, ``n_baseline`` and ``edges`` per segment and feature."""
    position = "(j * (len(xs) - 1))"
    low = f"xs[{position} // 10 + 1]"
    high = f"xs[least({position} // 10 + 2, len(xs))]"
    deciles = f"[{low} + ({high} - {low}) * (({position} % 10)::DOUBLE / 10) FOR j IN range(11)]"
    return f"""(SELECT *, len(xs) AS n_baseline, list_sort(list_distinct({deciles})) AS edges
        FROM (SELECT {key_prefix(segment)}feature, list(x + 0 ORDER BY x) AS xs
              FROM {baseline_values} WHERE x IS NOT NULL GROUP BY ALL))"""


def bins(baseline_values: str, batch_values: str, keys: str, segment: str = "") -> str:
    """Return SQL for baseline and batch counts and totals per group, feature and bin.

    A feature with no bins yields one row per group with a null ``bin``.
    """
    in_bin = (
        "x >= low_edge AND (x < high_edge OR (x = high_edge AND high_edge = edges[-1]))"
    )
    return f"""(WITH spans AS (
            SELECT *, edges[bin + 1] AS low_edge, edges[bin + 2] AS high_edge
            FROM (SELECT * EXCLUDE (xs),
                         unnest(if(len(edges) > 1, range(len(edges) - 1), [NULL])) AS bin
                  FROM {profile(baseline_values, segment)})),
        expected AS (
            SELECT {key_prefix(segment)}feature, n_baseline, edges, bin, low_edge, high_edge,
                   count(*) FILTER ({in_bin}) AS baseline_n
            FROM spans JOIN {baseline_values} USING ({key_prefix(segment)}feature) GROUP BY ALL)
        SELECT {key_prefix(keys)}feature, bin::INT AS bin, low_edge, high_edge, baseline_n,
               coalesce(n_baseline, 0) AS n_baseline, count(*) FILTER ({in_bin}) AS batch_n,
               count(x) AS n_values, count(*) AS n_rows,
               count(*) FILTER (x < edges[1] OR x > edges[-1]) AS n_out_of_range
        FROM {batch_values} LEFT JOIN expected USING ({key_prefix(segment)}feature) GROUP BY ALL)"""


def smoothed_bin_shares(bin_counts: str) -> str:
    """Return SQL that adds smoothed baseline and batch shares and the PSI term to each bin."""
    return f"""(SELECT *, baseline_n / nullif(n_baseline, 0) + 0.0001 AS baseline_share,
        batch_n / nullif(n_values, 0) + 0.0001 AS batch_share,
        (batch_share - baseline_share) * ln(batch_share / baseline_share) AS psi_term
        FROM {bin_counts})"""


def psi_of_values(
    baseline_values: str, batch_values: str, keys: str, segment: str = ""
) -> str:
    """Return SQL for PSI per group and feature from long-format baseline and batch values."""
    return f"""(SELECT {key_prefix(keys)}feature, n_rows, n_baseline, n_values, n_out_of_range,
            CASE WHEN n_baseline > 0 AND n_values > 0 THEN coalesce(sum(psi_term), 0) END AS psi
        FROM {smoothed_bin_shares(bins(baseline_values, batch_values, keys, segment))}
        GROUP BY {key_prefix(keys)}feature, n_rows, n_baseline, n_values, n_out_of_range)"""


def psi(
    relation: str = "batch_rows",
    keys: str = "week",
    baseline: str = "baseline_rows",
    segment: str = "",
) -> str:
    """Return SQL for PSI per group and feature from wide-format rows."""
    return psi_of_values(
        values(baseline, segment), values(relation, keys), keys, segment
    )


def drift_summary(psi_rows: str, keys: str = "week") -> str:
    """Return SQL for the row count, maximum PSI and drifted features per group."""
    return f"""(SELECT {keys}, max(n_rows) AS n_rows, coalesce(max(psi), 0) AS max_psi,
            count(*) FILTER (psi > 0.1) AS n_drifted,
            coalesce(list(feature ORDER BY pos) FILTER (psi > 0.1), []) AS drifted_features
        FROM {psi_rows} JOIN {FEATURE_ORDER} USING (feature) GROUP BY ALL)"""


def quality(
    relation: str = "batch_rows", keys: str = "week", score: str = "score"
) -> str:
    """Return SQL for the confusion matrix, macro F1 and average precision per group."""
    return f"""(SELECT *, list_avg([2 * tp / nullif(2 * tp + fp + fn, 0),
                                    2 * tn / nullif(2 * tn + fp + fn, 0)]) AS f1
        FROM (SELECT {keys}, count(y) AS n_usable, count(*) FILTER (y = 1) AS n_positive,
                count(*) FILTER (y = 1 AND s > 0.5) AS tp,
                count(*) FILTER (y = 0 AND s > 0.5) AS fp,
                count(*) FILTER (y = 1 AND s <= 0.5) AS fn,
                count(*) FILTER (y = 0 AND s <= 0.5) AS tn,
                CASE WHEN count(y) > 0 THEN coalesce(avg(hit_rate) FILTER (y = 1), 0) END AS pr_auc
            FROM (SELECT *, avg(y) OVER (PARTITION BY {keys} ORDER BY s DESC) AS hit_rate
                  FROM (SELECT {keys}, {score} AS s,
                               CASE WHEN target IN (0, 1) AND isfinite({score}) THEN target END AS y
                        FROM {relation}))
            GROUP BY ALL))"""


def results(psi_rows: str, quality_rows: str, keys: str = "week") -> str:
    """Return SQL that joins each group's drift summary and quality, and adds the alert status."""
    return f"""(SELECT *, {ALERT_STATUS} AS alert_status
        FROM {drift_summary(psi_rows, keys)} JOIN {quality_rows} USING ({keys}))"""


def scored(relation: str, keys: str = "txn_id") -> str:
    """Return SQL that adds ``model_score`` to each row by traversing every stored tree."""
    feature_value = "xs[slot]"
    return f"""(WITH RECURSIVE
        node AS (SELECT tree_id, place, n.*, list_position({FEATURE_NAMES_ARRAY}, n.feature) AS slot
                 FROM (SELECT tree_id, unnest(nodes) AS n,
                              generate_subscripts(nodes, 1) - 1 AS place
                       FROM model_trees)),
        subject AS (SELECT DISTINCT {keys}, [{FEATURE_COLUMNS}] AS xs FROM {relation}),
        walk AS (
            SELECT {keys}, unnest((SELECT list(tree_id) FROM model_trees)) AS tree_id, 0 AS place
            FROM subject
            UNION ALL
            SELECT {keys}, tree_id,
                   CASE WHEN CASE WHEN {feature_value} IS NULL OR isnan({feature_value}) THEN missing_left
                                  ELSE {feature_value} < threshold END
                        THEN left_node ELSE right_node END
            FROM walk JOIN node USING (tree_id, place) JOIN subject USING ({keys})
            WHERE feature IS NOT NULL),
        margin AS (SELECT {keys},
                          1 / (1 + exp(-list_sum(list(leaf_value ORDER BY tree_id)))) AS model_score
                   FROM walk JOIN node USING (tree_id, place) WHERE feature IS NULL GROUP BY ALL)
        SELECT * FROM {relation} JOIN margin USING ({keys}))"""


CURRENT_RUNS = f"""(SELECT *, {ALERT_STATUS} AS alert_status FROM (
    SELECT monitor_id, week, run_id, finished_at,
           {finite_or_null('f1')} AS f1, {finite_or_null('pr_auc')} AS pr_auc,
           {finite_or_null('max_psi')} AS max_psi, n_drifted
    FROM run_history
    QUALIFY row_number() OVER (PARTITION BY monitor_id, week
                               ORDER BY finished_at DESC, run_id DESC) = 1))"""
