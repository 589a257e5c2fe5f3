"""DuckDB SQL reference implementations of the baseline queries."""

from driftgauge.plans.shared_sql import FEATURE_ORDER, LATEST_DATE, profile, psi, values

BASELINE_PROFILE = f"""
SELECT feature, pos::INT AS feature_pos, count(x) AS n_values,
       (SELECT count(*) FROM baseline_rows) - count(x) AS n_missing,
       count(DISTINCT x) AS n_distinct, min(x) AS min_value, max(x) AS max_value,
       avg(x) AS mean, stddev_pop(x) AS stddev
FROM {FEATURE_ORDER} LEFT JOIN {values('baseline_rows')} USING (feature) GROUP BY feature, pos"""

FEATURE_STDDEV = f"""
SELECT feature, stddev_pop(x) AS stddev FROM {values('baseline_rows')} GROUP BY feature"""

QUANTILE_EDGES = f"""
SELECT feature, (generate_subscripts(edges, 1) - 1)::INT AS edge_no, unnest(edges) AS edge
FROM {profile(values('baseline_rows'))}"""

_LAST_60_DAYS = f"(SELECT * FROM batch_rows WHERE event_ts::DATE > {LATEST_DATE} - 60)"

REFRESH_BASELINE = f"""
SELECT week, feature, {LATEST_DATE} AS baseline_date, earlier.psi AS old_psi, later.psi AS new_psi
FROM {psi()} earlier JOIN {psi(baseline=_LAST_60_DAYS)} later USING (week, feature)"""
