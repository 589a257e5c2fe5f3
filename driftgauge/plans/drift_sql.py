"""DuckDB SQL reference implementations of the PSI queries."""

from driftgauge.plans import shared_sql as sql
from driftgauge.plans.shared_sql import FEATURE_ORDER, psi, drift_summary, values

_BASELINE = values("baseline_rows")
_WEEKS = values("batch_rows", "week")
_BINS = sql.bins(_BASELINE, _WEEKS, "week")

ASSIGN_BINS = f"""
SELECT txn_id, week,
       list(CASE WHEN len(edges) > 1 AND x BETWEEN edges[1] AND edges[-1]
                 THEN len([e FOR e IN edges[2:-2] IF e <= x])::INT END ORDER BY pos) AS bins,
       (count(*) FILTER (x < edges[1] OR x > edges[-1]))::INT AS n_out_of_range
FROM {values('(SELECT DISTINCT * FROM batch_rows)', 'txn_id, week')}
JOIN {FEATURE_ORDER} USING (feature)
LEFT JOIN (SELECT feature, edges FROM {sql.profile(_BASELINE)}) USING (feature) GROUP BY ALL"""

ALIGNED_HISTOGRAMS = f"""
SELECT week, feature, bin, low_edge, high_edge, baseline_n, batch_n, baseline_share, batch_share,
       psi_term
FROM {sql.smoothed_bin_shares(_BINS)} WHERE bin IS NOT NULL"""

WEEKLY_HISTOGRAMS = f"""
SELECT week, feature, bin, low_edge, high_edge, batch_n FROM {_BINS} WHERE batch_n > 0"""

PAIRED_BIN_COUNTS = (
    f"SELECT week, feature, bin, baseline_n, batch_n FROM ({ALIGNED_HISTOGRAMS})"
)

BIN_SHARES = f"SELECT week, feature, bin, baseline_share, batch_share FROM ({ALIGNED_HISTOGRAMS})"

OVERALL_PSI = f"SELECT feature, n_baseline, n_values, psi FROM {psi(keys='')}"

PSI_BY_FEATURE = (
    f"SELECT week, feature, n_baseline, n_values, n_out_of_range, psi FROM {psi()}"
)

PSI_STATUS = (
    f"SELECT week, feature, psi, {sql.psi_status('psi')} AS psi_status FROM {psi()}"
)

DRIFTED_FEATURES = f"SELECT week, feature, psi FROM {psi()} WHERE psi > 0.1"

DRIFT_SUMMARY = (
    f"SELECT *, {sql.psi_status('max_psi')} AS psi_status FROM {drift_summary(psi())}"
)

DRIFT_REPORT = f"""
SELECT week, feature, psi,
       (row_number() OVER (PARTITION BY week ORDER BY round(psi, 9) DESC NULLS LAST, pos))::INT
           AS psi_rank,
       {sql.psi_status('psi')} AS psi_status,
       coalesce(max(psi) OVER (PARTITION BY week), 0) AS max_psi,
       count(*) FILTER (psi > 0.1) OVER (PARTITION BY week) AS n_drifted
FROM {psi()} JOIN {FEATURE_ORDER} USING (feature)"""

TOP_DRIFTED = f"""
SELECT week, psi_rank, feature, psi FROM ({DRIFT_REPORT}) WHERE psi_rank <= 3 AND psi IS NOT NULL"""

LATEST_REPORT = f"""
SELECT week, feature, psi, psi_rank, psi_status FROM ({DRIFT_REPORT})
WHERE week = (SELECT max(week) FROM batch_rows)"""

FEATURE_HEALTH = f"""
SELECT week, feature, count(*) AS n_rows, count(*) - count(x) AS n_missing,
       avg((x IS NULL)::INT) AS missing_rate, any_value(rate) AS baseline_missing_rate,
       count(*) FILTER (x < low) AS n_below, count(*) FILTER (x > high) AS n_above
FROM {_WEEKS}
LEFT JOIN (SELECT feature, min(x) AS low, max(x) AS high, avg((x IS NULL)::INT) AS rate
           FROM {_BASELINE} GROUP BY feature) USING (feature)
GROUP BY week, feature"""

TRAILING_DRIFT = f"""
WITH counted AS {_BINS},
pooled AS (
    SELECT c.week, c.feature, c.bin, c.batch_n, c.n_values, c.n_baseline AS n_known,
           coalesce(sum(p.batch_n), 0)::BIGINT AS baseline_n,
           coalesce(sum(p.n_values), 0)::BIGINT AS n_baseline
    FROM counted c LEFT JOIN counted p ON p.feature = c.feature
         AND p.bin IS NOT DISTINCT FROM c.bin AND p.week BETWEEN c.week - 3 AND c.week - 1
    GROUP BY ALL)
SELECT week, feature, n_values, n_baseline AS n_trailing,
       CASE WHEN least(n_values, n_baseline, n_known) > 0 THEN coalesce(sum(psi_term), 0) END AS psi
FROM {sql.smoothed_bin_shares('pooled')} GROUP BY week, feature, n_values, n_baseline, n_known"""

_ROLLING_WINDOW_ROWS = (
    "(SELECT *, event_ts::DATE + unnest(range(7))::INT AS as_of FROM batch_rows)"
)

ROLLING_DAILY_DRIFT = f"""
WITH calendar AS (
    SELECT unnest(generate_series(min(event_ts)::DATE, max(event_ts)::DATE, INTERVAL 1 DAY))::DATE
           AS as_of
    FROM batch_rows)
SELECT as_of, feature, coalesce(n_values, 0) AS n_values, psi
FROM (SELECT as_of, unnest({sql.FEATURE_NAMES_ARRAY}) AS feature FROM calendar)
LEFT JOIN {psi(_ROLLING_WINDOW_ROWS, 'as_of')} USING (as_of, feature)"""

DRIFT_PERSISTENCE = f"""
WITH drifted AS (
    SELECT *, lag(week) OVER (PARTITION BY feature ORDER BY week) IS DISTINCT FROM week - 1 AS opens
    FROM {psi()} WHERE psi > 0.1),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY feature ORDER BY week) AS episode FROM drifted)
SELECT feature, min(week) AS start_week, max(week) AS end_week, count(*)::INT AS n_weeks,
       max(psi) AS peak_psi,
       CASE WHEN count(*) >= 3 THEN 'sustained'
            WHEN max(week) = (SELECT max(week) FROM batch_rows) THEN 'open'
            WHEN count(*) = 1 THEN 'spike' ELSE 'brief' END AS kind
FROM numbered GROUP BY feature, episode"""

MERCHANT_DRIFT = f"""
SELECT merchant_id, n_rows, n_baseline_rows, max_psi, n_drifted
FROM {drift_summary(psi(keys='merchant_id', segment='merchant_id'), 'merchant_id')}
JOIN (SELECT merchant_id, count(*) AS n_baseline_rows FROM baseline_rows GROUP BY 1)
USING (merchant_id)"""

_DIMENSIONS = ("merchant_id", "channel", "issuer_region", "device")
_SEGMENTS = f"""unnest({list(_DIMENSIONS)}) AS dimension,
    unnest([coalesce(nullif(s, ''), 'unknown')
            FOR s IN [{', '.join(f'{name}::VARCHAR' for name in _DIMENSIONS)}]]) AS segment"""
_DIMENSION_COLUMNS = ", ".join(_DIMENSIONS)

DRIFT_ROOT_CAUSE = f"""
WITH drifted AS (SELECT * FROM {psi()} WHERE psi > 0.1),
weights AS (
    SELECT week, feature, list(low_edge ORDER BY bin) AS lows, max(high_edge) AS top,
           list(ln(batch_share / baseline_share) ORDER BY bin) AS by_bin
    FROM {sql.smoothed_bin_shares(_BINS)} GROUP BY ALL),
sides AS (
    SELECT *, true AS own FROM {values('batch_rows', f'week, {_DIMENSION_COLUMNS}')}
    UNION ALL BY NAME
    SELECT known.*, week, false AS own
    FROM {values('baseline_rows', _DIMENSION_COLUMNS)} known JOIN drifted USING (feature)),
weighed AS (
    SELECT week, feature, psi, own, {_SEGMENTS},
           if(x BETWEEN lows[1] AND top, by_bin[len([e FOR e IN lows IF e <= x])], 0)
               / if(own, n_values, -n_baseline) AS part
    FROM sides JOIN drifted USING (week, feature) JOIN weights USING (week, feature)
    WHERE x IS NOT NULL)
SELECT week, feature, dimension, segment, count(*) FILTER (own) AS n_values,
       count(*) FILTER (NOT own) AS n_baseline,
       if(abs(sum(part)) < 1e-12, 0, sum(part)) AS contribution, max(psi) AS psi
FROM weighed GROUP BY week, feature, dimension, segment"""
