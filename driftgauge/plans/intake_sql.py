"""DuckDB SQL reference queries for ingestion."""

from driftgauge.config import FEATURES, SIGNAL_COLUMNS
from driftgauge.plans.shared_sql import (
    FEATURE_COLUMNS,
    EVENT_WEEK,
    FEATURE_NAMES_ARRAY,
    finite_or_null,
    psi,
    values,
)

_AMOUNT_LOG = (
    "CASE WHEN isfinite(amount) AND amount > -1 THEN ln(1 + amount) END AS amount_log"
)
_HOUR = """CASE WHEN isfinite(time_s) THEN (time_s - 86400 * floor(time_s / 86400)) / 3600 END
    AS hour_of_day"""
_FEATURES = ", ".join(
    [
        *(f"{finite_or_null(name)} AS {name}" for name in SIGNAL_COLUMNS),
        _AMOUNT_LOG,
        _HOUR,
    ]
)

AMOUNT_LOG = f"SELECT txn_id, {_AMOUNT_LOG} FROM card_txns"

HOUR_OF_DAY = f"SELECT txn_id, {_HOUR} FROM card_txns"

WEEK_INDEX = (
    f"SELECT DISTINCT txn_id, event_ts, {EVENT_WEEK} AS event_week FROM batch_rows"
)

SELECT_FEATURES = f"SELECT txn_id, {_FEATURES}, class_label AS target FROM card_txns"

DROP_MISSING = f"""
SELECT txn_id, feature, x AS value FROM {values('baseline_rows', 'txn_id')} WHERE x IS NOT NULL"""

PUBLISH_WEEKLY_BATCHES = f"""
SELECT txn_id, (floor(time_s / 604800) + 1)::INT AS week, printf('week_%02d', week) AS batch_name,
       {_FEATURES}, class_label AS target
FROM card_txns WHERE isfinite(time_s)"""

WRITE_BATCHES = f"SELECT txn_id, {FEATURE_COLUMNS}, target, week FROM batch_rows"

_FILES = r"""(SELECT *, [lower(trim(name, ' ')) FOR name IN string_split(lines[1], ',')] AS header
    FROM (SELECT *, regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
          FROM batch_files))"""

BATCH_FILE_SCHEMAS = f"""
SELECT file_id, file_path, len([name FOR name IN header IF name <> ''])::INT AS n_columns,
       [name FOR name IN {FEATURE_NAMES_ARRAY} IF list_contains(header, name)] AS common_features,
       [name FOR name IN {FEATURE_NAMES_ARRAY} IF NOT list_contains(header, name)] AS missing_features,
       [name FOR name, place IN header IF list_position(header, name) = place
        AND NOT list_contains({FEATURE_NAMES_ARRAY} || ['target', 'week', ''], name)] AS extra_columns,
       list_contains(header, 'target') AS has_target, list_has_all(header, {FEATURE_NAMES_ARRAY}) AS scorable
FROM {_FILES}"""

COMMON_FEATURES = (
    f"SELECT file_id, unnest(common_features) AS feature FROM ({BATCH_FILE_SCHEMAS})"
)

LATEST_FILES = rf"""(SELECT *, count(*) OVER (PARTITION BY file_path) AS n_deliveries,
        try_cast(regexp_extract(
            string_split(file_path, '/')[-1], '^week_(\d{{1,4}})\.csv$', 1) AS INT)
        AS week
    FROM {_FILES}
    QUALIFY row_number() OVER (PARTITION BY file_path
                               ORDER BY delivered_at DESC, file_id DESC) = 1)"""

_TYPED_COLUMNS = ", ".join(
    f"""CASE WHEN verdict = 'ok' THEN try_cast(nullif(lower(cells[{index}]), 'nan') AS DOUBLE)
        END AS {name}"""
    for index, name in enumerate(FEATURES, 1)
)

INGEST_BATCH_FILES = rf"""
WITH numbered AS (
    SELECT file_path, week, header, unnest(lines) AS line,
           generate_subscripts(lines, 1)::INT AS line_no
    FROM {LATEST_FILES} WHERE week IS NOT NULL),
picked AS (
    SELECT *, [coalesce(trim(fields[list_position(header, name)], ' '), '')
               FOR name IN {FEATURE_NAMES_ARRAY} || ['target']] AS cells
    FROM (SELECT *, string_split(line, ',') AS fields FROM numbered)
    WHERE line_no > 1 AND trim(line, ' ') <> ''),
checked AS (
    SELECT *, CASE WHEN len(fields) <> len(header) THEN 'bad_width'
                   WHEN NOT list_bool_and([regexp_full_match(
                            lower(cell), '|nan|[+-]?(\d+|\d+\.\d*|\.\d+)(e[+-]?\d+)?')
                        FOR cell IN cells[:-2]]) THEN 'bad_number'
                   WHEN cells[-1] NOT IN ('', '0', '1') THEN 'bad_target' ELSE 'ok' END AS verdict
    FROM picked)
SELECT file_path, line_no, week, verdict, {_TYPED_COLUMNS},
       CASE WHEN verdict = 'ok' THEN try_cast(cells[-1] AS INT) END AS target
FROM checked"""

BATCH_FILE_DRIFT = f"""
WITH loaded AS (SELECT * FROM ({INGEST_BATCH_FILES}) WHERE verdict = 'ok')
SELECT week, feature, n_files, n_values, psi
FROM {psi('loaded')}
JOIN (SELECT week, feature, count(DISTINCT file_path) AS n_files
      FROM {values('loaded', 'week, file_path')} WHERE x IS NOT NULL GROUP BY ALL)
USING (week, feature)"""
