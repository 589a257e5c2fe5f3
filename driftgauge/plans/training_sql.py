"""DuckDB SQL for the training queries whose results do not depend on randomness."""

from driftgauge.plans.shared_sql import LATEST_DATE

CLASS_WEIGHT = """
SELECT (negatives - round(negatives / 5))::BIGINT AS n_negative,
       (positives - round(positives / 5))::BIGINT AS n_positive,
       n_negative / nullif(n_positive, 0) AS class_weight
FROM (SELECT count(*) FILTER (class_label = 0) AS negatives,
             count(*) FILTER (class_label = 1) AS positives FROM card_txns)"""

TRAINING_WINDOW = f"""
SELECT DISTINCT txn_id, event_ts::DATE AS event_date, target,
       CASE WHEN event_ts::DATE > {LATEST_DATE} - 14 THEN 'test' ELSE 'train' END AS split
FROM batch_rows WHERE target IN (0, 1) AND event_ts::DATE > {LATEST_DATE} - 90"""
