"""Explicit schemas for CSV files and streams, to avoid schema inference."""

from collections.abc import Sequence

from driftgauge.config import FEATURES, SIGNAL_COLUMNS
from driftgauge.operators.columns import quoted


def double_fields(names: Sequence[str]) -> str:
    """Return a DDL string that declares each column as a double."""
    return ", ".join(f"{quoted(name)} double" for name in names)


def string_fields(names: Sequence[str]) -> str:
    """Return a DDL string that declares each column as a string."""
    return ", ".join(f"{quoted(name)} string" for name in names)


def raw_payment_schema(signals: Sequence[str]) -> str:
    """Return the DDL schema of a raw payment extract with the given signal columns."""
    return f"txn_id bigint, {double_fields(['time_s', *signals, 'amount'])}, class_label int"


RAW_PAYMENT_SCHEMA = raw_payment_schema(SIGNAL_COLUMNS)

PAYMENT_SCHEMA = f"""txn_id bigint, week int, event_ts timestamp_ntz, merchant_id bigint, channel string,
    issuer_region string, device string, card_present boolean, {double_fields(FEATURES)},
    target int, score double"""

LABEL_EVENT_SCHEMA = (
    "label_id bigint, txn_id bigint, labelled_at timestamp_ntz, target int"
)

DELIVERY_SCHEMA = (
    "file_id bigint, file_path string, delivered_at timestamp_ntz, body string"
)

RUN_SCHEMA = """monitor_id bigint, week int, run_id bigint, finished_at timestamp_ntz,
    f1 double, pr_auc double, max_psi double, n_drifted bigint"""

# Lowercase header aliases that card-payment extracts commonly use for these columns.
HEADER_SYNONYMS = {"time_s": "time", "class_label": "class", "hour_of_day": "hour"}
