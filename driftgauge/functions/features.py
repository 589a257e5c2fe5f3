"""Model features derived from the fields of a raw payment."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, log1p, pmod

from driftgauge.config import SIGNAL_COLUMNS
from driftgauge.functions.values import finite_or_null

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def amount_log(amount: Column | str) -> Column:
    """Return ln(1 + amount) if the amount is finite and above -1, otherwise null."""
    return log1p(finite_or_null(amount))


def hour_of_day(seconds: Column | str) -> Column:
    """Convert seconds since a reference midnight to a fractional hour in [0, 24)."""
    return pmod(finite_or_null(seconds), lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR


def elapsed_week(seconds: Column | str) -> Column:
    """Convert seconds since the start of an extract to a 1-based week number."""
    return (floor(finite_or_null(seconds) / SECONDS_PER_WEEK) + 1.0).try_cast("int")


def build_feature_columns(
    signal_columns: Sequence[str] = SIGNAL_COLUMNS,
) -> list[Column]:
    """Build all feature columns for a raw payment, in feature order. Invalid values become null."""
    return [
        *(finite_or_null(name).alias(name) for name in signal_columns),
        amount_log("amount").alias("amount_log"),
        hour_of_day("time_s").alias("hour_of_day"),
    ]
