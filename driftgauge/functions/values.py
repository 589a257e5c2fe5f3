"""Column helpers for cleaning values and building small lookup literals."""

import json
import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode_outer,
    format_string,
    from_json,
    lit,
    lower,
    nullif,
    rint,
    signum,
    trim,
    when,
)

from driftgauge.config import DECISION_THRESHOLD


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, passing an existing Column through."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is finite. Spark sorts NaN above infinity, so one test excludes both."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def is_binary_label(value: Column | str) -> Column:
    """Check whether a value is 0 or 1."""
    return as_column(value).isin(0, 1)


def label(value: Column | str) -> Column:
    """Return the value if it is 0 or 1, otherwise null."""
    return when(is_binary_label(value), as_column(value))


def prediction(score: Column | str) -> Column:
    """Return 1 above the decision threshold, 0 at or below it, or null for a non-finite score."""
    return (finite_or_null(score) > DECISION_THRESHOLD).cast("int")


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def normalize_channel(channel: Column | str) -> Column:
    """Trim and lowercase a channel name, defaulting to ``unknown`` if it is null or blank."""
    return coalesce(nullif(lower(trim(channel)), lit("")), lit("unknown"))


def format_fixed_point(value: Column | str, decimals: int) -> Column:
    """Format a double to ``decimals`` decimal places, matching Python and C rounding.

    Java formats 0.1235 as 0.124 even though the double is just below the midpoint. Such apparent
    ties are broken using the exact scaling error, computed with a Dekker split (Dekker, 1971).
    """
    number = as_column(value)
    scale = float(10**decimals)
    scaled = number * scale
    split_product = number * float(2**27 + 1)
    high = split_product - (split_product - number)
    error = (high * scale - scaled) + (number - high) * scale
    tie_breaker = when(F.abs(scaled % 1) == 0.5, signum(error) / 4).otherwise(0.0)
    return format_string(f"%.{decimals}f", rint(scaled + tie_breaker) / scale)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so filter pushdown cannot duplicate it."""
    return explode_outer(array(expr))


def nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from one JSON string that the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)
