"""Helpers to validate columns, select features and unpivot them for processing in a single plan.

The long format has one row per input row and feature: the caller's keys, ``feature_index`` (the
zero-based position in the feature list) and ``value``. Names are attached after aggregation,
so that the hot path hashes an integer.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, posexplode
from pyspark.sql.types import NumericType

from driftgauge.functions.values import nested_literal, finite_or_null


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    available_cols: Iterable[str], required_cols: Iterable[str], source: str
) -> None:
    """Raise an error listing every required column missing from ``source``, if there are any."""
    available_lower = {name.lower() for name in available_cols}
    missing_cols = [
        name for name in required_cols if name.lower() not in available_lower
    ]
    if missing_cols:
        raise MissingColumnsError(
            f"{source} lacks the columns: {', '.join(missing_cols)}"
        )


def feature_columns(df: DataFrame, excluded_cols: Iterable[str]) -> list[str]:
    """Return the numeric columns that are not excluded, in schema order."""
    fields = df.drop(*excluded_cols).schema
    return [field.name for field in fields if isinstance(field.dataType, NumericType)]


def common_features(features: Iterable[str], df: DataFrame) -> list[str]:
    """Return the features present in ``df``, preserving the order of ``features``."""
    available_lower = {name.lower() for name in df.columns}
    return [name for name in features if name.lower() in available_lower]


def quoted(name: str) -> str:
    """Quote a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def feature_array(features: Sequence[str], data_type: str = "double") -> Column:
    """Cast the features to ``data_type`` and combine them into an array column."""
    return F.expr(
        f"array({', '.join(f'CAST({quoted(f)} AS {data_type})' for f in features)})"
    )


def per_feature(template: str, features: Sequence[str]) -> Column:
    """Build an array of per-feature SQL expressions; ``{value}`` is the finite value or null."""
    cast_exprs = (f"double({quoted(name)})" for name in features)
    finite_exprs = (
        f"if(abs({expr}) < double('inf'), {expr}, NULL)" for expr in cast_exprs
    )
    return F.expr(
        f"array({', '.join(template.format(value=expr) for expr in finite_exprs)})"
    )


def unpivot_features(
    df: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric features to long format.

    Missing values are kept as nulls, so every group has a row for every feature and no
    downstream join is needed to fill gaps.
    """
    exploded = posexplode(feature_array(features)).alias("feature_index", "value")
    return df.select(*keys, exploded).withColumn("value", finite_or_null("value"))


def feature_name(features: Sequence[str]) -> Column:
    """Look up the ``feature`` name for each row's ``feature_index``."""
    return nested_literal(list(features), "array<string>")[col("feature_index")].alias(
        "feature"
    )


def drop_missing(
    df: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Unpivot features and drop null or non-finite values, keeping each row's other features."""
    finite_df = unpivot_features(df, features, keys).filter(col("value").isNotNull())
    return finite_df.select(*keys, feature_name(features), "value")
