"""Compute feature histograms using the baseline's bins.

A histogram is one row per group and feature: a fixed-length ``counts`` array, plus the counters
``n_values`` (finite), ``n_missing``, ``n_below`` and ``n_above``. Histograms are additive, so
days, weeks and streaming micro-batches can be merged without rescanning the source rows.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit, try_divide, when

from driftgauge.functions.values import nested_literal
from driftgauge.operators.columns import unpivot_features, quoted
from driftgauge.operators.ordering import search_feature_cuts
from driftgauge.operators.profile import FeatureBins, Profile

# A value's slot is its bin index plus one, or one of these sentinels if it falls in no bin.
BELOW, MISSING, ABOVE = 0, -1, -2

COUNT_COLUMNS = ("n_values", "n_missing", "n_below", "n_above")
HISTOGRAM_SCHEMA = """feature_index int, counts array<bigint>, n_values bigint, n_missing bigint,
    n_below bigint, n_above bigint"""


def correct_unbinned_slots(slots_df: DataFrame, max_edge: Column) -> DataFrame:
    """Set ``slot`` to ``MISSING`` for nulls and to ``ABOVE`` for values above ``max_edge``.

    On input, ``slot`` is the number of lower bin edges at or below the value.
    """
    value = col("value")
    sentinel_slot = when(value.isNull(), MISSING).when(value > max_edge, ABOVE)
    return slots_df.withColumn("slot", sentinel_slot.otherwise(col("slot")))


def with_slots(long_df: DataFrame, profile: Profile) -> DataFrame:
    """Add ``slot`` to long-format data. Without bins, all in-range values share the first slot."""
    lower_edges = [
        entry.edges[:-1] or entry.edges or [-math.inf] for entry in profile.bins
    ]
    max_edges = nested_literal(
        [max(entry.edges, default=None) for entry in profile.bins], "array<double>"
    )
    return correct_unbinned_slots(
        search_feature_cuts(long_df, lower_edges, "slot"),
        max_edges[col("feature_index")],
    )


def unpivot_with_slots(
    df: DataFrame, profile: Profile, keys: Sequence[str]
) -> DataFrame:
    """Return one row per input row and feature, with ``feature_index`` and ``slot``."""
    return with_slots(unpivot_features(df, profile.features, keys), profile).drop(
        "value"
    )


def aggregate_slots(
    slots_df: DataFrame, keys: Sequence[str], n_bins: int, weight: str = "1"
) -> DataFrame:
    """Aggregate slots into histograms, weighting each row by the SQL expression ``weight``."""

    def sum_if_sql(condition: str) -> str:
        return f"sum(if(slot {condition}, {weight}, 0))"

    return slots_df.groupBy(*keys, "feature_index").agg(
        expr(
            f"array({', '.join(sum_if_sql(f'= {i}') for i in range(1, n_bins + 1))}) AS counts"
        ),
        expr(f"{sum_if_sql(f'!= {MISSING}')} AS n_values"),
        expr(f"{sum_if_sql(f'= {MISSING}')} AS n_missing"),
        expr(f"{sum_if_sql(f'= {BELOW}')} AS n_below"),
        expr(f"{sum_if_sql(f'= {ABOVE}')} AS n_above"),
    )


def compute_histograms(
    df: DataFrame, profile: Profile, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute the histogram of every group and feature in one scan. Only counts are shuffled.

    ``weight`` names an optional column holding the number of records each row represents.
    """
    slots_df = unpivot_with_slots(df, profile, [*keys, weight] if weight else keys)
    count_expr = F.sum(weight) if weight else count("*")
    slot_counts_df = slots_df.groupBy(*keys, "feature_index", "slot").agg(
        count_expr.alias("n")
    )
    return aggregate_slots(slot_counts_df, keys, profile.n_bins, "n")


def sum_slot_counts(n_bins: int, sum_fn: Callable[[Column], Column] = F.sum) -> Column:
    """Sum ``counts`` arrays element-wise, using an aggregate or window sum."""
    return array(*(sum_fn(expr(f"counts[{bin_index}]")) for bin_index in range(n_bins)))


def merge_histograms(
    histograms_df: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Sum histograms by ``keys`` and feature."""
    return histograms_df.groupBy(*keys, "feature_index").agg(
        sum_slot_counts(n_bins).alias("counts"),
        *(F.sum(name).alias(name) for name in COUNT_COLUMNS),
    )


def assign_bins(df: DataFrame, profile: Profile, keys: Sequence[str]) -> DataFrame:
    """Return each row's ``bins`` in feature order (null if unbinned) and ``n_out_of_range``."""
    bin_exprs, out_of_range_exprs = zip(*map(_feature_bin_sql, profile.bins))
    return df.select(
        *keys,
        expr(f"array({', '.join(bin_exprs)}) AS bins"),
        expr(
            f"size(filter(array({', '.join(out_of_range_exprs)}), stray -> stray)) AS n_out_of_range"
        ),
    )


def feature_health(
    baseline_stats_df: DataFrame,
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    """Count missing and out-of-range values per group and feature, which PSI does not reveal.

    ``baseline_stats_df`` is :func:`driftgauge.operators.profile.describe` applied to the baseline.
    """
    stats_by_feature = {row.feature: row for row in baseline_stats_df.collect()}

    def build_single_bin(name: str) -> FeatureBins:
        row = stats_by_feature.get(name)
        if row is None or row.n_values == 0:
            return FeatureBins(name, 0, [], [])
        return FeatureBins(
            name, row.n_values, [row.min_value, row.max_value], [row.n_values]
        )

    n_baseline_rows = max(
        (row.n_values + row.n_missing for row in stats_by_feature.values()), default=0
    )
    range_profile = Profile(tuple(map(build_single_bin, features)), n_baseline_rows)
    n_rows = col("n_values") + col("n_missing")
    n_baseline_missing = n_baseline_rows - col("n_baseline")
    return range_profile.attach(compute_histograms(df, range_profile, keys)).select(
        *keys,
        "feature",
        n_rows.alias("n_rows"),
        "n_missing",
        (col("n_missing") / n_rows).alias("missing_rate"),
        try_divide(n_baseline_missing, lit(n_baseline_rows)).alias(
            "baseline_missing_rate"
        ),
        "n_below",
        "n_above",
    )


def _feature_bin_sql(entry: FeatureBins) -> tuple[str, str]:
    """Build SQL for a feature value's bin index and for whether it is finite but out of range."""
    value = quoted(entry.feature)
    edges = [f"double('{edge!r}')" for edge in entry.edges]
    if not edges:
        return "int(NULL)", "false"

    def binary_search_sql(first: int, last: int) -> str:
        if first >= last:
            return str(first) if first == last else "int(NULL)"
        middle = (first + last + 1) // 2
        upper = binary_search_sql(middle, last)
        lower = binary_search_sql(first, middle - 1)
        return f"if({value} >= {edges[middle]}, {upper}, {lower})"

    in_range = f"({value} >= {edges[0]} AND {value} <= {edges[-1]})"
    bin_expr = f"if({in_range}, {binary_search_sql(0, len(edges) - 2)}, NULL)"
    return bin_expr, f"NOT {in_range} AND abs({value}) < double('inf')"
