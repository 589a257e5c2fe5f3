"""Compute exact running totals in value order, over groups of any size.

A plain window sorts a whole group in one task. Here heavy (skewed) groups are range-partitioned
by value: each range is sorted independently, and a small table of range totals supplies its
starting offset. The cut points come from a sample, but they only affect load balancing; every
row is counted and the totals do not depend on the cut points.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    coalesce,
    col,
    desc,
    expr,
    lit,
    percentile_approx,
    when,
    zeroifnull,
)

from driftgauge.config import SEED
from driftgauge.functions.values import nested_literal
from driftgauge.operators.columns import unpivot_features
from driftgauge.operators.skew import (
    GROUP_ROWS_COLUMN,
    HeavyGroups,
    broadcast_if_small,
    get_group_limit,
    null_safe_join,
)
from driftgauge.session import materialize

RANGE_COLUMN = "value_range"
_SAMPLE_ROWS_PER_RANGE = 32

# Cut points are embedded in the query plan, so their number is capped. The cap limits parallelism
# per group and feature, not task memory: Spark sorts each range and can spill to disk.
MAX_RANGES = 4096


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the start of the partition to the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame covering the entire partition."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def search_cuts(df: DataFrame, max_cuts: int, output_col: str) -> DataFrame:
    """Add ``output_col``: the number of a row's ascending ``cuts`` at or below its ``value``.

    The ``cuts`` array starts with an unused element. The binary search uses one projection per
    bit and needs no overflow checks, which keeps the generated code small and fast.
    """
    df = df.withColumn(output_col, lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        step = 1 << bit
        index_expr = (
            f"{output_col} | if(value >= get(cuts, {output_col} | {step}), {step}, 0)"
        )
        df = df.withColumn(output_col, expr(index_expr))
    return df.drop("cuts")


def search_feature_cuts(
    long_df: DataFrame, cuts: Sequence[Sequence[float]], output_col: str
) -> DataFrame:
    """Apply :func:`search_cuts` with a fixed list of cut points for each ``feature_index``."""
    cuts_literal = nested_literal(
        [[None, *points] for points in cuts], "array<array<double>>"
    )
    with_cuts_df = long_df.withColumn("cuts", cuts_literal[col("feature_index")])
    return search_cuts(with_cuts_df, max(map(len, cuts)), output_col)


@dataclass(frozen=True)
class ValueRanges:
    """Range partitioning for heavy groups in long-format data (``feature_index``, ``value``)."""

    heavy: HeavyGroups | None
    cuts: Sequence[Sequence[float]]
    descending: bool

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str] = (),
        *,
        descending: bool = False,
        min_ranges: int = 2,
        max_ranges: int = MAX_RANGES,
    ) -> "ValueRanges":
        """Choose cut points that split the heavy groups' rows evenly; none if no group is heavy."""
        heavy_groups = HeavyGroups.find(df, keys)
        if heavy_groups is None:
            return cls(None, [[] for _ in features], descending)
        n_ranges = min(
            max(math.ceil(heavy_groups.n_rows / get_group_limit(df)), min_ranges),
            max_ranges,
        )
        fraction = min(1.0, _SAMPLE_ROWS_PER_RANGE * n_ranges / heavy_groups.n_rows)
        sample_df = unpivot_features(
            heavy_groups.inside(df.sample(fraction, SEED)), features
        )
        probabilities = nested_literal(
            [step / n_ranges for step in range(1, n_ranges)], "array<double>"
        )
        cut_points = array_distinct(
            percentile_approx("value", probabilities, 4 * n_ranges)
        )
        cuts_by_feature = dict(
            sample_df.groupBy("feature_index").agg(cut_points).collect()
        )
        return cls(
            heavy_groups,
            [cuts_by_feature.get(index) or [] for index in range(len(features))],
            descending,
        )

    @property
    def columns(self) -> list[str]:
        """The range column as a grouping key; empty if there are no heavy groups."""
        return [RANGE_COLUMN] if self.heavy else []

    def assign(self, long_df: DataFrame) -> DataFrame:
        """Assign each value to its range. Groups that are not heavy use a single range."""
        if self.heavy is None:
            return long_df
        ranged_df = search_feature_cuts(
            self.heavy.mark(long_df), self.cuts, RANGE_COLUMN
        )
        is_small_group = col(GROUP_ROWS_COLUMN).isNull()
        return ranged_df.withColumn(
            RANGE_COLUMN, when(is_small_group, 0).otherwise(col(RANGE_COLUMN))
        )

    def window(self, keys: Sequence[str], *tie_breakers: Column) -> WindowSpec:
        """Return a window partitioned by group and range, and ordered by value."""
        range_window = Window.partitionBy(*keys, *self.columns)
        return range_window.orderBy(self._sorted("value"), *tie_breakers)

    def offsets(
        self, ranged_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
    ) -> DataFrame | None:
        """Compute ``_before``, ``_within`` and ``_overall`` weight sums per heavy-group range."""
        if self.heavy is None:
            return None
        if GROUP_ROWS_COLUMN not in ranged_df.columns:
            ranged_df = self.heavy.mark(ranged_df)
        range_totals_df = (
            ranged_df.filter(col(GROUP_ROWS_COLUMN).isNotNull())
            .groupBy(*keys, RANGE_COLUMN)
            .agg(*(F.sum(weight).alias(f"{weight}_within") for weight in weights))
        )
        group_window = Window.partitionBy(*keys).orderBy(self._sorted(RANGE_COLUMN))
        preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
        offset_cols = {}
        for weight in weights:
            offset_cols[f"{weight}_before"] = zeroifnull(
                F.sum(f"{weight}_within").over(preceding_frame)
            )
            offset_cols[f"{weight}_overall"] = F.sum(f"{weight}_within").over(
                unbounded_frame(group_window)
            )
        return broadcast_if_small(range_totals_df.withColumns(offset_cols))

    def accumulate(
        self,
        df: DataFrame,
        keys: Sequence[str],
        weights: Sequence[str],
        offsets_df: DataFrame | None,
        *tie_breakers: Column,
    ) -> DataFrame:
        """Add each weight's inclusive running total (``_through``) and group total (``_total``)."""
        window = self.window(keys, *tie_breakers)
        range_sums, group_sums = {}, {}
        for weight in weights:
            cumulative_col = f"{weight}_through"
            total_col = f"{weight}_total"
            range_sums[cumulative_col] = F.sum(weight).over(cumulative_frame(window))
            range_sums[total_col] = F.sum(weight).over(unbounded_frame(window))
            group_sums[cumulative_col] = col(cumulative_col) + zeroifnull(
                f"{weight}_before"
            )
            group_sums[total_col] = coalesce(f"{weight}_overall", total_col)
        df = df.withColumns(range_sums)
        if offsets_df is None:
            return df
        joined_df = null_safe_join(df, offsets_df, [*keys, RANGE_COLUMN], "left")
        return joined_df.withColumns(group_sums).select(df.columns)

    def merge_ties(
        self, ranged_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
    ) -> DataFrame:
        """Sum weights per group and distinct value to avoid sorting large numbers of tied rows."""
        sums = (F.sum(weight).alias(weight) for weight in weights)
        return ranged_df.groupBy(*keys, *self.columns, "value").agg(*sums)

    def running_totals(
        self, distinct_df: DataFrame, keys: Sequence[str], weights: Sequence[str]
    ) -> DataFrame:
        """Apply :meth:`accumulate` to values whose ties have already been merged."""
        ranged_df = self.assign(distinct_df)
        offsets_df = self.offsets(ranged_df, keys, weights)
        return self.accumulate(
            ranged_df.drop(GROUP_ROWS_COLUMN), keys, weights, offsets_df
        )

    def _sorted(self, name: str) -> Column:
        return desc(name) if self.descending else asc(name)


def cumulative_weights(
    df: DataFrame, keys: Sequence[str], weights: Sequence[str], descending: bool = False
) -> tuple[DataFrame, ValueRanges]:
    """Compute weights, running totals and group totals for each group's distinct values.

    ``df`` is scanned once. All further passes read its materialized counts per distinct ``value``.
    """
    sums = (F.sum(weight).alias(weight) for weight in weights)
    distinct_df = materialize(df.groupBy(*keys, "value").agg(*sums))
    ranges = ValueRanges.plan(distinct_df, ["value"], keys, descending=descending)
    long_df = distinct_df.withColumn("feature_index", lit(0))
    return ranges.running_totals(long_df, keys, weights).drop("feature_index"), ranges
