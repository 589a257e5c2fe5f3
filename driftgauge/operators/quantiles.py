"""Exact, linearly interpolated quantile bins (type 7 of Hyndman and Fan, 1996).

Each group is first aggregated into quantile summaries (the ``marks`` column): per feature, the
number of finite values and each distinct quantile with the number of values below it. Bin edges
and counts are derived from these summaries.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    arrays_zip,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline_outer,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from driftgauge.config import N_BINS
from driftgauge.operators.columns import per_feature
from driftgauge.operators.group_quantiles import compute_group_quantiles
from driftgauge.operators.ordering import RANGE_COLUMN, ValueRanges
from driftgauge.operators.runs import build_sorted_runs
from driftgauge.operators.skew import null_safe_join
from driftgauge.session import materialize

# With at least this many ranges, only a few per cent of a large group's rows fall in ranges that
# contain a bin edge.
_MIN_RANGES = 256


def quantile_bins(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str] = (),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Return one row per group with ``n_baseline_rows`` and ``bins`` (one entry per feature).

    Each entry holds ``n_baseline`` (the number of finite values), ``edges`` (their distinct
    quantiles) and ``baseline_counts`` (the count per bin). Bins are [low, high), except the last,
    which is closed.

    Group sizes are computed first. Small groups are sorted in full. Large groups avoid a full
    sort: counts per value range identify the ranges containing an edge, and only those are
    shuffled.
    """
    ranges = ValueRanges.plan(df, features, keys, min_ranges=_MIN_RANGES)
    if ranges.heavy is None:
        summary_df = _small_group_quantiles(df, features, keys, n_bins)
    else:
        summary_df = _large_group_quantiles(
            ranges.heavy.inside(df), features, keys, n_bins, ranges
        )
        if keys:
            small_df = _small_group_quantiles(
                ranges.heavy.outside(df), features, keys, n_bins
            )
            summary_df = summary_df.unionByName(small_df)
    return summary_df.select(
        *keys, "n_baseline_rows", transform("marks", _summary_to_bins).alias("bins")
    )


def _small_group_quantiles(
    df: DataFrame, features: Sequence[str], keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Compute quantile summaries from sorted arrays for groups within the group size limit."""
    if keys:
        return compute_group_quantiles(df, features, keys, n_bins)

    def summarize(values: Column) -> Column:
        return _quantile_summary(
            size(values).cast("long"),
            n_bins,
            value_at=lambda rank: values[rank],
            first_tied_rank=lambda rank: array_position(values, values[rank]) - 1,
        )

    sorted_arrays_df = df.agg(
        count("*").alias("n_baseline_rows"),
        per_feature("sort_array(collect_list({value}))", features).alias("sorted"),
    )
    return sorted_arrays_df.select(
        "n_baseline_rows", transform("sorted", summarize).alias("marks")
    )


def _large_group_quantiles(
    df: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    n_bins: int,
    ranges: ValueRanges,
) -> DataFrame:
    """Compute quantile summaries by filtering each feature to the two values around each edge."""
    group_cols = [*keys, "feature_index"]
    runs_df = materialize(build_sorted_runs(df, features, keys, ranges.cuts))
    offsets_df = ranges.offsets(runs_df, group_cols, ["n", "n_rows"])
    edge_ranges_df = offsets_df.filter(
        _contains_quantile_rank(
            col("n_before"), col("n_within"), col("n_overall"), n_bins
        )
    )
    group_and_size_cols = [*group_cols, "n_rows_overall"]
    # inline_outer keeps a row for a feature with no values, preserving its position in the array.
    exploded = inline_outer(arrays_zip("values", "counts")).alias("value", "n")
    candidates_df = null_safe_join(
        runs_df,
        edge_ranges_df.select(*group_and_size_cols, RANGE_COLUMN),
        [*group_cols, RANGE_COLUMN],
    )
    values_df = candidates_df.select(
        *group_and_size_cols, RANGE_COLUMN, exploded
    ).fillna({"n": 0})
    value_counts_df = ranges.merge_ties(values_df, group_and_size_cols, ["n"])
    neighbours_df = (
        ranges.accumulate(
            value_counts_df, group_cols, ["n"], edge_ranges_df.drop("n_rows_overall")
        )
        .withColumn("n_below", col("n_through") - col("n"))
        .filter(
            _contains_quantile_rank(col("n_below"), col("n"), col("n_total"), n_bins)
        )
        .groupBy(*group_cols, "n_rows_overall", "n_total")
        .agg(
            sort_array(collect_list(struct("n_through", "n_below", "value"))).alias(
                "steps"
            )
        )
    )

    def get_cdf_step(rank: Column) -> Column:
        return F.filter("steps", lambda step: step["n_through"] > rank)[0]

    summary = _quantile_summary(
        col("n_total"),
        n_bins,
        value_at=lambda rank: get_cdf_step(rank)["value"],
        first_tied_rank=lambda rank: get_cdf_step(rank)["n_below"],
    )
    ordered_summaries = sort_array(collect_list(struct("feature_index", "marks")))
    return (
        neighbours_df.withColumn("marks", summary)
        .groupBy(*keys, col("n_rows_overall").alias("n_baseline_rows"))
        .agg(ordered_summaries["marks"].alias("marks"))
    )


def _contains_quantile_rank(
    first_rank: Column, length: Column, n: Column, n_bins: int
) -> Column:
    """Check whether a rank interval contains any floor(j * (n - 1) / n_bins) or the next rank."""
    distance_to_quantile = pmod((1 - first_rank) * n_bins, greatest(n - 1, lit(1)))
    return distance_to_quantile < (length + 1) * n_bins


def _quantile_summary(
    n: Column,
    n_bins: int,
    value_at: Callable[[Column], Column],
    first_tied_rank: Callable[[Column], Column],
) -> Column:
    """Return the value count and each distinct quantile with the number of values below it."""

    def to_rank_and_fraction(position: Column) -> Column:
        rank = call_function("div", position, lit(n_bins))
        return struct(
            rank.alias("rank"), ((position % n_bins) / n_bins).alias("fraction")
        )

    def interpolate(fractional_rank: Column) -> Column:
        rank = fractional_rank["rank"]
        fraction = fractional_rank["fraction"]
        low = value_at(rank)
        edge = when(
            fraction > 0, low + (value_at(rank + 1) - low) * fraction
        ).otherwise(low)
        n_below = when(edge > low, rank + 1).otherwise(first_tied_rank(rank))
        return struct(edge.alias("edge"), n_below.alias("n_below"))

    positions = when(n > 0, sequence(lit(0), (n - 1) * n_bins, n - 1)).otherwise(
        array()
    )
    points = array_distinct(
        transform(transform(positions, to_rank_and_fraction), interpolate)
    )
    return struct(n.alias("n"), points.alias("points"))


def _summary_to_bins(marks: Column) -> Column:
    points = marks["points"]
    start_ranks = F.slice(points["n_below"], 1, greatest(size(points) - 1, lit(0)))
    bin_counts = zip_with(
        start_ranks,
        F.slice(start_ranks, 2, size(points)),
        lambda start, end: coalesce(end, marks["n"]) - start,
    )
    return struct(
        marks["n"].alias("n_baseline"),
        points["edge"].alias("edges"),
        bin_counts.alias("baseline_counts"),
    )
