"""Per-segment drift detection, comparing each segment with its own baseline rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    lit,
    posexplode,
    size,
    struct,
    transform,
    zeroifnull,
)

from driftgauge.config import FEATURES, N_BINS, Thresholds
from driftgauge.functions.status import is_drifted
from driftgauge.operators.columns import unpivot_features
from driftgauge.operators.histograms import correct_unbinned_slots, aggregate_slots
from driftgauge.operators.ordering import search_cuts
from driftgauge.operators.psi import psi
from driftgauge.operators.quantiles import quantile_bins
from driftgauge.operators.skew import get_broadcast_limit, null_safe_join, salted_join
from driftgauge.session import materialize


def segment_drift(
    baseline_df: DataFrame,
    df: DataFrame,
    segment_keys: Sequence[str],
    batch_keys: Sequence[str] = (),
    features: Sequence[str] = FEATURES,
    limits: Thresholds = Thresholds(),
    n_bins: int = N_BINS,
) -> DataFrame:
    """Compute ``n_rows``, ``n_baseline_rows``, ``max_psi`` and ``n_drifted`` per segment and batch.

    Profiles that fit within the broadcast limit are broadcast, so rows are binned without a
    shuffle. Otherwise they stay distributed and a salted join is used. A segment without baseline
    rows has no PSI and therefore reports no drift.
    """
    keys = [*segment_keys, *batch_keys]
    profiles_df = materialize(
        quantile_bins(baseline_df, features, segment_keys, n_bins)
    )
    grids_df = profiles_df.select(
        *segment_keys, transform("bins.edges", _to_search_grid).alias("grids")
    )
    df = df.select(*keys, *features)
    if profiles_df.count() * len(features) * n_bins <= get_broadcast_limit(df):
        joined_df = null_safe_join(df, broadcast(grids_df), segment_keys, "left")
    else:
        joined_df = salted_join(df, grids_df, segment_keys, "left")

    values_df = unpivot_features(joined_df, features, [*keys, "grids"])
    grid = col("grids")[col("feature_index")]
    with_grid_df = values_df.withColumn("grid", grid).select("*", "grid.*")
    slots_df = correct_unbinned_slots(
        search_cuts(with_grid_df, n_bins, "slot"), col("top_edge")
    )
    expected_df = profiles_df.select(
        *segment_keys,
        "n_baseline_rows",
        posexplode("bins").alias("feature_index", "entry"),
    ).select(
        *segment_keys,
        "feature_index",
        "n_baseline_rows",
        "entry.n_baseline",
        "entry.baseline_counts",
    )
    return (
        null_safe_join(
            aggregate_slots(slots_df, keys, n_bins),
            expected_df,
            [*segment_keys, "feature_index"],
            "left",
        )
        .withColumn("psi", psi())
        .groupBy(*keys)
        .agg(
            F.max(col("n_values") + col("n_missing")).alias("n_rows"),
            zeroifnull(F.max("n_baseline_rows")).alias("n_baseline_rows"),
            coalesce(F.max("psi"), lit(0.0)).alias("max_psi"),
            count_if(is_drifted("psi", limits)).alias("n_drifted"),
        )
    )


def _to_search_grid(edges: Column) -> Column:
    """Convert a feature's bin edges to the struct used for bin lookup."""
    lower_edges = F.slice(edges, 1, greatest(size(edges) - 1, lit(1)))
    cuts = concat(array(lit(None)), lower_edges)
    return struct(cuts.alias("cuts"), array_max(edges).alias("top_edge"))
