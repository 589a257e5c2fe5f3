"""Root cause analysis for alerts: attribute drift to segments and measure its model impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    inline,
    last,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from driftgauge.config import CATEGORICAL_FEATURES, Thresholds
from driftgauge.functions.status import is_f1_below_threshold, is_drifted
from driftgauge.functions.values import nested_literal, is_binary_label
from driftgauge.models.base import Classifier
from driftgauge.operators.columns import feature_name, unpivot_features, quoted
from driftgauge.operators.comparison import compare_variants
from driftgauge.operators.histograms import unpivot_with_slots, aggregate_slots
from driftgauge.operators.ordering import cumulative_frame, cumulative_weights
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_summary, psi_by_feature, smoothed_share
from driftgauge.operators.skew import broadcast_if_small, get_group_limit, salted_join
from driftgauge.session import run_in_parallel, materialize

DIMENSIONS = ("merchant_id", *CATEGORICAL_FEATURES)

# Contributions below this magnitude are treated as rounding error.
_EPSILON = 1e-12


def drift_root_cause(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    profile: Profile,
    dimensions: Sequence[str] = DIMENSIONS,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Attribute the PSI of each week's drifted features to the segments of each dimension.

    With each value weighted by the log ratio of its bin's shares, PSI is the week's mean weight
    minus the baseline's. A segment's ``contribution`` is its portion of the weekly mean minus its
    portion of the baseline mean, so contributions sum to ``psi`` within a dimension. Null or empty
    segments are labelled ``unknown``. Only per-segment histograms are shuffled.
    """
    weights = transform(
        "baseline_counts",
        lambda n, i: log(
            smoothed_share(col("counts")[i], "n_values")
            / smoothed_share(n, "n_baseline")
        ),
    )
    drifted_df = psi_by_feature(batch_df, profile).filter(is_drifted("psi", limits))
    totals = struct("n_values", "n_baseline").alias("totals")
    weights_df = broadcast_if_small(
        drifted_df.select("week", "feature", "psi", totals, weights.alias("weights"))
    )
    drifted_features = weights_df.agg(collect_set("feature")).first()[0]
    selected_profile = profile.only(drifted_features or profile.features[:1])
    segment_structs = (
        struct(
            lit(name).alias("dimension"),
            expr(f"coalesce(nullif(string({quoted(name)}), ''), 'unknown')").alias(
                "segment"
            ),
        )
        for name in dimensions
    )
    segment_array = array(*segment_structs)

    def compute_contributions(
        df: DataFrame, keys: list[str], count_col: str, sign: int
    ) -> DataFrame:
        slots_df = unpivot_with_slots(
            df.withColumn("of", segment_array), selected_profile, [*keys, "of"]
        )
        slots_df = slots_df.select("*", feature_name(selected_profile.features))
        group_keys = [*keys, "feature", "dimension", "segment"]
        segment_slots_df = slots_df.join(
            weights_df, [*keys, "feature"], "left_semi"
        ).select("*", inline("of"))
        weighted_counts = transform(
            "weights", lambda weight, i: weight * col("counts")[i]
        )
        contribution = (
            sign
            * aggregate(weighted_counts, lit(0.0), lambda acc, x: acc + x)
            / col("totals")[count_col]
        )
        return (
            aggregate_slots(segment_slots_df, group_keys, selected_profile.n_bins)
            .filter(col("n_values") > 0)
            .join(weights_df, [*keys, "feature"])
            .select(
                "week",
                *group_keys[-3:],
                "psi",
                col("n_values").alias(count_col),
                contribution.alias("part"),
            )
        )

    net_contribution = F.sum("part")
    return (
        compute_contributions(batch_df, ["week"], "n_values", 1)
        .unionByName(
            compute_contributions(baseline_df, [], "n_baseline", -1),
            allowMissingColumns=True,
        )
        .groupBy("week", "feature", "dimension", "segment")
        .agg(
            *(
                zeroifnull(F.sum(count_col)).alias(count_col)
                for count_col in ("n_values", "n_baseline")
            ),
            when(F.abs(net_contribution) < _EPSILON, 0.0)
            .otherwise(net_contribution)
            .alias("contribution"),
            F.max("psi").alias("psi"),
        )
    )


def drift_impact(
    baseline_df: DataFrame,
    batch_df: DataFrame,
    profile: Profile,
    model: Classifier,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute weekly metrics before and after quantile mapping drifted features to the baseline.

    The ``cause`` of an F1 breach is ``drift`` if the mapping resolves it, else ``labels_or_data``.
    """
    summary_df = drift_summary(psi_by_feature(batch_df, profile), limits=limits)
    weeks_df = materialize(summary_df.select("week", "drifted_features"))
    drifted_df = weeks_df.select("week", explode("drifted_features").alias("feature"))
    feature_cols = dict.fromkeys(map(quoted, [*profile.features, *model.features]))
    labelled_df = batch_df.filter(is_binary_label("target")).select(
        "week", "target", *feature_cols
    )
    restored_df = restore_by_rank(
        model.score(labelled_df, "own_score"), batch_df, baseline_df, drifted_df
    )

    variants = {
        "own": ("own_score", "target"),
        "restored": ("restored_score", "target"),
    }
    metrics_df = compare_variants(
        model.score(restored_df, "restored_score"), ["week"], variants
    )
    cause = (
        when(~is_f1_below_threshold("own_f1", limits), "none")
        .when(is_f1_below_threshold("restored_f1", limits), "labels_or_data")
        .otherwise("drift")
    )
    return weeks_df.join(metrics_df, "week", "left").select(
        *weeks_df.columns,
        col("own_f1").alias("f1"),
        col("own_pr_auc").alias("pr_auc"),
        "restored_f1",
        "restored_pr_auc",
        cause.alias("cause"),
    )


def restore_by_rank(
    selected_df: DataFrame,
    batch_df: DataFrame,
    baseline_df: DataFrame,
    drifted_df: DataFrame,
) -> DataFrame:
    """Quantile-map the drifted features in ``selected_df`` to the baseline distribution.

    For each ``week`` and ``feature`` in ``drifted_df``, replace each finite value with the baseline
    value at the same quantile, based on its midrank among all of that week's rows in ``batch_df``.
    """
    features = sorted(drifted_df.agg(collect_set("feature")).first()[0])
    if not features:
        return selected_df
    feature_index = (
        array_position(nested_literal(features, "array<string>"), col("feature")) - 1
    )
    drifted_keys_df = broadcast_if_small(
        drifted_df.select("week", feature_index.cast("int").alias("number"))
    )

    def unpivot_drifted(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        values_df = unpivot_features(df, features, keys).withColumnRenamed(
            "feature_index", "number"
        )
        values_df = values_df.filter(col("value").isNotNull()).withColumn("n", lit(1))
        return (
            values_df.join(drifted_keys_df, ["week", "number"], "left_semi")
            if keys
            else values_df
        )

    (batch_ranks_df, _), (baseline_ranks_df, _), indexed_df = run_in_parallel(
        batch_df.sparkSession,
        lambda: cumulative_weights(
            unpivot_drifted(batch_df, ["week"]), ["week", "number"], ["n"]
        ),
        lambda: cumulative_weights(unpivot_drifted(baseline_df, []), ["number"], ["n"]),
        lambda: materialize(
            selected_df.withColumn("row_id", monotonically_increasing_id())
        ),
    )
    mapping_df = _match_ranks(batch_ranks_df, materialize(baseline_ranks_df))
    replacements_df = (
        salted_join(
            unpivot_drifted(indexed_df, ["week", "row_id"]),
            mapping_df,
            ["week", "number", "value"],
        )
        .groupBy("row_id")
        .agg(map_from_entries(collect_list(struct("number", "match"))).alias("matches"))
    )
    restored_cols = {
        name: coalesce(try_element_at("matches", lit(index)), expr(quoted(name)))
        for index, name in enumerate(features)
    }
    joined_df = indexed_df.join(replacements_df, "row_id", "left")
    return joined_df.withColumns(restored_cols).drop("row_id", "matches")


def _match_ranks(batch_ranks_df: DataFrame, baseline_ranks_df: DataFrame) -> DataFrame:
    """Find the baseline ``match`` for each distinct weekly value using an as-of join on rank.

    Ranks are partitioned into blocks. A tied baseline value is replicated to every block it spans.
    """
    block_size = max(1, get_group_limit(batch_ranks_df) // 16)
    baseline_sizes_df = broadcast_if_small(
        baseline_ranks_df.groupBy("number").agg(F.max("n_total").alias("n_known"))
    )
    midrank_expr = (
        "cast(2 * n_through - n AS decimal(20, 0)) * n_known div (2 * n_total) AS rank"
    )
    probe_df = batch_ranks_df.join(baseline_sizes_df, "number").selectExpr(
        "week", "number", "value", midrank_expr
    )
    lookup_df = baseline_ranks_df.selectExpr(
        "number",
        "value AS match",
        "n_through - n AS rank",
        f"explode(sequence((n_through - n) div {block_size}, (n_through - 1) div {block_size}))"
        " AS block",
    )
    rank_window = Window.partitionBy("number", "block").orderBy(
        "rank", asc_nulls_last("match")
    )
    return (
        probe_df.withColumn("block", expr(f"rank div {block_size}"))
        .unionByName(lookup_df, allowMissingColumns=True)
        .withColumn(
            "match", last("match", ignorenulls=True).over(cumulative_frame(rank_window))
        )
        .filter(col("value").isNotNull())
        .select("week", "number", "value", "match")
    )
