"""Combine drift and quality metrics into one alert status per batch."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, coalesce, col, lit, when, zeroifnull

from driftgauge.config import Thresholds
from driftgauge.functions import status
from driftgauge.functions.values import finite_or_null
from driftgauge.operators.histograms import compute_histograms
from driftgauge.operators.history import with_season, with_streak
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_summary, psi_by_feature, with_psi
from driftgauge.operators.quality import quality
from driftgauge.operators.segments import segment_drift
from driftgauge.operators.skew import deduplicate_with_counts, null_safe_join
from driftgauge.operators.volume import volume_check
from driftgauge.session import materialize

RESULT_COLUMNS = ("f1", "pr_auc", "max_psi", "n_drifted", "alert_status")


def verdicts(
    drift_df: DataFrame,
    quality_df: DataFrame,
    keys: Sequence[str] = ("week",),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Add ``n_usable``, ``f1``, ``pr_auc`` and ``alert_status`` to a drift summary."""
    joined_df = null_safe_join(
        drift_df, quality_df.select(*keys, "n_usable", "f1", "pr_auc"), keys, "left"
    )
    return joined_df.withColumns(
        {
            "n_usable": zeroifnull("n_usable"),
            "alert_status": status.alert_status(limits=limits),
        }
    )


def monitoring_results(
    df: DataFrame,
    profile: Profile,
    keys: Sequence[str] = ("week",),
    score_col: str = "score",
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute drift, quality and alert status per batch, for any model's ``score_col``."""
    drift_df = drift_summary(psi_by_feature(df, profile, keys), keys, limits)
    return verdicts(drift_df, quality(df, keys, score_col), keys, limits)


def segment_results(
    baseline_df: DataFrame,
    df: DataFrame,
    segment_keys: Sequence[str],
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute weekly results per segment, comparing each with its matching baseline segment."""
    keys = [*segment_keys, "week"]
    drift_df = segment_drift(baseline_df, df, segment_keys, ["week"], limits=limits)
    return verdicts(drift_df, quality(df, keys), keys, limits)


def registry_results(
    df: DataFrame, shadow_scores_df: DataFrame, registry_df: DataFrame, profile: Profile
) -> DataFrame:
    """Compute weekly results per registered model, on its own traffic, features and thresholds."""
    defaults = asdict(Thresholds())
    models_df = registry_df.select(
        "model_id",
        "features",
        *(
            coalesce(finite_or_null(name), lit(value)).alias(name)
            for name, value in defaults.items()
        ),
    )
    limits = Thresholds(*map(col, defaults))
    keys = ["model_id", "week"]

    scores_df = shadow_scores_df.select("txn_id", "model_id", "score").distinct()
    payments_df = deduplicate_with_counts(
        df, "txn_id", ["week", "target", *profile.features]
    )
    traffic_df = materialize(payments_df.join(scores_df, "txn_id").drop("txn_id"))
    model_psi_df = (
        with_psi(compute_histograms(traffic_df, profile, keys, "copies"), profile)
        .join(models_df, "model_id")
        .withColumn("psi", when(array_contains("features", col("feature")), col("psi")))
    )
    drift_df = drift_summary(model_psi_df, [*keys, *defaults], limits)
    quality_df = quality(traffic_df, keys, weight="copies")
    return verdicts(drift_df, quality_df, keys, limits).select(
        *keys, "n_rows", *RESULT_COLUMNS
    )


def alert_triage(
    results_df: DataFrame, seasons_df: DataFrame, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Return on-call triage details for each alerting week of :func:`monitoring_results`."""
    results_df = materialize(results_df)
    volume_flags_df = volume_check(results_df).select(
        "week", (col("flag") == "low").alias("low_volume")
    )
    streaks_df = with_streak(results_df, status.is_drift_alert("max_psi", limits))
    return (
        with_season(streaks_df.filter(col("alert_status") != status.OK), seasons_df)
        .join(volume_flags_df, "week")
        .select(
            "week",
            "alert_status",
            "max_psi",
            "f1",
            "low_volume",
            "drifted_features",
            col("streak").alias("drift_streak"),
            "in_season",
        )
    )
