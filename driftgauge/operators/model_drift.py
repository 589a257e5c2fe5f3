"""Measure model score drift and importance-weighted feature drift."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, zeroifnull

from driftgauge.functions.values import prediction
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import psi_by_feature
from driftgauge.session import materialize_all


def score_drift(
    baseline_df: DataFrame, df: DataFrame, score_col: str = "model_score"
) -> DataFrame:
    """Measure weekly score drift against the baseline. No labels are needed."""
    baseline_scores_df, weekly_scores_df = materialize_all(
        baseline_df.select(score_col), df.select("week", score_col)
    )
    flagged_rate = avg(prediction(score_col))
    psi_df = psi_by_feature(
        weekly_scores_df, Profile.fit(baseline_scores_df, [score_col])
    ).select("week", "psi")
    return (
        weekly_scores_df.groupBy("week")
        .agg(avg(score_col).alias("mean_score"), flagged_rate.alias("flagged_rate"))
        .withColumn(
            "baseline_flagged_rate", baseline_scores_df.agg(flagged_rate).scalar()
        )
        .join(psi_df, "week")
    )


def weight_by_importance(psi_df: DataFrame, importance_df: DataFrame) -> DataFrame:
    """Weight weekly PSI by feature ``importance``, which is 0 for features the model never uses."""
    weight = coalesce("importance", lit(0.0))
    return psi_df.join(importance_df, "feature", "left").select(
        "week",
        "feature",
        zeroifnull("n_splits").alias("n_splits"),
        weight.alias("importance"),
        "psi",
        (weight * col("psi")).alias("weighted_psi"),
    )
