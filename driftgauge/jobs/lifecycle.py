"""End-to-end release cycle, run as independent jobs that share only their output folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftgauge.config import BoostingConfig, Thresholds
from driftgauge.functions.weeks import monday_of, run_name
from driftgauge.jobs.monitor import run_weekly_monitoring
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.jobs.refresh import refresh_baseline
from driftgauge.jobs.train import retrain_and_promote, train_baseline
from driftgauge.operators.volume import list_weeks
from driftgauge.sources.tables import MissingBatchError


def run_release_cycle(
    spark: SparkSession,
    payments: str,
    production: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Train, monitor the second-to-last week, retrain, and monitor the last week.

    The baseline is refreshed if the candidate is promoted. The last week is excluded from both
    retraining and the refresh. Returns the stored results of both weekly runs, per feature, with
    the F1 scores of the current and candidate models. ``version`` is 0 if a run used the initial
    model and 1 if it used the candidate.
    """
    production_df = spark.read.parquet(production)
    outputs = DeploymentOutputs(spark, output)
    weeks = list_weeks(production_df)[-2:]
    if len(weeks) < 2:
        raise MissingBatchError(f"{production} needs the batches of at least two weeks")
    history_df = production_df.filter(col("week") < weeks[1])

    train_baseline(spark, payments, output, settings)
    initial_version = outputs.models.in_service()
    run_weekly_monitoring(spark, monday_of(weeks[0]), production, output, limits=limits)
    evaluation = retrain_and_promote(history_df, output, settings=settings).first()
    if evaluation.promote:
        refresh_baseline(history_df, output)
    run_weekly_monitoring(spark, monday_of(weeks[1]), production, output, limits=limits)

    results = outputs.results.read().filter(col("week").isin(weeks))
    model_versions = outputs.runs.params.read().filter(col("param") == "model_version")
    return (
        results.select("week", run_name("week").alias("run_name"), "f1", "pr_auc")
        .join(model_versions, "run_name")
        .join(spark.read.parquet(outputs.drift_reports), "week")
        .join(spark.read.parquet(outputs.test_reports), ["week", "feature"])
        .select(
            "week",
            "feature",
            (col("value").try_cast("int") - initial_version).alias("version"),
            *(
                lit(evaluation[f1]).cast("double").alias(f1)
                for f1 in ("current_f1", "candidate_f1")
            ),
            "n_baseline",
            "n_values",
            "psi",
            "f1",
            "pr_auc",
        )
    )
