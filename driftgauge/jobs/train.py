"""Jobs that train the initial model and retrain it on production data."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from driftgauge.config import NON_FEATURES, BoostingConfig, Thresholds
from driftgauge.functions.values import label
from driftgauge.jobs.monitor import monitor_all_batches
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.jobs.payments import read_payments, split_examples
from driftgauge.models.base import Classifier
from driftgauge.models.boosting import BoostedClassifier
from driftgauge.operators.columns import feature_columns, require_columns
from driftgauge.operators.comparison import compare_by_drifted_bin, evaluate_candidate
from driftgauge.operators.monitoring import RESULT_COLUMNS
from driftgauge.operators.profile import Profile
from driftgauge.operators.quality import class_balance, classification_report, quality
from driftgauge.operators.sampling import training_window
from driftgauge.operators.volume import latest_event_date
from driftgauge.session import materialize
from driftgauge.sources.storage import export_csv, read_back, replace_table

TRAINING_RUN = "baseline_training"
BASELINE_TABLE = "baseline"


def train_baseline(
    spark: SparkSession,
    payments: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train a model on raw payments, promote it, and store its training rows as the baseline.

    The features are the extract's signal columns, the log amount and the hour. Returns one row with
    the split sizes and the holdout metrics. Nothing is written until training has succeeded.
    """
    raw_df = read_payments(spark, payments)
    outputs = DeploymentOutputs(spark, output)
    examples = split_examples(raw_df, settings.seed)
    train_df, test_df = (
        examples.filter(col("split") == split) for split in ("train", "test")
    )
    model = BoostedClassifier.fit(
        train_df, feature_columns(train_df, NON_FEATURES), settings
    )
    holdout_metrics = materialize(compute_holdout_metrics(model, test_df))

    replace_table(
        raw_df.filter(label("class_label").isNull()), output, "unlabelled_payments"
    )
    version = outputs.models.save(model)
    baseline = store_baseline(examples, output)
    outputs.baselines.add(date.today(), baseline, model.features, f"model_{version}")
    outputs.models.promote(version)
    export_csv(
        classification_report(holdout_metrics, []), output, "holdout_report", ["label"]
    )
    metric_columns = [
        col("f1").alias("baseline_f1"),
        col("pr_auc").alias("baseline_pr_auc"),
    ]
    outputs.runs.record(
        TRAINING_RUN,
        _build_run_params(settings, version),
        holdout_metrics.select(*metric_columns),
    )

    class_stats = class_balance(baseline).first()
    return holdout_metrics.select(
        lit(class_stats.n_rows).cast("long").alias("n_train"),
        col("n_usable").alias("n_test"),
        col("n_positive").alias("n_test_positive"),
        lit(class_stats.class_weight).alias("class_weight"),
        *metric_columns,
    )


def store_baseline(examples: DataFrame, output: str) -> DataFrame:
    """Overwrite the stored baseline with the training split of ``examples``."""
    train_df = examples.filter(col("split") == "train").drop("split")
    return replace_table(train_df, output, BASELINE_TABLE)


def compute_holdout_metrics(model: Classifier, examples: DataFrame) -> DataFrame:
    """Compute the model's quality metrics for each ``split`` of ``examples``."""
    return quality(model.score(examples), ["split"], "model_score")


def train_classifier(
    spark: SparkSession,
    payments: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Fit and save a model, then reload it from storage and score every raw payment."""
    examples = split_examples(read_payments(spark, payments), settings.seed)
    train_df = examples.filter(col("split") == "train")
    fitted_model = BoostedClassifier.fit(
        train_df, feature_columns(train_df, NON_FEATURES), settings
    )
    model_store = DeploymentOutputs(spark, output).models
    loaded_model = model_store.load(model_store.save(fitted_model))

    test_df = examples.filter(col("split") == "test")
    scored_df = loaded_model.score(fitted_model.score(test_df, "fitted_score"))
    if not scored_df.filter(col("fitted_score") != col("model_score")).isEmpty():
        raise RuntimeError(
            "The saved model does not score like the one that was fitted."
        )
    return loaded_model.predict(examples).select(
        "txn_id", "target", "split", "model_score", "prediction"
    )


def monitor_active_model(
    spark: SparkSession, batches: str, output: str, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Monitor all batches with the active model and baseline in ``output``."""
    monitor_all_batches(spark, batches, output, limits=limits)
    results = DeploymentOutputs(spark, output).results.read()
    n_labelled = col("n_usable").alias("n_labelled")
    return results.select("week", "n_rows", n_labelled, *RESULT_COLUMNS)


def train_then_monitor(
    spark: SparkSession,
    payments: str,
    batches: str,
    output: str,
    settings: BoostingConfig = BoostingConfig(),
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Train on raw payments, then monitor every batch with the saved model and baseline."""
    train_baseline(spark, payments, output, settings)
    return monitor_active_model(spark, batches, output, limits)


def write_training_window(
    rows: DataFrame, output: str, as_of: date | None, features: Sequence[str] = ()
) -> DataFrame:
    """Write the retraining dataset ending on ``as_of``, partitioned by ``split``.

    ``features`` defaults to all feature columns in ``rows``.
    """
    features = features or feature_columns(rows, NON_FEATURES)
    require_columns(rows.columns, features, "The table to train on")
    window_df = training_window(
        rows.select("txn_id", "event_ts", *features, "target"), as_of
    )
    path = f"{output}/training_sets/{as_of}"
    window_df.write.parquet(path, mode="overwrite", partitionBy="split")
    return read_back(window_df, path)


@dataclass(frozen=True)
class Candidate:
    """A saved, unpromoted retrained model, with the holdout scored by it and the current model."""

    outputs: DeploymentOutputs
    version: int
    train: DataFrame
    scored: DataFrame

    @classmethod
    def fit(
        cls,
        window_df: DataFrame,
        current_model: Classifier,
        outputs: DeploymentOutputs,
        settings: BoostingConfig,
    ) -> "Candidate":
        """Train on the ``train`` split of a training window, and score its ``test`` split."""
        train_df, test_df = (
            window_df.filter(col("split") == split) for split in ("train", "test")
        )
        model = BoostedClassifier.fit(
            train_df, feature_columns(window_df, NON_FEATURES), settings
        )
        scored_df = model.score(
            current_model.score(test_df, "current_score"), "candidate_score"
        )
        return cls(
            outputs, outputs.models.save(model), train_df, materialize(scored_df)
        )

    def review(self, profile: Profile, limits: Thresholds = Thresholds()) -> DataFrame:
        """Compare both models per bin of each drifted feature, and save that under this version."""
        comparison = compare_by_drifted_bin(self.scored, profile, limits)
        return replace_table(
            comparison, self.outputs.model_reviews, f"version={self.version}"
        )


def retrain_and_review(
    rows: DataFrame,
    output: str,
    current_model: Classifier | None = None,
    profile: Profile | None = None,
    as_of: date | None = None,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train and review a candidate as :func:`retrain_and_promote` does, without promoting it."""
    outputs = DeploymentOutputs(rows.sparkSession, output)
    as_of = as_of or latest_event_date(rows)
    current_model = current_model or outputs.models.load()
    profile = profile or outputs.baseline().profile
    window_df = write_training_window(rows, output, as_of, profile.features)
    return Candidate.fit(window_df, current_model, outputs, settings).review(profile)


def retrain_and_promote(
    rows: DataFrame,
    output: str,
    current_model: Classifier | None = None,
    profile: Profile | None = None,
    as_of: date | None = None,
    settings: BoostingConfig = BoostingConfig(),
) -> DataFrame:
    """Train a candidate on recent production data, and promote it only if it improves F1.

    Both models are evaluated on the most recent days, which are held out from the candidate.
    ``as_of`` is the last date included and defaults to the latest payment date. Returns one row.

    ``current_model`` and ``profile`` default to the active model and baseline. If a baseline
    exists, the candidate uses its features and is also reviewed on those that drifted.
    """
    outputs = DeploymentOutputs(rows.sparkSession, output)
    as_of = as_of or latest_event_date(rows)
    current_model = current_model or outputs.models.load()
    if profile is None and (baseline_version := outputs.baselines.in_service()):
        profile = outputs.baselines.profile(baseline_version)
    window_df = write_training_window(
        rows, output, as_of, profile.features if profile else ()
    )
    candidate = Candidate.fit(window_df, current_model, outputs, settings)
    if profile:
        candidate.review(profile)

    evaluation = materialize(evaluate_candidate(candidate.scored, []))
    should_promote = evaluation.first().promote
    params = {
        **_build_run_params(settings, candidate.version),
        "as_of": as_of,
        "promoted": should_promote,
    }
    outputs.runs.record(
        f"retraining_{as_of}", params, evaluation.drop("n_rows", "promote")
    )
    if should_promote:
        outputs.models.promote(candidate.version)

    class_stats = class_balance(candidate.train).first()
    return evaluation.withColumnRenamed("n_rows", "n_test").select(
        lit(as_of).alias("as_of"),
        lit(class_stats.n_rows).cast("long").alias("n_train"),
        "n_test",
        lit(class_stats.class_weight).alias("class_weight"),
        *evaluation.drop("n_rows").columns,
    )


def _build_run_params(settings: BoostingConfig, version: int) -> Mapping[str, object]:
    return {**asdict(settings), "model_version": version}
