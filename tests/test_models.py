"""Tests for model training, persistence and promotion. A few trees are enough to cover each step."""

import inspect
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from driftgauge import cli
from driftgauge.config import FEATURES, BoostingConfig
from driftgauge.jobs import train
from driftgauge.jobs.closed_loop import ClosedLoop
from driftgauge.jobs.lifecycle import run_release_cycle
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.jobs.payments import split_examples
from driftgauge.models.boosting import BoostedClassifier, MissingClassError
from driftgauge.models.store import load_model
from driftgauge.models.trees import TreeEnsemble
from driftgauge.operators.columns import MissingColumnsError
from driftgauge.operators.profile import Profile
from driftgauge.plans import baseline, scoring
from driftgauge.sources.schemas import LABEL_EVENT_SCHEMA
from tests import textbook
from tests.awkward import INF, NAN, TREE_SCHEMA, make_df
from tests.compare import assert_rows

SEASON_SCHEMA = "first_day date, final_day date"
SMALL_BOOSTING_CONFIG = BoostingConfig(n_estimators=3, max_depth=3, learning_rate=0.5)


def make_stump_model(spark, threshold, missing_left=True):
    """Build a decision stump that predicts fraud when v1 >= ``threshold``."""
    split = {"feature": "v1", "threshold": threshold, "missing_left": missing_left}
    nodes = [
        split | {"left_node": 1, "right_node": 2},
        {"leaf_value": -3.0},
        {"leaf_value": 3.0},
    ]
    return TreeEnsemble(make_df(spark, [(0, nodes)], TREE_SCHEMA))


def production(spark, weeks, jump_week):
    """Generate payments separable by v1, with v1 shifted by 10 from ``jump_week`` onwards."""
    return spark.range(140 * weeks).selectExpr(
        "id AS txn_id",
        "int(id div 140 + 1) AS week",
        "timestamp_ntz'2024-01-01 00:00:00' + id * INTERVAL 72 MINUTES AS event_ts",
        "int(id % 5 = 0) AS target",
        f"double(2 * target + id % 7 / 7 + if(week >= {jump_week}, 10, 0)) AS v1",
        *(f"0D AS {name}" for name in FEATURES[1:]),
    )


def test_boosting_config_defaults():
    assert BoostingConfig() == BoostingConfig(
        n_estimators=300, max_depth=6, learning_rate=0.05, seed=42
    )
    assert BoostingConfig() == BoostingConfig(min_leaf_rows=1, feature_subset="all")


def test_closed_loop_uses_default_boosting_config():
    assert (
        inspect.signature(ClosedLoop).parameters["settings"].default == BoostingConfig()
    )
    command = "closed-loop --production a --verdicts b --seasons c --output d"
    args = cli.build_parser().parse_args(command.split())
    assert (args.n_estimators, args.max_depth, args.learning_rate) == (300, 6, 0.05)


def test_classifier_fits_small_separable_dataset(spark):
    df = production(spark, weeks=1, jump_week=99).limit(90)
    predictions_df = BoostedClassifier.fit(
        df, FEATURES, BoostingConfig(n_estimators=2)
    ).predict(df)
    assert_rows(
        predictions_df.select("target", "prediction").distinct(), [(0, 0), (1, 1)]
    )


@pytest.mark.parametrize("missing_left", [True, False])
def test_tree_split_uses_strict_threshold_and_routes_missing_values(
    spark, missing_left
):
    values = [np.nextafter(0.1, 0), 0.1, -INF, INF, NAN, None]
    scored_df = make_stump_model(spark, 0.1, missing_left).predict(
        make_df(spark, enumerate(values), "id int, v1 double")
    )
    missing_pred = int(not missing_left)
    assert [row.prediction for row in sorted(scored_df.collect())] == [
        0,
        1,
        0,
        1,
        missing_pred,
        missing_pred,
    ]


def test_leaf_only_model_requires_no_features(spark):
    model = TreeEnsemble(
        make_df(
            spark,
            [(0, [{"leaf_value": 1.0}]), (1, [{"leaf_value": -1.0}])],
            TREE_SCHEMA,
        )
    )
    assert_rows(model.predict(spark.range(1)), [(0, 0.5, 0)])


def test_scoring_error_names_missing_feature(spark):
    with pytest.raises(MissingColumnsError, match="lacks the columns: v1"):
        make_stump_model(spark, 0.0).score(spark.range(1))


def test_training_with_missing_class_raises_and_writes_nothing(
    spark, awkward, tmp_path
):
    awkward["card_txns"].where("class_label != 1").write.parquet(
        f"{tmp_path}/legitimate"
    )
    with pytest.raises(MissingClassError, match="0 positive"):
        train.train_baseline(
            spark, f"{tmp_path}/legitimate", f"{tmp_path}/out", SMALL_BOOSTING_CONFIG
        )
    assert not (tmp_path / "out").exists()


def test_class_weights_allow_minority_class_predictions(spark):
    df = spark.range(400).selectExpr("double(id < 40) AS x", "int(id < 10) AS target")
    predictions_df = BoostedClassifier.fit(df, ["x"], SMALL_BOOSTING_CONFIG).predict(df)
    assert_rows(
        predictions_df.select("x", "prediction").distinct(), [(1.0, 1), (0.0, 0)]
    )


def test_saved_classifier_ranks_holdout_fraud_high(spark, sample, tmp_path):
    config = BoostingConfig(n_estimators=12)
    scored_pdf = train.train_classifier(
        spark, sample.path("card_txns"), str(tmp_path), config
    ).toPandas()
    assert (
        len(scored_pdf) == sample["card_txns"].count()
        and scored_pdf.model_score.between(0, 1).all()
    )
    assert (scored_pdf.prediction == (scored_pdf.model_score > 0.5)).all()
    assert (scored_pdf.target.isna() == (scored_pdf.split == "unlabelled")).all()
    test_pdf = scored_pdf[scored_pdf.split == "test"]
    assert textbook.average_precision(test_pdf.target, test_pdf.model_score) >= 0.3


def test_stored_model_holdout_metrics_match_reference(spark, awkward):
    examples_df = split_examples(awkward["card_txns"])
    test_pdf = awkward.model().score(examples_df.where("split = 'test'")).toPandas()
    metrics = scoring.holdout_metrics(spark, awkward.data_dir).first()
    assert (metrics.n_usable, metrics.n_positive) == (
        len(test_pdf),
        test_pdf.target.sum(),
    )
    assert metrics.pr_auc == pytest.approx(
        textbook.average_precision(test_pdf.target, test_pdf.model_score)
    )


def test_train_then_monitor_uses_saved_artifacts(spark, awkward, tmp_path):
    output_dir = str(tmp_path)
    production_pdf = awkward["batch_rows"].toPandas()
    input_paths = awkward.path("card_txns"), awkward.path("batch_rows")
    results = train.train_then_monitor(
        spark, *input_paths, output_dir, SMALL_BOOSTING_CONFIG
    ).collect()

    baseline_df = spark.read.parquet(f"{output_dir}/baseline")
    outputs = DeploymentOutputs(spark, output_dir)
    assert_rows(baseline_df, baseline.write_baseline(spark, awkward.data_dir))
    n_unlabelled = spark.read.parquet(f"{output_dir}/unlabelled_payments").count()
    report_df = spark.read.csv(f"{output_dir}/holdout_report.csv", header=True)
    n_test = int(report_df.where("label = 'accuracy'").first().support)
    assert baseline_df.count() + n_test + n_unlabelled == awkward["card_txns"].count()

    is_training_run = col("run_name") == "baseline_training"
    params = dict(
        outputs.runs.params.read()
        .where(is_training_run)
        .select("param", "value")
        .collect()
    )
    metrics = dict(
        outputs.runs.metrics.read()
        .where(is_training_run)
        .select("metric", "value")
        .collect()
    )
    assert (
        params.items()
        >= {"n_estimators": "3", "max_depth": "3", "learning_rate": "0.5"}.items()
    )
    assert metrics["baseline_f1"] > 0.7 and metrics["baseline_pr_auc"] > 0.6

    baseline_pdf = baseline_df.toPandas()
    scored_pdf = outputs.models.load().score(awkward["batch_rows"]).toPandas()
    assert len(results) == production_pdf.week.nunique()
    for result in results:
        week_pdf = scored_pdf[scored_pdf.week == result.week]
        assert (result.n_rows, result.n_labelled) == (
            len(week_pdf),
            week_pdf.target.isin([0, 1]).sum(),
        )
        assert result.pr_auc == pytest.approx(
            textbook.average_precision(week_pdf.target, week_pdf.model_score)
        )
        assert result.max_psi == pytest.approx(
            max(textbook.psi(baseline_pdf[f], week_pdf[f]) or 0 for f in FEATURES)
        )


def test_candidate_with_equal_metrics_is_saved_but_not_promoted(spark, tmp_path):
    df = production(spark, weeks=14, jump_week=99)
    comparison_df = train.retrain_and_promote(
        df.union(df),
        str(tmp_path),
        make_stump_model(spark, 1.5),
        settings=SMALL_BOOSTING_CONFIG,
    )
    assert_rows(
        comparison_df,
        [(date(2024, 4, 7), 76 * 20, 14 * 20, 4.0, 1.0, 1.0, 1.0, 1.0, False)],
    )
    outputs = DeploymentOutputs(spark, str(tmp_path))
    assert outputs.models.in_service() is None
    assert outputs.models.load(1).features == list(FEATURES)
    assert (
        outputs.runs.params.read().where("param = 'promoted'").first().value == "False"
    )


def test_review_reports_candidate_improvements_without_promoting(spark, tmp_path):
    df = production(spark, weeks=5, jump_week=2)
    output_dir = str(tmp_path)
    current_model = make_stump_model(spark, 1.5)
    profile = Profile.fit(df.where("week = 1"))
    review_df = train.retrain_and_review(
        df, output_dir, current_model, profile, settings=SMALL_BOOSTING_CONFIG
    )
    # After the shift, all 280 payments exceed the top bin edge and the current model flags them all.
    expected_metrics = (280, 56, 56, 224, 1 / 6, 0.2, 56, 0, 1.0, 1.0, True)
    assert_rows(
        review_df, [("all", 0, *expected_metrics), ("v1", -1, *expected_metrics)]
    )
    assert_rows(spark.read.parquet(f"{output_dir}/models/reviews/version=1"), review_df)
    assert DeploymentOutputs(spark, output_dir).models.in_service() is None


def test_release_cycle_infers_features_and_uses_active_model_and_baseline(
    spark, tmp_path
):
    extract_dir, production_dir, output_dir = (
        str(tmp_path / name) for name in ("extract", "live", "out")
    )
    df = production(spark, weeks=6, jump_week=2).selectExpr(
        "txn_id", "week", "event_ts", "target", "v1 AS Speed", "0D AS `risk level`"
    )
    df.where("week = 1").selectExpr(
        "0 AS Time",
        "Speed",
        "if(txn_id % 2 = 0, 'NA', '0') AS `risk level`",
        "0 AS Amount",
        "target AS Class",
    ).write.csv(extract_dir, header=True)
    features_df = df.selectExpr("*", "0D AS amount_log", "0D AS hour_of_day")
    features_df.where("week > 1").write.parquet(production_dir)

    results = run_release_cycle(
        spark, extract_dir, production_dir, output_dir, SMALL_BOOSTING_CONFIG
    ).collect()
    assert {row.feature for row in results} == {
        "Speed",
        "risk level",
        "amount_log",
        "hour_of_day",
    }
    before, after = sorted(row for row in results if row.feature == "Speed")
    assert (before.week, before.version, before.n_baseline, before.n_values) == (
        5,
        0,
        112,
        140,
    )
    assert before.psi > 1 and before.f1 == before.current_f1 == pytest.approx(1 / 6)
    assert (after.week, after.version, after.n_baseline, after.psi, after.f1) == (
        6,
        1,
        560,
        0,
        1,
    )

    outputs = DeploymentOutputs(spark, output_dir)
    change_log_df = outputs.baselines.change_log().select("commit", "version")
    assert_rows(change_log_df, [(1, "model_1"), (2, "2024-02-04")])
    assert outputs.baselines.load("model_1").rows.count() == 112
    active_model = load_model(spark, f"{output_dir}/models")
    assert active_model.fingerprint == outputs.models.load(2).fingerprint


def test_closed_loop_defers_retraining_until_season_ends_then_recovers(spark, tmp_path):
    df = production(spark, weeks=8, jump_week=3)
    seasons_df = make_df(spark, [(date(2024, 1, 15), date(2024, 1, 28))], SEASON_SCHEMA)
    # These label events would flip every label, but they arrive after the last week.
    future_labels_df = df.selectExpr(
        "txn_id AS label_id",
        "txn_id",
        "event_ts + INTERVAL 99 DAYS AS labelled_at",
        "1 - target AS target",
    )
    profile = Profile.fit(df.where("week = 1"))
    loop = ClosedLoop(
        df,
        future_labels_df,
        seasons_df,
        make_stump_model(spark, 1.5),
        profile,
        str(tmp_path),
        SMALL_BOOSTING_CONFIG,
    )
    weeks = sorted(loop.run().collect())

    expected_decisions = ["none", "none", "hold_season", "hold_season", "retrain_now"]
    assert [week.decision for week in weeks[:5]] == expected_decisions
    # The new baseline still includes two pre-shift weeks, so drift counts as sustained by week 8.
    assert [week.outcome for week in weeks] == [None] * 4 + [
        "promoted",
        None,
        None,
        "cooldown",
    ]
    assert [week[1:3] for week in weeks] == [(0, "initial")] * 5 + [
        (1, "2024-02-04")
    ] * 3
    assert [week.f1 == 1 for week in weeks] == [True] * 2 + [False] * 3 + [True] * 3


def test_closed_loop_enters_cooldown_after_rejection_and_keeps_drift_history(
    spark, tmp_path
):
    df = production(spark, weeks=7, jump_week=99).withColumn(
        "v2", expr("txn_id % 10 + 10D * int(week > 1)")
    )
    profile = Profile.fit(df.where("week = 1"))
    inputs = (
        df,
        make_df(spark, [], LABEL_EVENT_SCHEMA),
        make_df(spark, [], SEASON_SCHEMA),
    )
    loop = ClosedLoop(
        *inputs,
        make_stump_model(spark, 1.5),
        profile,
        str(tmp_path),
        SMALL_BOOSTING_CONFIG,
        cooldown_weeks=2,
    )
    weeks = sorted(loop.run().collect())
    assert [week.decision for week in weeks] == [
        "none",
        "hold_spike",
        *["schedule_retraining"] * 5,
    ]
    assert [week.outcome for week in weeks[3:]] == [
        "rejected",
        "cooldown",
        "cooldown",
        "rejected",
    ]


def test_closed_loop_continues_with_too_few_labels_to_train(spark, tmp_path):
    df = production(spark, weeks=2, jump_week=2)
    empty_labels_df = make_df(spark, [], LABEL_EVENT_SCHEMA)
    empty_seasons_df = make_df(spark, [], SEASON_SCHEMA)
    profile = Profile.fit(df.where("week = 1"))
    loop = ClosedLoop(
        df,
        empty_labels_df,
        empty_seasons_df,
        make_stump_model(spark, 1.5),
        profile,
        str(tmp_path),
        SMALL_BOOSTING_CONFIG,
    )
    assert_rows(
        loop.run().select("week", "outcome"), [(1, None), (2, "too_few_labels")]
    )
