"""Schema-agnostic drift monitoring job that requires no model or labels."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit

from driftgauge.config import NON_FEATURES, Thresholds
from driftgauge.functions.values import nested_literal
from driftgauge.jobs.outputs import DeploymentOutputs
from driftgauge.operators.categories import category_drift
from driftgauge.operators.columns import MissingColumnsError
from driftgauge.operators.distributions import column_drift
from driftgauge.operators.profile import Profile
from driftgauge.operators.psi import drift_report, psi_by_feature
from driftgauge.session import run_in_parallel, materialize
from driftgauge.sources.schemas import double_fields, string_fields
from driftgauge.sources.storage import conform_to_schema, empty_df, replace_table
from driftgauge.sources.tables import TableFiles, read_batches

_RESULT_SCHEMA = """week int, feature string, kind string, n_baseline bigint, n_values bigint, psi double,
    test string, drift_score double, drifted boolean"""


def monitor_any_table(
    spark: SparkSession,
    baseline_path: str,
    batches_path: str,
    output: str,
    excluded_columns: Collection[str] = NON_FEATURES,
    limits: Thresholds = Thresholds(),
) -> DataFrame:
    """Compute weekly PSI and a suitable drift test for every non-excluded baseline column.

    A column is numeric if it has baseline values and all of them are numbers. Other columns are
    categorical: they have no PSI, and their values are compared exactly, including line breaks.
    Overwrites the results and the weekly drift and test reports of previous runs.
    """
    baseline_table = TableFiles(spark, baseline_path, multiline=True)
    numeric_ratios = baseline_table.number_shares([*excluded_columns, "week"])
    if not numeric_ratios:
        raise MissingColumnsError(f"{baseline_path} has no column left to monitor")
    numeric_cols = [name for name in numeric_ratios if numeric_ratios[name] == 1]
    categorical_cols = [name for name in numeric_ratios if numeric_ratios[name] != 1]
    schema = ", ".join(
        filter(None, [double_fields(numeric_cols), string_fields(categorical_cols)])
    )
    baseline_df, batches_df = run_in_parallel(
        spark,
        lambda: baseline_table.read(schema),
        lambda: read_batches(spark, batches_path, schema, multiline=True),
    )
    drift_dfs = run_in_parallel(
        spark,
        lambda: _compute_numeric_drift(baseline_df, batches_df, numeric_cols),
        lambda: _compute_categorical_drift(baseline_df, batches_df, categorical_cols),
    )
    results_df = materialize(reduce(DataFrame.union, drift_dfs))
    outputs = DeploymentOutputs(spark, output)

    feature_index = array_position(
        nested_literal(list(numeric_ratios), "array<string>"), col("feature")
    )
    report_df = drift_report(
        results_df.withColumn("feature_index", feature_index), limits=limits
    )
    run_in_parallel(
        spark,
        lambda: outputs.write_drift_reports(report_df, only_these=True),
        lambda: outputs.write_test_reports(results_df.drop("psi"), only_these=True),
    )
    return replace_table(results_df, output, "feature_results")


def _compute_numeric_drift(
    baseline_df: DataFrame, batches_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    if not features:
        return empty_df(batches_df.sparkSession, _RESULT_SCHEMA)
    psi_df = psi_by_feature(batches_df, Profile.fit(baseline_df, features)).select(
        "week", "feature", "psi"
    )
    drift_df = column_drift(baseline_df, batches_df, features).join(
        psi_df, ["week", "feature"]
    )
    return conform_to_schema(
        drift_df.withColumn("kind", lit("numeric")), _RESULT_SCHEMA
    )


def _compute_categorical_drift(
    baseline_df: DataFrame, batches_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    if not features:
        return empty_df(batches_df.sparkSession, _RESULT_SCHEMA)
    drift_df = category_drift(baseline_df, batches_df, features)
    return conform_to_schema(
        drift_df.withColumn("kind", lit("categorical")), _RESULT_SCHEMA
    )
