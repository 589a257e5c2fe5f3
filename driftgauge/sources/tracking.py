"""Experiment tracking backed by two long-format tables: run metrics and run parameters."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from driftgauge.functions.status import OK
from driftgauge.functions.weeks import run_name
from driftgauge.operators.psi import top_drifted
from driftgauge.sources.storage import KeyedTable, single_row_df

_RUN_KEY_SCHEMA = "monitor_id bigint, run_name string"
_RUN_KEY = ("monitor_id", "run_name")


class RunTracker:
    """Stores run metrics and parameters, replacing all of a run's rows when it is recorded again.

    ``monitor_id`` is null in a single-deployment setup.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self.metrics = KeyedTable(
            spark,
            f"{folder}/metrics",
            f"{_RUN_KEY_SCHEMA}, step int, metric string, value double",
            _RUN_KEY,
        )
        self.params = KeyedTable(
            spark,
            f"{folder}/params",
            f"{_RUN_KEY_SCHEMA}, param string, value string",
            _RUN_KEY,
        )

    def record(
        self, name: str, params: Mapping[str, object], metrics_df: DataFrame
    ) -> None:
        """Record one run. ``metrics_df`` has a single row with one column per metric."""
        params_df = single_row_df(
            self._spark, **{param: str(value) for param, value in params.items()}
        )
        self.params.upsert(_unpivot_run_values(params_df, "param", name))
        self.metrics.upsert(_unpivot_run_values(metrics_df, "metric", name))


def weekly_metrics(results_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return each week's five summary metrics and the PSI of its most drifted features."""
    summary_df = results_df.select(
        "week",
        col("f1").alias("f1_score"),
        "pr_auc",
        "max_psi",
        col("n_drifted").alias("n_drifted_features"),
        (col("alert_status") != OK).cast("int").alias("alert_fired"),
    ).unpivot("week", None, "metric", "value")
    top_psi_df = top_drifted(report_df).select(
        "week", concat(lit("psi_"), "feature"), "psi"
    )
    return summary_df.union(top_psi_df).select(
        run_name("week").alias("run_name"), col("week").alias("step"), "metric", "value"
    )


def weekly_params(
    results_df: DataFrame,
    keys: Sequence[str] = (),
    reports: str | None = None,
    **versions: str,
) -> DataFrame:
    """Return each run's week, alert status, ``versions`` and optional report path as strings."""
    params_df = results_df.select(
        *keys,
        run_name("week").alias("run_name"),
        col("week").cast("string"),
        "alert_status",
    ).withColumns({name: lit(version) for name, version in versions.items()})
    if reports:
        params_df = params_df.withColumn(
            "report", concat(lit(f"{reports}/week="), "week")
        )
    return params_df.unpivot([*keys, "run_name"], None, "param", "value")


def _unpivot_run_values(
    wide_df: DataFrame, variable_column: str, name: str
) -> DataFrame:
    return wide_df.unpivot([], None, variable_column, "value").withColumn(
        "run_name", lit(name)
    )
