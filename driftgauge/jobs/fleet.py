"""Jobs that maintain the results history and shared alert log for multiple deployments."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from driftgauge.config import Thresholds
from driftgauge.operators.alerts import compact_alerts, evaluate_alerts, has_alert_key
from driftgauge.operators.history import DEPLOYMENT_KEY, RUN_ORDER, latest_runs
from driftgauge.session import stage
from driftgauge.sources.alert_log import AlertLog, parse_log
from driftgauge.sources.schemas import RUN_SCHEMA
from driftgauge.sources.storage import (
    KeyedTable,
    export_csv,
    export_json_lines,
    replace_table,
)

N_BUCKETS = 32

_WEEK_KEY = (*DEPLOYMENT_KEY, "week")


def deployment_bucket() -> Column:
    """Return the hash bucket that stores a deployment's rows."""
    return pmod(F.hash(*DEPLOYMENT_KEY), lit(N_BUCKETS))


class ResultsHistory:
    """Stores the result of the most recently finished run for each deployment and week."""

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = Thresholds()
    ) -> None:
        self._folder, self._limits = folder, limits
        schema = f"{RUN_SCHEMA}, alert_status string"
        bucket = deployment_bucket()
        self._table = KeyedTable(
            spark, f"{folder}/history", schema, _WEEK_KEY, RUN_ORDER, bucket
        )

    def merge(self, runs_df: DataFrame) -> None:
        """Upsert a batch of runs. Replayed runs and late-arriving older runs have no effect."""
        self._table.upsert(latest_runs(runs_df, limits=self._limits))

    def read(self) -> DataFrame:
        """Return the current results."""
        return self._table.read()

    def of_deployments(self, runs_df: DataFrame) -> DataFrame:
        """Return current results for the deployments in ``runs_df``, reading only their buckets."""
        pruned_df = self._table.read(self._table.buckets_of(runs_df))
        return pruned_df.join(
            runs_df.select(*DEPLOYMENT_KEY).distinct(),
            list(DEPLOYMENT_KEY),
            "left_semi",
        )

    def export(self) -> DataFrame:
        """Overwrite the CSV export with the current results and read it back."""
        return export_csv(self.read(), self._folder, "history", _WEEK_KEY)


def append_alert_log(
    runs_df: DataFrame, log: AlertLog, limits: Thresholds = Thresholds()
) -> DataFrame:
    """Evaluate alerts for the latest runs, then append and return those not already logged."""
    return log.append_missing(
        evaluate_alerts(latest_runs(runs_df, limits=limits), DEPLOYMENT_KEY, limits)
    )


def scan_alert_log(lines_df: DataFrame, output: str) -> DataFrame:
    """Parse raw log lines into typed columns, saving malformed lines to ``quarantined_lines``."""
    parsed_df = stage(parse_log(lines_df))
    invalid_df = parsed_df.filter(~col("is_valid"))
    replace_table(invalid_df.select(lines_df.columns), output, "quarantined_lines")
    return parsed_df.drop("line_text")


def compact_alert_log(lines_df: DataFrame, output: str) -> DataFrame:
    """Write a log without the duplicates caused by reruns, quarantining lines with no alert key.

    Records use the log's field names, so ``compacted_log.jsonl`` can replace the original log.
    """
    parsed_df = stage(parse_log(lines_df))
    replace_table(
        parsed_df.filter(~has_alert_key()).select(lines_df.columns),
        output,
        "set_aside_lines",
    )
    compacted_df = compact_alerts(parsed_df).withColumn(
        "timestamp", col("last_raised_at")
    )
    export_df = compacted_df.withColumnRenamed("alert_type", "type")
    log_df = export_json_lines(export_df, output, "compacted_log")
    return log_df.withColumnRenamed("type", "alert_type").drop("action", "timestamp")
