"""The JSON Lines alert log, with strict parsing and idempotent appends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    localtimestamp,
    regexp_extract,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from driftgauge.functions.values import evaluate_once, null_as_false
from driftgauge.operators.alerts import ALERT_KEY
from driftgauge.operators.skew import null_safe_join
from driftgauge.session import materialize
from driftgauge.sources import files
from driftgauge.sources.storage import ISO_TIMESTAMPS, conform_to_schema, read_parquet

_LOG_JSON_SCHEMA = """array<struct<severity: string, type: string, message: string, action: string,
    timestamp: string>>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?\z"
)
_MESSAGE_WEEK_PATTERN = r"\AWeek ([0-9]{1,9}):"

_ALERT_SCHEMA = """monitor_id bigint, week int, alert_type string, severity string, message string,
    action string, raised_at timestamp_ntz"""


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read archived raw log lines from Parquet. The result is empty if the path does not exist."""
    return read_parquet(
        spark, path, "line_id bigint, monitor_id bigint, line_text string"
    )


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each non-blank ``line_text``, adding ``is_valid`` and the typed alert fields.

    Spark's JSON parser ignores trailing content after a complete value. To detect it, each line
    is wrapped in an array and followed by a sentinel derived from the line's hash. The sentinel
    parses as the second of two elements only if the line was exactly one object.
    """
    text = col("line_text")
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"type":"'), sentinel, lit('"}]'))
    is_valid = null_as_false(
        text.rlike(r"\A\s*\{")
        & (size("parsed") == 2)
        & (get("parsed", 1)["type"] == sentinel)
    )
    timestamp = col("alert.timestamp")
    return (
        lines.filter(text.rlike(r"\S"))
        .withColumn(
            "parsed",
            evaluate_once(
                from_json(wrapped_json, _LOG_JSON_SCHEMA, _STRICT_JSON_OPTIONS)
            ),
        )
        .withColumn("alert", when(is_valid, get("parsed", 0)))
        .select(
            *lines.columns,
            col("alert").isNotNull().alias("is_valid"),
            "alert.severity",
            col("alert.type").alias("alert_type"),
            "alert.message",
            "alert.action",
            when(
                timestamp.rlike(_TIMESTAMP_PATTERN), timestamp.try_cast("timestamp_ntz")
            ).alias("raised_at"),
            regexp_extract("alert.message", _MESSAGE_WEEK_PATTERN, 1)
            .try_cast("int")
            .alias("week"),
        )
    )


def alert_to_json(raised_at: Column) -> Column:
    """Serialize an alert row as a JSON log line."""
    return to_json(_alert_struct(raised_at), ISO_TIMESTAMPS)


class AlertLog:
    """An append-only directory of JSON Lines files. A missing directory is read as an empty log.

    ``archive`` holds the lines logged before the directory existed, as ``monitor_id`` and
    ``line_text``. In a single-deployment log, ``monitor_id`` is null.
    """

    def __init__(
        self, spark: SparkSession, folder: str, archive: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._archive = archive

    def read(self) -> DataFrame:
        """Return all well-formed alerts, including duplicates."""
        log_exists = files.exists(self._spark, self._folder)
        raw_lines = self._spark.read.text([self._folder] if log_exists else [])
        ids = from_json("line_text", "monitor_id bigint, week int")
        entries = parse_log(
            raw_lines.select(col("value").alias("line_text"))
        ).withColumns(
            {"monitor_id": ids["monitor_id"], "week": coalesce("week", ids["week"])}
        )
        if self._archive is not None:
            archived_entries = parse_log(
                self._archive.select("monitor_id", "line_text")
            )
            entries = entries.unionByName(archived_entries)
        return conform_to_schema(entries.filter("is_valid"), _ALERT_SCHEMA)

    def append_missing(
        self, alerts: DataFrame, now: datetime | None = None
    ) -> DataFrame:
        """Append alerts whose (deployment, week, type) key is not yet logged and read them back."""
        logged_keys = self.read().select(*ALERT_KEY).distinct()
        new_alerts = materialize(
            null_safe_join(
                conform_to_schema(alerts, _ALERT_SCHEMA),
                logged_keys,
                ALERT_KEY,
                "left_anti",
            )
        )
        if new_alerts.isEmpty():
            return new_alerts
        raised_at = (
            localtimestamp()
            if now is None
            else lit(now.isoformat()).cast("timestamp_ntz")
        )
        records = new_alerts.select(_alert_struct(raised_at).alias("record")).select(
            "record.*"
        )
        records.write.options(**ISO_TIMESTAMPS).json(self._folder, mode="append")
        updated_log = AlertLog(self._spark, self._folder).read()
        return null_safe_join(
            updated_log, new_alerts.select(*ALERT_KEY), ALERT_KEY, "left_semi"
        )


def _alert_struct(raised_at: Column) -> Column:
    return struct(
        "severity",
        col("alert_type").alias("type"),
        "message",
        "action",
        raised_at.alias("timestamp"),
        "monitor_id",
        "week",
    )
