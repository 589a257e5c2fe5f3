"""Ingestion of weekly CSV files from external sites: untrusted, in any layout, and often resent.

A delivery is a row with ``file_id``, ``file_path``, ``delivered_at`` and the full file contents in
``body``. Fields are not quoted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    floor,
    forall,
    get,
    lit,
    lower,
    max_by,
    nanvl,
    posexplode,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from driftgauge.config import FEATURES
from driftgauge.functions.values import nested_literal
from driftgauge.operators.columns import quoted
from driftgauge.session import materialize
from driftgauge.sources.schemas import double_fields
from driftgauge.sources.storage import AppendOnlyTable

_WEEKLY_FILE_PATTERN = r"(?:^|/)week_([0-9]{1,4})\.csv\z"
_LINE_END_PATTERN = r"\r?\n"
_NUMBER_OR_MISSING_PATTERN = (
    r"\A(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan))?\z"
)

# Large files are split into chunks of this many lines so that multiple tasks can parse them.
_LINES_PER_CHUNK = 4096

_METADATA_COLUMNS = ("file_id", "file_path", "delivered_at")


def delivery_week() -> Column:
    """Extract the week from a delivery's file name; null if it does not match ``week_N.csv``."""
    return regexp_extract("file_path", _WEEKLY_FILE_PATTERN, 1).try_cast("int")


def get_latest_delivery_ids(deliveries: DataFrame) -> DataFrame:
    """Return the ``file_id`` of the latest delivery per path, without reading file bodies."""
    latest_id = max_by("file_id", struct("delivered_at", "file_id")).alias("file_id")
    return deliveries.groupBy("file_path").agg(latest_id).select("file_id")


def check_headers(
    deliveries: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Report the present features, missing features and extra columns in each delivery's header."""
    header_names = col("names")
    feature_names = nested_literal(list(features), "array<string>")
    missing_features = array_except(feature_names, header_names)
    expected_columns = nested_literal([*features, "target", "week"], "array<string>")
    return deliveries.withColumn("names", array_remove(_header_names(), "")).select(
        "file_id",
        "file_path",
        size(header_names).alias("n_columns"),
        array_intersect(feature_names, header_names).alias("common_features"),
        missing_features.alias("missing_features"),
        array_except(header_names, expected_columns).alias("extra_columns"),
        array_contains(header_names, "target").alias("has_target"),
        (size(missing_features) == 0).alias("scorable"),
    )


def parse_lines(deliveries: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Parse weekly files into one row per data line, with the validation result in ``verdict``.

    For ``ok`` lines, the features and ``target`` are resolved by header name. Invalid lines have
    nulls in those columns and keep their original text in ``raw_line``.
    """
    expected_columns = nested_literal([*features, "target"], "array<string>")
    column_indices = transform(
        expected_columns, lambda name: (array_position("names", name) - 1).cast("int")
    )
    source_columns = ["file_id", "file_path", "week"]
    lines = (
        deliveries.withColumns({"week": delivery_week(), "names": _header_names()})
        .filter(col("week").isNotNull())
        .select(
            *source_columns,
            size("names").alias("width"),
            column_indices.alias("places"),
            "body",
        )
        .select(
            "*", posexplode(split("body", _LINE_END_PATTERN)).alias("index", "line")
        )
        .drop("body")
        .filter((col("index") > 0) & (trim("line") != ""))
        .withColumn("piece", floor(col("index") / _LINES_PER_CHUNK))
        .hint("rebalance", "week", "piece")
    )

    cells = transform(
        "places", lambda index: coalesce(trim(get("fields", index)), lit(""))
    )
    feature_cells = F.slice("cells", 1, len(features))
    target = col("cells")[len(features)]
    verdict = (
        when(size("fields") != col("width"), "bad_width")
        .when(
            ~forall(feature_cells, lambda cell: cell.rlike(_NUMBER_OR_MISSING_PATTERN)),
            "bad_number",
        )
        .when(~target.isin("", "0", "1"), "bad_target")
        .otherwise("ok")
    )
    is_valid = col("verdict") == "ok"
    values = transform(
        "cells", lambda cell: when(cell != "", nanvl(cell.cast("double"), lit(None)))
    )
    return (
        lines.withColumn("fields", split("line", ","))
        .withColumn("cells", cells)
        .withColumn("verdict", verdict)
        .withColumns(
            {
                "numbers": when(is_valid, values),
                "raw_line": when(~is_valid, col("line")),
            }
        )
        .selectExpr(
            "file_id",
            "file_path",
            "index + 1 AS line_no",
            "week",
            "verdict",
            *(
                f"numbers[{index}] AS {quoted(name)}"
                for index, name in enumerate(features)
            ),
            f"int(numbers[{len(features)}]) AS target",
            "raw_line",
        )
    )


class DeliveryStore:
    """Valid and quarantined rows from the latest delivery of each path, partitioned by week.

    A load writes the lines first, then commits them with one receipt per delivery. Readers see
    only the lines of the latest receipt per path, so a resent file supersedes its earlier rows
    without a rewrite, and a partial load is never visible.
    """

    def __init__(
        self, spark: SparkSession, folder: str, features: Sequence[str] = FEATURES
    ) -> None:
        self._features = features
        self._lines = AppendOnlyTable(
            spark,
            f"{folder}/lines",
            f"""file_id bigint, file_path string, line_no int, week int, verdict string,
                {double_fields(features)}, target int, raw_line string, area string""",
        )
        self._receipts = AppendOnlyTable(
            spark,
            f"{folder}/receipts",
            """file_id bigint, file_path string, delivered_at timestamp_ntz,
               n_loaded bigint, n_rejected bigint, lines_commit int""",
        )

    def load(self, deliveries: DataFrame) -> None:
        """Ingest deliveries. Previously ingested and superseded deliveries are not parsed."""
        ingested_deliveries = self._receipts.read().select(*_METADATA_COLUMNS)
        new_deliveries = materialize(
            deliveries.select(*_METADATA_COLUMNS).join(
                ingested_deliveries, "file_id", "left_anti"
            )
        )
        if new_deliveries.isEmpty():
            return
        latest_ids = get_latest_delivery_ids(
            new_deliveries.unionByName(ingested_deliveries)
        ).join(new_deliveries, "file_id", "left_semi")
        lines = parse_lines(
            deliveries.join(latest_ids, "file_id", "left_semi"), self._features
        )
        is_valid = col("verdict") == "ok"
        area = when(is_valid, "rows").otherwise("quarantine")
        commit = self._lines.append(lines.withColumn("area", area), ["area", "week"])
        counts = (
            self._lines.read([commit])
            .groupBy("file_id")
            .agg(
                count_if(is_valid).alias("n_loaded"),
                count_if(~is_valid).alias("n_rejected"),
            )
        )
        receipts = new_deliveries.join(counts, "file_id", "left").fillna(
            0, ["n_loaded", "n_rejected"]
        )
        self._receipts.append(receipts.withColumn("lines_commit", lit(commit)))

    def ledger(self) -> DataFrame:
        """Return each path's delivery count and its latest loaded and rejected row counts."""
        return self._current().select(
            "file_path",
            delivery_week().alias("week"),
            "n_deliveries",
            "file_id",
            "n_loaded",
            "n_rejected",
        )

    def lines(self) -> DataFrame:
        """Return all data lines, valid and invalid, from the latest delivery of each path."""
        current_commits = self._current().select(
            "file_id", col("lines_commit").alias("commit")
        )
        stored_lines = self._lines.read()
        return stored_lines.join(
            current_commits, ["file_id", "commit"], "left_semi"
        ).drop("commit")

    def rows(self) -> DataFrame:
        """Return the valid lines as typed rows."""
        return (
            self.lines()
            .filter(col("area") == "rows")
            .drop("area", "verdict", "raw_line")
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined lines with their rejection reason and raw text."""
        rejected_lines = self.lines().filter(col("area") == "quarantine")
        return rejected_lines.select(
            "file_id", "file_path", "line_no", "week", "verdict", "raw_line"
        )

    def _current(self) -> DataFrame:
        receipt = struct(
            "delivered_at", "file_id", "n_loaded", "n_rejected", "lines_commit"
        )
        by_path = self._receipts.read().groupBy("file_path")
        latest_receipts = by_path.agg(
            count("*").alias("n_deliveries"), F.max(receipt).alias("receipt")
        )
        return latest_receipts.select("file_path", "n_deliveries", "receipt.*")


def _header_names() -> Column:
    header = regexp_replace(split("body", _LINE_END_PATTERN, 2)[0], r"\A\ufeff", "")
    return transform(split(lower(header), ","), lambda name: trim(name))
