"""Input feed health checks: row volume, freshness and late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    sort_array,
    when,
    zeroifnull,
)

from driftgauge.functions.weeks import week_index
from driftgauge.operators.skew import deduplicate_with_counts
from driftgauge.session import materialize

LOW_VOLUME_SHARE = 0.5


def latest_event_date(df: DataFrame) -> date | None:
    """Return the latest event date, or None if the table is empty."""
    return df.agg(F.max("event_ts").cast("date")).first()[0]


def latest_week(df: DataFrame) -> int | None:
    """Return the latest week, or None if the table is empty."""
    return df.agg(F.max("week")).first()[0]


def list_weeks(df: DataFrame, week_col: str = "week") -> list[int]:
    """Return the distinct weeks in ascending order.

    The result is bounded by the date range, so it is safe to collect to the driver.
    """
    return df.agg(sort_array(collect_set(week_col))).first()[0]


def volume_check(
    counts_df: DataFrame, low_volume_share: float = LOW_VOLUME_SHARE
) -> DataFrame:
    """Flag each week in the range spanned by ``counts_df`` as ``absent``, ``low`` or ``ok``.

    ``counts_df`` must contain ``week`` and ``n_rows`` for each week received.
    """
    counts_df = materialize(counts_df.select("week", "n_rows"))
    min_week, max_week, median = counts_df.agg(
        F.min("week"), F.max("week"), F.median("n_rows")
    ).first()
    week_range = (0, 0) if min_week is None else (min_week, max_week + 1)
    calendar_df = counts_df.sparkSession.range(*week_range).select(
        col("id").cast("int").alias("week")
    )
    n_rows = zeroifnull("n_rows")
    median_rows = lit(median).cast("double")
    flag = (
        when(n_rows == 0, "absent")
        .when(n_rows < low_volume_share * median_rows, "low")
        .otherwise("ok")
    )
    return calendar_df.join(counts_df, "week", "left").select(
        "week",
        n_rows.alias("n_rows"),
        median_rows.alias("median_rows"),
        flag.alias("flag"),
    )


def late_arrivals(df: DataFrame) -> DataFrame:
    """Count rows and distinct transactions by ingestion week and event week."""
    events_df = df.withColumn("event_week", week_index("event_ts"))
    batch_size = F.sum("n_rows").over(Window.partitionBy("week"))
    return (
        deduplicate_with_counts(events_df, "txn_id", ["week", "event_week"])
        .groupBy("week", "event_week")
        .agg(F.sum("copies").alias("n_rows"), count("*").alias("n_txns"))
        .select(
            "week",
            "event_week",
            (col("week") - col("event_week")).alias("weeks_late"),
            "n_rows",
            "n_txns",
            (col("n_rows") / batch_size).alias("batch_share"),
        )
    )
