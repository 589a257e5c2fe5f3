"""Deterministic, exact-size splits and samples.

Rows are selected by the lowest seeded hash of their key. Hashes are uniformly distributed, so the
cutoff can be located from counts and only rows close to it need to be ranked.
"""

import math
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    shiftright,
    when,
)

from driftgauge.config import HOLDOUT_DAYS, SEED, TRAINING_DAYS
from driftgauge.functions.seeded import seeded_hash, uniform
from driftgauge.functions.values import is_binary_label
from driftgauge.functions.weeks import within_days
from driftgauge.operators.ordering import cumulative_frame, unbounded_frame
from driftgauge.operators.skew import deduplicate_rows
from driftgauge.session import materialize

TEST_SHARE = 0.2
AUDIT_DRAWS = 12
AUDIT_SIZE = 5000

_BUCKET_BITS = 16


def stratified_split(
    df: DataFrame,
    key: str = "txn_id",
    target: str = "target",
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add a ``split`` column: ``test`` for exactly ``test_share`` of each class, else ``train``.

    Rows without a 0/1 label are marked ``unlabelled``. ``key`` must be unique. The input rows are
    not shuffled: each is assigned by comparing its (hash, key) pair with its class's cutoff.
    """
    key_hash = seeded_hash(seed, key)
    hashed_df = df.filter(is_binary_label(target)).select(
        col(target).alias("label"),
        shiftright(key_hash, 64 - _BUCKET_BITS).alias("bucket"),
        key_hash.alias("number"),
        col(key).alias("holder"),
    )
    class_window = Window.partitionBy("label").orderBy("bucket")
    n_test = floor(
        F.sum("count").over(unbounded_frame(class_window)) * test_share + 0.5
    )
    n_before = F.sum("count").over(cumulative_frame(class_window)) - col("count")
    cutoff_buckets_df = (
        hashed_df.groupBy("label", "bucket")
        .count()
        .withColumn("winners", n_test - n_before)
        .filter(col("winners").between(1, col("count")))
    )
    bucket_window = Window.partitionBy("label", "bucket").orderBy("number", "holder")
    # Each of the two classes has one cutoff bucket, so the broadcast and collected result are tiny.
    cutoffs = (
        hashed_df.join(broadcast(cutoff_buckets_df), ["label", "bucket"])
        .withColumn("place", row_number().over(bucket_window))
        .filter(col("place") == col("winners"))
        .collect()
    )

    is_test = lit(False)
    for cutoff in cutoffs:
        within_cutoff = (key_hash < cutoff.number) | (
            (key_hash == cutoff.number) & (col(key) <= cutoff.holder)
        )
        is_test |= (col(target) == cutoff.label) & within_cutoff
    split = (
        when(is_test, "test")
        .when(is_binary_label(target), "train")
        .otherwise("unlabelled")
    )
    return df.withColumn("split", split)


def sample_batches(
    df: DataFrame,
    key: str = "txn_id",
    size: int = AUDIT_SIZE,
    draws: int = AUDIT_DRAWS,
    seed: int = SEED,
) -> DataFrame:
    """Draw independent samples of exactly ``size`` distinct keys, indexed by ``draw`` and ``slot``.

    Only rows whose random value is below the sampling fraction are shuffled. If any sample is too
    small, the pass is retried with a larger fraction, so the result matches a ranking of all rows.
    """
    population_size = df.agg(approx_count_distinct(key)).first()[0]
    fraction = 1.5 * (size + 6 * math.sqrt(size)) / max(population_size, 1)
    candidates_df = df.withColumn(
        "draw", explode(sequence(lit(1), lit(draws)))
    ).withColumn("ticket", uniform(seed, "draw", key))
    draw_window = Window.partitionBy("draw").orderBy("ticket", key)
    while True:
        sampled_df = materialize(
            candidates_df.filter(col("ticket") < fraction)
            .dropDuplicates(["draw", key])
            .select("draw", row_number().over(draw_window).alias("slot"), *df.columns)
            .filter(col("slot") <= size)
        )
        if fraction >= 1 or sampled_df.count() == size * draws:
            return sampled_df
        fraction *= 4


def training_window(
    df: DataFrame,
    as_of: date | None,
    days: int = TRAINING_DAYS,
    test_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return deduplicated, labelled payments from the last ``days`` days.

    ``split`` is ``test`` for the last ``test_days`` days and ``train`` otherwise.
    """
    split = when(within_days("event_ts", as_of, test_days), "test").otherwise("train")
    recent_df = df.filter(
        within_days("event_ts", as_of, days) & is_binary_label("target")
    )
    payments_df = (
        deduplicate_rows(recent_df, "txn_id")
        if "txn_id" in df.columns
        else recent_df.distinct()
    )
    return payments_df.withColumns(
        {"event_date": col("event_ts").cast("date"), "split": split}
    )
