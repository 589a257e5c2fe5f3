"""Transform raw payments into model features, as weekly batches or training examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from driftgauge.config import FEATURES, NON_FEATURES, SEED, SIGNAL_COLUMNS
from driftgauge.functions.features import elapsed_week, build_feature_columns
from driftgauge.functions.values import label
from driftgauge.functions.weeks import batch_name
from driftgauge.operators.columns import feature_columns, quoted
from driftgauge.operators.sampling import stratified_split
from driftgauge.session import stage
from driftgauge.sources.schemas import raw_payment_schema
from driftgauge.sources.storage import KeyedTable, read_back
from driftgauge.sources.tables import TableFiles, write_batches

# Any numeric column of a raw extract that is not listed here is treated as a signal.
_RAW_FIELDS = ("txn_id", "time_s", "amount", "class_label")
_DUPLICATES_PER_CHUNK = 100_000


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read a raw payments extract, inferring its signal columns.

    Rows without a ``txn_id`` get a negative surrogate key, hashed from their values and their index
    among duplicate rows. This makes a seeded split reproducible regardless of the file layout.
    """
    extract = TableFiles(spark, path)
    signals = extract.numeric_columns(
        [*_RAW_FIELDS, *NON_FEATURES, "amount_log", "hour_of_day"]
    )
    payments = extract.read(raw_payment_schema(signals), optional=["txn_id"])
    missing_id_df = payments.filter(col("txn_id").isNull()).drop("txn_id")
    if missing_id_df.isEmpty():
        return payments
    value_columns = [expr(quoted(name)) for name in missing_id_df.columns]
    n_copies = col("n_copies")
    copy_numbers = sequence(
        "first_copy", least(col("first_copy") + _DUPLICATES_PER_CHUNK - 1, n_copies)
    )
    row_hash = xxhash64(array(*value_columns).cast("string"), "copy_number")
    generated_id_df = (
        missing_id_df.groupBy(*value_columns)
        .agg(count("*").alias("n_copies"))
        .withColumn(
            "first_copy",
            explode(sequence(lit(1), n_copies, lit(_DUPLICATES_PER_CHUNK))),
        )
        .withColumn("copy_number", explode(copy_numbers))
        .select((-1 - shiftrightunsigned(row_hash, 1)).alias("txn_id"), *value_columns)
    )
    return stage(payments.filter(col("txn_id").isNotNull()).union(generated_id_df))


def get_signal_columns(payments: DataFrame) -> list[str]:
    """Return the names of the signal columns in raw payments."""
    return feature_columns(payments, _RAW_FIELDS)


def split_examples(payments: DataFrame, seed: int = SEED) -> DataFrame:
    """Build features and a binary ``target`` per raw payment, and assign a stratified ``split``."""
    features = build_feature_columns(get_signal_columns(payments))
    target = label("class_label").alias("target")
    return stratified_split(payments.select("txn_id", *features, target), seed=seed)


def get_untimed_payments_table(
    spark: SparkSession, output: str, signals: Sequence[str] = SIGNAL_COLUMNS
) -> KeyedTable:
    """Return the table of payments that :func:`publish_weekly_batches` could not assign a week."""
    return KeyedTable(
        spark, f"{output}/untimed_payments", raw_payment_schema(signals), ["txn_id"]
    )


def publish_weekly_batches(
    spark: SparkSession, payments: str, output: str
) -> DataFrame:
    """Turn raw payments into features and publish one batch per week, under ``batches``."""
    raw_df = read_payments(spark, payments)
    signals = get_signal_columns(raw_df)
    with_week_df = raw_df.withColumn("week", elapsed_week("time_s"))
    get_untimed_payments_table(spark, output, signals).upsert(
        with_week_df.filter(col("week").isNull())
    )
    batches = with_week_df.filter(col("week").isNotNull()).select(
        "txn_id",
        "week",
        batch_name("week").alias("batch_name"),
        *build_feature_columns(signals),
        col("class_label").alias("target"),
    )
    write_batches(batches, f"{output}/batches")
    return read_back(batches, f"{output}/batches")


def export_batches(rows: DataFrame, folder: str) -> DataFrame:
    """Write production rows as one CSV batch per week for external tools, and read them back."""
    batches = rows.select("txn_id", *FEATURES, "target", "week")
    write_batches(batches, folder, "csv")
    return rows.sparkSession.read.csv(folder, batches.schema, header=True)
