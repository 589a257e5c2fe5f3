"""Join, grouping and deduplication utilities for DataFrames with skewed keys."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    sequence,
    spark_partition_id,
)

from driftgauge.session import materialize

GROUP_LIMIT_SETTING = "spark.driftgauge.rowsPerGroup"
BROADCAST_LIMIT_SETTING = "spark.driftgauge.broadcastRows"
DEFAULT_GROUP_LIMIT = 150_000
DEFAULT_BROADCAST_LIMIT = 1_000_000

GROUP_ROWS_COLUMN = "heavy_group_rows"

# Maximum number of heavy groups to inline in the query plan; above this, they stay distributed.
_FEW_GROUPS = 1000


def get_group_limit(df: DataFrame) -> int:
    """Return the maximum number of rows in a group before it is split across tasks."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum number of rows to broadcast, assuming a few numeric columns per row."""
    return int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and add a broadcast hint if it is within the row limit."""
    df = materialize(df)
    return broadcast(df) if df.count() <= get_broadcast_limit(df) else df


def deduplicate_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate like ``df.distinct()``, optimized for wide rows with a mostly unique ``key``.

    Rows with a unique key cannot be duplicates and are not shuffled. If there are too many
    duplicate keys to broadcast, all rows are shuffled. ``df`` is scanned three times, so it must
    be deterministic.
    """
    key_counts_df = df.groupBy(col(key).alias("repeated_key")).count()
    duplicate_keys_df = materialize(
        key_counts_df.filter(col("count") > 1).drop("count")
    )
    if duplicate_keys_df.count() > get_broadcast_limit(df):
        return df.distinct()
    condition = col(key).eqNullSafe(col("repeated_key"))
    unique_df, duplicates_df = (
        df.join(broadcast(duplicate_keys_df), condition, how)
        for how in ("anti", "semi")
    )
    return unique_df.union(duplicates_df.distinct())


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames, treating null keys as equal, as ``groupBy`` does."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


@dataclass(frozen=True)
class HeavyGroups:
    """Groups whose row count exceeds :func:`get_group_limit`.

    With no keys, the whole DataFrame is treated as one group.
    """

    keys: tuple[str, ...]
    n_rows: int
    sizes: DataFrame

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str] = ()) -> "HeavyGroups | None":
        """Find the heavy groups in ``df``, or return None if no group exceeds the limit."""
        sizes_df = df.groupBy(*keys).agg(count("*").alias(GROUP_ROWS_COLUMN))
        sizes_df = sizes_df.filter(col(GROUP_ROWS_COLUMN) > get_group_limit(df))
        collected_sizes = sizes_df.limit(_FEW_GROUPS + 1).toArrow()
        if len(collected_sizes) == 0:
            return None
        if len(collected_sizes) <= _FEW_GROUPS:
            local_df = broadcast(
                df.sparkSession.createDataFrame(collected_sizes, sizes_df.schema)
            )
            return cls(
                tuple(keys),
                sum(collected_sizes[GROUP_ROWS_COLUMN].to_pylist()),
                local_df,
            )
        sizes_df = broadcast_if_small(sizes_df)
        return cls(
            tuple(keys), sizes_df.agg(F.sum(GROUP_ROWS_COLUMN)).first()[0], sizes_df
        )

    def mark(self, df: DataFrame) -> DataFrame:
        """Add a group size column, which is null for rows outside heavy groups."""
        if not self.keys:
            return df.withColumn(GROUP_ROWS_COLUMN, lit(self.n_rows))
        return null_safe_join(df, self.sizes, self.keys, "left")

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to a heavy group."""
        return (
            self.mark(df)
            .filter(col(GROUP_ROWS_COLUMN).isNotNull())
            .drop(GROUP_ROWS_COLUMN)
        )

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that do not belong to a heavy group."""
        return (
            self.mark(df)
            .filter(col(GROUP_ROWS_COLUMN).isNull())
            .drop(GROUP_ROWS_COLUMN)
        )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys across tasks.

    The salt is derived from the input partition ID, so even exact duplicates can be spread across
    tasks, and a retried task assigns its rows the same salt.
    """
    heavy_groups = HeavyGroups.find(df, keys)
    if heavy_groups is None:
        return null_safe_join(df, lookup_df, keys, how)
    n_salts = ceil(coalesce(GROUP_ROWS_COLUMN, lit(1)) / get_group_limit(df))
    salted_df = heavy_groups.mark(df).withColumn("salt", spark_partition_id() % n_salts)
    replicated_df = heavy_groups.mark(lookup_df).withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    joined_df = null_safe_join(
        salted_df.drop(GROUP_ROWS_COLUMN),
        replicated_df.drop(GROUP_ROWS_COLUMN),
        [*keys, "salt"],
        how,
    )
    return joined_df.drop("salt")


def deduplicate_with_counts(
    df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the original row count in ``copies``.

    Assumes rows that share a key are exact duplicates. They are combined before the shuffle, so a
    downstream join on the key has no hot keys.
    """
    first_values = (first(name).alias(name) for name in columns)
    return df.groupBy(key).agg(count("*").alias("copies"), *first_values)
