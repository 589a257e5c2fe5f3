"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from driftgauge.operators.skew import get_broadcast_limit, salted_join
from driftgauge.session import materialize

ROW_COL = "row"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def wrap_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack the input columns into a struct to avoid name collisions with the working columns."""
    return df.select(
        struct("*").alias(ROW_COL), *(c.alias(name) for name, c in working_cols.items())
    )


def unwrap_columns(df: DataFrame, *added_cols: str) -> DataFrame:
    """Undo :func:`wrap_columns` and append ``added_cols``, replacing columns of the same name."""
    names = [
        name
        for name in df.schema[ROW_COL].dataType.names
        if name.lower() not in added_cols
    ]
    return df.select(*(col(ROW_COL)[name].alias(name) for name in names), *added_cols)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def release_shuffles(df: DataFrame) -> None:
    """Delete a completed query's shuffle files without waiting for garbage collection.

    The DataFrame must not be reused afterwards, but a materialized copy remains valid.
    """
    df.rdd.cleanShuffleDependencies(blocking=True)


def materialize_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame, then free its upstream shuffles with :func:`release_shuffles`."""
    result = materialize(df)
    release_shuffles(df)
    return result


class Lookup(NamedTuple):
    """A narrow lookup table, uniquely keyed by its first column, for joining to skewed data."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, table: DataFrame, weight: Column | None = None) -> "Lookup":
        """Materialize the table and check whether it fits within the broadcast limit.

        For rows wider than a few numeric values, pass ``weight`` to count each as that many rows.
        """
        table = materialize(table)
        n_rows = (
            table.count()
            if weight is None
            else table.agg(F.sum(weight)).first()[0] or 0
        )
        return cls(table, n_rows <= get_broadcast_limit(table))

    def attach(
        self, df: DataFrame, join_key: str, value_cols: Sequence[str]
    ) -> DataFrame:
        """Left join on ``join_key``, adding non-key columns as ``value_cols`` (null if unmatched).

        A small table is broadcast. A larger one is shuffled, with the hot keys of ``df`` salted.
        """
        table = self.table.toDF(join_key, *value_cols)
        if self.small:
            return df.join(broadcast(table), join_key, "left")
        return salted_join(df, table, [join_key], "left")
