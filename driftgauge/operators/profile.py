"""The baseline profile: bin edges and counts of the training distribution, used to compute PSI."""

import hashlib
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, posexplode, stddev_pop

from driftgauge.config import FEATURES, N_BINS
from driftgauge.functions.values import nested_literal
from driftgauge.operators.columns import common_features, feature_name, unpivot_features
from driftgauge.operators.quantiles import quantile_bins

_BINS_TYPE = """array<struct<
    feature: string, n_baseline: bigint, edges: array<double>, baseline_counts: array<bigint>>>"""


@dataclass(frozen=True)
class FeatureBins:
    """The total count, bin edges and per-bin counts of one feature's finite baseline values."""

    feature: str
    n_baseline: int
    edges: list[float]
    baseline_counts: list[int]


@dataclass(frozen=True)
class Profile:
    """The bins of every feature, fitted once and then applied to any number of batches.

    Its size depends only on the number of features and bins, so it is embedded in the query
    plan as a literal and needs no join.
    """

    bins: tuple[FeatureBins, ...]
    n_rows: int

    @classmethod
    def fit(
        cls,
        baseline_df: DataFrame,
        features: Sequence[str] = FEATURES,
        n_bins: int = N_BINS,
    ) -> "Profile":
        """Compute the exact quantile bins of a baseline."""
        bins_row = quantile_bins(baseline_df, features, n_bins=n_bins).first()
        bins = (
            FeatureBins(name, *entry) for name, entry in zip(features, bins_row.bins)
        )
        return cls(tuple(bins), bins_row.n_baseline_rows)

    @classmethod
    def from_table(cls, profile_df: DataFrame) -> "Profile":
        """Load a profile from a DataFrame produced by :meth:`to_table`."""
        rows = sorted(profile_df.collect(), key=lambda row: row.feature_index)
        bins = (
            FeatureBins(r.feature, r.n_baseline, r.edges, r.baseline_counts)
            for r in rows
        )
        return cls(tuple(bins), rows[0].n_baseline_rows)

    @property
    def features(self) -> list[str]:
        """The feature names, in ``feature_index`` order."""
        return [entry.feature for entry in self.bins]

    @property
    def n_bins(self) -> int:
        """The histogram length: the maximum number of bins across features."""
        return max(1, *(len(entry.edges) - 1 for entry in self.bins))

    @property
    def fingerprint(self) -> str:
        """A SHA-256 hash that identifies the profile by its contents."""
        return hashlib.sha256(repr(asdict(self)).encode()).hexdigest()

    def only(self, features: Sequence[str]) -> "Profile":
        """Return a profile restricted to ``features``."""
        return Profile(
            tuple(e for e in self.bins if e.feature in features), self.n_rows
        )

    def shared_with(self, df: DataFrame) -> "Profile":
        """Return a profile restricted to the features in ``df``, since a batch may lack some."""
        return self.only(common_features(self.features, df))

    def attach(self, long_df: DataFrame) -> DataFrame:
        """Add ``feature``, ``n_baseline``, ``edges`` and ``baseline_counts`` by feature index."""
        entry = self._constant()[col("feature_index")]
        return long_df.withColumn("entry", entry).select(*long_df.columns, "entry.*")

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the profile to a DataFrame with one row per feature."""
        entries = posexplode(self._constant()).alias("feature_index", "entry")
        n_rows = lit(self.n_rows).cast("long").alias("n_baseline_rows")
        single_row_df = spark.range(1, numPartitions=1)
        return single_row_df.select(entries).select("feature_index", "entry.*", n_rows)

    def _constant(self) -> Column:
        return nested_literal([asdict(entry) for entry in self.bins], _BINS_TYPE)


def quantile_edges(
    baseline_df: DataFrame, features: Sequence[str] = FEATURES, n_bins: int = N_BINS
) -> DataFrame:
    """Return one row per feature and distinct bin edge, numbered from 0."""
    entries = posexplode("bins").alias("feature_index", "entry")
    return (
        quantile_bins(baseline_df, features, n_bins=n_bins)
        .select(entries)
        .select(
            feature_name(features), posexplode("entry.edges").alias("edge_no", "edge")
        )
    )


def describe(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Compute counts, min, max, mean and population stddev of each feature's finite values."""
    return (
        unpivot_features(df, features)
        .groupBy("feature_index")
        .agg(
            count("value").alias("n_values"),
            (count("*") - count("value")).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_pop("value").alias("stddev"),
        )
        .withColumn("feature", feature_name(features))
    )


def distinct_counts(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the exact number of distinct finite values per ``feature_index``."""
    distinct_df = unpivot_features(df, features).distinct()
    return distinct_df.groupBy("feature_index").agg(count("value").alias("n_distinct"))


def standard_deviations(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> list[float | None]:
    """Return each feature's population standard deviation, or None if it has no finite values."""
    stddev_by_feature = dict(
        describe(df, features).select("feature", "stddev").collect()
    )
    return [stddev_by_feature.get(name) for name in features]
