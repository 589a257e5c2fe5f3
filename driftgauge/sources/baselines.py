"""Versioned storage for baselines and their profiles, with a change log."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by

from driftgauge.config import FEATURES, NON_FEATURES
from driftgauge.operators.columns import MissingColumnsError
from driftgauge.operators.profile import Profile, describe, distinct_counts
from driftgauge.sources.schemas import double_fields
from driftgauge.sources.storage import AppendOnlyTable, replace_table, single_row_df
from driftgauge.sources.tables import TableFiles

INITIAL_VERSION = "initial"


class StoredBaseline(NamedTuple):
    """A :class:`BaselineStore` version, with its rows and the profile fitted when it was added."""

    version: str
    features: list[str]
    rows: DataFrame
    profile: Profile


class BaselineTable:
    """A table-backed baseline whose features are its numeric columns, excluding IDs and labels."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.version = path
        self._table = TableFiles(spark, path)
        self.features = self._table.numeric_columns(NON_FEATURES)
        if not self.features:
            raise MissingColumnsError(f"{path} has no numeric feature")

    @cached_property
    def rows(self) -> DataFrame:
        """The table's feature columns, read as doubles."""
        return self._table.read(double_fields(self.features))

    @cached_property
    def profile(self) -> Profile:
        """The fitted bins for each feature."""
        return Profile.fit(self.rows, self.features)


Baseline = StoredBaseline | BaselineTable


class BaselineStore:
    """A store of baseline versions, each committed and immutable once it is in the change log.

    The most recently added version is the active one.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._log = AppendOnlyTable(
            spark,
            f"{folder}/change_log",
            "version string, baseline_date date, n_rows bigint",
        )

    def folder(self, version: str) -> str:
        """Return the directory containing a version's tables."""
        return f"{self._folder}/{version}"

    def change_log(self) -> DataFrame:
        """Return one row per version. ``commit`` gives the order in which they were added."""
        return self._log.read()

    def start_from(self, profile: Profile) -> None:
        """Register ``profile`` as the initial version if the store is empty."""
        if not self._log.commits():
            self._register(INITIAL_VERSION, None, profile)

    def add(
        self,
        baseline_date: date,
        rows: DataFrame,
        features: Sequence[str] = FEATURES,
        version: str = "",
    ) -> Profile:
        """Store rows and their profile unless ``version`` (default: ``baseline_date``) exists."""
        version = version or baseline_date.isoformat()
        if not self.change_log().filter(col("version") == version).isEmpty():
            return self.profile(version)
        stored_rows = replace_table(
            rows.select(*features, "target"), self.folder(version), "rows"
        )
        profile = Profile.fit(stored_rows, features)
        self._register(version, baseline_date, profile)
        return profile

    def save_profile(
        self, version: str, baseline: DataFrame, features: Sequence[str] = FEATURES
    ) -> DataFrame:
        """Save only the profile and summary statistics of a baseline stored elsewhere."""
        profile_df = (
            Profile.fit(baseline, features)
            .to_table(self._spark)
            .join(describe(baseline, features).drop("feature"), "feature_index", "left")
            .join(distinct_counts(baseline, features), "feature_index", "left")
            .fillna(0, ["n_values", "n_missing", "n_distinct"])
        )
        return replace_table(profile_df, self.folder(version), "profile")

    def in_service(self) -> str | None:
        """Return the active (most recently added) version, or None if the store is empty."""
        return self.change_log().agg(max_by("version", "commit")).first()[0]

    def load(self, version: str | None = None) -> StoredBaseline:
        """Load a version's rows and stored profile. Defaults to the active version."""
        version = version or self.in_service()
        if version is None:
            raise FileNotFoundError(f"No baseline is in service under {self._folder}")
        rows = self._spark.read.parquet(f"{self.folder(version)}/rows")
        profile = self.profile(version)
        return StoredBaseline(version, profile.features, rows, profile)

    def profile(self, version: str) -> Profile:
        """Load a stored profile without reading the baseline rows."""
        return Profile.from_table(
            self._spark.read.parquet(f"{self.folder(version)}/profile")
        )

    def _register(
        self, version: str, baseline_date: date | None, profile: Profile
    ) -> None:
        replace_table(profile.to_table(self._spark), self.folder(version), "profile")
        entry = single_row_df(
            self._spark,
            version=version,
            baseline_date=baseline_date,
            n_rows=profile.n_rows,
        )
        self._log.append(entry)
