"""Column roles and default settings shared by every job."""

import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column

SIGNAL_COLUMNS = tuple(f"v{number}" for number in range(1, 29))
FEATURES = (*SIGNAL_COLUMNS, "amount_log", "hour_of_day")
CATEGORICAL_FEATURES = ("channel", "issuer_region", "device")
BINARY_FEATURES = ("card_present", "v27", "target")

# Jobs treat every input column as a feature except these id, time, label and score columns.
NON_FEATURES = ("txn_id", "merchant_id", "week", "event_ts", "target", "score")

# Week 1 starts on this Monday, and week numbers never reset.
FIRST_MONDAY = date(2024, 1, 1)

# PSI uses decile bins. Smoothing is added to each proportion to keep PSI finite for empty bins.
N_BINS = 10
SHARE_SMOOTHING = 0.0001

# A score strictly above this threshold is classified as fraud.
DECISION_THRESHOLD = 0.5

# Drift response policy: weeks needed to confirm sustained drift, and the windows used afterwards.
SUSTAINED_WEEKS = 3
TRAILING_WEEKS = 3
TRAINING_DAYS = 90
HOLDOUT_DAYS = 14
BASELINE_DAYS = 60

SEED = 42


@dataclass(frozen=True)
class Thresholds:
    """Alert thresholds. Each is a constant, or a column for per-model thresholds."""

    psi_warning: float | Column = 0.10
    psi_critical: float | Column = 0.20
    f1_floor: float | Column = 0.80


@dataclass(frozen=True)
class DriftTestConfig:
    """Settings for selecting a feature's statistical test and flagging its result as drift."""

    significance: float = 0.05
    distance: float = 0.1
    smallest_stddev: float = 0.001
    small_baseline: int = 1000
    few_values: int = 5
    dataset_share: float = 0.5


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters of the boosted-tree classifier.

    Leaves are not regularised. To keep a heavily weighted fraud row from being isolated in its own
    leaf, raise ``min_leaf_rows`` or restrict each split to a ``feature_subset`` such as ``sqrt``.
    """

    n_estimators: int = 300
    max_depth: int = 6
    learning_rate: float = 0.05
    min_leaf_rows: int = 1
    feature_subset: str = "all"
    seed: int = SEED

    def __post_init__(self) -> None:
        counts_valid = (
            min(self.n_estimators, self.max_depth) >= 0 and self.min_leaf_rows >= 1
        )
        if not (counts_valid and 0 < self.learning_rate <= 1):
            raise ValueError(f"A setting is out of range in {self}")

    def features_per_split(self, n_features: int) -> int:
        """Resolve ``feature_subset`` (rule, count or fraction) to a feature count per split."""
        rule = self.feature_subset.lower()
        subset_size = {
            "all": n_features,
            "auto": n_features,
            "sqrt": math.sqrt(n_features),
            "log2": max(1, math.log2(n_features)),
            "onethird": n_features / 3,
        }.get(rule) or (
            min(int(rule), n_features) if rule.isdigit() else float(rule) * n_features
        )
        if not 0 < subset_size <= n_features:
            raise ValueError(f"{self.feature_subset!r} is no feature subset")
        return math.ceil(subset_size)
