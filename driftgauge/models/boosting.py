"""Class-weighted gradient-boosted classifier, stored as a tree table plus imputation values."""

import hashlib
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from driftgauge.config import FEATURES, BoostingConfig
from driftgauge.functions.values import is_binary_label
from driftgauge.models.base import Classifier
from driftgauge.models.cuts import FeatureCuts, compute_feature_cuts
from driftgauge.models.fitting import Tree, fit_trees
from driftgauge.models.trees import TreeEnsemble
from driftgauge.operators.columns import quoted
from driftgauge.operators.quality import class_balance
from driftgauge.sources import files

_IMPUTED_SUFFIX = "_filled"

_NODE_TYPE = pa.struct(
    [
        ("feature", pa.string()),
        ("threshold", pa.float64()),
        ("left_node", pa.int32()),
        ("right_node", pa.int32()),
        ("missing_left", pa.bool_()),
        ("gain", pa.float64()),
        ("leaf_value", pa.float64()),
    ]
)


class MissingClassError(ValueError):
    """Raised when the training data does not contain both classes."""


class BoostedClassifier(TreeEnsemble):
    """Gradient-boosted trees (Friedman, 2001) with median imputation.

    Null and non-finite values are replaced with the feature's training median, or 0 if it has none.
    """

    def __init__(self, trees_df: DataFrame, medians: Mapping[str, float]) -> None:
        super().__init__(trees_df)
        self._medians = dict(medians)

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str] = FEATURES,
        settings: BoostingConfig = BoostingConfig(),
    ) -> "BoostedClassifier":
        """Train on the rows with a 0/1 ``target``, weighting positives to balance the classes."""
        df = df.filter(is_binary_label("target"))
        balance = class_balance(df).first()
        if not (balance.n_positive and balance.n_negative):
            raise MissingClassError(
                f"Training needs both classes, but has {balance.n_positive} positive "
                f"and {balance.n_negative} negative rows."
            )
        feature_exprs = (
            f"double({quoted(name)}) AS feature_{i}" for i, name in enumerate(features)
        )
        train_df = df.selectExpr("int(target) AS target", *feature_exprs)
        cuts = compute_feature_cuts(train_df, [balance.n_negative, balance.n_positive])
        trees = fit_trees(
            train_df, cuts, balance.n_rows, balance.class_weight, settings
        )
        medians = {
            name: feature_cuts.median
            for name, feature_cuts in zip(features, cuts, strict=True)
        }
        nodes = pa.array(
            [_to_node_records(tree, features, cuts) for tree in trees],
            pa.list_(_NODE_TYPE),
        )
        table = pa.table({"tree_id": np.arange(len(trees)), "nodes": nodes})
        return cls(df.sparkSession.createDataFrame(table).coalesce(1), medians)

    @classmethod
    def load(cls, path: str) -> Classifier:
        """Load a model written by :meth:`save` or saved as an MLlib pipeline."""
        spark = SparkSession.active()
        if files.exists(spark, f"{path}/stages"):
            return PipelineClassifier(PipelineModel.load(path))
        medians = {
            row.feature: row.median
            for row in spark.read.parquet(f"{path}/fills").head()[0]
        }
        return cls(spark.read.parquet(f"{path}/trees"), medians)

    @property
    def features(self) -> list[str]:
        """The columns that the model was trained on."""
        return list(self._medians)

    @property
    def fingerprint(self) -> str:
        """A hash of all splits, leaves and imputation values."""
        parts = super().fingerprint, list(self._columns), self._medians
        return hashlib.sha256(repr(parts).encode()).hexdigest()

    def save(self, path: str) -> None:
        """Write the trees and the imputation values."""
        super().save(f"{path}/trees")
        entries = [
            {"feature": name, "median": median}
            for name, median in self._medians.items()
        ]
        medians_df = self._table.sparkSession.createDataFrame(
            pa.table({"fills": [entries]})
        )
        medians_df.write.parquet(f"{path}/fills")

    def _input(self, feature: str) -> str:
        expr = super()._input(feature)
        return f"if(abs({expr}) < double('inf'), {expr}, double('{self._medians[feature]!r}'))"


class PipelineClassifier(Classifier):
    """A saved MLlib pipeline that imputes missing values, assembles features and applies its trees."""

    def __init__(self, pipeline: PipelineModel) -> None:
        self._pipeline = pipeline

    @property
    def features(self) -> list[str]:
        """The columns that the model was trained on."""
        return [
            name.removesuffix(_IMPUTED_SUFFIX)
            for name in self._pipeline.stages[1].getInputCols()
        ]

    @property
    def fingerprint(self) -> str:
        """The random UID assigned to the tree model at training time."""
        return self._pipeline.stages[-1].uid

    def save(self, path: str) -> None:
        """Write the pipeline, including its trees and imputation values."""
        self._pipeline.save(path)

    def _add_score(self, df: DataFrame, output_col: str) -> DataFrame:
        probability = vector_to_array(col("probability"))[1]
        passthrough_cols = df.drop(output_col).columns
        return self._pipeline.transform(df).select(
            *passthrough_cols, probability.alias(output_col)
        )


def _to_node_records(
    tree: Tree, features: Sequence[str], cuts: Sequence[FeatureCuts]
) -> list[dict]:
    """Convert a tree to tree table nodes, where only values strictly below a threshold go left."""
    node_indices = {path: i for i, path in enumerate(tree)}
    nodes = []
    for path, node in tree.items():
        if node.split is None:
            nodes.append({"leaf_value": node.value})
            continue
        feature_idx, last_bin = node.split
        threshold = math.nextafter(cuts[feature_idx].cuts[last_bin], math.inf)
        left, right = node.children(path)
        nodes.append(
            {
                "feature": features[feature_idx],
                "threshold": threshold,
                "left_node": node_indices[left],
                "right_node": node_indices[right],
                "missing_left": cuts[feature_idx].median < threshold,
                "gain": node.gain,
            }
        )
    return nodes
