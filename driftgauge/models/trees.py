"""A framework-agnostic boosted-tree classifier stored as a table with one row per tree."""

import hashlib
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, exp, expr, inline, size, try_divide

from driftgauge.models.base import Classifier
from driftgauge.operators.columns import quoted
from driftgauge.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The model is sent to every executor, so its size is checked before it is loaded.
MAX_NODES = 2_000_000

# Maximum number of distinct split results cached per batch.
_SPLIT_CACHE_SIZE = 4096

# A Test is a split condition: (feature index, threshold, whether missing values go left).
# A Branch is a leaf index or (split, left branch, right branch). A Tree is (root, leaf values).
Test = tuple[int, float, bool]
Branch = np.integer | tuple[Test, "Branch", "Branch"]
Tree = tuple[Branch, np.ndarray]


class _Node(NamedTuple):
    feature: str | None
    threshold: float
    missing_left: bool
    left_node: int
    right_node: int
    leaf_value: float


class TreeEnsemble(Classifier):
    """Classifier that scores a row by applying the logistic function to its summed leaf values.

    A split sends values strictly below its threshold left; null and NaN follow ``missing_left``.
    """

    def __init__(self, trees_df: DataFrame) -> None:
        n_nodes = trees_df.agg(F.sum(size("nodes"))).first()[0] or 0
        if not 0 < n_nodes <= MAX_NODES:
            raise ValueError(
                f"A tree model needs 1 to {MAX_NODES} nodes; this one has {n_nodes}."
            )
        self._table = trees_df
        self._columns: dict[str, int] = {}
        self._trees = [self._read_tree(nodes) for nodes in _collect_nodes(trees_df)]

    @property
    def features(self) -> list[str]:
        """The feature columns used in at least one split."""
        return list(self._columns)

    @property
    def fingerprint(self) -> str:
        """A hash of all splits and leaves."""
        trees = [(root, leaf_values.tolist()) for root, leaf_values in self._trees]
        return hashlib.sha256(repr((self.features, trees)).encode()).hexdigest()

    def save(self, path: str) -> None:
        """Write the tree table as Parquet."""
        self._table.write.parquet(path)

    def _add_score(self, df: DataFrame, output_col: str) -> DataFrame:
        trees = self._trees

        @arrow_udf("double")
        def predict_margin(batch: pa.Array) -> pa.Array:
            return pa.array(_sum_leaf_values(batch, trees))

        inputs_sql = ", ".join(map(self._input, self._columns)) or "0D"
        margin = predict_margin(expr(f"struct({inputs_sql})"))
        return df.withColumn(output_col, 1.0 / (1.0 + exp(-margin)))

    def _input(self, feature: str) -> str:
        """Return the SQL expression that converts a feature to a model input."""
        return f"double({quoted(feature)})"

    def _read_tree(self, nodes: Sequence[_Node]) -> Tree:
        """Build a nested tree from a flat node list, indexing leaves from right to left."""
        leaf_index_type = np.min_scalar_type(len(nodes)).type
        leaf_counter = count()
        leaf_values = []

        def build_branch(node_index: int) -> Branch:
            node = nodes[node_index]
            if node.feature is None:
                leaf_values.append(node.leaf_value)
                return leaf_index_type(next(leaf_counter))
            feature_index = self._columns.setdefault(node.feature, len(self._columns))
            split = (feature_index, node.threshold, node.missing_left)
            right = build_branch(node.right_node)
            return split, build_branch(node.left_node), right

        root = build_branch(0)
        return root, np.array(leaf_values)


def feature_importance(trees_df: DataFrame) -> DataFrame:
    """Return each feature's split count (``n_splits``) and share of total gain (``importance``)."""
    splits_df = trees_df.select(inline("nodes")).where(col("feature").isNotNull())
    total_gain = splits_df.agg(F.sum("gain")).scalar()
    return (
        splits_df.groupBy("feature")
        .agg(F.count("*").alias("n_splits"), F.sum("gain").alias("gain"))
        .select(
            "feature", "n_splits", try_divide("gain", total_gain).alias("importance")
        )
    )


def _collect_nodes(trees_df: DataFrame) -> list[list[_Node]]:
    """Collect each tree's nodes, sorted by ``tree_id`` so scores do not depend on partitioning."""
    trees = (
        trees_df.select("tree_id", "nodes")
        .toArrow()
        .sort_by("tree_id")["nodes"]
        .combine_chunks()
    )
    columns = (trees.values.field(name) for name in _Node._fields)
    nodes = list(
        map(_Node, *(column.to_pandas(integer_object_nulls=True) for column in columns))
    )
    return [nodes[start:end] for start, end in pairwise(trees.offsets.to_pylist())]


def _sum_leaf_values(batch: pa.StructArray, trees: Sequence[Tree]) -> np.ndarray:
    """Sum the predicted leaf values across all trees for each row in a batch.

    JVM code generation does not scale to thousands of splits. Instead, each distinct split is
    evaluated once per batch and selects between its subtrees' leaf indices using byte vectors.
    """
    columns = [column.to_numpy(zero_copy_only=False) for column in batch.flatten()]

    @lru_cache(_SPLIT_CACHE_SIZE)
    def get_left_mask(split: Test) -> np.ndarray:
        feature_index, threshold, missing_left = split
        values = columns[feature_index]
        return (~(values >= threshold) if missing_left else values < threshold).view(
            np.uint8
        )

    total = np.zeros(len(batch))
    for root, leaf_values in trees:
        total += leaf_values.take(_find_leaf_indices(root, get_left_mask))
    return total


def _find_leaf_indices(
    branch: Branch, get_left_mask: Callable[[Test], np.ndarray]
) -> np.ndarray | np.integer:
    """Return each row's leaf index. Relies on leaf indices increasing from right to left."""
    if not isinstance(branch, tuple):
        return branch
    split, left, right = branch
    right_indices = _find_leaf_indices(right, get_left_mask)
    if isinstance(right, tuple):
        return np.maximum(
            right_indices,
            get_left_mask(split) * _find_leaf_indices(left, get_left_mask),
        )
    if isinstance(left, tuple):
        return right_indices + get_left_mask(split) * (
            _find_leaf_indices(left, get_left_mask) - right_indices
        )
    return right_indices + get_left_mask(split)
