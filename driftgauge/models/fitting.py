"""Histogram-based gradient boosting, as Spark jobs that sum residuals per node, feature and bin.

Rows stay on the executors, cached as blocks of bin indices with each row's current log-odds. Tasks
return only fixed-size histograms. Only the smaller of two sibling nodes is aggregated; the other's
histogram is derived by subtraction from the parent's. Loss, splits and leaves match MLlib's
``GBTClassifier``.
"""

import gc
import math
import random
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, batched, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from driftgauge.config import BoostingConfig
from driftgauge.models.cuts import BIN_BITS, FEATURE_BINS, FeatureCuts
from driftgauge.operators.skew import get_group_limit
from driftgauge.session import enable_checkpoints, register_pickle_by_value

register_pickle_by_value(__name__)

# Train in one task up to this multiple of the group row limit, where job overhead would outweigh
# the gain from parallelism.
_LONE_TASK_GROUPS = 6

_BATCHES_AT_ONCE = 16
_MOST_ROWS_PER_TASK = 4_000_000
_FAN_IN = 64
_TREES_PER_CHECKPOINT = 30
_MANY_OBJECTS = 20_000

# Re-caching all rows costs more than applying one or two pending trees to the rows a job aggregates.
_TREES_PER_REWRITE = 3

# Residuals are quantized to multiples of this, so sums are exact and row order cannot affect splits.
_RESIDUAL_UNIT = 2.0**-28

# A histogram cell packs the row count into its high bits and the quantized residual sum into its
# low bits, so one addition updates both. Neither field can overflow within a block.
_ROWS_PER_BLOCK = 1 << 17
_ONE_ROW = 1 << 46

# Each code bit-packs a row's bin indices for three features.
_BINS_PER_CODE = 3

# With at least this many rows, it is faster to aggregate by code and then marginalize per feature.
_MANY_ROWS = 3000

# A path is the sequence of decisions leading to a node, each (feature index, last left bin, is_left).
# A block is (class label, codes, log-odds) for rows of a single class.
Path = tuple[tuple[int, int, bool], ...]
Block = tuple[int, np.ndarray, np.ndarray]


class Node(NamedTuple):
    """A leaf that adds ``value`` to the log-odds, or a ``split`` on a feature index and bin."""

    value: float = 0.0
    split: tuple[int, int] | None = None
    gain: float = 0.0

    def children(self, path: Path) -> list[Path]:
        """Return the left and right child paths, given this node's path."""
        return [(*path, (*self.split, is_left)) for is_left in (True, False)]


# The root is the first entry.
Tree = dict[Path, Node]

# A compiled tree is the compact form sent to tasks: the root branch and each node's value. A branch
# is either a leaf's node index or (split, left branch, right branch).
Branch = int | tuple[tuple[int, int], "Branch", "Branch"]
CompiledTree = tuple[Branch, np.ndarray]


def fit_trees(
    train_df: DataFrame,
    cuts: Sequence[FeatureCuts],
    n_rows: int,
    class_weight: float,
    settings: BoostingConfig,
) -> list[Tree]:
    """Fit boosted trees on ``train_df``: a 0/1 target followed by one feature per entry of ``cuts``.

    Small datasets are trained in a single task, which avoids one Spark job per level of each tree.
    """
    n_tasks = _choose_task_count(train_df, n_rows)
    packed_df = train_df.mapInArrow(partial(_encode, cuts), "codes binary").repartition(
        n_tasks
    )
    blocks = packed_df.rdd.mapPartitions(partial(_build_blocks, _code_count(cuts)))
    booster = _Booster(settings, len(cuts), class_weight)
    if n_tasks == 1:
        return blocks.mapPartitions(
            lambda partition: booster.fit(_LocalBlocks(partition))
        ).collect()
    enable_checkpoints(train_df.sparkSession)
    distributed_blocks = _DistributedBlocks(blocks)
    try:
        return booster.fit(distributed_blocks)
    finally:
        distributed_blocks.release()


def _choose_task_count(rows: DataFrame, n_rows: int) -> int:
    if n_rows <= _LONE_TASK_GROUPS * get_group_limit(rows):
        return 1
    cores = max(rows.sparkSession.sparkContext.defaultParallelism, 2)
    active_cores = min(cores, math.ceil(n_rows / get_group_limit(rows)))
    return active_cores * math.ceil(n_rows / active_cores / _MOST_ROWS_PER_TASK)


class _LocalBlocks:
    """Blocks held in memory by a single task."""

    def __init__(self, blocks: Iterable[Block]) -> None:
        self._blocks = list(blocks)

    def sums(self, paths: Sequence[Path]) -> np.ndarray:
        return _compute_node_histograms(paths, self._blocks)

    def add(self, tree: Tree) -> None:
        self._blocks = [_apply_tree(tree, block) for block in self._blocks]


class _DistributedBlocks:
    """Blocks cached on the executors and periodically checkpointed to truncate their lineage.

    Pending trees are not yet included in the cached log-odds and are sent with each job instead.
    """

    def __init__(self, blocks: RDD) -> None:
        self._cached = [blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)]
        self._levels = math.ceil(math.log(max(blocks.getNumPartitions(), 2), _FAN_IN))
        self._n_trees = 0
        self._pending: list[CompiledTree] = []

    def sums(self, paths: Sequence[Path]) -> np.ndarray:
        partials = self._cached[-1].mapPartitions(
            partial(_compute_partition_histograms, paths, self._pending)
        )
        total = (
            partials.treeReduce(np.add, self._levels)
            if self._levels > 1
            else partials.reduce(np.add)
        )
        self.release(keep=1)
        return total

    def add(self, tree: Tree) -> None:
        self._pending = [*self._pending, _compile_tree(tree)]
        self._n_trees += 1
        checkpoint_due = self._n_trees % _TREES_PER_CHECKPOINT == 0
        if checkpoint_due or len(self._pending) == _TREES_PER_REWRITE:
            blocks = self._cached[-1].map(partial(_apply_compiled_trees, self._pending))
            self._cached.append(blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            self._pending = []
        if checkpoint_due:
            self._cached[-1].checkpoint()

    def release(self, keep: int = 0) -> None:
        while len(self._cached) > keep:
            self._cached.pop(0).unpersist()


class _Booster:
    """Chooses splits and leaf values from histograms aggregated over all rows."""

    def __init__(
        self, settings: BoostingConfig, n_features: int, class_weight: float
    ) -> None:
        # In log-odds, MLlib scales the mean residual by 4 for the first tree and by
        # 8 * learning_rate for later trees.
        self._steps = [4.0] + [8 * settings.learning_rate] * (settings.n_estimators - 1)
        self._max_depth = settings.max_depth
        self._min_leaf_rows = settings.min_leaf_rows
        self._n_features = n_features
        self._n_shown = settings.features_per_split(n_features)
        self._seed = settings.seed
        self._class_weight = class_weight

    def fit(self, rows: _LocalBlocks | _DistributedBlocks) -> list[Tree]:
        trees = []
        for tree_idx in range(len(self._steps)):
            if trees:
                rows.add(trees[-1])
            trees.append(self._grow(rows, tree_idx))
        return trees

    def _grow(self, rows: _LocalBlocks | _DistributedBlocks, tree_idx: int) -> Tree:
        tree, histograms, frontier = {}, {}, [()]
        while frontier:
            level_histograms = zip(frontier, rows.sums(frontier), strict=True)
            frontier = []
            for path, histogram in level_histograms:
                for node in _sibling_paths(path):
                    histograms[node] = (
                        histogram if node == path else histograms[path[:-1]] - histogram
                    )
                    frontier += self._settle(tree, tree_idx, node, histograms[node])
        return tree

    def _settle(
        self, tree: Tree, tree_idx: int, path: Path, histogram: np.ndarray
    ) -> list[Path]:
        """Assign a node the split that most reduces squared error, or make it a leaf.

        Ties are broken by the seed. Returns the child whose histogram is needed next, if any.
        """
        rng = random.Random(f"{self._seed} {tree_idx} {path}")
        feature_subset = rng.sample(range(self._n_features), self._n_shown)
        left = histogram[:, :, feature_subset].cumsum(axis=-1)
        split_stats = np.stack([left, left[..., -1:] - left], axis=2).reshape(
            2, 2, 2, -1
        )
        counts = split_stats[0].sum(axis=0)
        weights, residuals = split_stats[:, 0] + self._class_weight * split_stats[:, 1]
        means = residuals / np.where(counts > 0, weights, 1)
        mean_diffs = np.abs(means[0] - means[1])
        is_valid = (counts.min(axis=0) >= self._min_leaf_rows) & (
            mean_diffs > _RESIDUAL_UNIT
        )
        gains = is_valid * mean_diffs**2 * weights.prod(axis=0) / weights.sum(axis=0)
        best = int(gains.argmax())
        step_size = self._steps[tree_idx]
        if gains[best] == 0 or self._max_depth == 0:
            tree[path] = Node(step_size * float(means[0, -1]))
            return []

        subset_idx, last_bin = divmod(best, FEATURE_BINS)
        tree[path] = Node(
            split=(feature_subset[subset_idx], last_bin), gain=float(gains[best])
        )
        children = tree[path].children(path)
        if len(path) + 1 == self._max_depth:
            tree.update(
                zip(
                    children,
                    map(Node, (step_size * means[:, best]).tolist()),
                    strict=True,
                )
            )
            return []
        return [children[counts[:, best].argmin()]]


def _sibling_paths(path: Path) -> list[Path]:
    return Node(split=path[-1][:2]).children(path[:-1]) if path else [path]


def _encode(
    cuts: Sequence[FeatureCuts], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode each batch as a matrix with one row per code and a final row for the target."""
    for batch in batches:
        target, *columns = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        codes = np.zeros((_code_count(cuts) + 1, len(batch)), np.uint16)
        codes[-1] = target
        for feature, bins in enumerate(map(FeatureCuts.bins, cuts, columns)):
            code_idx, slot = divmod(feature, _BINS_PER_CODE)
            codes[code_idx] |= bins.astype(np.uint16) << slot * BIN_BITS
        yield pa.record_batch({"codes": [codes.tobytes()]})


def _code_count(cuts: Sequence[FeatureCuts]) -> int:
    return math.ceil(len(cuts) / _BINS_PER_CODE)


def _build_blocks(n_codes: int, packed: Iterable[tuple[bytes]]) -> Iterator[Block]:
    buffers = [np.empty((n_codes, 0), np.uint16)] * 2
    for group in batched(packed, _BATCHES_AT_ONCE):
        matrices = (
            np.frombuffer(row[0], np.uint16).reshape(n_codes + 1, -1) for row in group
        )
        stacked = np.hstack(list(matrices))
        for target in (0, 1):
            codes = np.hstack(
                [buffers[target], stacked[:-1].compress(stacked[-1] == target, axis=1)]
            )
            ends = range(_ROWS_PER_BLOCK, codes.shape[1], _ROWS_PER_BLOCK)
            *full_chunks, buffers[target] = np.split(codes, ends, axis=1)
            yield from (_new_block(target, chunk) for chunk in full_chunks)
    yield from (
        _new_block(target, chunk) for target, chunk in enumerate(buffers) if chunk.size
    )


def _new_block(target: int, codes: np.ndarray) -> Block:
    return target, codes.copy(), np.zeros(codes.shape[1])


def _goes_left(codes: np.ndarray, feature: int, last_bin: int) -> np.ndarray:
    code_idx, slot = divmod(feature, _BINS_PER_CODE)
    shift = slot * BIN_BITS
    if slot == _BINS_PER_CODE - 1:
        return codes[code_idx] < ((last_bin + 1) << shift)
    return (codes[code_idx] & ((FEATURE_BINS - 1) << shift)) <= (last_bin << shift)


def _compute_partition_histograms(
    paths: Sequence[Path], pending: Sequence[CompiledTree], blocks: Iterable[Block]
) -> Iterator[np.ndarray | int]:
    _freeze_gc_once()
    yield _compute_node_histograms(paths, blocks, pending)


def _freeze_gc_once() -> None:
    """Exclude already loaded objects from garbage collection, once per worker.

    Workers run GC after every task, and scanning NumPy, Arrow and pandas objects takes longer than
    computing the histograms for a tree level.
    """
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()


def _compute_node_histograms(
    paths: Sequence[Path], blocks: Iterable[Block], pending: Sequence[CompiledTree] = ()
) -> np.ndarray | int:
    """Compute histograms indexed by node, statistic (count, residual sum), class, feature and bin.

    Returns 0 if there are no blocks.
    """
    histograms = 0
    for block_idx, block in enumerate(blocks):
        target = block[0]
        packed_stats = np.stack(list(_iter_block_histograms(paths, block, pending)))
        if block_idx == 0:
            histograms = np.zeros((len(paths), 2, 2, *packed_stats.shape[1:]))
        histograms[:, 0, target] += packed_stats // _ONE_ROW
        histograms[:, 1, target] += (
            packed_stats & (_ONE_ROW - 1)
        ) * _signed_residual_unit(target)
    return histograms


def _signed_residual_unit(target: int) -> float:
    """Return the quantization step with the sign shared by all residuals of the class."""
    return _RESIDUAL_UNIT if target else -_RESIDUAL_UNIT


def _iter_block_histograms(
    paths: Sequence[Path], block: Block, pending: Sequence[CompiledTree]
) -> Iterator[np.ndarray]:
    grouped_block, node_sizes = _group_rows_by_node(paths, block)
    target, codes, log_odds = _apply_compiled_trees(pending, grouped_block)
    residual_units = np.rint(
        (target - 1 / (1 + np.exp(-log_odds))) / _signed_residual_unit(target)
    )
    packed_stats = (residual_units.astype(np.int64) + _ONE_ROW).view(np.uint64)
    for start, end in pairwise(accumulate(node_sizes, initial=0)):
        yield _sum_by_bin(codes[:, start:end], packed_stats[start:end])


def _group_rows_by_node(paths: Sequence[Path], block: Block) -> tuple[Block, list[int]]:
    """Return the rows that reach the given nodes, grouped by node, and each node's row count."""
    target, codes, log_odds = block
    if list(paths) == [()]:
        return block, [len(log_odds)]
    mask_cache = {(): np.ones(len(log_odds), bool)}
    indices_by_node = [
        np.flatnonzero(_node_mask(codes, path, mask_cache)) for path in paths
    ]
    row_indices = np.concatenate(indices_by_node)
    codes, log_odds = (
        array.take(row_indices, axis=-1, mode="wrap") for array in block[1:]
    )
    return (target, codes, log_odds), list(map(len, indices_by_node))


def _node_mask(
    codes: np.ndarray, path: Path, mask_cache: dict[Path, np.ndarray]
) -> np.ndarray:
    """Return a mask of the rows that reach a node. Masks are cached because nodes share ancestors."""
    if path not in mask_cache:
        parent_mask, (left, right) = _node_mask(
            codes, path[:-1], mask_cache
        ), _sibling_paths(path)
        mask_cache[left] = parent_mask & _goes_left(codes, *path[-1][:2])
        mask_cache[right] = parent_mask ^ mask_cache[left]
    return mask_cache[path]


def _sum_by_bin(codes: np.ndarray, packed_stats: np.ndarray) -> np.ndarray:
    """Sum the per-row ``packed_stats`` by feature and bin."""
    histograms = np.zeros((len(codes), _BINS_PER_CODE, FEATURE_BINS), np.uint64)
    if len(packed_stats) < _MANY_ROWS:
        shifts = np.arange(_BINS_PER_CODE, dtype=np.uint16)[:, None] * BIN_BITS
        offsets = np.arange(0, histograms.size, FEATURE_BINS).reshape(len(codes), -1, 1)
        cell_indices = offsets + ((codes[:, None] >> shifts) & (FEATURE_BINS - 1))
        np.add.at(
            histograms.ravel(),
            cell_indices.ravel(),
            np.tile(packed_stats, offsets.size),
        )
    else:
        joint = np.empty((FEATURE_BINS, FEATURE_BINS**2), np.uint64)
        for code, marginals in zip(codes, histograms, strict=True):
            joint.fill(0)
            np.add.at(joint.ravel(), code.astype(np.intp), packed_stats)
            pair_joint = joint.sum(axis=0).reshape(FEATURE_BINS, FEATURE_BINS)
            marginals[:] = (
                pair_joint.sum(axis=0),
                pair_joint.sum(axis=1),
                joint.sum(axis=1),
            )
    return histograms.reshape(-1, FEATURE_BINS)


def _apply_tree(tree: Tree, block: Block) -> Block:
    return _apply_compiled_trees([_compile_tree(tree)], block)


def _compile_tree(tree: Tree) -> CompiledTree:
    node_indices = {path: i for i, path in enumerate(tree)}

    def build_branch(path: Path) -> Branch:
        node = tree[path]
        return (
            (node.split, *map(build_branch, node.children(path)))
            if node.split
            else node_indices[path]
        )

    return build_branch(()), np.array([node.value for node in tree.values()])


def _apply_compiled_trees(steps: Sequence[CompiledTree], block: Block) -> Block:
    target, codes, log_odds = block
    for root, values in steps:
        leaf_indices = _find_leaf_indices(root, codes, np.min_scalar_type(len(values)))
        log_odds = log_odds + values.take(leaf_indices)
    return target, codes, log_odds


def _find_leaf_indices(
    branch: Branch, codes: np.ndarray, kind: np.dtype
) -> np.ndarray | np.integer:
    if isinstance(branch, int):
        return kind.type(branch)
    split, *children = branch
    left, right = (_find_leaf_indices(child, codes, kind) for child in children)
    return right ^ _goes_left(codes, *split).view(np.uint8) * (left ^ right)
