"""Executor-side top-k search: build an M-tree and search it best-first.

Inner product is not a metric, so vectors are augmented with the coordinate sqrt(R^2 - |x|^2), which
places them on a sphere of radius R. A query augmented with 0 then has squared distance
|q|^2 + R^2 - 2 q.x, so the nearest vector has the highest score. Distances are used only for
pruning; results are ranked by exact score.
"""

import numpy as np
import pyarrow as pa

PAGE_SCHEMA = (
    "page int, sphere double, ids array<long>, children array<int>, radii array<double>, "
    "parent_distances array<double>, vectors array<{element}>"
)

# Relative tolerance on every distance bound, well above the rounding error of its square roots.
_TOLERANCE = 1e-6
_NO_ID = np.iinfo(np.int64).max


def as_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a list column to a matrix, right-padding shorter vectors with zeros."""
    vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), 1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def build_pages(ids: np.ndarray, vectors: np.ndarray, page_size: int) -> list[dict]:
    """Bulk-load a balanced tree. Page 0 is the root, and only leaves have no ``children``.

    Each entry of an internal page holds a routing vector and the covering radius of its subtree.
    Every entry below the root stores its distance to its parent routing vector.
    """
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages: list[dict] = []

    def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
        return np.linalg.norm(points[rows] - point, axis=1)

    def split(rows: np.ndarray, n_parts: int) -> list[np.ndarray]:
        """Recursively bisect along the axis between two distant pivots, even for equal vectors."""
        if n_parts == 1:
            return [rows]
        left_pivot = points[rows[distances(rows, points[rows].mean(axis=0)).argmax()]]
        right_pivot = points[rows[distances(rows, left_pivot).argmax()]]
        rows = rows[
            np.argsort(points[rows] @ (right_pivot - left_pivot), kind="stable")
        ]
        split_idx = len(rows) * (n_parts // 2) // n_parts
        return split(rows[:split_idx], n_parts // 2) + split(
            rows[split_idx:], n_parts - n_parts // 2
        )

    def add_page(rows: np.ndarray, parent: int | None) -> int:
        page = {
            "page": len(pages),
            "sphere": squared_norms.max(),
            "children": [],
            "radii": [],
        }
        pages.append(page)
        entries = rows
        if len(rows) > page_size:
            parts = split(rows, min(page_size, -(-len(rows) // page_size)))
            entries = np.array(
                [p[distances(p, points[p].mean(axis=0)).argmin()] for p in parts]
            )
            for part, routing_idx in zip(parts, entries, strict=True):
                page["radii"].append(distances(part, points[routing_idx]).max())
                page["children"].append(add_page(part, routing_idx))
        parent_distances = [] if parent is None else distances(entries, points[parent])
        page.update(
            ids=ids[entries],
            parent_distances=parent_distances,
            vectors=vectors[entries].ravel(),
        )
        return page["page"]

    add_page(np.argsort(ids, kind="stable"), None)
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries.

    Each query tracks a distance lower bound for every page it has discovered, and always visits the
    nearest page next. Queries that visit the same page in the same step are processed together.
    """

    def __init__(
        self, pages: pa.Table, queries: np.ndarray, k: int, own_ids: np.ndarray | None
    ):
        pages = pages.sort_by("page")
        column_names = ("ids", "children", "radii", "parent_distances", "vectors")
        self._pages = list(
            zip(*(pages[name].to_numpy() for name in column_names), strict=True)
        )
        n_dims = len(self._pages[0][-1]) // len(self._pages[0][0])
        self._queries = np.pad(
            queries, ((0, 0), (0, max(n_dims - queries.shape[1], 0)))
        )[:, :n_dims]
        self._own_ids = own_ids
        self._reach = (
            np.square(self._queries, dtype=float).sum(axis=1)
            + pages["sphere"][0].as_py()
        )
        self._slack = _TOLERANCE * np.sqrt(self._reach)
        # Doubles multiply much faster, and are exact for integers below 2^53.
        if self._reach.max() < 2**53:
            self._queries = self._queries.astype(float)

        self._lowest = -np.inf if queries.dtype.kind == "f" else -_NO_ID
        self.scores = np.full((len(queries), k), self._lowest, queries.dtype)
        self.ids = np.full((len(queries), k), _NO_ID)
        self.n_computed = 0
        self._limits = np.full(len(queries), np.inf)
        self._bounds = np.full((len(queries), len(pages)), np.inf)
        self._to_router = np.zeros(self._bounds.shape)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, vector id and score of each query's top-k matches."""
        active = np.arange(len(self._queries))
        self._open(0, active)
        while len(active):
            nearest = self._bounds[active].argmin(axis=1)
            lower_bounds = self._bounds[active, nearest]
            within_limit = np.isfinite(lower_bounds) & (
                lower_bounds <= self._limits[active]
            )
            active = active[within_limit]
            nearest = nearest[within_limit]
            self._bounds[active, nearest] = np.inf
            for page in np.unique(nearest):
                self._open(page, active[nearest == page])
        found = self.scores != self._lowest
        return np.nonzero(found)[0], self.ids[found], self.scores[found]

    def _open(self, page: int, query_idx: np.ndarray) -> None:
        ids, children, radii, parent_distances, vectors = self._pages[page]
        entries = np.arange(len(ids))
        if len(parent_distances):
            # Prune with the triangle inequality, using only stored distances.
            lower_bounds = np.abs(
                self._to_router[query_idx, page][:, None] - parent_distances
            )
            within_limit = (
                lower_bounds - (radii if len(radii) else 0)
                <= self._limits[query_idx, None]
            )
            query_idx = query_idx[within_limit.any(axis=1)]
            entries = entries[within_limit.any(axis=0)]
        if len(query_idx) == 0:
            return
        scores = self._queries[query_idx] @ vectors.reshape(len(ids), -1)[entries].T
        self.n_computed += scores.size
        if len(children):
            query_child_idx = query_idx[:, None], children[entries]
            self._to_router[query_child_idx] = self._distances(query_idx, scores)
            self._bounds[query_child_idx] = (
                self._to_router[query_child_idx] - radii[entries]
            )
        else:
            self._keep_best(query_idx, ids[entries], scores.astype(self.scores.dtype))

    def _keep_best(
        self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        if self._own_ids is not None:
            scores[self._own_ids[query_idx, None] == ids] = self._lowest
        is_candidate = scores >= self.scores[query_idx, -1:]
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        if not row_mask.any():
            return
        query_idx = query_idx[row_mask]
        scores = scores[row_mask][:, column_mask]
        ids = np.hstack(
            [self.ids[query_idx], np.broadcast_to(ids[column_mask], scores.shape)]
        )
        scores = np.hstack([self.scores[query_idx], scores])
        top_k_idx = np.lexsort((ids, -scores))[:, : self.ids.shape[1]]
        self.ids[query_idx] = np.take_along_axis(ids, top_k_idx, axis=1)
        self.scores[query_idx] = scores = np.take_along_axis(scores, top_k_idx, axis=1)
        limits = (
            self._distances(query_idx, scores[:, -1:])[:, 0] + self._slack[query_idx]
        )
        self._limits[query_idx] = np.where(
            scores[:, -1] == self._lowest, np.inf, limits
        )

    def _distances(self, query_idx: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._reach[query_idx, None] - 2.0 * scores, 0))
