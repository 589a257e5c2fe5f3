"""Task-local Jaccard join that processes a group of sets in a single prefix tree traversal."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np


def meets_jaccard_threshold(threshold: Fraction, overlap, size, other_size):
    """Check whether the overlap and set sizes meet the Jaccard threshold, using integer math."""
    return (
        threshold.numerator + threshold.denominator
    ) * overlap >= threshold.numerator * (size + other_size)


class OrderedSets:
    """Token sets in global token order, with the ``anchors`` whose pairs this task must find.

    ``sizes`` are the full set sizes; tokens that occur in only one set may be omitted.
    """

    def __init__(
        self, sets: Sequence[np.ndarray], sizes: np.ndarray, anchors: np.ndarray
    ):
        set_ids = np.repeat(np.arange(len(sets)), [len(tokens) for tokens in sets])
        tokens, codes, counts = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        is_shared = counts > 1
        keep_mask = is_shared[codes]
        set_ids = set_ids[keep_mask]
        ranks = (np.cumsum(is_shared) - 1)[codes[keep_mask]]

        self.sizes = sizes
        self._width = int(is_shared.sum()) // 64 + 1
        self._cells = set_ids * self._width * 64 + ranks
        self._bounds = np.searchsorted(set_ids, np.arange(len(sets) + 1))
        self._paths = [ranks[start:end] for start, end in pairwise(self._bounds)]
        self._bits = np.zeros((len(sets), self._width), np.uint64)
        np.add.at(
            self._bits.reshape(-1),
            self._cells >> 6,
            1 << (ranks & 63).astype(np.uint64),
        )
        is_anchor = np.zeros(64 * self._width, bool)
        is_anchor[: is_shared.sum()] = np.isin(tokens[is_shared], anchors)
        self._anchors = np.packbits(is_anchor, bitorder="little").view("<u8")

    def join(
        self, indexed: np.ndarray, probes: np.ndarray | None, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each indexed set with the similar probes whose first common token is an anchor.

        If ``probes`` is None, the indexed sets are self-joined and each pair is emitted once.

        The indexed sets form a path-compressed trie: in sorted order, a node is the range of sets
        that share a prefix. All probes traverse it together, each tracking its running overlap, so
        a prefix is matched only once for its whole subtree. A probe is pruned from a subtree once
        its overlap plus the tokens remaining on either side cannot reach the threshold.
        """
        if len(indexed) == 0:
            return
        order = np.array(
            sorted(indexed, key=lambda i: self._paths[i].astype(">u4").tobytes())
        )
        paths = [self._paths[i] for i in order]
        lengths = np.array([len(path) for path in paths])
        sizes = self.sizes[order]
        prefix_lengths = np.array(
            [_common_prefix_length(a, b) for a, b in pairwise(paths)]
        )
        positions = np.full(len(self.sizes), -1)
        positions[order] = np.arange(len(order))

        active = np.sort(order if probes is None else probes)
        stack = [(0, len(order), 0, active, np.zeros(len(active), np.int64))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            is_candidate = positions[active] < high - 1
            active, overlap = active[is_candidate], overlap[is_candidate]
            end = (
                lengths[low]
                if high - low == 1
                else prefix_lengths[low : high - 1].min()
            )
            if len(active) and end > depth:
                first = int(paths[low][depth])
                last = int(paths[low][end - 1])
                n_matched, unanchored = self._match_edge(
                    active, overlap == 0, order[low], first, last
                )
                overlap = overlap + n_matched
                max_remaining = np.minimum(
                    self._tokens_after(active, last), lengths[low:high].max() - end
                )
                is_candidate = ~unanchored & meets_jaccard_threshold(
                    threshold,
                    overlap + max_remaining,
                    self.sizes[active],
                    sizes[low:high].min(),
                )
                active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active) == 0:
                continue
            if high - low == 1:
                matches = active[
                    meets_jaccard_threshold(
                        threshold, overlap, self.sizes[active], sizes[low]
                    )
                ]
                if len(matches):
                    yield order[low], matches
            else:
                splits = low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == end)
                stack += [
                    (a, b, end, active, overlap)
                    for a, b in pairwise([low, *splits, high])
                ]

    def _match_edge(
        self,
        probes: np.ndarray,
        no_overlap: np.ndarray,
        set_id: int,
        first: int,
        last: int,
    ):
        """Count the edge tokens in each probe, and flag probes whose first match is a non-anchor."""
        columns = slice(first >> 6, (last >> 6) + 1)
        edge_mask = self._bits[set_id, columns].copy()
        edge_mask[0] &= (1 << 64) - (1 << (first & 63))
        edge_mask[-1] &= (2 << (last & 63)) - 1
        common = self._bits[probes, columns] & edge_mask
        n_matched = np.bitwise_count(common).sum(axis=1, dtype=np.int64)
        if not no_overlap.any():
            return n_matched, no_overlap
        column = (common != 0).argmax(axis=1)
        bits = common[np.arange(len(probes)), column]
        return n_matched, no_overlap & (
            bits & -bits & ~self._anchors[columns][column] != 0
        )

    def _tokens_after(self, probes: np.ndarray, rank: int) -> np.ndarray:
        next_offsets = np.searchsorted(
            self._cells, probes * self._width * 64 + rank, "right"
        )
        return self._bounds[probes + 1] - next_offsets


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    differences = np.flatnonzero(a[:n] != b[:n])
    return differences[0] if len(differences) else n
