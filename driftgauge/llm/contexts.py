"""Context counts for the language model, stored as a sparse hash table partitioned across executors.

A *cell* is a context's hash slot followed by a 4-bit symbol. Only observed cells are stored, so the
table can have far more slots than the corpus has contexts. Each text bucket (``lot``) sends its
cells to the partitions that own their hash ranges and receives their corpus-wide counts. These
requests are far larger than the texts, so a large corpus is counted in multiple passes, each
covering a subset of the owners, and only the replies are retained.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftgauge.llm import cell_messages, mixing
from driftgauge.llm.cell_messages import downcast_unsigned
from driftgauge.llm.frames import materialize_and_release_shuffles
from driftgauge.llm.lots import (
    ADDRESS_SCHEMA,
    LookupResults,
    TextBuckets,
    route_to_owners,
    reduce_at_owners,
)
from driftgauge.llm.words import counts_to_offsets

# Over 1,000 slots per input byte makes hash collisions between contexts very rare.
_SPARE_BITS = 10

_CELLS_PER_CHUNK = 1 << 16

# Cumulative fraction of owners processed after each pass. Passes shrink as replies accumulate.
_PASS_END_FRACTIONS = (0.45, 0.77, 1)

_HASH_MULTIPLIER = 0xD6E8FEB86659FD93


class CellIndex:
    """Multi-level hash index from distinct cells to their positions. Most lookups take one probe.

    All cells that collide in a bucket move to the next, smaller level, which uses a different hash.
    """

    def __init__(self, cells: np.ndarray):
        self._levels: list[np.ndarray] = []
        positions = np.arange(len(cells), dtype=np.int32)
        while len(cells):
            level = np.zeros(2 << len(cells).bit_length(), np.int32)
            self._levels.append(level)
            buckets = self._buckets(cells, len(self._levels) - 1)
            level[buckets] = positions
            level[buckets.compress(level[buckets] != positions)] = -1
            collided = level[buckets] < 0
            cells = cells.compress(collided)
            positions = positions.compress(collided)

    def find(self, cells: np.ndarray, depth: int = 0) -> np.ndarray:
        """Return the position of each cell. Stream padding cells map to an arbitrary position."""
        positions = self._levels[depth].take(self._buckets(cells, depth), mode="wrap")
        if len(collided := np.flatnonzero(positions < 0)):
            positions[collided] = self.find(cells[collided], depth + 1)
        return positions

    def _buckets(self, cells: np.ndarray, depth: int) -> np.ndarray:
        hashes = cells * np.uint64(pow(_HASH_MULTIPLIER, depth + 1, 1 << 64))
        hashes >>= 65 - len(self._levels[depth]).bit_length()
        return hashes.view(np.int64)


class CellCounts(NamedTuple):
    """A subset of the count table: sorted cells and their :func:`mixing.branch_counts`."""

    cells: np.ndarray
    branches: np.ndarray

    def predictors(self) -> mixing.Predictors:
        """Build the predictor lookup for texts whose cells are all in this subset."""
        chunks = np.array_split(
            self.branches, len(self.cells) // _CELLS_PER_CHUNK + 1, axis=1
        )
        logits, confidence = map(
            np.concatenate, zip(*map(mixing.predict, chunks), strict=True)
        )
        index = CellIndex(self.cells)

        def look_up(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            positions = np.stack([index.find(row) for row in cells], dtype=np.intp)
            return logits[positions], confidence[positions]

        return look_up


def slot_bits_for(n_bytes: int) -> int:
    """Return the slot index width, in bits, for a table that counts ``n_bytes`` of text."""
    return n_bytes.bit_length() + _SPARE_BITS


def request_cell_counts(
    buckets: TextBuckets, slot_bits: int, multi_pass: bool = True
) -> LookupResults:
    """Look up the counts of each bucket's cells, aggregated over all rows flagged ``learned``.

    The results are checkpointed. With ``multi_pass``, each pass's request shuffle files are
    deleted before the next pass starts.
    """
    pass_ends = (
        {math.ceil(fraction * buckets.count) for fraction in _PASS_END_FRACTIONS}
        if multi_pass
        else {buckets.count}
    )
    replies = []
    for start, end in pairwise([0, *sorted(pass_ends)]):
        build_requests = partial(
            _build_requests, slot_bits, buckets.count, range(start, end)
        )
        requests = buckets.apply(build_requests, f"{ADDRESS_SCHEMA}, cells binary")
        results = reduce_at_owners(
            requests.repartitionById(end - start, "owner"), _build_replies, np.uint8
        )
        replies.append(materialize_and_release_shuffles(results.rows))
    return LookupResults(reduce(DataFrame.union, replies), np.uint8)


def decode_cell_counts(
    lot: pa.Table, replies: np.ndarray, slot_bits: int
) -> CellCounts:
    """Decode a bucket's replies from :func:`request_cell_counts` into its subset of the table."""
    parts = []
    for stream in mixing.iter_streams(lot["text"], slot_bits):
        # Word pairs repeat too rarely within a stream to justify deduplicating them separately.
        *short_contexts, word_pairs = stream.cells[:, : -mixing.BLOCK]
        parts += [*map(_sort_and_deduplicate, short_contexts), word_pairs.copy()]
    cells = np.concatenate(parts)
    parts.clear()
    cells = _sort_and_deduplicate(cells)
    return CellCounts(cells, cell_messages.unpack_replies(cells, replies))


def fetch_predictions(
    texts: DataFrame, slot_bits: int, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return predictions for unbucketed cells, counting only their slots in one scan of ``texts``."""
    requested_cells = np.unique(cells)
    broadcast_slots = texts.sparkSession.sparkContext.broadcast(requested_cells >> 4)

    def count_matching_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slots = broadcast_slots.value
        for batch in batches:
            for batch_cells, counts in mixing.count_cells(batch["text"], slot_bits):
                is_match = (
                    slots[np.searchsorted(slots[:-1], batch_cells >> 4)]
                    == batch_cells >> 4
                )
                yield pa.record_batch(
                    {
                        "cell": batch_cells[is_match].view(np.int64),
                        "n": counts[is_match],
                    }
                )

    cell_counts = texts.mapInArrow(count_matching_cells, "cell long, n long")
    cell_counts = (
        cell_counts.groupBy("cell").agg(F.sum("n").alias("n")).toArrow().sort_by("cell")
    )
    parts = [
        (cell_counts["cell"].to_numpy().view(np.uint64), cell_counts["n"].to_numpy()),
        (requested_cells, np.zeros(len(requested_cells), np.int64)),
    ]
    merged_cells, totals = _merge_cell_counts(parts)
    return CellCounts(
        merged_cells, mixing.branch_counts(merged_cells, totals)
    ).predictors()(cells)


def fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like ``np.argsort``, but use a much faster value sort if key and index pack into 64 bits."""
    index_bits = len(keys).bit_length()
    if len(keys) == 0 or int(np.ptp(keys)).bit_length() + index_bits > 64:
        return np.argsort(keys)
    packed = (keys - keys.min()).astype(np.uint64, copy=False)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    return np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))


def _sort_and_deduplicate(cells: np.ndarray) -> np.ndarray:
    """Sort the cells in place and return the distinct values."""
    cells.sort()
    return cells[run_starts(cells)]


def _first_cell(slot_bits: int, n_owners: int, owner: int) -> int:
    """Return the smallest cell that :func:`route_to_owners` assigns to this owner or a later one."""
    top_bits = -(-(owner << 32) // n_owners)
    return -(-(top_bits << slot_bits) >> 32) << 4


def _build_requests(
    slot_bits: int, n_owners: int, owners: range, lot: pa.Table
) -> pa.Table:
    low, high = (
        _first_cell(slot_bits, n_owners, owner) for owner in (owners.start, owners.stop)
    )
    is_training = lot["learned"].to_numpy()
    cells, counts = _merge_cell_counts(
        (cells, downcast_unsigned(counts * is_counted))
        for is_counted in (True, False)
        for cells, counts in mixing.count_cells(
            lot["text"].filter(is_training == is_counted), slot_bits, low, high
        )
    )
    # Route all cells of a slot to one owner, since each cell's odds depend on the others.
    columns, bounds = route_to_owners(lot, cells >> 4 << (64 - slot_bits), n_owners)
    requests = [
        cell_messages.pack_request(cells[a:b], counts[a:b]) for a, b in pairwise(bounds)
    ]
    return pa.table({**columns, "cells": pa.array(requests, pa.binary())})


def _build_replies(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    requests = [
        cell_messages.unpack_request(request.as_py()) for request in rows["cells"]
    ]
    cells, totals = _merge_cell_counts(requests)
    split_indices = np.searchsorted(
        cells, cells[_CELLS_PER_CHUNK::_CELLS_PER_CHUNK] >> 4 << 4
    )
    chunks = map(
        mixing.branch_counts,
        np.split(cells, split_indices),
        np.split(totals, split_indices),
    )
    branches = _concat_branch_counts(chunks, len(cells))
    index = CellIndex(cells)
    replies = [
        cell_messages.pack_reply(
            requested_cells, branches.take(index.find(requested_cells), axis=1)
        )
        for requested_cells, _ in requests
    ]
    return np.frombuffer(b"".join(replies), np.uint8), counts_to_offsets(
        list(map(len, replies))
    )


def _merge_cell_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted ``(cells, counts)`` pairs, summing the counts one cell range at a time."""
    parts = list(parts)
    longest = max((cells for cells, _ in parts), key=len)
    step = max(1, _CELLS_PER_CHUNK // math.isqrt(len(parts)))
    split_keys = longest[step::step]
    bounds = [
        [0, *np.searchsorted(cells, split_keys), len(cells)] for cells, _ in parts
    ]
    merged = []
    for spans in zip(*map(pairwise, bounds), strict=True):
        chunks = (
            (cells[a:b], counts[a:b]) for (cells, counts), (a, b) in zip(parts, spans)
        )
        cells, counts = map(np.concatenate, zip(*chunks, strict=True))
        order = fast_argsort(cells)
        cells = cells[order]
        starts = run_starts(cells)
        merged.append(
            (
                cells[starts],
                downcast_unsigned(np.add.reduceat(counts[order], starts, dtype=int)),
            )
        )
    parts.clear()
    return tuple(map(np.concatenate, zip(*merged, strict=True)))


def _concat_branch_counts(chunks: Iterable[np.ndarray], n_cells: int) -> np.ndarray:
    """Concatenate branch counts incrementally to avoid holding two copies in memory."""
    result = np.empty((5, n_cells), np.uint8)
    offset = 0
    for chunk in chunks:
        result = result.astype(np.promote_types(result.dtype, chunk.dtype), copy=False)
        result[:, offset : offset + chunk.shape[1]] = chunk
        offset += chunk.shape[1]
    return result
