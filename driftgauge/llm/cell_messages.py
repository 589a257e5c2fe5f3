"""Compact, lossless encoding of the cell counts exchanged between text batches and model shards."""

import struct
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa

# Header of a packed array: element count and bytes per element.
_HEADER = "<IB"
_HEADER_BYTES = struct.calcsize(_HEADER)

# Most branch counts are 0 or 1, so one base-3 byte tags a cell's five counts as 0, 1 or larger.
_KIND_COMBINATIONS = np.indices([3] * 5, np.uint8).reshape(5, -1)
_LARGER, _OVER_A_BYTE = 2, 255


def pack_request(cells: np.ndarray, counts: np.ndarray) -> bytes:
    """Serialize a batch's cells and their counts. Cells are delta-encoded and must be ascending."""
    return _pack(np.diff(cells, prepend=np.uint64(0))) + _pack(counts)


def unpack_request(payload: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the cells and counts written by :func:`pack_request`."""
    deltas, counts = _unpack(payload)
    return deltas.cumsum(dtype=np.uint64), counts


def pack_reply(cells: np.ndarray, branch_counts: np.ndarray) -> bytes:
    """Serialize the requested cells' branch counts, omitting those derivable from the others."""
    branch_counts = branch_counts.copy()
    shared_indices = _find_shared_slot_cells(cells)
    for bit, bounds, left_siblings in _iter_subtrees(cells[shared_indices]):
        run_starts = shared_indices[bounds[:-1]]
        sibling_counts = branch_counts[bit].take(run_starts)
        sibling_counts[left_siblings] = sibling_counts[left_siblings + 1] = 0
        branch_counts[bit][shared_indices] = 0
        branch_counts[bit][run_starts] = sibling_counts
    kinds = branch_counts.clip(0, _LARGER).astype(np.uint8)
    codes = np.zeros(len(cells), np.uint8)
    for row in kinds:
        codes = codes * 3 + row
    large_counts = branch_counts.compress(kinds.ravel() == _LARGER)
    arrays = (
        codes,
        np.minimum(large_counts, _OVER_A_BYTE),
        large_counts.compress(large_counts >= _OVER_A_BYTE),
    )
    return b"".join(map(_pack, arrays))


def unpack_replies(cells: np.ndarray, payload: bytes | np.ndarray) -> np.ndarray:
    """Deserialize a batch's branch counts from all its replies, concatenated in request order."""
    result = np.empty((5, len(cells)), np.uint32)
    offset = 0
    for codes, large_counts, overflow_counts in batched(_unpack(payload), 3):
        # The dtype must fit a slot's total, which is the sum of at most 16 transmitted counts.
        required_dtype = np.min_scalar_type(16 * int(overflow_counts.max(initial=0)))
        result = result.astype(
            np.promote_types(result.dtype, required_dtype), copy=False
        )
        kinds = _KIND_COMBINATIONS.take(codes, axis=1)
        large_counts = large_counts.astype(result.dtype)
        large_counts[np.flatnonzero(large_counts == _OVER_A_BYTE)] = overflow_counts
        branch_counts = kinds.astype(result.dtype)
        branch_counts.ravel()[np.flatnonzero(kinds == _LARGER)] = large_counts
        _restore_omitted_counts(cells[offset : offset + len(codes)], branch_counts)
        result[:, offset : offset + len(codes)] = branch_counts
        offset += len(codes)
    return result


def downcast_unsigned(numbers: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that holds them."""
    return numbers.astype(np.min_scalar_type(numbers.max(initial=0)))


def _restore_omitted_counts(cells: np.ndarray, branch_counts: np.ndarray) -> None:
    """Reconstruct, in place, the branch counts that :func:`pack_reply` omitted."""
    shared_indices = _find_shared_slot_cells(cells)
    subtree_totals = branch_counts[4].take(shared_indices)
    for bit, bounds, left_siblings in _iter_subtrees(cells[shared_indices]):
        sibling_counts = branch_counts[bit].take(shared_indices[bounds[:-1]])
        sibling_counts[left_siblings], sibling_counts[left_siblings + 1] = (
            subtree_totals[bounds[left_siblings + 1]],
            subtree_totals[bounds[left_siblings]],
        )
        branch_counts[bit][shared_indices] = sibling_counts = sibling_counts.repeat(
            np.diff(bounds)
        )
        subtree_totals += sibling_counts


def _find_shared_slot_cells(cells: np.ndarray) -> np.ndarray:
    same_slot = np.concatenate([[False], cells[1:] ^ cells[:-1] < 16, [False]])
    return np.flatnonzero(same_slot[1:] | same_slot[:-1])


def _iter_subtrees(cells: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(bit, run bounds, left sibling indices)`` for each bit, least significant first.

    A run is a subtree: its cells share a prefix through that bit, and so share its branch count.
    A left sibling is a run that first differs from the next run at that bit, so the branch count
    of each equals the total of the other.
    """
    adjacent_xor = cells[1:] ^ cells[:-1]
    for bit in reversed(range(4 if len(cells) else 0)):
        bounds = np.flatnonzero(
            np.concatenate([[True], adjacent_xor >= 8 >> bit, [True]])
        )
        yield bit, bounds, np.flatnonzero(adjacent_xor[bounds[1:-1] - 1] < 16 >> bit)


def _pack(numbers: np.ndarray) -> bytes:
    """Serialize unsigned integers, compressing each byte plane separately with zstd."""
    numbers = downcast_unsigned(numbers)
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    compressed = [pa.compress(plane.ravel(), "zstd", asbytes=True) for plane in planes]
    sizes = struct.pack(f"<{len(compressed)}I", *map(len, compressed))
    return b"".join(
        [struct.pack(_HEADER, len(numbers), len(compressed)), sizes, *compressed]
    )


def _unpack(payload: bytes | np.ndarray) -> Iterator[np.ndarray]:
    """Yield each array from a buffer of concatenated packed arrays."""
    remaining = memoryview(payload)
    while len(remaining):
        n, width = struct.unpack_from(_HEADER, remaining)
        sizes = struct.unpack_from(f"<{width}I", remaining, _HEADER_BYTES)
        numbers = np.empty((n, width), np.uint8)
        remaining = remaining[_HEADER_BYTES + 4 * width :]
        for plane, size in zip(numbers.T, sizes, strict=True):
            plane[:] = np.frombuffer(
                pa.decompress(remaining[:size], n, "zstd"), np.uint8
            )
            remaining = remaining[size:]
        yield numbers.ravel().view(f"u{width}")
