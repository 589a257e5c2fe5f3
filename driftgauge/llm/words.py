"""Vectorized word tokenization and n-gram hashing for Arrow text columns.

A word is a maximal run of characters other than space, tab, line feed, vertical tab, form feed
and carriage return. A null text has no words.
"""

from collections.abc import Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2 << 20

# The base is odd, so it is invertible modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE_BASE = pow(_BASE, -1, 1 << 64)


def to_string_array(texts: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Convert to a contiguous string array, replacing nulls with empty strings.

    Offsets are rebased to 0. A cast slice keeps its nonzero offsets, which Arrow's case
    conversion kernels misread.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    data, offsets = get_bytes_and_offsets(texts)
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and zero-based value offsets of a large string or binary array."""
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the bytes of each ``values[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def iter_text_chunks(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts up to ``max_bytes``; a larger text is its own chunk."""
    texts = to_string_array(texts)
    _, offsets = get_bytes_and_offsets(texts)
    start = 0
    while start < len(texts):
        end = max(
            start + 1, np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1
        )
        yield texts[start:end]
        start = end


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values in place, so that each output bit depends on all input bits."""
    values ^= values >> 32
    values *= np.uint64(_BASE)
    values ^= values >> 29
    return values


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a rolling hash of each ``values[start:end]``, in constant time per span."""
    powers = np.cumprod(np.full(len(values), _BASE, np.uint64))
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=prefix_sums[1:])
    inverse_powers = np.cumprod(np.full(len(values) + 1, _INVERSE_BASE, np.uint64))
    return mix_hashes(
        (prefix_sums[ends] - prefix_sums[starts]) * inverse_powers[starts]
    )


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts. Text i is ``codes[bounds[i]:bounds[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = map(xxhash.xxh3_64_intdigest, entries, repeat(seed))
        return np.fromiter(hashes, np.uint64, len(entries))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.vocabulary_hashes(seed)[self.codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every n-gram of ``width`` words that fits within one text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def respelled(self, vocabulary: pa.Array) -> "Words":
        """Return a copy with the vocabulary replaced, dropping words that map to an empty string."""
        non_empty = pc.binary_length(vocabulary).to_numpy() > 0
        if non_empty.all():
            return self._replace(vocabulary=vocabulary)
        word_mask = non_empty[self.codes]
        codes = (np.cumsum(non_empty, dtype=np.int32) - 1)[self.codes[word_mask]]
        return self._make(
            (
                vocabulary.filter(non_empty),
                codes,
                counts_to_offsets(word_mask)[self.bounds],
            )
        )


def split_words(texts: pa.Array | pa.ChunkedArray, lower: bool = False) -> Words:
    """Split texts on ASCII whitespace, optionally lowercasing ASCII letters."""
    texts = to_string_array(texts)
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    encoded = word_lists.flatten().dictionary_encode()
    offsets = counts_to_offsets(pc.list_value_length(word_lists).to_numpy())
    words = Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)
    return words.respelled(words.vocabulary)
