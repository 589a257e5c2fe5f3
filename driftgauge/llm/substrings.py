"""Cross-document substring deduplication using fixed-size anchor blocks.

A duplicate span of ``window`` words always contains a full block of half that length aligned to
its document's block boundaries. Only these non-overlapping blocks are indexed, as *anchors*, and
every sliding window of block length probes the index. Both sides of each hit are extended to full
windows and compared, and confirmed windows are merged into maximal spans. Document pairs are never
generated, so a passage shared by a third of the corpus costs no more than any other text.
"""

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from driftgauge.llm.frames import column
from driftgauge.llm.lots import TextBuckets, GlobalLookup, group_minimum
from driftgauge.llm.words import counts_to_offsets, hash_spans, split_words

_ANCHOR, _TWICE = 1, 2
_WORD_AND_GAP = re.compile(rb"\S+\s*")
_REPEATS_SCHEMA = (
    "n_words long, n_removed long, repeats array<struct<start: long, length: long>>"
)


def remove_repeats(
    docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every span of ``window`` words that also occurs in a document with a smaller id.

    Returns each input row with its text deduplicated, followed by ``n_words`` (before removal),
    ``n_removed`` and ``repeats``, the maximal removed spans as ``(start, length)`` in words.
    Matching is exact and always uses the original text, so the first occurrence is kept. Remaining
    words retain their trailing whitespace, and a text without duplicates is returned unchanged.

    Duplicates within a document, or between rows with the same id, are not removed. Null ids sort
    last. A null text stays null and has zero words. Other columns pass through unless an output
    column replaces them, and empty input gives an empty result. Windows are partitioned by one
    hash and compared by a second, 64-bit hash.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    repeats_schema = StructType.fromDDL(_REPEATS_SCHEMA)
    input_cols = [
        name for name in docs.columns if name.lower() not in repeats_schema.names
    ]
    aliases = {
        name: "text" if name.lower() == text_col.lower() else f"carried_{i}"
        for i, name in enumerate(input_cols)
    }
    input_df = docs.select(
        column(id_col).cast("long").alias("id"),
        column(text_col).cast("string").alias("text"),
        *(
            column(name).alias(alias)
            for name, alias in aliases.items()
            if alias != "text"
        ),
    )

    buckets = TextBuckets(input_df)
    anchor_lookup = GlobalLookup(
        partial(_emit_block_hashes, window), _anchor_hits, np.uint32, np.uint8, np.bool_
    )
    hits = buckets.ask(anchor_lookup)
    window_lookup = GlobalLookup(
        partial(_emit_window_hashes, window),
        _seen_in_earlier_doc,
        np.uint64,
        np.int64,
        np.bool_,
    )
    seen_earlier = buckets.ask(window_lookup, [hits])
    schema = StructType([*input_df.drop("id").schema.toNullable(), *repeats_schema])
    deduplicated_df = buckets.apply(
        partial(_remove_bucket_repeats, window), schema, [hits, seen_earlier]
    )
    return deduplicated_df.select(
        *(col(alias).alias(name) for name, alias in aliases.items()),
        *repeats_schema.names,
    )


class _Passages:
    """Block and window hashes for one bucket. Positions are word offsets within the bucket."""

    def __init__(self, lot: pa.Table, window: int):
        self.window = window
        self.block = (window + 1) // 2
        self.ids = lot["id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        self.words = split_words(lot["text"])
        self.hashes = self.words.hashes()

    def blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and hash of every sliding window of block length."""
        starts = self.words.window_starts(self.block)
        return starts, hash_spans(self.hashes, starts, starts + self.block)

    def windows_around(self, hits: np.ndarray):
        """Return starts, doc ids, unique hashes and inverse indices of windows containing a hit."""
        starts, block_hashes = self.blocks()
        starts = starts[hits[np.unique(block_hashes, return_inverse=True)[1]]]
        max_offset = self.window - self.block
        is_candidate = _coverage_mask(
            np.maximum(starts - max_offset, 0), starts + 1, len(self.hashes)
        )
        starts = self.words.window_starts(self.window)
        starts = starts[is_candidate[starts]]
        doc_ids = self.ids[np.searchsorted(self.words.bounds, starts, "right") - 1]
        window_hashes = hash_spans(self.hashes, starts, starts + self.window)
        return starts, doc_ids, *np.unique(window_hashes, return_inverse=True)


def _emit_block_hashes(window: int, lot: pa.Table):
    """Return a bucket's unique block hashes with their anchor and duplicate flags.

    Short keys are sufficient because a false positive only costs extra window comparisons.
    """
    passages = _Passages(lot, window)
    starts, block_hashes = passages.blocks()
    words = passages.words
    is_aligned = (starts - words.bounds[words.owners[starts]]) % passages.block == 0
    unique_hashes, counts = np.unique(block_hashes, return_counts=True)
    flags = np.where(counts > 1, _TWICE, 0).astype(np.uint8)
    flags[np.searchsorted(unique_hashes, np.sort(block_hashes[is_aligned]))] |= _ANCHOR
    return unique_hashes, unique_hashes, flags


def _anchor_hits(groups: np.ndarray, flags: np.ndarray) -> np.ndarray:
    """Return a mask of blocks that occur more than once, at least once as an anchor."""
    is_anchor = np.bincount(groups, flags & _ANCHOR) > 0
    is_duplicate = np.bincount(groups, 1 + (flags & _TWICE)) > 1
    return (is_anchor & is_duplicate)[groups]


def _emit_window_hashes(window: int, lot: pa.Table, hits: np.ndarray):
    passages = _Passages(lot, window)
    starts, doc_ids, unique_hashes, hash_indices = passages.windows_around(hits)
    keys = np.empty_like(unique_hashes)
    keys[hash_indices] = hash_spans(
        passages.words.hashes(seed=1), starts, starts + window
    )
    return unique_hashes, keys, group_minimum(hash_indices, doc_ids)


def _seen_in_earlier_doc(groups: np.ndarray, first_ids: np.ndarray) -> np.ndarray:
    return group_minimum(groups, first_ids)[groups] < first_ids


def _remove_bucket_repeats(
    window: int, lot: pa.Table, hits: np.ndarray, earlier: np.ndarray
) -> pa.Table:
    passages = _Passages(lot, window)
    doc_offsets = passages.words.bounds
    starts, doc_ids, _, hash_indices = passages.windows_around(hits)
    starts = starts[earlier[hash_indices] | _seen_in_earlier_doc(hash_indices, doc_ids)]

    row_indices = np.searchsorted(doc_offsets, starts, "right") - 1
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (np.diff(starts) > window) | (np.diff(row_indices) > 0)
    is_span_start = is_boundary[:-1]
    is_span_end = is_boundary[1:]
    row_indices = row_indices[is_span_start]
    lengths = starts[is_span_end] + window - starts[is_span_start]
    starts = starts[is_span_start] - doc_offsets[row_indices]
    span_offsets = counts_to_offsets(np.bincount(row_indices, minlength=len(lot)))

    texts = lot["text"].cast(pa.binary()).to_numpy()
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        texts[row] = _remove_word_ranges(
            texts[row], starts[row_spans], lengths[row_spans]
        )
    repeats = pa.StructArray.from_arrays([starts, lengths], ["start", "length"])
    return pa.table(
        {
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            **{
                name: lot[name]
                for name in lot.column_names
                if name.startswith("carried_")
            },
            "n_words": passages.words.counts,
            "n_removed": np.bincount(row_indices, lengths, len(lot)).astype(np.int64),
            "repeats": pa.ListArray.from_arrays(span_offsets.astype(np.int32), repeats),
        }
    )


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_word_ranges(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    words = _WORD_AND_GAP.findall(text)
    retained_ranges = zip([0, *(starts + lengths)], [*starts, len(words)], strict=True)
    return b"".join(b"".join(words[start:end]) for start, end in retained_ranges)
