"""Detect benchmark passages in training documents, allowing for word substitutions.

A *spaced seed* is a mask such as ``1100001011``: it hashes the words at its ones and ignores those
at its zeros. The masks are chosen so that, wherever the allowed substitutions fall in a window, at
least one mask avoids them all. Joining documents to the benchmark on seed hashes therefore misses
no overlap. The window around each candidate match is then verified word by word.

Only the benchmark's word hashes are broadcast, at four bytes per word. Its seed hashes would be
over ten times larger, so each task computes them in batches while joining a block of documents.
"""

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sha2,
    size,
    unhex,
    xxhash64,
)

from driftgauge.llm.frames import column, unwrap_columns, wrap_columns
from driftgauge.llm.words import (
    counts_to_offsets,
    iter_text_chunks,
    to_binary_array,
    get_bytes_and_offsets,
    mix_hashes,
    split_words,
)
from driftgauge.operators.skew import salted_join
from driftgauge.session import materialize, repartition_small_scan

# Maximum size of a single broadcast: 16 million words, or about 100 MB of benchmark text.
INDEX_BYTES = 64 << 20

_WORD_TYPE = np.dtype("<u4")
_BYTES_PER_ITEM = 16
_BLOCK_BYTES = 16 << 20
_SEEDS_AT_ONCE = 1 << 21
_HITS_AT_ONCE = 1 << 15
_FEWEST_FILTER_BITS = 20
_NOT_A_LETTER_OR_DIGIT = r"[^\pL\pN\pM]+"
_FIELDS = ("item_id", "start", "length", "n_substituted")
_OVERLAPS = (
    "array<struct<item_id: long, start: long, length: long, n_substituted: long>>"
)


class SeedConfig(NamedTuple):
    """Overlap criteria and the spaced seed masks used to detect overlaps.

    An overlap is ``window`` consecutive words of which at most ``substitutions`` differ. A
    benchmark item shorter than the window must match exactly and in full. Items with fewer than
    ``shortest_item`` words are too short to indicate contamination.
    """

    window: int = 13
    substitutions: int = 3
    masks: tuple[str, ...] = ("111011", "101111", "1100001011")
    shortest_item: int = 8

    def validate(self) -> None:
        """Raise ``ValueError`` if the masks could miss an overlap."""
        if min(map(len, self.masks)) > self.shortest_item:
            raise ValueError("At least one mask must fit into the shortest item.")
        placements = [
            {shift + i for i, bit in enumerate(mask) if bit == "1"}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {substituted}."
                )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    text_col: str = "text",
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Add each document's benchmark ``overlaps`` and a ``contaminated`` flag.

    ``benchmark`` has the columns ``item_id`` and ``text``. An overlap is a maximal span
    ``(item_id, start, length, n_substituted)``, measured in words. Matching ignores case and
    non-alphanumeric characters, and punctuation-only words are not counted.

    Null or empty texts never match, on either side. Items with identical text are reported under
    their smallest id, and a null item id is reported as -1. Every document row is returned once,
    with its original columns unless an added column replaces them. Either table may be empty.

    Words are compared by 32-bit hashes. A benchmark whose hashes fit in ``index_bytes`` is
    broadcast and joined during the scan, without a shuffle. A larger one is split into parts of
    about that size, each of which requires a separate scan.
    """
    seeds.validate()
    items = materialize(_hash_benchmark_items(benchmark))
    n_bytes = items.agg(F.sum(F.length("words") + _BYTES_PER_ITEM)).first()[0] or 0
    rows = repartition_small_scan(
        wrap_columns(docs, text=coalesce(column(text_col).cast("string"), lit("")))
    )
    if n_bytes <= index_bytes:
        result = rows.withColumn(
            "overlaps", _find_overlaps(_broadcast_index(items), seeds)
        )
    else:
        result = _join_in_parts(rows, items, seeds, math.ceil(n_bytes / index_bytes))
    result = result.withColumn("contaminated", size("overlaps") > 0)
    return unwrap_columns(result, "contaminated", "overlaps")


def _join_in_parts(
    rows: DataFrame, items: DataFrame, seeds: SeedConfig, n_parts: int
) -> DataFrame:
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    partial_results = []
    for part in range(n_parts):
        index = _broadcast_index(items.filter(pmod(xxhash64("*"), n_parts) == part))
        overlap = explode(_find_overlaps(index, seeds)).alias("overlap")
        partial_results.append(materialize(rows.select("digest", overlap)))
        index.destroy()
    by_digest = reduce(DataFrame.union, partial_results).groupBy("digest")
    by_digest = by_digest.agg(array_sort(collect_set("overlap")).alias("overlaps"))
    joined = salted_join(rows, by_digest, ["digest"], "left")
    return joined.withColumn("overlaps", coalesce("overlaps", array().cast(_OVERLAPS)))


def _hash_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Return the smallest ``item_id`` and packed word hashes (``words``) for each distinct text."""

    @arrow_udf("binary")
    def hash_words(texts: pa.Array) -> pa.Array:
        return to_binary_array(*_hash_normalized_words(texts))

    min_item_id = coalesce(F.min("item_id"), lit(-1)).cast("long").alias("item_id")
    items = benchmark.filter(col("text") != "").groupBy("text").agg(min_item_id)
    return items.select("item_id", hash_words("text").alias("words"))


def _broadcast_index(items: DataFrame) -> Broadcast:
    """Broadcast the item ids, their concatenated word hashes and each item's offsets."""
    table = items.toArrow()
    data, offsets = get_bytes_and_offsets(
        table["words"].cast(pa.large_binary()).combine_chunks()
    )
    index = (
        table["item_id"].to_numpy(),
        data.view(_WORD_TYPE),
        offsets // _WORD_TYPE.itemsize,
    )
    return items.sparkSession.sparkContext.broadcast(index)


def _find_overlaps(index: Broadcast, seeds: SeedConfig) -> Column:
    @arrow_udf(_OVERLAPS)
    def compute_overlaps(texts: pa.Array) -> pa.Array:
        blocks = iter_text_chunks(texts, _BLOCK_BYTES)
        return pa.concat_arrays(
            [_Alignment(block, index.value, seeds).run() for block in blocks]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return compute_overlaps.asNondeterministic()("text")


class _MembershipFilter:
    """Single-hash Bloom filter with no false negatives and about 10% false positives."""

    def __init__(self, members: np.ndarray):
        self._bits = max(_FEWEST_FILTER_BITS, (8 * len(members)).bit_length())
        self._occupied = np.zeros(1 << self._bits, bool)
        self._occupied[self._cells(members)] = True

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be members."""
        return np.flatnonzero(self._occupied[self._cells(hashes)])

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self._bits)).view(np.int64)


class _Alignment:
    """Joins a block of documents to the benchmark on seed hashes and verifies the hits."""

    def __init__(self, texts: pa.Array, index: tuple, seeds: SeedConfig):
        self.seeds = seeds
        self.words, self.bounds = _hash_normalized_words(texts)
        self.item_ids, self.item_words, self.item_bounds = index

    def run(self) -> pa.Array:
        """Return the list of overlaps for each document."""
        verified = [np.unique(self._verify(*hits), axis=0) for hits in self._hits()]
        spans = np.unique(
            np.concatenate([np.empty((0, 5), np.int64), *verified]), axis=0
        )
        merged: list[list[int]] = []
        for *alignment_key, start, end in spans.tolist():
            if merged and merged[-1][:3] == alignment_key and start <= merged[-1][4]:
                merged[-1][4] = max(merged[-1][4], end)
            else:
                merged.append([*alignment_key, start, end])
        records = np.array(
            sorted(self._describe(*row) for row in merged), np.int64
        ).reshape(-1, 5)
        offsets = counts_to_offsets(
            np.bincount(records[:, 0], minlength=len(self.bounds) - 1)
        )
        overlaps = pa.StructArray.from_arrays(list(records.T[1:].copy()), _FIELDS)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), overlaps)

    def _hits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield document and benchmark positions with equal seed hashes, in bounded batches."""
        for mask in self.seeds.masks:
            doc_hashes = _seed_hashes(self.words, mask)
            doc_filter = _MembershipFilter(doc_hashes)
            for start in range(0, len(self.item_words), _SEEDS_AT_ONCE):
                end = start + _SEEDS_AT_ONCE + len(mask) - 1
                item_hashes = _seed_hashes(self.item_words[start:end], mask)
                candidates = doc_filter.passing(item_hashes)
                for doc_pos, candidate_idx in _iter_hash_matches(
                    doc_hashes, item_hashes[candidates]
                ):
                    yield doc_pos, start + candidates[candidate_idx]

    def _verify(self, doc_pos: np.ndarray, item_pos: np.ndarray) -> np.ndarray:
        """Return ``(document, item, shift, start, end)`` rows for matching windows around hits."""
        window = self.seeds.window
        max_substitutions = self.seeds.substitutions
        doc = np.searchsorted(self.bounds, doc_pos, "right") - 1
        item = np.searchsorted(self.item_bounds, item_pos, "right") - 1
        shift = item_pos - doc_pos
        low = np.maximum(self.bounds[doc], self.item_bounds[item] - shift)
        high = np.minimum(self.bounds[doc + 1], self.item_bounds[item + 1] - shift)

        positions = doc_pos[:, None] + np.arange(1 - window, window)
        in_bounds = (positions >= low[:, None]) & (positions < high[:, None])
        item_words = self.item_words.take(positions + shift[:, None], mode="clip")
        is_match = in_bounds & (self.words.take(positions, mode="clip") == item_words)
        cost = np.pad(
            np.cumsum(np.where(in_bounds, ~is_match, window), axis=1), ((0, 0), (1, 0))
        )
        hit, offset = np.nonzero(
            cost[:, window:] - cost[:, :-window] <= max_substitutions
        )
        starts = positions[hit, offset]
        windows = np.column_stack(
            [doc[hit], item[hit], shift[hit], starts, starts + window]
        )

        n_words = self.item_bounds[item + 1] - self.item_bounds[item]
        is_full_match = (is_match.sum(axis=1) == n_words) & (
            n_words >= self.seeds.shortest_item
        )
        return np.concatenate(
            [windows, np.column_stack([doc, item, shift, low, high])[is_full_match]]
        )

    def _describe(
        self, doc: int, item: int, shift: int, start: int, end: int
    ) -> tuple[int, ...]:
        """Build the output record for a span, trimming substitutions from both ends."""
        matches = np.flatnonzero(
            self.words[start:end] == self.item_words[start + shift : end + shift]
        )
        length = matches[-1] - matches[0] + 1
        start_in_doc = start + matches[0] - self.bounds[doc]
        return doc, self.item_ids[item], start_in_doc, length, length - len(matches)


def _hash_normalized_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of the lowercased, punctuation-free words, and the offsets of each text."""
    hashes = [np.empty(0, _WORD_TYPE)]
    counts = [np.empty(0, np.int64)]
    for words in map(split_words, iter_text_chunks(texts)):
        stripped = pc.replace_substring_regex(
            words.vocabulary, _NOT_A_LETTER_OR_DIGIT, ""
        )
        normalized = words.respelled(pc.utf8_lower(stripped))
        hashes.append(normalized.hashes().astype(_WORD_TYPE))
        counts.append(normalized.counts)
    return np.concatenate(hashes), counts_to_offsets(np.concatenate(counts))


def _seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by the mask at every position where the mask fits."""
    hashes = np.zeros(max(len(words) - len(mask) + 1, 0), np.uint64)
    for offset, bit in enumerate(mask):
        if bit == "1":
            hashes *= np.uint64(0x100000001B3)
            hashes += words[offset : offset + len(hashes)]
    return mix_hashes(hashes)


def _iter_hash_matches(
    many: np.ndarray, few: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices into ``many`` and ``few`` for all pairs of equal hashes, in bounded batches."""
    order = np.argsort(few)
    sorted_hashes = few[order]
    candidates = _MembershipFilter(few).passing(many)
    # Probe in sorted order for CPU cache locality.
    candidates = candidates[np.argsort(many[candidates])]
    first_match = np.searchsorted(sorted_hashes, many[candidates])
    offsets = counts_to_offsets(
        np.searchsorted(sorted_hashes, many[candidates], "right") - first_match
    )
    for start in range(0, offsets[-1], _HITS_AT_ONCE):
        pair_idx = np.arange(start, min(start + _HITS_AT_ONCE, offsets[-1]))
        seed_idx = np.searchsorted(offsets, pair_idx, "right") - 1
        yield candidates[seed_idx], order[
            first_match[seed_idx] + pair_idx - offsets[seed_idx]
        ]
