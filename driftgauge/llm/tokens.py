"""Tokenize documents and split them into pieces that fit a training sequence.

A tokenizer that discards whitespace encodes each word independently. In that case, each distinct
word in the corpus is tokenized once, by the task that owns its hash, and documents are reassembled
from the per-word token ids. All other tokenizers are run on the full texts.
"""

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from driftgauge.llm.frames import column
from driftgauge.llm.lots import (
    ADDRESS_SCHEMA,
    TextBuckets,
    route_to_owners,
    reduce_at_owners,
)
from driftgauge.llm.words import (
    Words,
    counts_to_offsets,
    iter_text_chunks,
    to_binary_array,
    concat_ranges,
    get_bytes_and_offsets,
    split_words,
)
from driftgauge.session import repartition_small_scan

ID_TYPE = np.dtype("<u4")

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_WORD_END = b"\xff" * ID_TYPE.itemsize
_WORDS_PER_CALL = 256
_PROBE_TEXT = "It's  a probe:\tof\nwhite\r\nspace,\x0b42 \x0cCafé  (x) don't"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids``, encoded as little-endian unsigned 32-bit integers. Only a
    document's last piece can be shorter than ``capacity``.

    A null or empty text yields one piece containing only ``end_id``. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input gives an empty result. The tokenizer file is read once on the driver and broadcast,
    so executors do not need a local copy.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1.")
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = _Encoder(docs.sparkSession.sparkContext.broadcast(file.read()))
    texts_df = docs.select(
        column(id_col).cast("long").alias("id"),
        column(text_col).cast("string").alias("text"),
    )
    if not encoder.is_wordwise():
        return repartition_small_scan(texts_df).mapInArrow(
            partial(_tokenize_and_split_batches, encoder, capacity, end_id),
            _PIECES_SCHEMA,
        )
    buckets = TextBuckets(texts_df)
    requests_df = buckets.apply(
        partial(_build_vocabulary_requests, buckets.count),
        f"{ADDRESS_SCHEMA}, words string",
    )
    encoded_words = reduce_at_owners(requests_df, encoder.spell, ID_TYPE)
    return buckets.apply(
        partial(_split_bucket, capacity, end_id), _PIECES_SCHEMA, [encoded_words]
    )


class _Encoder:
    """Wrapper that lazily loads a tokenizer from its broadcast JSON definition."""

    def __init__(self, definition: Broadcast):
        self._definition = definition

    def __getstate__(self) -> dict:
        return {"_definition": self._definition}

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def is_wordwise(self) -> bool:
        """Check whether a probe text gives the same token ids encoded whole and word by word."""
        return self.encode([_PROBE_TEXT]) == [
            b"".join(self.encode(_PROBE_TEXT.split()))
        ]

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return the serialized token ids of each text."""
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def spell(self, requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words in each request, appending an end marker after every word."""
        words = split_words(requests["words"])
        word_batches = batched(
            words.vocabulary.to_numpy(zero_copy_only=False), _WORDS_PER_CALL
        )
        encoded_words = [
            ids + _WORD_END
            for batch in word_batches
            for ids in self._encode_words(batch)
        ]
        return _gather_token_ids(pa.array(encoded_words, pa.binary()), words)

    def _encode_words(self, words: Sequence[str]) -> list[bytes]:
        """Return the serialized token ids of each word.

        Where possible, words are joined with a special token and encoded as one text, which is
        much cheaper than encoding each word separately.
        """
        for separator_id, separator in sorted(
            self._tokenizer.get_added_tokens_decoder().items()
        )[:1]:
            (ids,), itemsize = (
                self.encode([separator.content.join(words)]),
                ID_TYPE.itemsize,
            )
            offsets = (
                np.flatnonzero(np.frombuffer(ids, ID_TYPE) == separator_id) * itemsize
            ).tolist()
            if len(offsets) == len(words) - 1:
                return [
                    ids[start + itemsize : end]
                    for start, end in zip([-itemsize, *offsets], [*offsets, len(ids)])
                ]
        return self.encode(words)


def _build_vocabulary_requests(n_owners: int, lot: pa.Table) -> pa.Table:
    """Partition a bucket's distinct words by hash into one space-separated string per owner."""
    words = split_words(lot["text"])
    hashes = words.vocabulary_hashes()
    order = np.argsort(hashes)
    columns, offsets = route_to_owners(lot, hashes[order], n_owners)
    words_by_owner = pa.ListArray.from_arrays(
        offsets, words.vocabulary.take(order).cast(pa.string())
    )
    return pa.table({**columns, "words": pc.binary_join(words_by_owner, " ")})


def _split_bucket(
    capacity: int, end_id: int, lot: pa.Table, answers: np.ndarray
) -> pa.Table:
    words = split_words(lot["text"])
    is_end = answers == np.frombuffer(_WORD_END, ID_TYPE)
    encoded_words = to_binary_array(
        answers[~is_end],
        counts_to_offsets(np.diff(np.flatnonzero(is_end), prepend=-1) - 1),
    )
    encoded_vocab = encoded_words.take(
        np.argsort(np.argsort(words.vocabulary_hashes()))
    )
    return _build_pieces(
        lot["id"], *_gather_token_ids(encoded_vocab, words), capacity, end_id
    )


def _tokenize_and_split_batches(
    encoder: _Encoder, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = batch["id"]
        for texts in iter_text_chunks(batch["text"]):
            encoded = encoder.encode(texts.to_pylist())
            offsets = counts_to_offsets(
                np.array([len(ids) // ID_TYPE.itemsize for ids in encoded])
            )
            token_ids = np.frombuffer(b"".join(encoded), ID_TYPE)
            yield from _build_pieces(
                doc_ids, token_ids, offsets, capacity, end_id
            ).to_batches()
            doc_ids = doc_ids[len(texts) :]


def _gather_token_ids(
    encoded_vocab: pa.Array, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's token ids and return them concatenated, with per-text offsets."""
    data, offsets = get_bytes_and_offsets(
        encoded_vocab.cast(pa.large_binary()).take(words.codes)
    )
    return data.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize


def _build_pieces(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    end_id: int,
) -> pa.Table:
    token_counts = np.diff(offsets) + 1
    n_pieces = -(-token_counts // capacity)
    row_indices = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    lengths = np.minimum(token_counts[row_indices] - piece_indices * capacity, capacity)
    return pa.table(
        {
            "doc_id": doc_ids.take(row_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": to_binary_array(
                np.insert(token_ids, offsets[1:], end_id), counts_to_offsets(lengths)
            ),
        }
    )
