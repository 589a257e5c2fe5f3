"""Test document splitting against the tokenizer, and packing against invariants and a lower bound."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftgauge.llm.packing import assemble_sequences, best_fit, pack_pieces
from driftgauge.llm.tokens import tokenize_and_split, tokenizer_path
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, assign_doc_ids, random_words

WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [*" \t\n\x0b\x1c\xa0 '.<|>aZ9ΣİÉ😀́", "'s", "the", "<|endoftext|>"]


def validated_sequence_lengths(pieces, capacity):
    """Assert that no sequence has gaps or exceeds capacity, and return each one's token count."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.offset, piece.length or 0)):
        assert piece.offset == lengths[piece.sequence_id]
        lengths[piece.sequence_id] += piece.length or 0
    assert max(lengths.values()) <= capacity
    return list(lengths.values())


@pytest.mark.parametrize("name", [WORD_BPE, "byte_bpe_50k.json"])
def test_edge_case_token_ids_match_reference_tokenizer(spark, small_lots, name):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = ["".join(rng.choices(FRAGMENTS, k=i % 25)) for i in range(3000)]
    texts += ["<|startoftext|>", "a<|endoftext|>b <|startoftext|>c"]
    pieces_df = tokenize_and_split(
        make_documents_df(spark, list(enumerate(texts))), tokenizer_path(name), 4096, 1
    )
    actual = [
        np.frombuffer(piece.ids, "<u4").tolist()
        for piece in sorted(pieces_df.collect())
    ]
    assert actual == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1] for text in texts
    ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [" ".join(random_words(n, n)) for n in (3, 20, 45, 8000)] + [
        "a " * 63,
        "a " * 64,
    ]
    rows = [
        *assign_doc_ids(texts + corpus.EDGE_CASE_TEXTS),
        (None, "no id"),
        (9000, "twice"),
        (9000, "twice"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_BPE))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), 64)):
            piece_tokens = ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    docs = corpus.with_conflicting_columns(make_documents_df(spark, rows), "ids")
    packed_df = pack_pieces(
        tokenize_and_split(docs, tokenizer_path(WORD_BPE), 64, end_id=1), 64
    )
    pieces = packed_df.collect()
    assert_rows([piece[:5] for piece in pieces], expected)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert sorted(len(ids) // 4 for ids in sequences.values()) == sorted(
        validated_sequence_lengths(pieces, 64)
    )
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in pieces
    )


def test_best_fit_picks_fullest_bin_with_enough_capacity():
    bins, offsets, bin_loads = best_fit([6, 8, 2, 4, 10, 1], 10)
    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 1, 0, 2, 3], [0, 0, 8, 6, 0, 0])
    assert bin_loads.tolist() == [10, 10, 10, 1]


def test_merging_underfull_bins_keeps_small_group_packing_near_optimal(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randrange(1, 30)) for doc_id in range(3000)]
    rows += [(1, 0, 7), (1, 0, 7), (None, None, 5), (2, 1, None), (3, 1, 1000)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    pieces_df = corpus.with_conflicting_columns(pieces_df, "bin", "offset")
    packed = pack_pieces(pieces_df, 1000, group_items=80).collect()
    assert_rows([row[:3] for row in packed], rows)
    assert corpus.preserves_conflicting_columns(packed)
    # Without merging, each of the 38 groups would need two bins.
    lengths = validated_sequence_lengths(packed, 1000)
    assert len(lengths) <= math.ceil(sum(lengths) / 1000) + 2


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "1 + id % 7 * 9 AS length"
    )
    assert_rows(
        pack_pieces(pieces_df.coalesce(1), 64),
        pack_pieces(pieces_df.repartition(5), 64),
    )


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), tokenizer_path(WORD_BPE), 64, end_id=1
    )
    assert pack_pieces(pieces_df, 64).collect() == []
    with pytest.raises(ValueError, match="does not fit"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS piece, 65 AS length"), 64)
