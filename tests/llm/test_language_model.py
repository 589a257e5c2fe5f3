"""Test the context-mixing model on held-out text and the unigram model against reference counts."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from driftgauge.llm import contexts, mixing
from driftgauge.llm.language_model import fit_language_model, score_corpus
from driftgauge.llm.lots import TextBuckets
from driftgauge.session import materialize
from tests.compare import assert_rows
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, assign_doc_ids, random_words, words_of

VOCABULARY = random_words("vocabulary", 60)


def make_sentence(seed, n_words=80):
    """Generate words from a Markov chain in which each word has three possible successors."""
    rng = random.Random(seed)
    word_index = 0
    words = []
    for _ in range(n_words):
        word_index = (7 * word_index + rng.randrange(3)) % len(VOCABULARY)
        words.append(VOCABULARY[word_index])
    return words


def log_probabilities(model, texts):
    (stream,) = mixing.iter_streams(pa.array(texts, pa.string()), model.slot_bits)
    symbol_log_probs = mixing.log_probabilities(stream, *model[1:])
    return np.add.reduceat(symbol_log_probs, stream.bounds[:-1], dtype=float)


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        " ".join(make_sentence(seed)) for seed in range(400)
    ] + corpus.EDGE_CASE_TEXTS
    return fit_language_model(
        corpus.with_conflicting_columns(make_documents_df(spark, assign_doc_ids(texts)))
    )


def test_held_out_cross_entropy_is_close_to_source_entropy(model):
    words = make_sentence("held out", 500)
    shuffled = random.Random(0).sample(words, len(words))
    texts = [
        " ".join(word_list) for word_list in (words, shuffled, random_words(0, 500))
    ]
    held_out_bits, shuffled_bits, random_bits = (
        -log_probabilities(model, texts) / math.log(2) / 500
    )
    assert math.log2(3) - 0.1 < held_out_bits < math.log2(3) + 0.5
    assert math.log2(len(VOCABULARY)) < shuffled_bits < random_bits


def test_next_symbol_probabilities_sum_to_one(model):
    (stream,) = mixing.iter_streams(
        pa.array([" ".join(make_sentence(0, 3))] * 16), model.slot_bits
    )
    last = stream.bounds[1:] - 1
    stream.cells[:, last] = (stream.cells[:, last] >> 4 << 4) + np.arange(16)
    log_probs = mixing.Mixer(stream, *model[1:], 16).read(
        last, np.ones(16, int), np.arange(16)
    )
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_mixer_adapts_within_a_text_but_not_across_texts(model):
    unseen = " ".join(random_words(1, 400))
    single, doubled, duplicate = log_probabilities(
        model, [unseen, f"{unseen} {unseen}", unseen]
    )
    assert doubled - single > single and duplicate == pytest.approx(single, rel=1e-6)
    assert log_probabilities(model, [unseen]) == pytest.approx([single], rel=1e-6)


def test_unseen_bigrams_get_no_counts_from_other_bigrams(spark):
    # Build words from random letters so that nearly every context is unique.
    rng = random.Random(0)
    words = ["".join(rng.choices("etaoinsrhldcu", k=8)) for _ in range(60_100)]
    unseen, *texts = (
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    )
    model = fit_language_model(make_documents_df(spark, assign_doc_ids(texts)))
    (stream,) = mixing.iter_streams(pa.array([unseen, texts[0]]), model.slot_bits)
    bigram_only_weights = np.zeros_like(model.weights)
    bigram_only_weights[-1] = 1
    mixer = mixing.Mixer(
        stream, model.predictors, bigram_only_weights, np.float32([0, 1]), 2
    )
    log_probs = mixer.read(
        stream.bounds[:-1] + 9, np.full(2, mixing.BLOCK), np.arange(2)
    )
    unseen_probs, seen_probs = np.exp(log_probs).reshape(2, -1)
    assert np.isclose(unseen_probs, 1 / 16).mean() > 0.98
    assert (seen_probs > 0.4).mean() > 0.98


def test_hash_table_size_scales_with_corpus_size():
    for n_bytes in (10**5, 10**9, 10**14):
        slot_bits = contexts.slot_bits_for(n_bytes)
        (stream,) = mixing.iter_streams(
            pa.array([" ".join(make_sentence(0))]), slot_bits
        )
        assert 500 * n_bytes < stream.cells.max() >> 4 < 1 << slot_bits


def test_each_bucket_receives_global_context_counts(spark, small_lots):
    rows = [
        (seed, " ".join(random_words(seed % 150, 30)), seed % 4 > 0)
        for seed in range(200)
    ]
    buckets = TextBuckets(
        spark.createDataFrame(rows, "id long, text string, learned boolean")
    )
    (stream,) = mixing.iter_streams(
        pa.array([text for _, text, is_train in rows if is_train]), 50
    )
    counts = Counter(stream.cells[:, : stream.bounds[-1]].ravel().tolist())

    def decode_counts(bucket, responses):
        cells, branch_counts = contexts.decode_cell_counts(bucket, responses, 50)
        return pa.table({"cell": cells.tolist(), "branches": branch_counts.T.tolist()})

    actual = buckets.apply(
        decode_counts,
        "cell long, branches array<long>",
        [contexts.request_cell_counts(buckets, 50)],
    )
    actual = actual.distinct().collect()
    assert {row.cell for row in actual} > set(counts)
    for cell, branch_counts in actual:
        expected = [0] * 5
        for xor_mask in range(16):
            expected[4 - xor_mask.bit_length()] += counts[cell ^ xor_mask]
        assert branch_counts == expected


def test_mixer_is_trained_on_long_texts(spark):
    texts = [" ".join(make_sentence(seed, 6000)) for seed in range(12)]
    assert min(map(len, texts)) > 20_000
    model = fit_language_model(make_documents_df(spark, assign_doc_ids(texts)))
    # Each held-out text fits in one block, so it is scored with the initial mixer weights only.
    held_out = [" ".join(make_sentence(seed, 15)) for seed in range(100, 140)]
    (stream,) = mixing.iter_streams(pa.array(held_out), model.slot_bits)
    assert np.diff(stream.bounds).max() <= mixing.BLOCK
    word_log_probs = np.add.reduceat(
        mixing.log_probabilities(stream, *model[1:]), stream.word_starts
    )
    interior_log_probs = word_log_probs.reshape(len(held_out), -1)[:, 1:-1]
    assert -interior_log_probs.mean() == pytest.approx(math.log(3), rel=0.05)


def test_duplicates_do_not_dominate_training_sample(spark):
    short_texts_df = spark.createDataFrame(
        [(word,) for word in random_words("short", 3000)], "text string"
    )
    duplicated_word = short_texts_df.orderBy(xxhash64("text")).first().text
    texts = [duplicated_word] * 500 + [
        " ".join(random_words(seed, 80)) for seed in range(40)
    ]
    duplicates_model, full_model = (
        fit_language_model(make_documents_df(spark, assign_doc_ids(t)))
        for t in (texts[:500], texts)
    )
    assert not np.allclose(full_model.weights, duplicates_model.weights, atol=0.02)
    # The duplicated word alone is too short to update this many mixer weight sets.
    assert (~np.isclose(full_model.weights, 1 / mixing.N_PREDICTORS)).any(
        axis=0
    ).sum() > 12


def test_mixer_training_excludes_counts_from_a_text_and_its_duplicates(spark):
    text = " ".join(make_sentence(0, 500))
    duplicates = [text, text.replace("a", "A"), f" {text}\n"] * 5
    model = fit_language_model(make_documents_df(spark, assign_doc_ids(duplicates)))
    assert np.allclose(model.weights, 1 / mixing.N_PREDICTORS)


def test_training_is_independent_of_bucketing(spark, model, small_lots):
    texts = [
        " ".join(make_sentence(seed)) for seed in range(400)
    ] + corpus.EDGE_CASE_TEXTS
    retrained = fit_language_model(
        make_documents_df(spark, assign_doc_ids(texts[::-1]))
    )
    assert np.allclose(retrained.weights, model.weights) and np.allclose(
        retrained.curve, model.curve
    )


def test_scores_every_row_without_truncation(spark):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        "two \n WORDS ",
        "x" * 5000,
        " ".join(make_sentence("long", 20_000)),
    ]
    rows = [(seed, " ".join(make_sentence(seed))) for seed in range(200)]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows + [(None, t) for t in texts * 2]), "score"
    )
    docs = docs.withColumn("original", col("text"))
    scored = score_corpus(docs, col("doc_id") >= 0).filter("doc_id IS NULL").collect()
    assert len(scored) == 2 * len(texts) and corpus.preserves_conflicting_columns(
        scored
    )
    for row in scored:
        n_bytes = len(" ".join(words_of(row.original)).encode()) + 1
        assert (
            0 < row.bits_per_byte * n_bytes == pytest.approx(-row.score / math.log10(2))
        )
    scores = {row.original: row.score for row in scored}
    assert scores[None] == pytest.approx(scores[""], rel=1e-6)
    assert scores["two words"] == pytest.approx(scores["two \n WORDS "], rel=1e-6)
    assert scores[texts[-1]] < -0.95 * 20_000 * math.log10(3)


def test_unigram_statistics_match_reference_counts(spark, small_lots):
    texts = [" ".join(random_words(seed, seed * 7 % 300)) for seed in range(200)]
    rows = assign_doc_ids(
        [*texts, *texts[:9], *corpus.EDGE_CASE_TEXTS, " ".join(random_words(0, 30_000))]
    )
    rows += [rows[1], (None, "no id")]

    def tokenize(text):
        return [*words_of(text, lower=True), None]

    counts = Counter(
        t for doc_id, text in rows if (doc_id or 0) % 3 for t in tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            len(tokenize(text)),
            sum(token in counts for token in tokenize(text)),
            counts.total(),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in tokenize(text)
            ),
        )
        for doc_id, text in rows
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows), "learned", "n_known"
    )
    actual = score_corpus(docs, col("doc_id") % 3 != 0).collect()
    assert_rows([(row.doc_id, *row[-6:-2]) for row in actual], expected)
    assert corpus.preserves_conflicting_columns(actual)


def test_models_are_uniform_without_training_data(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "a b")])
    # "b" and the end-of-text byte take two symbols each, so four bytes encode to six symbols.
    uniform_scores = -6 * math.log10(16), 6.0
    assert_rows(
        score_corpus(single_doc_df, lit(False)),
        [(1, 3, 0, 0, 0.0, *uniform_scores)],
        tolerance=1e-6,
    )
    assert score_corpus(empty_df, lit(True)).collect() == []


def test_scoring_cleans_up_text_and_count_shuffle_files(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).rglob("shuffle*.data")
        }

    texts = [" ".join(random_words(seed, 1000)) for seed in range(40)]
    # Materialize the input first so that its own shuffle files are not counted.
    docs = materialize(make_documents_df(spark, assign_doc_ids(texts)))
    existing_files = list_shuffle_files()
    scored_df = score_corpus(docs, lit(True))
    leftover_bytes = sum(
        path.stat().st_size
        for path in list_shuffle_files() - existing_files
        if path.exists()
    )
    assert leftover_bytes < sum(map(len, texts)) / 10
    assert scored_df.filter("score < 0").count() == len(texts)
