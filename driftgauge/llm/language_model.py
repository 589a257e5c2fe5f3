"""Score documents with a context-mixing language model and a unigram baseline.

Three hashed-context predictors estimate the odds of every bit. A logistic mixer combines them with
gate-selected weights, and a calibration curve adjusts the mixed logit. Both are updated online
while a text is scored (Mahoney, "Adaptive Weighing of Context Models", 2005).

A final step interpolates each word's probability with its exact corpus frequency. Context counts
and word counts both grow with the corpus, so they stay distributed across the executors.
"""

import math
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, octet_length, zeroifnull
from pyspark.sql.types import StructType

from driftgauge.llm import contexts, mixer_training, mixing
from driftgauge.llm.frames import (
    column,
    materialize_and_release_shuffles,
    release_shuffles,
)
from driftgauge.llm.lots import LookupResults, GlobalLookup
from driftgauge.llm.stored_lots import StoredTextBuckets
from driftgauge.llm.words import Words, to_string_array, counts_to_offsets, split_words
from driftgauge.session import repartition_small_scan

_BLEND_PRIOR_WORDS = 4
_SUMS_SCHEMA = """learned boolean, n_words long, n_known long, log_counts double, novelty double,
    nats double, n_bytes long"""
_OUTPUT_COLUMNS = (
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
    "score",
    "bits_per_byte",
)

# Sentinel keys for the total word count and total text count. No word can equal either key.
_TOTALS_KEYS = [" ", "\n"]


class ContextMixingModel(NamedTuple):
    """Hashed bit predictors and the initial mixer weights used for each text."""

    slot_bits: int
    predictors: mixing.Predictors
    weights: np.ndarray
    curve: np.ndarray


def fit_language_model(docs: DataFrame, text_col: str = "text") -> ContextMixingModel:
    """Count every byte of every text by hashed context, and train the mixer on the full corpus.

    The count table grows with the corpus and is never collected: each call to the model's
    predictors scans the corpus for the slots it needs. This is suitable for scoring a few texts;
    to score a DataFrame, use :func:`score_corpus`.

    Null texts are treated as empty, and rows are not deduplicated. Empty input produces a model
    that predicts probability 0.5 for every bit.
    """
    texts = docs.select(column(text_col).cast("string").alias("text"))
    corpus_df = texts.withColumns({"id": lit(None).cast("long"), "learned": lit(True)})
    slot_bits, _, initial_params = _fit_mixer(corpus_df, StoredTextBuckets(corpus_df))
    predictors = partial(
        contexts.fetch_predictions, repartition_small_scan(texts), slot_bits
    )
    return ContextMixingModel(slot_bits, predictors, *initial_params)


def score_corpus(
    docs: DataFrame,
    learn_from: Column,
    smoothing: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows matching ``learn_from``, and replace every row's text with its scores.

    ``score`` is the log10 probability of the whole text under the context-mixing model. The text is
    normalized to ASCII-lowercased words separated by single spaces, followed by an end byte.
    ``bits_per_byte`` is the negative log2 probability divided by that byte length. Each text is
    scored independently of the others in its batch.

    The unigram model's tokens are those words plus one end token. ``base_score`` is the sum over
    tokens of log10((c + s) / (N + s (V + 1))), where s is ``smoothing``, c is the token's training
    count, N (``train_tokens``) is the total training token count, and V is the vocabulary size.
    ``n_tokens`` is the number of tokens in the text, and ``n_known`` is the number with c > 0.

    Null texts are treated as empty, and rows where ``learn_from`` is null are excluded from
    training. Every input row is counted and returned once, including duplicates and rows with a
    null id. Other columns pass through unless an output column replaces them. Empty input produces
    an empty result.
    """
    passthrough_cols = [
        name
        for name in docs.columns
        if name.lower() not in (text_col.lower(), *_OUTPUT_COLUMNS)
    ]
    aliases = {name: f"carried_{i}" for i, name in enumerate(passthrough_cols)}
    corpus_df = docs.select(
        column(id_col).cast("long").alias("id"),
        column(text_col).cast("string").alias("text"),
        coalesce(learn_from, lit(False)).alias("learned"),
        *(column(name).alias(alias) for name, alias in aliases.items()),
    )
    buckets = StoredTextBuckets(corpus_df)
    slot_bits, cell_counts, initial_params = _fit_mixer(corpus_df, buckets)
    score_fn = partial(_score_bucket, slot_bits, initial_params, smoothing)
    word_counts = buckets.ask(
        GlobalLookup(
            _emit_word_counts, _sum_counts_by_group, np.uint64, np.uint32, np.int64
        )
    )
    passthrough_schema = corpus_df.select(*aliases.values()).schema.toNullable()
    schema = StructType([*passthrough_schema, *StructType.fromDDL(_SUMS_SCHEMA)])
    scored = (
        materialize_and_release_shuffles(
            batch.apply(score_fn, schema, [word_counts, cell_counts])
        )
        for batch in buckets.turns()
    )
    sums_df = reduce(DataFrame.union, scored)

    totals = (
        sums_df.filter("learned")
        .agg(count("*"), F.sum("n_words"), F.sum("novelty"))
        .first()
    )
    n_end_tokens, n_words, n_distinct_words = (round(total or 0) for total in totals)
    n_train_tokens = n_words + n_end_tokens
    vocab_size = n_distinct_words + (n_end_tokens > 0)
    n_tokens = col("n_words") + 1
    log_total = math.log10(n_train_tokens + smoothing * (vocab_size + 1))
    base_score = (
        col("log_counts") + math.log10(n_end_tokens + smoothing) - n_tokens * log_total
    )
    return sums_df.select(
        *(col(alias).alias(name) for name, alias in aliases.items()),
        n_tokens.alias("n_tokens"),
        (col("n_known") + int(n_end_tokens > 0)).alias("n_known"),
        lit(n_train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("nats") / math.log(10)).alias("score"),
        (col("nats") / -math.log(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _fit_mixer(
    corpus_df: DataFrame, buckets: StoredTextBuckets
) -> tuple[int, LookupResults, tuple[np.ndarray, np.ndarray]]:
    """Return the slot index width in bits, per-bucket cell counts, and fitted weights and curve."""
    (n_bytes,) = (
        corpus_df.filter("learned")
        .agg(F.sum(zeroifnull(octet_length("text")) + 1))
        .first()
    )
    slot_bits = contexts.slot_bits_for(n_bytes or 0)
    text_counts = buckets.ask(
        GlobalLookup(
            _emit_text_counts, _sum_counts_by_group, np.uint64, np.uint32, np.int64
        )
    )
    # With at most one bucket per core, all requests fit on disk at once.
    multi_pass = buckets.count > corpus_df.sparkSession.sparkContext.defaultParallelism
    cell_counts = contexts.request_cell_counts(buckets, slot_bits, multi_pass)
    partial_counts = []
    for batch in buckets.turns():
        bucket_counts = batch.apply(
            partial(_count_bucket_patterns, slot_bits),
            "pattern long, n long",
            [cell_counts, text_counts],
        )
        batch_counts = bucket_counts.groupBy("pattern").agg(F.sum("n").alias("n"))
        partial_counts.append(batch_counts.toArrow())
        release_shuffles(batch_counts)
    pattern_counts = pa.concat_tables(partial_counts).group_by(
        "pattern", use_threads=False
    )
    pattern_counts = pattern_counts.aggregate([("n", "sum")]).sort_by("pattern")
    initial_params = mixer_training.fit_initial_weights(
        pattern_counts["pattern"].to_numpy(), pattern_counts["n_sum"].to_numpy()
    )
    return slot_bits, cell_counts, initial_params


def _texts_as_single_words(lot: pa.Table) -> Words:
    """Dictionary-encode each text as one word, so identical normalized texts share a code."""
    encoded = mixing.normalize_texts(to_string_array(lot["text"])).dictionary_encode()
    return Words(
        encoded.dictionary, encoded.indices.to_numpy(), np.arange(len(lot) + 1)
    )


def _emit_text_counts(lot: pa.Table):
    texts = _texts_as_single_words(lot)
    counts = np.bincount(
        texts.codes[lot["learned"].to_numpy()], minlength=len(texts.vocabulary)
    )
    hashes = texts.vocabulary_hashes()
    order = np.argsort(hashes)
    return hashes[order], texts.vocabulary_hashes(seed=1)[order], counts[order]


def _count_bucket_patterns(
    slot_bits: int, lot: pa.Table, cell_answers: np.ndarray, text_answers: np.ndarray
) -> pa.Table:
    texts = _texts_as_single_words(lot)
    train_mask = lot["learned"].to_numpy()
    text_counts = text_answers[np.argsort(np.argsort(texts.vocabulary_hashes()))][
        texts.codes[train_mask]
    ]
    cell_counts = contexts.decode_cell_counts(lot, cell_answers, slot_bits)
    pattern_counts = mixer_training.count_patterns(
        lot["text"].filter(train_mask), text_counts, cell_counts, slot_bits
    )
    patterns = np.flatnonzero(pattern_counts)
    return pa.table({"pattern": patterns, "n": pattern_counts[patterns]})


def _keys(words: Words, seed: int = 0) -> np.ndarray:
    all_keys = pa.concat_arrays(
        [words.vocabulary, pa.array(_TOTALS_KEYS, words.vocabulary.type)]
    )
    return words._replace(vocabulary=all_keys).vocabulary_hashes(seed)


def _emit_word_counts(lot: pa.Table):
    words = split_words(lot["text"], lower=True)
    train_mask = lot["learned"].to_numpy()
    counts = np.bincount(
        words.codes[train_mask.repeat(words.counts)], minlength=len(words.vocabulary)
    )
    counts = np.append(counts, [counts.sum(), train_mask.sum()])
    hashes = _keys(words)
    order = np.argsort(hashes)
    return hashes[order], _keys(words, seed=1)[order], counts[order]


def _sum_counts_by_group(groups: np.ndarray, counts: np.ndarray) -> np.ndarray:
    return np.bincount(groups, counts)[groups]


def _score_bucket(
    slot_bits: int,
    start: tuple[np.ndarray, np.ndarray],
    smoothing: float,
    lot: pa.Table,
    answers: np.ndarray,
    cell_answers: np.ndarray,
) -> pa.Table:
    """Compute the score components for each text in a bucket.

    Each occurrence of a word with training count c adds 1 / c to ``novelty``, so its sum over the
    training rows is the number of distinct words.
    """
    # Sort by length so that texts in the same batch finish at about the same time.
    lot = lot.take(pc.sort_indices(pc.binary_length(lot["text"])))
    words = split_words(lot["text"], lower=True)
    counts, totals = np.split(
        answers[np.argsort(np.argsort(_keys(words)))], [-len(_TOTALS_KEYS)]
    )
    predictors = contexts.decode_cell_counts(lot, cell_answers, slot_bits).predictors()

    log_probs, n_bytes, text_offset = [], [], 0
    for stream in mixing.iter_streams(lot["text"], slot_bits):
        symbol_log_probs = mixing.log_probabilities(stream, predictors, *start)
        word_log_probs = np.add.reduceat(
            symbol_log_probs, stream.word_starts, dtype=float
        )
        bounds = words.bounds[text_offset : text_offset + len(stream.bounds)]
        word_counts = counts[words.codes[bounds[0] : bounds[-1]]]
        log_probs.append(
            _blend_with_counts(word_log_probs, np.diff(bounds), word_counts, *totals)
        )
        n_bytes.append(stream.n_bytes)
        text_offset += len(bounds) - 1

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners, values[words.codes], len(lot)).astype(float)

    return pa.table(
        {
            **{
                name: lot[name]
                for name in lot.column_names
                if name.startswith("carried_")
            },
            "learned": lot["learned"],
            "n_words": words.counts,
            "n_known": sum_per_text(counts > 0).astype(np.int64),
            "log_counts": sum_per_text(np.log10(counts + smoothing)),
            "novelty": sum_per_text(1 / np.maximum(counts, 1)),
            "nats": np.concatenate(log_probs),
            "n_bytes": np.concatenate(n_bytes),
        }
    )


def _blend_with_counts(
    mixer_log_probs: np.ndarray,
    lengths: np.ndarray,
    counts: np.ndarray,
    n_words: int,
    n_texts: int,
) -> np.ndarray:
    """Return each text's log-probability, interpolating mixer and unigram word probabilities.

    ``mixer_log_probs`` has one value per word, including its terminating byte. The unigram weight
    is that model's smoothed mean posterior over the preceding words of the same text.
    """
    sizes = np.maximum(lengths, 1)
    starts = counts_to_offsets(sizes)[:-1]
    if n_words == 0:
        return np.add.reduceat(mixer_log_probs, starts)
    unigram = np.zeros(len(mixer_log_probs))
    unigram[(lengths > 0).repeat(sizes)] = counts / (n_words + n_texts)
    unigram[starts + sizes - 1] *= n_texts / n_words
    unigram = np.log(
        unigram, out=np.full(len(mixer_log_probs), -np.inf), where=unigram > 0
    )

    posterior_sums = np.append(
        0, np.exp(unigram - np.logaddexp(unigram, mixer_log_probs)).cumsum()[:-1]
    )
    text_starts = starts.repeat(sizes)
    n_preceding = np.arange(len(mixer_log_probs)) - text_starts
    weight = (posterior_sums - posterior_sums[text_starts] + _BLEND_PRIOR_WORDS / 2) / (
        n_preceding + _BLEND_PRIOR_WORDS
    )
    blended = np.logaddexp(
        unigram + np.log(weight), mixer_log_probs + np.log1p(-weight)
    )
    return np.add.reduceat(blended, starts)
