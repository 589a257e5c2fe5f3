"""Test the quality classifier on held-out documents. All low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from driftgauge.llm import quality
from driftgauge.llm.quality import (
    FourierFeatures,
    fit_quality_model,
    fit_isotonic,
    score_quality,
)
from driftgauge.llm.text_statistics import STATISTICS, text_statistics
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_words

LABEL_SCHEMA = "doc_id long, quality int"


def labelled_text(doc_id):
    words = random_words(doc_id, random.Random(doc_id).randrange(30, 300))
    low_quality_texts = [
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
        " | ".join(words),
    ]
    if doc_id % 7 < len(low_quality_texts):
        return low_quality_texts[doc_id % 7], 0
    return (
        ". ".join(
            " ".join(words[i : i + 9]).capitalize() for i in range(0, len(words), 9)
        ),
        1,
    )


def test_classifies_held_out_documents_despite_noisy_labels(spark):
    ground_truth = {doc_id: labelled_text(doc_id) for doc_id in range(900)}
    rng = random.Random(0)
    labels = [(i, ground_truth[i][1] ^ (rng.random() < 0.1)) for i in range(600)]
    labels += [*labels[:50], (None, 1), (601, None), (602, 7), (10**6, 0)]
    edge_case_rows = [
        (None, text)
        for text in [*corpus.EDGE_CASE_TEXTS, " ".join(random_words(0, 100_000))]
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in ground_truth.items()),
        (1, ground_truth[1][0]),
        *edge_case_rows,
    ]
    docs = corpus.with_conflicting_columns(
        make_documents_df(spark, rows), "score", "label", "quality"
    )

    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    scored = score_quality(docs, model).collect()
    assert len(scored) == len(rows) and corpus.preserves_conflicting_columns(scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert len({round(row.score, 9) for row in scored if not row.text}) == 1

    held_out = [row for row in scored if (row.doc_id or 0) >= 600]
    assert (
        np.mean([row.predicted == ground_truth[row.doc_id][1] for row in held_out])
        >= 0.97
    )
    # With 10% of labels flipped, calibrated scores for positive examples should average about 0.9.
    positive_scores = [row.score for row in held_out if ground_truth[row.doc_id][1]]
    assert np.mean(positive_scores) == pytest.approx(0.9, abs=0.05)


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_documents_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert model.score(pa.array(["some text", "ANY!", None])) == pytest.approx(
        [score] * 3
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_broadcast_join_skips_unlabelled_texts_and_shuffle_join_fits_same_model(
    spark, monkeypatch, request
):
    n_featurized = spark.sparkContext.accumulator(0)

    def text_statistics_spy(texts):
        n_featurized.add(len(texts))
        return text_statistics(texts)

    monkeypatch.setattr(quality, "text_statistics", text_statistics_spy)
    rows = [(doc_id, labelled_text(doc_id)[0]) for doc_id in range(200)]
    rows += [(3, labelled_text(7 * i + 3)[0]) for i in range(100, 200)]
    docs = make_documents_df(spark, rows)
    labels_df = spark.createDataFrame(
        [(i, labelled_text(i)[1]) for i in range(40)], LABEL_SCHEMA
    )
    broadcast_model = fit_quality_model(docs, labels_df)
    assert n_featurized.value == 140

    request.getfixturevalue("no_broadcast")
    request.getfixturevalue("tiny_groups")
    assert fit_quality_model(docs, labels_df).weights == pytest.approx(
        broadcast_model.weights, abs=1e-6
    )
    assert n_featurized.value == 140 + len(rows)


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = FourierFeatures(np.zeros(3), rng.normal(size=(3, 8000)))(points)[:, :-1]
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    assert np.abs(features @ features.T - kernel).max() < 0.04


def test_isotonic_regression_pools_violators_by_weight():
    fitted = fit_isotonic(
        np.array([0.1, 0.5, 0.6, 0.0, 0.9]), np.array([1.0, 1, 1, 2, 1])
    )
    assert fitted == pytest.approx([0.1, 0.275, 0.275, 0.275, 0.9])


def test_text_statistics_match_hand_computed_values():
    null_stats, text_stats = text_statistics(pa.array([None, "Go go go 42!\ngo go"]))
    ratios = dict(zip(STATISTICS, np.square(text_stats)))
    expected = {
        "upper_case_share": 1 / 18,
        "digit_share": 2 / 18,
        "line_break_share": 1 / 18,
    }
    expected |= {
        "top_word_share": 3 / 6,
        "stutter_share": 2 / 6,
        "repeated_pair_share": 1 / 6,
    }
    assert not null_stats.any() and {
        name: ratios[name] for name in expected
    } == pytest.approx(expected)
