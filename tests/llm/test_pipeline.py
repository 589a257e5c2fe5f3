"""Test the corpus pipeline on synthetic documents with injected defects."""

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm import corpus
from tests.llm.corpus import make_documents_df, random_words
from tests.llm.test_quality import labelled_text

GROUND_TRUTH = {doc_id: labelled_text(doc_id) for doc_id in range(210)}
CLEAN_DOC_IDS = {doc_id for doc_id, (_, label) in GROUND_TRUTH.items() if label}


def make_sentences(seed, n_words):
    words = random_words(seed, n_words)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


SHARED = make_sentences("shared", 54)
ITEM = make_sentences("item", 27)
INJECTED_DOCS = {
    1000: make_sentences("original", 180),
    1001: make_sentences("original", 180),
    1002: make_sentences("original", 180) + " Then more.",
    1003: f"{make_sentences('first', 90)} {SHARED}",
    1004: f"{SHARED} {make_sentences('second', 90)}",
    1005: SHARED,
    1006: f"{make_sentences('leak', 90)} {ITEM}",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        *((doc_id, text) for doc_id, (text, _) in GROUND_TRUTH.items()),
        *INJECTED_DOCS.items(),
    ]
    labels = [(doc_id, label) for doc_id, (_, label) in GROUND_TRUTH.items()]
    tables = {
        "documents": make_documents_df(spark, rows).withColumn(
            "n_chars", length("text").cast("long")
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": make_documents_df(spark, [(0, ITEM)]).toDF("item_id", "text"),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_its_injected_defects(spark, data_dir):
    packed_df = corpus_pipeline.run(spark, data_dir)
    output_dir = packed_df.inputFiles()[0].rsplit("/", 2)[0]
    expected_ids = CLEAN_DOC_IDS | set(INJECTED_DOCS)
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [set(), {1001, 1002}, {1005}, {1006}]
    ):
        stage_df = spark.read.parquet(f"{output_dir}/{name}")
        assert stage_df.dtypes == [
            ("doc_id", "bigint"),
            ("text", "string"),
            ("n_chars", "bigint"),
        ]
        rows, expected_ids = {
            row.doc_id: row for row in stage_df.collect()
        }, expected_ids - removed_ids
        assert set(rows) == expected_ids
    assert rows[1003].text == INJECTED_DOCS[1003] and rows[1004].text == make_sentences(
        "second", 90
    )
    assert all(rows[doc_id].text == GROUND_TRUTH[doc_id][0] for doc_id in CLEAN_DOC_IDS)
    assert all(row.n_chars == len(row.text) for row in rows.values())
    assert {row.doc_id for row in packed_df.collect()} == expected_ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_dir, name, stage):
    clean_row = (2000, make_sentences("long", 20_000))
    rows = [
        clean_row,
        clean_row,
        (None, "No id."),
        *enumerate(corpus.EDGE_CASE_TEXTS, 3000),
    ]
    docs = make_documents_df(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    docs = corpus.with_conflicting_columns(
        docs, "score", "predicted", "n_words", "contaminated", "offset"
    )
    result_df = stage(spark, docs, data_dir)
    actual = result_df.collect()
    assert {2000, 3000, 3001, 3002} <= {row.doc_id for row in actual}
    if name != "best_fit_packing":
        assert result_df.dtypes == docs.dtypes and corpus.preserves_conflicting_columns(
            actual
        )
    assert stage(spark, docs.limit(0), data_dir).collect() == []
