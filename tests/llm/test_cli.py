"""End-to-end tests for the corpus CLI commands, using synthetic Parquet input."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from driftgauge.llm import cli
from driftgauge.llm.queries import TOKENIZER_FILE
from driftgauge.llm.tokens import ID_TYPE, tokenizer_path
from driftgauge.llm.url_filter import create_rule_table
from driftgauge.llm.warc.archive import restore_pages
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, random_words
from tests.llm.test_quality import LABEL_SCHEMA, labelled_text


@pytest.fixture
def stored(tmp_path_factory):
    def write_input(df):
        path = str(tmp_path_factory.mktemp("input") / "table")
        df.write.parquet(path)
        return path

    return write_input


@pytest.fixture
def call(spark, tmp_path):
    def run_command(command, input_path, *options):
        output_path = str(tmp_path / command)
        arguments = [command, "--input", input_path, "--output", output_path, *options]
        cli.run(spark, cli.build_parser().parse_args(arguments))
        return output_path

    return run_command


def test_chained_commands_produce_token_ids_of_cleaned_corpus(spark, stored, call):
    first, second, item = (" ".join(random_words(seed, 60)) for seed in range(3))
    docs_path = stored(
        make_documents_df(
            spark, [(1, first), (2, first), (3, f"{first} {second}"), (4, item)]
        )
    )
    benchmark_path = stored(
        make_documents_df(spark, [(0, item)]).toDF("item_id", "text")
    )
    deduped_path = call("repeats", call("near-duplicates", docs_path))
    clean_path = call("decontaminate", deduped_path, "--benchmark", benchmark_path)
    shards_df = spark.read.parquet(call("shard", clean_path, "--shards", "2"))
    assert_rows(
        shards_df.select("doc_id", "text", "shard"), [(1, first, 0), (3, second, 1)]
    )

    tokenizer_file = tokenizer_path(TOKENIZER_FILE)
    packed_path = call(
        "pack", clean_path, "--tokenizer", tokenizer_file, "--end-id", "1"
    )
    (sequence,) = spark.read.parquet(packed_path).collect()
    assert sorted(sequence.doc_ids) == [1, 3]
    texts = [first if doc_id == 1 else second for doc_id in sequence.doc_ids]
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        texts, add_special_tokens=False
    )
    expected = [token for encoding in encodings for token in (*encoding.ids, 1)]
    assert np.frombuffer(sequence.ids, ID_TYPE).tolist() == expected


def test_high_quality_documents_are_retained_and_scored(spark, stored, call):
    texts, labels = zip(*map(labelled_text, range(70)))
    labels_path = stored(spark.createDataFrame(enumerate(labels), LABEL_SCHEMA))
    filtered_path = call(
        "quality",
        stored(make_documents_df(spark, list(enumerate(texts)))),
        "--labels",
        labels_path,
    )
    scored_rows = spark.read.parquet(
        call("score", filtered_path, "--learn-from", "doc_id < 60")
    ).collect()
    assert sorted(row.doc_id for row in scored_rows) == np.flatnonzero(labels).tolist()
    assert all(0 < row.bits_per_byte < 8 for row in scored_rows)


def test_applies_url_rules_and_archives_without_duplicates_or_overwrite(
    spark, stored, call
):
    rows = [(1, "http://a.example/x", "<p>"), (2, "http://b.example/x", "<p>")]
    pages_path = stored(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    rules_path = stored(create_rule_table(spark, [("a.example/", "allow")]))
    classified_path = call(
        "judge-urls", pages_path, "--rules", rules_path, "--otherwise", "block"
    )
    verdicts_df = spark.read.parquet(classified_path).select("page_id", "verdict")
    assert_rows(verdicts_df, [(1, "allow"), (2, "block")])
    restored_df = restore_pages(spark, call("archive", classified_path))
    assert_rows(
        restored_df.select("page_id", "record_type"), [(1, "response"), (2, "revisit")]
    )
    with pytest.raises(FileExistsError, match="name a new folder"):
        call("archive", classified_path)


def test_search_writes_top_k_neighbours(spark, stored, call):
    vectors_path = stored(
        spark.range(1, 4).selectExpr("id AS vec_id", "array(id, 1L) AS embedding")
    )
    result_df = spark.read.parquet(
        call("search", vectors_path, "--queries", vectors_path, "--neighbours", "1")
    )
    assert_rows(result_df, [(1, 1, 3, 4), (2, 1, 3, 7), (3, 1, 2, 7)])
