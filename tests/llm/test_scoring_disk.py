"""Test that scoring with many buckets has bounded disk usage and matches scoring with few buckets."""

from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

from pyspark import RDD
from pyspark.sql.functions import col

from driftgauge.llm.language_model import score_corpus
from driftgauge.llm.lots import DEFAULT_BUCKET_BYTES, BUCKET_BYTES_SETTING
from driftgauge.session import materialize
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, random_words


def get_scratch_file_sizes(spark):
    """Return the size in bytes of every shuffle and checkpoint file, keyed by path."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    sizes = {}
    for root in [
        *disk_manager.localDirsString(),
        urlparse(spark.sparkContext.getCheckpointDir()).path,
    ]:
        for directory, _, filenames in Path(root).walk():
            for filename in filenames:
                with suppress(FileNotFoundError):
                    sizes[directory / filename] = (directory / filename).stat().st_size
    return sizes


def test_many_buckets_give_same_scores_with_bounded_disk_usage(
    spark, small_lots, monkeypatch
):
    n_texts = 20 * spark.sparkContext.defaultParallelism
    texts = [" ".join(random_words(seed, 500)) for seed in range(n_texts)]
    docs = materialize(make_documents_df(spark, list(enumerate(texts))))
    existing_files = get_scratch_file_sizes(spark)
    original_cleanup = RDD.cleanShuffleDependencies
    disk_usage = []

    def measure_and_clean_up(rdd, blocking):
        disk_usage.append(
            sum(
                size
                for path, size in get_scratch_file_sizes(spark).items()
                if path not in existing_files
            )
        )
        original_cleanup(rdd, blocking)

    monkeypatch.setattr(RDD, "cleanShuffleDependencies", measure_and_clean_up)
    actual = score_corpus(docs, col("doc_id") % 10 != 0).collect()
    assert max(disk_usage) < 6 * len("".join(texts).encode())

    spark.conf.set(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES))
    expected = score_corpus(docs, col("doc_id") % 10 != 0).collect()
    assert_rows(actual, expected)
