"""Test that results are unchanged when shuffle output is lost, as in an executor failure."""

import pytest
from pyspark.sql.functions import col

from driftgauge.llm.jaccard import jaccard_join
from driftgauge.llm.language_model import score_corpus
from driftgauge.llm.queries import packing_plan
from driftgauge.llm.sharding import assign_shards
from driftgauge.llm.substrings import remove_repeats
from tests.compare import assert_rows
from tests.llm.corpus import make_documents_df, apply_random_edits, random_words

# These operators align the outputs of separate shuffles by position or by running totals.
OPERATORS = {
    "jaccard": jaccard_join,
    "language_model": lambda docs: score_corpus(docs, col("doc_id") % 10 != 0),
    "packing": packing_plan,
    "sharding": lambda docs: assign_shards(docs, 5),
    "substrings": lambda docs: remove_repeats(docs, 13).drop("repeats"),
}


class ShuffleLossSimulator:
    """Executes a plan, then unregisters every third map output of its upstream shuffles."""

    def __init__(self, spark):
        self._context = spark.sparkContext._jsc.sc()
        self._next_shuffle = self._context.newShuffleId()
        self.n_lost = 0

    def strike(self, df):
        df._jdf.queryExecution().toRdd().count()
        tracker = self._context.env().mapOutputTracker()
        shuffle_server_id = self._context.env().blockManager().shuffleServerId()
        first_shuffle_id, self._next_shuffle = (
            self._next_shuffle,
            self._context.newShuffleId(),
        )
        for status in map(
            tracker.shuffleStatuses().get, range(first_shuffle_id, self._next_shuffle)
        ):
            n_outputs = (
                status.get().numAvailableMapOutputs() if status.isDefined() else 0
            )
            for map_index in range(0, n_outputs, 3):
                status.get().removeMapOutput(map_index, shuffle_server_id)
                self.n_lost += 1
        tracker.incrementEpoch()
        return df


@pytest.mark.parametrize("name", OPERATORS)
def test_results_are_unchanged_after_partial_shuffle_loss(
    spark, small_lots, monkeypatch, name
):
    rows = [
        (i, " ".join(apply_random_edits(random_words(i // 3, 120), i, i % 3)))
        for i in range(90)
    ]
    rows += [(500, " ".join(random_words(seed, 60))) for seed in range(60)]
    docs = make_documents_df(spark, rows)
    expected = OPERATORS[name](docs).collect()

    simulator = ShuffleLossSimulator(spark)
    original_checkpoint = type(docs).checkpoint
    monkeypatch.setattr(
        type(docs), "checkpoint", lambda df: original_checkpoint(simulator.strike(df))
    )
    assert_rows(simulator.strike(OPERATORS[name](docs)).collect(), expected)
    assert simulator.n_lost > 0
