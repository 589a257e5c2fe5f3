"""Test top-k search against brute-force scoring of every pair."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from driftgauge.llm.mtree import BestFirstSearch
from driftgauge.llm.search import build_index, top_k
from tests.compare import assert_rows
from tests.llm import corpus


def make_vectors_df(spark, rows, element_type):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(element_type))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, v)), i) for i, v in rows if i != query_id
        ]
        for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize("scale", [1, 2**27 + 1])
def test_top_k_matches_brute_force_with_deep_trees_multiple_blocks_and_ties(
    spark, scale
):
    points = np.random.default_rng(0).integers(-4, 5, size=(600, 4)) * scale
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    vectors_df = corpus.with_conflicting_columns(
        make_vectors_df(spark, rows, pa.int64()), "tree", "vector"
    )
    index = build_index(vectors_df, tree_rows=250, page_size=4)
    result_df = top_k(
        index, vectors_df.filter(col("vec_id") % 10 == 0), 5, block_queries=25
    )
    assert_rows(result_df, list(brute_force_top_k(rows, rows[::10], 5)))


def test_saved_index_prunes_most_candidates_on_clustered_data(spark, tmp_path):
    rng = np.random.default_rng(1)
    points = (
        rng.normal(size=(40, 8)).repeat(75, axis=0) + rng.normal(size=(3000, 8)) / 30
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors_df = make_vectors_df(spark, list(enumerate(points.tolist())), pa.float64())
    build_index(vectors_df, page_size=16).write.parquet(str(tmp_path / "index"))
    pages = spark.read.parquet(str(tmp_path / "index")).toArrow()
    search = BestFirstSearch(pages, points[::20], 5, own_ids=None)
    _, ids, _ = search.run()
    assert (ids.reshape(-1, 5) == np.argsort(-points[::20] @ points.T)[:, :5]).all()
    assert search.n_computed < 0.25 * 150 * 3000


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [(1, [1.0, 2.0]), (2, [0.5]), (3, []), (4, [-1.0, 1.0, 8.0])]
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [math.nan, 1.0]),
        (8, [math.inf]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        [*valid_rows, *invalid_rows, valid_rows[0], (1, [3.0, 0.0])],
        pa.float32(),
    )
    expected = [
        (*row[:3], float(row[3]))
        for row in brute_force_top_k(valid_rows, valid_rows, 5)
    ]
    assert_rows(top_k(build_index(vectors_df), vectors_df, 5), expected)


def test_handles_empty_index_or_queries(spark):
    empty_df = make_vectors_df(spark, [], pa.int64())
    single_vector_df = make_vectors_df(spark, [(1, [2])], pa.int64())
    index = build_index(single_vector_df)
    assert top_k(build_index(empty_df), single_vector_df, 5).collect() == []
    assert top_k(index, empty_df, 5).collect() == []
    assert top_k(index, single_vector_df, 5).collect() == []
    assert_rows(top_k(index, single_vector_df, 5, skip_own_id=False), [(1, 1, 1, 4)])
