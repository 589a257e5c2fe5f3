"""Tests that peak memory per Python task stays bounded as the table grows."""

import re

import numpy as np
import pyarrow as pa

from driftgauge.operators import runs
from driftgauge.operators.paired import compare_distributions
from tests.compare import assert_rows


def test_sort_partition_frees_each_chunk_before_buffering_the_next(monkeypatch):
    monkeypatch.setattr(runs, "VALUES_IN_MEMORY", 100_000)
    initial_bytes = pa.total_allocated_bytes()
    allocated_bytes = []

    def generate_batches():
        for batch_index in range(60):
            allocated_bytes.append(pa.total_allocated_bytes() - initial_bytes)
            yield pa.record_batch({"x": pa.repeat(float(batch_index), 5000)})

    sorted_batches = runs._sort_partition(generate_batches(), [], [np.array([])])
    assert sum(sum(batch["n"].to_pylist()) for batch in sorted_batches) == 300_000
    assert max(allocated_bytes) < 1.2 * 8 * 100_000


def test_partition_count_scales_with_value_ranges(spark, tiny_groups, capsys):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(500 * parallelism).selectExpr("1 AS week", "sin(id) AS x")
    result_df = compare_distributions(df, df, ["x"], ["week"], few=0)
    result_df.explain()
    pattern = r"hashpartitioning\(feature_index#\d+, value_range#\d+, (\d+)\), REPARTITION_BY_NUM"
    assert int(re.search(pattern, capsys.readouterr().out)[1]) > 2 * parallelism
    assert_rows(result_df.select("n_values", "statistic"), [(500 * parallelism, 0.0)])
