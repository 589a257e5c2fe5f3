"""Check distances and quantiles against NumPy for extreme values and groups near the size limit."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from driftgauge.operators import group_quantiles, ordering, paired
from driftgauge.operators.quantiles import quantile_bins
from driftgauge.operators.skew import GROUP_LIMIT_SETTING
from tests import textbook


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.fixture
def oversized_ranges(tiny_groups, small_batches, monkeypatch):
    """Cap the number of ranges so that each one exceeds the per-task row limit."""
    monkeypatch.setitem(ordering.ValueRanges.plan.__kwdefaults__, "max_ranges", 2)


@pytest.mark.parametrize(
    "settings", [[], ["tiny_groups"], ["oversized_ranges"]], ids=str
)
def test_distance_is_accurate_with_shared_sentinel_value(spark, request, settings):
    for name in settings:
        request.getfixturevalue(name)
    rng = np.random.default_rng(0)
    sentinels = {"far": -1e12, "farther": -1e18, "tied": 0.0}

    def make_sample(shift, week):
        values = rng.normal(shift, size=999)
        columns = {
            name: np.append(values, sentinel) for name, sentinel in sentinels.items()
        }
        return pd.DataFrame({**columns, "tied": columns["tied"].round(2), "week": week})

    baseline_pdf = make_sample(0, 0)
    weekly_pdfs = {1: make_sample(0.4, 1), 2: make_sample(9, 2)}
    tables = (
        pa.Table.from_pandas(pdf)
        for pdf in (baseline_pdf, pd.concat(weekly_pdfs.values()))
    )
    input_dfs = map(spark.createDataFrame, tables)
    rows = paired.compare_distributions(
        *input_dfs, [*sentinels], ["week"], few=5
    ).collect()
    assert len(rows) == 6
    for row in rows:
        name = list(sentinels)[row.feature_index]
        baseline = np.sort(baseline_pdf[name])
        current = np.sort(weekly_pdfs[row.week][name])
        grid = np.union1d(baseline, current)
        rank_diffs = np.searchsorted(baseline, grid, "right") - np.searchsorted(
            current, grid, "right"
        )
        assert row.distance == pytest.approx(
            np.abs(baseline - current).mean(), abs=1e-9
        )
        assert (row.statistic, row.n_distinct) == (
            pytest.approx(abs(rank_diffs).max() / 1000),
            len(grid),
        )


def test_groups_just_under_limit_are_streamed_without_collect_list(
    spark, small_batches, monkeypatch
):
    monkeypatch.setattr(group_quantiles, "_ROWS_AT_ONCE", 150)
    df = spark.range(30 * 499 + 3).selectExpr(
        "nullif(id div 499, 7) AS key",
        "sin(id) AS x",
        "if(id % 3 = 0, NULL, id % 4) AS y",
    )
    spark.conf.set(GROUP_LIMIT_SETTING, "500")
    try:
        bins_df = quantile_bins(df, ["x", "y"], ["key"])
    finally:
        spark.conf.unset(GROUP_LIMIT_SETTING)
    assert "collect_list" not in bins_df._jdf.queryExecution().toString()

    groups = dict(list(df.fillna({"key": 7}).toPandas().groupby("key")))
    results = bins_df.fillna({"key": 7}).collect()
    assert sorted(row.key for row in results) == sorted(groups)
    for key, n_rows, bins in results:
        assert n_rows == len(groups[key])
        for name, feature_bins in zip("xy", bins):
            assert feature_bins.edges == pytest.approx(
                list(textbook.deciles(groups[key][name]))
            )
            counts, _ = np.histogram(
                textbook.finite_values(groups[key][name]), feature_bins.edges
            )
            assert feature_bins.baseline_counts == counts.tolist()
