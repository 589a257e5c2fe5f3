"""Check that approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from driftgauge.config import FEATURES
from driftgauge.operators import score_summaries
from tests import textbook
from tests.textbook import finite_values


class ReferenceDataset:
    """A test dataset with an in-memory copy for computing exact reference results."""

    def __init__(self, tables):
        self._tables = tables
        self.rows = pd.read_parquet(tables.path("batch_rows"))
        baseline_pdf = pd.read_parquet(tables.path("baseline_rows"))
        self.baseline = {name: finite_values(baseline_pdf[name]) for name in FEATURES}

    def run(self, query, rows_per_week=None):
        results = query(self._tables.spark, self._tables.data_dir).collect()
        assert (
            rows_per_week is None
            or len(results) == rows_per_week * self.rows.week.nunique()
        )
        return results

    def values(self, feature, first_week, last_week):
        return finite_values(
            self.rows[feature][self.rows.week.between(first_week, last_week)]
        )


@pytest.fixture(scope="module", params=["awkward", "sample"])
def data(request):
    return ReferenceDataset(request.getfixturevalue(request.param))


def test_score_summary_is_compact_and_accurate_with_rare_positives(spark):
    df = spark.range(150_000).selectExpr(
        "int(id % 2) AS week",
        "int(id % 499 = 0) AS target",
        "0.5 + 1e-9 * (randn(1) + 3 * target) AS score",
    )
    summary_df = score_summaries.score_summary(df).checkpoint()
    assert summary_df.count() < 8000
    exact_pr_auc = textbook.average_precision(
        *df.toPandas()[["target", "score"]].T.values
    )
    result = (
        score_summaries.approx_average_precision(summary_df).where("week = 1").first()
    )
    assert result.pr_auc_to_date == pytest.approx(exact_pr_auc, abs=0.005)
