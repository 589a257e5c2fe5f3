"""Tests for deduplicating wide rows without shuffling the unique ones."""

from datetime import date
from pathlib import Path

import pytest

from driftgauge.operators.sampling import training_window
from driftgauge.operators.skew import deduplicate_rows
from tests.awkward import make_df
from tests.compare import assert_rows


@pytest.mark.parametrize("may_broadcast", [True, False])
@pytest.mark.parametrize(
    "unnamed", [[], [(None, 1.0)], [(None, 1.0), (None, 1.0), (None, 2.0)]]
)
def test_removes_only_exact_duplicates(spark, request, may_broadcast, unnamed):
    if not may_broadcast:
        request.getfixturevalue("no_broadcast")
    rows = [
        (1, 1.0),
        (2, 1.0),
        (2, 1.0),
        (3, 1.0),
        (3, 2.0),
        (4, None),
        (4, None),
        *unnamed,
    ]
    assert_rows(
        deduplicate_rows(make_df(spark, rows, "id int, x double"), "id"),
        list(set(rows)),
    )


def test_training_window_does_not_shuffle_unique_payments(spark):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()

    def list_shuffle_files():
        return {
            path
            for root in disk_manager.localDirsString()
            for path in Path(root).rglob("shuffle*.data")
        }

    df = spark.range(20_100).selectExpr(
        "id % 20000 AS txn_id",
        "timestamp_ntz'2024-03-01' AS event_ts",
        "0 AS target",
        *(f"sin(txn_id + {i} / 30D) AS v{i}" for i in range(30)),
    )
    files_before = list_shuffle_files()
    window_df = training_window(df, date(2024, 3, 1))
    assert len(window_df.toArrow()) == 20_000
    shuffle_bytes = sum(
        path.stat().st_size
        for path in list_shuffle_files() - files_before
        if path.exists()
    )
    assert shuffle_bytes < 20_000 * 30 * 8 / 5
