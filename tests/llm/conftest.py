"""Config overrides that make small tables exercise the large-table code paths."""

import pytest

from driftgauge.llm.lots import BUCKET_BYTES_SETTING


@pytest.fixture
def small_lots(spark):
    """Lower the bucket size so that even a small corpus is split into a few dozen buckets."""
    spark.conf.set(BUCKET_BYTES_SETTING, "20000")
    yield
    spark.conf.unset(BUCKET_BYTES_SETTING)
