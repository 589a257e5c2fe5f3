"""Shared fixtures for the local Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from driftgauge.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from driftgauge.plans.tables import Tables
from driftgauge.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """Provide the realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.01.")
    return Tables(spark, str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"))


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """Provide small tables that cover edge cases."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return Tables(spark, str(data_dir))


@pytest.fixture
def tiny_groups(spark):
    """Treat groups of over 20 rows as skewed so that small tables exercise skew handling."""
    spark.conf.set(GROUP_LIMIT_SETTING, "20")
    yield
    spark.conf.unset(GROUP_LIMIT_SETTING)


@pytest.fixture
def no_broadcast(spark):
    """Set the broadcast limit to zero so that every broadcast size check fails."""
    spark.conf.set(BROADCAST_LIMIT_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_LIMIT_SETTING)
