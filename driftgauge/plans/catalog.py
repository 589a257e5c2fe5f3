"""Registry of predefined queries for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftgauge.plans import (
    alerts,
    approximate,
    baseline,
    drift,
    drift_tests,
    history,
    intake,
    monitoring,
    quality,
    scoring,
    streams,
    training,
)

_QUERY_MODULES = (
    intake,
    baseline,
    drift,
    drift_tests,
    quality,
    monitoring,
    history,
    alerts,
    scoring,
    training,
    approximate,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
