"""Threshold checks for metrics. Values are compared unrounded, and nulls never trigger alerts."""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, struct, when

from driftgauge.config import Thresholds
from driftgauge.functions.values import as_column, null_as_false

OK = "OK"
WARNING = "WARNING"
CRITICAL = "CRITICAL"


class SeverityBand(NamedTuple):
    """One level of the escalation scale, with ``start`` as its inclusive lower bound."""

    start: float
    severity: str
    action: str


# The four-band escalation scale for PSI, in increasing order of severity.
ESCALATION_SCALE = (
    SeverityBand(-math.inf, "Stable", "Nothing to do."),
    SeverityBand(0.10, "Warning", "Investigate, and check this model more often."),
    SeverityBand(
        0.20, "Significant", "Escalate to the model owner and trace the cause."
    ),
    SeverityBand(0.25, "Critical", "Retrain, and tell those who depend on the model."),
)


def is_drifted(psi: Column | str, limits: Thresholds = Thresholds()) -> Column:
    """Check whether a feature has drifted: its PSI is strictly above the warning threshold."""
    return null_as_false(as_column(psi) > limits.psi_warning)


def is_drift_alert(psi: Column | str, limits: Thresholds = Thresholds()) -> Column:
    """Check whether PSI is at or above the warning threshold, which triggers an alert."""
    return null_as_false(as_column(psi) >= limits.psi_warning)


def is_critical_drift(psi: Column | str, limits: Thresholds = Thresholds()) -> Column:
    """Check whether PSI is at or above the critical threshold."""
    return null_as_false(as_column(psi) >= limits.psi_critical)


def is_f1_below_threshold(
    f1: Column | str, limits: Thresholds = Thresholds()
) -> Column:
    """Check whether F1 is strictly below its threshold."""
    return null_as_false(as_column(f1) < limits.f1_floor)


def psi_status(psi: Column | str, limits: Thresholds = Thresholds()) -> Column:
    """Return OK, WARNING or CRITICAL based on PSI alone."""
    is_critical = is_critical_drift(psi, limits)
    return (
        when(is_critical, CRITICAL)
        .when(is_drift_alert(psi, limits), WARNING)
        .otherwise(OK)
    )


def alert_status(
    max_psi: Column | str = "max_psi",
    f1: Column | str = "f1",
    limits: Thresholds = Thresholds(),
) -> Column:
    """Return a batch's highest alert severity, or OK. F1 below its threshold is always critical."""
    return when(is_f1_below_threshold(f1, limits), CRITICAL).otherwise(
        psi_status(max_psi, limits)
    )


def severity_band(
    psi: Column | str, bands: Sequence[SeverityBand] = ESCALATION_SCALE
) -> Column:
    """Return the ``severity`` and ``action`` of the highest matching band; null if PSI is null."""
    band_matches = [
        when(
            as_column(psi) >= band.start,
            struct(
                lit(band.severity).alias("severity"), lit(band.action).alias("action")
            ),
        )
        for band in sorted(bands, reverse=True)
    ]
    return coalesce(*band_matches)
