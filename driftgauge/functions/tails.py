"""Tail probabilities for the drift tests. They are evaluated on aggregated rows only."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    exp,
    lit,
    log,
    sequence,
    sqrt,
    transform,
    when,
)

from driftgauge.functions.values import as_column

# Smaller p-values are reported as 0.
MIN_P_VALUE = 1e-9

# Below this cutoff the Kolmogorov tail is 1 to double precision; above it 40 terms suffice.
_KOLMOGOROV_LOWER_CUTOFF = 0.15
_KOLMOGOROV_TERMS = 40
_STIRLING_SHIFT = 16


def kolmogorov_tail(scaled_gap: Column | str) -> Column:
    """Return the upper-tail probability of the Kolmogorov distribution (Smirnov, 1948)."""
    x = as_column(scaled_gap)
    series = aggregate(
        _descending_sequence(lit(_KOLMOGOROV_TERMS)),
        lit(0.0),
        lambda acc, k: exp(-2.0 * F.pow(k * x, 2)) - acc,
    )
    return _clamp_p_value(
        when(x < _KOLMOGOROV_LOWER_CUTOFF, 1.0).otherwise(2.0 * series)
    )


def chi_square_tail(statistic: Column | str, dof: Column | str) -> Column:
    """Return the chi-square upper-tail probability, or 1 for zero degrees of freedom.

    Evaluates the regularised incomplete gamma function with a power series left of the mode and a
    continued fraction right of it (Abramowitz and Stegun, 6.5.29 and 6.5.31).
    """
    x = as_column(statistic) / 2.0
    shape = as_column(dof) / 2.0
    indices = _descending_sequence((120 + 12 * sqrt(shape)).cast("int"))
    series = aggregate(indices, lit(1.0), lambda acc, k: 1.0 + acc * x / (shape + k))
    continued_fraction = aggregate(
        indices,
        lit(0.0),
        lambda acc, k: k * (k - shape) / (x - shape + 2.0 * k + 1.0 - acc),
    )
    prefactor = exp(shape * log(x) - x - _log_gamma(shape))
    return _clamp_p_value(
        when(x.isNull(), None)
        .when((shape == 0) | (x <= 0), 1.0)
        .when(x < shape + 1.0, 1.0 - prefactor * series / shape)
        .otherwise(prefactor / (x - shape + 1.0 - continued_fraction))
    )


def normal_tails(z: Column | str) -> Column:
    """Return the two-sided tail probability of the standard normal distribution."""
    return chi_square_tail(F.pow(z, 2), lit(1))


def _log_gamma(x: Column) -> Column:
    """Compute log-gamma by downward recurrence from Stirling's series at x + 16 (error < 1e-14)."""
    shifted = x + float(_STIRLING_SHIFT)
    square = shifted * shifted
    correction = (
        1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / square) / square) / square
    ) / shifted
    stirling = (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + correction
    )
    steps = _descending_sequence(lit(_STIRLING_SHIFT))
    return aggregate(steps, stirling, lambda acc, k: acc - log(x + k - 1.0))


def _descending_sequence(start: Column) -> Column:
    return sequence(start, lit(1), lit(-1))


def _clamp_p_value(p_value: Column) -> Column:
    """Clamp a p-value to the reported range. The one-element array avoids re-evaluating it."""
    return transform(
        array(p_value),
        lambda p: when(p < MIN_P_VALUE, 0.0).when(p > 1.0, 1.0).otherwise(p),
    )[0]
