"""Random numbers derived from row keys, stable across partitioning, row order and task retries."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

_MANTISSA_BITS = 52


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic, uniformly distributed 64-bit hash of the seed and keys."""
    return xxhash64(lit(seed), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform sample from the open interval (0, 1)."""
    bits = shiftrightunsigned(seeded_hash(seed, *keys), 64 - _MANTISSA_BITS)
    return (bits + 0.5) / float(2**_MANTISSA_BITS)


def standard_normal(seed: int, *keys: Column | str) -> Column:
    """Return a standard normal sample using the Box-Muller transform (1958)."""
    radius = sqrt(-2.0 * log(uniform(seed, lit(0), *keys)))
    return radius * cos(2 * math.pi * uniform(seed, lit(1), *keys))
