"""Deterministic, hash-based random number generation.

Each value is a hash of a seed and a row key, so it is independent of row order and partitioning
and is stable across task retries. A seed may be any value with a stable string representation;
tuples such as ``(seed, "fold")`` give independent streams.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, ln, pmod, shiftrightunsigned, sqrt, xxhash64

from tamis.functions.columns import ColumnOrName

DEFAULT_SEED = 42


def random_bits(key: ColumnOrName, seed: object) -> Column:
    """Return 64 random bits per key as a signed integer."""
    return xxhash64(lit(str(seed)), key)


def uniform(key: ColumnOrName, seed: object) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    return (shiftrightunsigned(random_bits(key, seed), 12) + 0.5) / 2.0**52


def random_index(key: ColumnOrName, seed: object, size: int) -> Column:
    """Sample an integer uniformly from 0 to ``size - 1``, inclusive."""
    return pmod(random_bits(key, seed), lit(size)).cast("int")


def standard_normal(key: ColumnOrName, seed: object) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    u1 = uniform(key, (seed, "radius"))
    u2 = uniform(key, (seed, "angle"))
    return sqrt(-2 * ln(u1)) * cos(2 * math.pi * u2)
