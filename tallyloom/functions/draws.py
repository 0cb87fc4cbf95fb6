"""Deterministic pseudorandom values derived from a seed and each row's keys.

Unlike ``rand``, they return the same value regardless of row order, partitioning or
task retries.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import cos, lit, log, shiftrightunsigned, sqrt, xxhash64

from tallyloom.functions.text import ColumnOrName


def uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Return a uniform value in the open interval (0, 1), using the top 52 bits of a hash."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / 2.0**52


def normal(seed: int, *keys: ColumnOrName) -> Column:
    """Return a standard normal value, using the Box-Muller transform."""
    radius, angle = (uniform(seed, *keys, lit(salt)) for salt in ("radius", "angle"))
    return sqrt(-2 * log(radius)) * cos(2 * math.pi * angle)
