"""Deterministic random draws derived from a seed and a row key.

``rand()`` and ``randn()`` depend on partitioning, so a task retry or repartitioned input could
change the result. Hashing the key avoids this.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 52


def uniform_draw(seed: int, *key_cols: Column | str) -> Column:
    """A uniform draw strictly between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 64 - _FRACTION_BITS)
    return (bits + 0.5) / float(2**_FRACTION_BITS)


def normal_draw(seed: int, *key_cols: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform (1958)."""
    radius = F.sqrt(-2 * F.log(uniform_draw(seed, F.lit("radius"), *key_cols)))
    return radius * F.cos(math.tau * uniform_draw(seed, F.lit("angle"), *key_cols))
