"""Seeded, partition-independent randomness.

Every random draw is a pure function of ``(seed, key columns)`` through
``xxhash64``, so results do not depend on partitioning, retries or row order,
and a lost executor recomputes exactly the same values.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.functions.columns import col

_TWO_53 = float(2 ** 53)


def uniform(seed: int, *keys: str | Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of ``xxhash64(seed, keys...)``."""
    h = F.xxhash64(F.lit(int(seed)).cast("bigint"), *[col(k) for k in keys])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_53)


def poisson_cdf(mean: float, k: int) -> float:
    """``P(X <= k)`` for ``X ~ Poisson(mean)``."""
    term = math.exp(-mean)
    total = term
    for i in range(1, k + 1):
        term *= mean / i
        total += term
    return total


def poisson(u: Column, mean: float = 1.0, max_count: int = 20) -> Column:
    """Inverse-CDF transform of a uniform draw into a Poisson(``mean``) count.

    The ladder of ``when`` branches stops at ``max_count``; with mean 1 the
    chance of a larger count is below 1e-19.
    """
    expr = F.lit(max_count)
    for k in range(max_count - 1, -1, -1):
        expr = F.when(u < F.lit(poisson_cdf(mean, k)), F.lit(k)).otherwise(expr)
    return expr.cast("int")
