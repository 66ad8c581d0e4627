"""Quotas and repeatable, partition-independent sampling.

``DataFrame.sample`` returns an inexact count and ``rand()`` depends on the
partitioning. Draws here are derived from a 64-bit hash of the seed and the
row key, so they are identical however the data is split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform(seed: int, *parts: Column | str) -> Column:
    """A repeatable draw in [0, 1) determined by the seed and the given columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(p) if isinstance(p, str) else p for p in parts])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(float(1 << 53))


def normal(seed: int, mean: float, stddev: float, *parts: Column | str) -> Column:
    """A repeatable normal draw (Box-Muller over two independent uniforms)."""
    u1 = uniform(seed, F.lit("u1"), *parts)
    u2 = uniform(seed, F.lit("u2"), *parts)
    z = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(stddev) * z


def take_quota(df: DataFrame, order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows in the given order (a top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(count)


def seeded_sample(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Exactly ``min(n, rows)`` rows without replacement, repeatable for the seed.

    Ordering by a keyed hash is a uniform random permutation; the top ``n`` of
    it is a uniform sample, computed as a per-partition top-k and a merge.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), F.col(key)), F.col(key)).limit(n)
