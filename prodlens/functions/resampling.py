"""Reproducible resampling weights from hashes (Poisson bootstrap)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from prodlens.functions.hashing import unit_hash

# Cumulative Poisson(1) probabilities P(K <= k) for k = 0, 1, ...; a uniform
# u = (h + 0.5) / 2^32 maps to the smallest k with P(K <= k) >= u.
_POISSON1_CDF = []
_acc = 0.0
for _k in range(20):
    _acc += math.exp(-1.0) / math.factorial(_k)
    _POISSON1_CDF.append(_acc)


def uniform_from_hash(unit, salt) -> Column:
    """A uniform number in (0, 1) from the unit's salted hash."""
    return (unit_hash(unit, salt).cast("double") + 0.5) / float(2 ** 32)


def poisson_from_uniform(u) -> Column:
    """Poisson(1) draw by inverting the CDF at uniform ``u``.

    ``u`` should be a column computed in an earlier projection, so the hash
    behind it is evaluated once per row rather than once per comparison.
    """
    u = F.col(u) if isinstance(u, str) else u
    expr = None
    for k, c in enumerate(_POISSON1_CDF):
        cond = u <= F.lit(c)
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    return expr.otherwise(F.lit(len(_POISSON1_CDF))).cast("int")


def poisson_weight(unit, salt) -> Column:
    """Poisson(1) weight of ``unit`` for replicate ``salt`` (a JVM expression)."""
    return poisson_from_uniform(uniform_from_hash(unit, salt))
