"""Preference rating of a (user, item) pair from its action counts."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from adflow.config import ACTIONS, RATING_CAP, RATING_WEIGHTS


def _common_scale(weights: tuple[float, ...], limit: int = 1000) -> int | None:
    """Smallest integer s <= limit with every weight * s integral, else None."""
    fractions = [Fraction(str(w)).limit_denominator(limit) for w in weights]
    if any(abs(float(f) - w) > 1e-12 for f, w in zip(fractions, weights)):
        return None
    scale = 1
    for f in fractions:
        scale = scale * f.denominator // math.gcd(scale, f.denominator)
    return scale if scale <= limit else None


def rating(
    counts: tuple[Column | str, ...] = ACTIONS,
    weights: tuple[float, ...] = RATING_WEIGHTS,
    cap: int = RATING_CAP,
) -> Column:
    """Weighted sum of action counts, each capped separately, nulls as zero.

    With the default weights the rating is 0.2*pv + 0.4*fav + 0.6*cart + buy,
    every count capped at 20, so it lies in [0, 44].  When the weights are
    decimal fractions the sum is formed in integers and divided once, which
    gives the correctly rounded double of the exact decimal result.
    """
    capped = [F.least(F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit(0)), F.lit(cap)) for c in counts]
    scale = _common_scale(weights)
    if scale is not None:
        total = None
        for value, w in zip(capped, weights):
            term = value * F.lit(int(round(w * scale)))
            total = term if total is None else total + term
        return (total.cast("double") / F.lit(float(scale))).alias("rating")
    total = None
    for value, w in zip(capped, weights):
        term = value.cast("double") * F.lit(float(w))
        total = term if total is None else total + term
    return total.alias("rating")
