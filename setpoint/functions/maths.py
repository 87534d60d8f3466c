"""Numeric column helpers shared by features, ratings, scoring and staking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from setpoint.functions.text import _col


def safe_rate(num: Column | str, den: Column | str) -> Column:
    """``num / den`` when the denominator is positive, else 0."""
    n, d = _col(num), _col(den)
    return F.when(d > 0, n / d).otherwise(F.lit(0.0))


def elo_expectation(home: Column | str, away: Column | str, scale: float = 400.0) -> Column:
    """Expected home score ``1 / (1 + 10^((away - home) / scale))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.pow(F.lit(10.0), (_col(away) - _col(home)) / F.lit(scale)))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def kelly_fraction(p: Column | str, odds: Column | str, fraction: float = 0.5) -> Column:
    """Fractional Kelly stake for win probability ``p`` at decimal ``odds``.

    With ``b = odds - 1`` the full stake is ``(b p - (1 - p)) / b``; it is scaled
    by ``fraction``, floored at 0, and 0 whenever the odds are 1 or below.
    """
    pc, oc = _col(p), _col(odds)
    b = oc - F.lit(1.0)
    raw = F.lit(fraction) * (b * pc - (F.lit(1.0) - pc)) / b
    return F.when(oc <= 1.0, F.lit(0.0)).otherwise(F.greatest(raw, F.lit(0.0)))


def bucket(c: Column | str, edges: Sequence[float]) -> Column:
    """Index of the right-closed bin ``(lo, hi]`` holding the value, else null."""
    x = _col(c)
    expr = None
    for i in range(len(edges) - 1):
        cond = (x > F.lit(float(edges[i]))) & (x <= F.lit(float(edges[i + 1])))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return expr


def bin_bounds(index: Column | str, edges: Sequence[float]) -> tuple[Column, Column]:
    """Lower and upper edge columns for a bin index produced by :func:`bucket`."""
    lo = F.element_at(F.array(*[F.lit(float(e)) for e in edges[:-1]]), _col(index) + 1)
    hi = F.element_at(F.array(*[F.lit(float(e)) for e in edges[1:]]), _col(index) + 1)
    return lo, hi
