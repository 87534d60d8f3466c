"""Set-score parsing: ``"3:1"`` is home sets first, away sets second."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from setpoint.functions.text import INTEGER_PATTERN, _col, strip_space


def _parts(score: Column) -> Column:
    return F.transform(F.split(score, ":"), strip_space)


def parse_score(score: Column | str) -> Column:
    """Parse a set score into a struct.

    Fields: ``valid`` (at least two parts, every part an integer), ``home_sets``,
    ``away_sets``, ``set_diff``, ``total_sets``, ``five_sets`` (null unless valid),
    and ``home_win`` / ``away_win`` flags that are 0 for ties and invalid text.
    """
    s = _col(score)
    parts = _parts(s)
    valid = F.coalesce(
        (F.size(parts) >= 2) & F.forall(parts, lambda p: p.rlike(INTEGER_PATTERN)),
        F.lit(False),
    )
    home = F.when(valid, F.get(parts, 0).try_cast("int"))
    away = F.when(valid, F.get(parts, 1).try_cast("int"))
    total = home + away
    return F.struct(
        valid.alias("valid"),
        home.alias("home_sets"),
        away.alias("away_sets"),
        (home - away).alias("set_diff"),
        total.alias("total_sets"),
        (total == 5).alias("five_sets"),
        F.when(valid & (home > away), 1).otherwise(0).alias("home_win"),
        F.when(valid & (away > home), 1).otherwise(0).alias("away_win"),
    )


def is_decided(score: Column | str) -> Column:
    """True when exactly one side has won three sets; false for null and unreadable text."""
    p = parse_score(score)
    return F.coalesce((p["home_sets"] == 3) != (p["away_sets"] == 3), F.lit(False))


def is_finished(score: Column | str) -> Column:
    """A score counts as finished when it holds any digit 1, 2 or 3.

    A game in progress such as ``1:0`` therefore counts; null, blank and ``0:0``
    do not.
    """
    return F.coalesce(_col(score).rlike("[1-3]"), F.lit(False))


def side_won(score: Column | str, is_home: Column | str) -> Column:
    """1 when the given side won more sets, else 0 (ties and invalid text too)."""
    p = parse_score(score)
    return F.when(_col(is_home), p["home_win"]).otherwise(p["away_win"])
