"""Thresholds with the best F1 against trying each one, values exactly on a threshold included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from setpoint.operators.backtest import f1_sweep


@pytest.mark.parametrize("above", [True, False])
def test_best_cutoff_equals_trying_each(spark, above):
    rng = random.Random(1)
    rows = [(g, rng.choice([rng.random(), rng.randint(0, 10) / 10]), rng.random() < 0.4) for g in "abcd" for _ in range(40)]
    rows += [("none", 0.5, False), ("edge", 0.3, True), ("edge", 0.29, not above), ("unknown", 0.3, None)]
    candidates = [i / 10 for i in range(1, 10)]
    expected = {}
    for group in {r[0] for r in rows}:
        own = [r for r in rows if r[0] == group]
        best = (0.0, None)
        for t in candidates:
            hits = [bool(y) for _, x, y in own if (x >= t if above else x <= t)]
            total = len(hits) + sum(bool(r[2]) for r in own)
            f1 = 2 * sum(hits) / total if total else 0.0
            if f1 > best[0]:
                best = f1, t
        expected[group] = len(own), best[1], best[0] or None
    got = f1_sweep(spark.createDataFrame(rows, "g string, x double, y boolean"), "x", candidates, F.col("y"), above, by=["g"])
    assert {r.g: (r.games, r.cutoff, r.f1) for r in got.collect()} == expected


def test_no_rows_give_no_cutoff(spark):
    rows = spark.createDataFrame([], "x double, y boolean")
    assert f1_sweep(rows, "x", [0.5], F.col("y")).count() == 0
