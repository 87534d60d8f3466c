"""History features of fixtures on many days, and the models trained on them."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from setpoint.operators.history import METRICS, history_features
from setpoint.plans import legacy
from setpoint.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def games():
    """Made-up history rows: few teams and days, so that days, pairs and whole rows repeat."""
    rng = random.Random(2)
    rows = []
    for _ in range(120):
        home, away = rng.sample("ABCDE", 2)
        day = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 40))
        values = [rng.choice([None, 1.0, 2.0, 5.0]) for _ in range(12)]
        rows.append((rng.randint(1, 2), day, rng.randint(1, 3), home, away, rng.choice([None, -3.0, 0.0, 1.0, 3.0]), *values))
    return rows + rows[:5]


def nulls_low(values):
    return [(v is not None, v) for v in values]


def expected(rows, pool, day, home, away):
    """The features of one fixture by looking through all earlier rows."""
    earlier = [r for r in rows if r[0] == pool and r[1] < day]
    last = []
    for team in (home, away):
        own = [r for r in earlier if team in (r[3], r[4])]
        if not own:
            return (False,) + (None,) * 8
        r = max(own, key=lambda r: nulls_low(r[1:]))
        at = 0 if r[3] == team else 1
        last.append((r[1], [*r[6 + 5 * at:11 + 5 * at], r[16 + at]]))
    (home_day, h), (away_day, a) = last
    met = [r for r in earlier if {r[3], r[4]} == {home, away}]
    wins = sum((r[5] or 0) * (1 if r[3] == home else -1) > 0 for r in met)
    diffs = [None if x is None or y is None else x - y for x, y in zip(h, a)]
    return True, *diffs, (away_day - home_day).days, wins / len(met) if met else 0.5


def test_features_know_earlier_days_only(spark, games):
    asked = sorted({(r[0], r[1] + dt.timedelta(days=k), r[3], r[4]) for r in games for k in (0, 1, 60)}
                   | {(1, dt.date(2021, 1, 1), "A", "B"), (1, dt.date(2021, 3, 1), "A", "Z")})
    history = spark.createDataFrame(games, SCHEMAS["legacy_history"])
    fixtures = spark.createDataFrame(asked, "pool_id int, day date, home_team string, away_team string")
    columns = ["has_history", *[f"diff_{m}" for m in [*METRICS, "power", "rest"]], "h2h_rate"]
    got = {tuple(r)[:4]: tuple(r[c] for c in columns) for r in history_features(fixtures, history).collect()}
    assert got == {key: expected(games, *key) for key in asked}


def test_history_models_are_at_their_optimum(spark, sf01):
    history = legacy.table(spark, sf01, "legacy_history")
    rows = [r for r in legacy.history_model_fit(spark, sf01).orderBy("position").collect()]
    played = history.groupBy("pool_id", F.col("date").alias("day"), "game_num", "home_team", "away_team").agg(F.max("score_diff").alias("y"))
    data = history_features(played, history).dropna(subset=[*legacy.HISTORY_FEATURES, "y"]).select(*legacy.HISTORY_FEATURES, "y").toPandas()
    x, y = data[legacy.HISTORY_FEATURES].to_numpy(float), data["y"].to_numpy()
    assert [r.feature for r in rows] == legacy.HISTORY_FEATURES and {r.games for r in rows} == {len(y)}
    w, b = np.array([r.win_weight for r in rows]), rows[0].win_intercept
    wrong = 1 / (1 + np.exp(-(x @ w + b))) - (y > 0)
    assert np.abs(x.T @ wrong + w).max() < 1e-4 and abs(wrong.sum()) < 1e-5
    w, b = np.array([r.margin_weight for r in rows]), rows[0].margin_intercept
    error = x @ w + b - y
    assert np.abs(x.T @ error + w).max() < 1e-4 and abs(error.sum()) < 1e-5


def test_the_history_run_forecasts_with_its_own_models(spark, sf01):
    """Its forecasts equal the models fitted on the history of earlier lines, applied to the features."""
    day = dt.date(2025, 11, 20)
    busiest = legacy.table(spark, sf01, "fixture_store").where(F.col("gdate") <= F.lit(day)).agg(F.max("gdate")).first()[0]
    got = legacy.history_forecast_run(spark, sf01, busiest).collect()
    history = legacy.build_history(spark, sf01, before=busiest)
    assert history.agg(F.max("date")).first()[0] < busiest
    model, _ = legacy.fit_history_models(spark, history)
    assert got
    for r in got:
        features = [r[f] for f in legacy.HISTORY_FEATURES]
        if None in features:
            assert r.prob_home is None and r.winner is None and r.confidence is None
            continue
        p = 1 / (1 + np.exp(-(model.win_intercept + np.dot(model.win_weights, features))))
        assert r.prob_home == pytest.approx(p) and r.winner == (r.home_team if p > 0.5 else r.away_team)
