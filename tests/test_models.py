"""Model fits checked by their optimality conditions and against NumPy; reports against pandas."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from setpoint.operators.backtest import CLOSE_GAME_CANDIDATES, PROBABILITY_CANDIDATES, SHUTOUT_CANDIDATES
from setpoint.operators.features import FEATURES
from setpoint.plans import backtests, matches, models


@pytest.fixture(scope="module")
def scaled_xy(spark, sf01):
    rows = matches.training_features(spark, sf01).toPandas()
    x = rows[FEATURES].to_numpy(float)
    mean, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    return (x - mean) / sd, rows["point_diff"].to_numpy(float), rows["result_win"].to_numpy(float)


def test_scaling_uses_population_deviation(spark, sf01):
    rows = matches.training_features(spark, sf01).toPandas()
    got = models.standardize_features(spark, sf01).orderBy("position").toPandas()
    assert list(got["feature"]) == FEATURES
    np.testing.assert_allclose(got["mean"], rows[FEATURES].mean().to_numpy(), rtol=1e-9)
    np.testing.assert_allclose(got["scale"], rows[FEATURES].std(ddof=0).to_numpy(), rtol=1e-9)


def test_nonnegative_ridge_meets_kkt(spark, sf01, scaled_xy):
    x, y, _ = scaled_xy
    alpha = 1.0
    got = models.margin_model_fit(spark, sf01, alpha).orderBy("position").toPandas()
    w, b = got["margin_weight"].to_numpy(), got["margin_intercept"].iloc[0]
    grad = -2 * x.T @ (y - x @ w - b) + 2 * alpha * w
    assert np.all(w >= -1e-12)
    assert np.all(np.abs(grad[w > 1e-9]) < 1e-6 * max(1.0, np.abs(grad).max()))
    assert np.all(grad[w <= 1e-9] > -1e-6)
    assert abs(np.sum(y - x @ w - b)) < 1e-6 * len(y)


def test_logistic_gradient_vanishes(spark, sf01, scaled_xy):
    x, _, y = scaled_xy
    got = models.win_model_fit(spark, sf01).orderBy("position").toPandas()
    w, b = got["win_weight"].to_numpy(), got["win_intercept"].iloc[0]
    p = 1 / (1 + np.exp(-(x @ w + b)))
    assert np.abs(w + x.T @ (p - y)).max() < 1e-6
    assert abs(np.sum(p - y)) < 1e-6


def _best_f1(df, candidates, predict, actual, default):
    best_t, best_f1 = default, 0.0
    for t in candidates:
        pred = predict(df, t)
        tp, fp, fn = (pred & actual).sum(), (pred & ~actual).sum(), (~pred & actual).sum()
        d = 2 * tp + fp + fn
        f1 = 2 * tp / d if d else 0.0
        if f1 > best_f1 + 1e-15:
            best_t, best_f1 = t, f1
    return best_t, best_f1


def test_reports_match_pandas(spark, sf01):
    s = backtests.backtest_scored(spark, sf01).toPandas()
    fav = s[(s.prob_home > 0.5) & (s.division != "Unknown")]
    got = {r["division"]: (r["cutoff"], r["f1"]) for r in backtests.probability_cutoff(spark, sf01).collect()}
    for div, g in fav.groupby("division"):
        t, f1 = _best_f1(g, PROBABILITY_CANDIDATES, lambda d, t: d.prob_home >= t, g.result_win == 1, 0.5)
        assert got[div][0] == pytest.approx(t) and got[div][1] == pytest.approx(f1)
    pos = s[s.pred_diff > 0]
    t, f1 = _best_f1(pos, SHUTOUT_CANDIDATES, lambda d, t: d.pred_diff >= t, pos.real_set_diff == 3, 0)
    r = backtests.shutout_cutoff(spark, sf01).first()
    assert (r["cutoff"], r["games"]) == (t, len(pos)) and r["f1"] == pytest.approx(f1)
    t, f1 = _best_f1(pos, CLOSE_GAME_CANDIDATES, lambda d, t: d.pred_diff <= t, pos.real_set_diff == 1, 0)
    r = backtests.close_game_cutoff(spark, sf01).first()
    assert r["cutoff"] == t and r["f1"] == pytest.approx(f1)
    cal = backtests.probability_calibration(spark, sf01).toPandas()
    fav = fav.assign(bin=pd.cut(fav.prob_home, [0.5, 0.55, 0.6, 0.65, 0.7, 1.0], right=True))
    expected = fav.groupby(["division", "bin"], observed=True).result_win.agg(["count", "mean"]).reset_index()
    assert len(cal) == len(expected)
    for _, e in expected.iterrows():
        row = cal[(cal.division == e.division) & np.isclose(cal.bin_lo, e.bin.left)].iloc[0]
        assert row.games == e["count"] and row.win_pct == pytest.approx(100 * e["mean"])


def test_scoring_matches_numpy(spark, sf01):
    coefs = spark.read.parquet(f"{sf01}/model_coefs.parquet").where(F.col("model") == "current").toPandas()
    coefs = coefs.drop_duplicates("feature").set_index("feature").loc[FEATURES]
    rows = matches.training_features(spark, sf01).toPandas()
    z = (rows[FEATURES].to_numpy() - coefs["mean"].to_numpy()) / coefs["scale"].to_numpy()
    prob = 1 / (1 + np.exp(-(coefs["win_intercept"].iloc[0] + z @ coefs["win_weight"].to_numpy())))
    got = backtests.score_matchups(spark, sf01).toPandas()
    merged = rows.assign(expect=prob).merge(got, on=["pool_id", "game_date", "game_num"])
    assert len(merged) == len(rows)
    np.testing.assert_allclose(merged["prob_home"], merged["expect"], rtol=1e-12)


def test_calibration_by_season_matches_pandas(spark, sf01):
    s = backtests.backtest_scored(spark, sf01).toPandas()
    fav = s[(s.prob_home > 0.5) & (s.division != "Unknown")].copy()
    day = pd.to_datetime(fav.game_date)
    fav["season_code"] = (day.dt.year - (day.dt.month < 8) - 2003).map(lambda y: f"{y:03d}")
    fav["bin"] = pd.cut(fav.prob_home, [0.5, 0.55, 0.6, 0.65, 0.7, 1.0], right=True)
    expected = fav.groupby(["season_code", "division", "bin"], observed=True).result_win.agg(
        ["count", "mean"]).reset_index()
    got = backtests.calibration_by_season(spark, sf01).toPandas()
    assert len(got) == len(expected) and got.season_code.nunique() > 1
    for _, e in expected.iterrows():
        row = got[(got.season_code == e.season_code) & (got.division == e.division)
                  & np.isclose(got.bin_lo, e.bin.left)].iloc[0]
        assert row.games == e["count"] and row.win_pct == pytest.approx(100 * e["mean"])



def test_held_out_backtest_matches_pandas(spark, sf01):
    cutoff = "2023-08-01"
    scores = models.held_out_scores(spark, sf01, cutoff).toPandas()
    report = {r["model"]: r for r in models.held_out_backtest(spark, sf01, cutoff).collect()}
    rows = matches.training_features(spark, sf01).toPandas()
    later = rows[rows.game_date >= dt.date(2023, 8, 1)]
    assert set(report) == {"refit", "stored"}
    for name, g in scores.groupby("model"):
        r = report[name]
        assert len(g) == len(later) == r["test_games"]
        assert r["train_games"] == len(rows) - len(later)
        assert (g.game_date >= dt.date(2023, 8, 1)).all()
        p = g.prob_home.clip(1e-15, 1 - 1e-15)
        y = g.result_win
        err = g.pred_diff - g.point_diff
        assert r["accuracy"] == pytest.approx(((g.prob_home > 0.5) == (y == 1)).mean())
        assert r["brier"] == pytest.approx(((g.prob_home - y) ** 2).mean())
        assert r["log_loss"] == pytest.approx(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean())
        assert r["margin_mae"] == pytest.approx(err.abs().mean())
        assert r["margin_rmse"] == pytest.approx(np.sqrt((err ** 2).mean()))


def test_guidance_outcomes_match_pandas(spark, sf01):
    s = backtests.backtest_scored(spark, sf01).toPandas()
    home = s.prob_home > 0.5
    p_win = np.where(home, s.prob_home, 1 - s.prob_home)
    m = s.pred_diff.abs()
    men = s.division == "Male"
    band = np.select(
        [men & (p_win < 0.65), men & (m >= 10), men & (m >= 7), men,
         m >= 10, m >= 5],
        ["3:2|very high", "3:0|low", "3:1|medium", "3:2|high", "3:0|very low", "3:0 or 3:1|low"],
        "3:2|medium",
    )
    margin = np.where(home, s.real_set_diff, -s.real_set_diff)
    frame = s.assign(band=band, margin=margin)
    got = {(r["division"], f"{r['expected_score']}|{r['risk']}"): r
           for r in backtests.guidance_outcomes(spark, sf01).collect()}
    groups = frame.groupby(["division", "band"])
    assert len(got) == groups.ngroups
    for (division, b), g in groups:
        r = got[(division, b)]
        assert r["games"] == len(g)
        assert r["favourite_win_pct"] == pytest.approx(100 * (g.margin > 0).mean())
        assert r["upset_pct"] == pytest.approx(100 * (g.margin < 0).mean())
        assert r["minus_1_5_pct"] == pytest.approx(100 * (g.margin >= 2).mean())
        assert r["minus_2_5_pct"] == pytest.approx(100 * (g.margin >= 3).mean())
        assert r["plus_1_5_pct"] == pytest.approx(100 * (g.margin <= 1).mean())
        assert r["five_set_pct"] == pytest.approx(100 * g.is_full_set.fillna(False).astype(bool).mean())
