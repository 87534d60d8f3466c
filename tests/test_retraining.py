"""Jobs that retrain the match models give what their parts give one by one."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from setpoint.operators import features as feat
from setpoint.operators import serving as srv
from setpoint.operators.ingest import flatten_players, typed_box_lines
from setpoint.operators.pairing import GAME_KEY
from setpoint.operators.teams import team_game_totals
from setpoint.plans import daily, ingest, models, serving
from setpoint.plans.common import table

DAY = "2026-02-15"


def test_both_models_equal_the_single_fits(spark, sf01):
    got = {r.feature: r for r in models.fit_match_models(spark, sf01).collect()}
    alpha = next(r.alpha for r in models.alpha_selection(spark, sf01).collect() if r.chosen)
    for single in (models.standardize_features(spark, sf01), models.win_model_fit(spark, sf01),
                   models.margin_model_fit(spark, sf01, alpha)):
        for r in single.collect():
            for name, value in r.asDict().items():
                if name != "n":
                    assert got[r.feature][name] == (pytest.approx(value) if isinstance(value, float) else value)
    assert {r.alpha for r in got.values()} == {alpha}


def forecast(model, values):
    """Probability and margin of one fixture, by the model's definition."""
    scaled = [(v - m) / s for v, m, s in zip(values, model.means, model.scales)]
    z = model.win_intercept + sum(w * x for w, x in zip(model.win_weights, scaled))
    return 1 / (1 + math.exp(-z)), model.margin_intercept + sum(w * x for w, x in zip(model.margin_weights, scaled))


def differences(home, away):
    """The six match features from two team states."""
    return [home.elo - away.elo, home.attack_rate - away.attack_rate, home.bs - away.bs, home.ss - away.ss,
            home.receive_rate - away.receive_rate, away.err - home.err]


def check(rows, state, model, extra=lambda home, away: []):
    assert sum(r.status == "ok" for r in rows) > 0
    for r in rows:
        home, away = state.get((r.pool_id, r.home_team)), state.get((r.pool_id, r.away_team))
        assert (r.status == "ok") == (home is not None and away is not None)
        if r.status != "ok":
            assert (r.prob_home, r.winner) == (None, None)
            continue
        p, margin = forecast(model, differences(home, away) + extra(home, away))
        assert r.prob_home == pytest.approx(p) and r.pred_diff == pytest.approx(margin)
        assert r.winner == (r.home_team if p > 0.5 else r.away_team) and r.p_win == pytest.approx(max(p, 1 - p))


def test_the_daily_run_uses_fresh_games_and_new_models(spark, sf01):
    lines = typed_box_lines(table(spark, sf01, "box_lines")).unionByName(
        flatten_players(ingest.game_ingest_batch(spark, sf01))).where(F.col("game_date") < DAY)
    totals = team_game_totals(lines, table(spark, sf01, "team_aliases"))
    model = models.fit_models(models.training_rows(feat.training_features(totals), spark))
    state = {(r.pool_id, r.team_std): r for r in srv.team_state(totals).collect()}
    check(daily.daily_forecast_run(spark, sf01, DAY).collect(), state, model)


def test_the_rest_model_knows_rest_days(spark, sf01):
    totals = serving.serving_totals(spark, sf01, DAY)
    rated = feat.rated_games(totals)
    rest = feat.rest_days(rated.select(*GAME_KEY, "home_team", "away_team")).select(*GAME_KEY, "diff_rest")
    rows = models.training_rows(feat.training_features(totals).join(rest, GAME_KEY), spark, daily.REST_FEATURES)
    model = models.fit_models(rows, daily.REST_FEATURES)
    state = {(r.pool_id, r.team_std): r for r in srv.team_state(totals).collect()}

    def rested(team):
        return 4 if team.last_date is None else min((ingest.as_date(DAY) - team.last_date).days, 14)

    check(daily.rest_model_forecast(spark, sf01, DAY).collect(), state, model, lambda h, a: [rested(h) - rested(a)])


def test_the_full_feature_set_scores_like_the_held_out_backtest(spark, sf01):
    sets = {r.feature_set: r for r in models.feature_ablation(spark, sf01).collect()}
    refit = models.held_out_backtest(spark, sf01).where("model = 'refit'").first()
    every = sets["all"]
    assert (every.train_games, every.test_games, every.change) == (refit.train_games, refit.test_games, 0.0)
    assert every.log_loss == pytest.approx(refit.log_loss) and every.hit_rate == pytest.approx(refit.accuracy)
    assert set(sets) == {"all", "with_diff_rest", *[f"without_{f}" for f in models.FEATURES]}
    assert all(r.change == pytest.approx(r.log_loss - every.log_loss) for r in sets.values())
