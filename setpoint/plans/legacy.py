"""Jobs that forecast fixtures from the per-game history, train its models and backtest them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.functions.maths import kelly_fraction
from setpoint.functions.scores import is_decided, parse_score
from setpoint.operators import backtest as bt
from setpoint.operators import fitting as fit
from setpoint.operators import history as hist
from setpoint.operators.market import best_prices
from setpoint.operators.names import standardize_columns
from setpoint.operators.scoring import LinearModel, load_linear_model, margin_prediction, win_probability
from setpoint.operators.serving import day_fixtures
from setpoint.plans.common import DEFAULT_AS_OF, as_date, table
from setpoint.plans.models import model_records
from setpoint.plans.seasons import build_history
from setpoint.sources.model_store import save_model_table
from setpoint.sources.workspace import write_and_reload

KEY = hist.FIXTURE_KEY


def _fixtures(spark: SparkSession, folder: str, as_of) -> DataFrame:
    return day_fixtures(table(spark, folder, "fixture_store"), as_date(as_of))


def team_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """The history unpivoted into one row per team and game."""
    return hist.team_appearances(table(spark, folder, "legacy_history"))


def _latest(spark: SparkSession, folder: str, as_of) -> DataFrame:
    d = as_date(as_of)
    return hist.latest_before(_fixtures(spark, folder, d), table(spark, folder, "legacy_history"), d)


def latest_history_before(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each fixture's teams' latest history rows before the day, differenced."""
    return _latest(spark, folder, as_of)


def head_to_head_rate(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of earlier meetings won by each fixture's home team."""
    d = as_date(as_of)
    return hist.head_to_head(_fixtures(spark, folder, d), table(spark, folder, "legacy_history"), d)


def _with_idle(spark: SparkSession, folder: str, as_of) -> DataFrame:
    d = as_date(as_of)
    return _latest(spark, folder, d).where("has_history").withColumns({
        "home_idle": hist.idle_days(F.col("home_last_date"), d),
        "away_idle": hist.idle_days(F.col("away_last_date"), d),
    }).withColumn("diff_rest", F.col("home_idle") - F.col("away_idle"))


def idle_days_diff(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Both teams' idle days since their last history game, and the difference."""
    return _with_idle(spark, folder, as_of).select(*KEY, "home_idle", "away_idle", "diff_rest")


def metric_edges(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Which side leads on each history metric, rest and lineup power."""
    x = _with_idle(spark, folder, as_of)
    metrics = [*hist.METRICS, "rest", "power"]
    long = x.select(*KEY, F.inline(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"diff_{m}").cast("double").alias("diff")) for m in metrics
    ])))
    home_leads = F.when(F.col("metric") == "err", F.col("diff") < 0).otherwise(F.col("diff") > 0)
    return long.withColumn("edge", F.when(F.coalesce(home_leads, F.lit(False)), "home").otherwise("away"))


HISTORY_FEATURES = ["diff_att", "diff_recv", "diff_blk", "diff_srv", "diff_err", "diff_rest",
                    "diff_power", "h2h_rate"]


def forecast_from_history(games: DataFrame, model: LinearModel) -> DataFrame:
    """Score games with history features; where one is null, so are all forecast columns."""
    x = games.withColumns({
        "prob_home": win_probability(model, scaled=False),
        "pred_sets": margin_prediction(model, scaled=False),
    })
    known = F.col("prob_home").isNotNull()
    home = F.col("prob_home") > 0.5
    x = x.withColumns({
        "winner_is_home": F.when(known, home),
        "winner": F.when(known, F.when(home, F.col("home_team")).otherwise(F.col("away_team"))),
        "p_win": F.when(known, F.when(home, F.col("prob_home")).otherwise(F.lit(1.0) - F.col("prob_home"))),
    })
    x = x.withColumn("conflict", bt.model_conflict(F.col("winner_is_home"), F.col("pred_sets")))
    conf, handicap = hist.confidence(F.col("p_win"), F.col("pred_sets"), F.col("conflict"))
    return x.withColumns({"confidence": F.when(known, conf), "handicap": F.when(known, handicap)})


def history_forecasts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    d = as_date(as_of)
    h2h = hist.head_to_head(_fixtures(spark, folder, d), table(spark, folder, "legacy_history"), d)
    x = _with_idle(spark, folder, d).join(h2h.select(*KEY, "h2h_rate"), KEY, "left")
    return forecast_from_history(x, load_linear_model(table(spark, folder, "model_coefs"), "legacy"))


def history_slate(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The day's fixtures forecast from history features with the legacy model."""
    return history_forecasts(spark, folder, as_of).select(
        *KEY, "home_team", "away_team", "prob_home", "pred_sets", "winner", "p_win", "conflict",
        "confidence", "handicap",
    )


def history_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored fixture, forecast from the history before its own day, beside its result.

    A fixture stored for several days is forecast for each.
    """
    fixtures = table(spark, folder, "fixture_store").groupBy(
        "pool_id", F.col("seasonCode").alias("season_code"), "gnum", F.col("gdate").alias("day"),
    ).agg(F.max(F.struct("hname", "aname")).alias("names"), F.max(F.when(is_decided("score"), F.col("score"))).alias("score"))
    games = fixtures.select(*KEY, "day", F.col("names.hname").alias("home_team"), F.col("names.aname").alias("away_team"),
                            parse_score("score")["set_diff"].alias("real_set_diff"))
    x = forecast_from_history(hist.history_features(games, table(spark, folder, "legacy_history")),
                              load_linear_model(table(spark, folder, "model_coefs"), "legacy"))
    return x.select(
        *KEY, F.col("day").alias("gdate"), "home_team", "away_team", "has_history", "diff_rest", "h2h_rate",
        "prob_home", "pred_sets", "winner", "p_win", "conflict", "real_set_diff",
        (F.col("winner_is_home") == (F.col("real_set_diff") > 0)).alias("correct"))


def fit_history_models(spark: SparkSession, history: DataFrame) -> tuple[LinearModel, int]:
    """Both models of the history forecasts, and the number of games that they were fitted on.

    A game teaches what the history of earlier days said about it. Games without a
    result, or with a feature missing, are left out.
    """
    games = history.groupBy("pool_id", F.col("date").alias("day"), "game_num", "home_team", "away_team").agg(
        F.max("score_diff").alias("score_diff")).where("score_diff is not null")
    rows = hist.history_features(games, history).dropna(subset=HISTORY_FEATURES).select(
        *[F.col(f).cast("double").alias(f) for f in HISTORY_FEATURES], "score_diff",
        (F.col("score_diff") > 0).cast("int").alias("won"))
    rows = write_and_reload(rows, spark, "history_training_rows")
    moments = fit.total_moments(rows, HISTORY_FEATURES, "score_diff")
    if not moments.n:
        raise ValueError("no games with history to fit the models on")
    margin_weights, margin_intercept = fit.ridge(moments, alpha=1.0)
    win_weights, win_intercept = fit.logistic_newton(rows, HISTORY_FEATURES, "won")
    k = len(HISTORY_FEATURES)
    return LinearModel(
        features=tuple(HISTORY_FEATURES), means=(0.0,) * k, scales=(1.0,) * k,
        win_weights=tuple(map(float, win_weights)), margin_weights=tuple(map(float, margin_weights)),
        win_intercept=win_intercept, margin_intercept=margin_intercept, alpha=1.0), int(moments.n)


def history_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Both models of the history forecasts, fitted on the match history and saved as a table."""
    model, games = fit_history_models(spark, table(spark, folder, "legacy_history"))
    return save_model_table(spark, model_records(model)).select(
        "position", "feature", "win_weight", "margin_weight", "win_intercept", "margin_intercept",
        F.lit(games).cast("bigint").alias("games"))


def history_forecast_run(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole history forecaster for one day: build the history, train on it, forecast the fixtures.

    History, models and forecasts are each written as a table.
    """
    d = as_date(as_of)
    history = build_history(spark, folder, before=d)
    model, _ = fit_history_models(spark, history)
    save_model_table(spark, model_records(model))
    fixtures = table(spark, folder, "fixture_store").where(F.col("gdate") == F.lit(d)).groupBy(
        "pool_id", F.col("seasonCode").alias("season_code"), "gnum").agg(F.max(F.struct("hname", "aname")).alias("names"))
    games = standardize_columns(
        fixtures.select(*KEY, F.lit(d).alias("day"), "names.hname", "names.aname"),
        table(spark, folder, "team_aliases"), {"hname": "home_team", "aname": "away_team"})
    forecasts = forecast_from_history(hist.history_features(games, history), model).select(
        *KEY, "home_team", "away_team", "has_history", *[f"diff_{m}" for m in [*hist.METRICS, "rest"]], "h2h_rate",
        "diff_power", "prob_home", "pred_sets", "winner", "p_win", "conflict", "confidence", "handicap")
    return write_and_reload(forecasts, spark, "history_forecasts")


def confidence_guidance(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Count of the history slate's fixtures per confidence and handicap hint."""
    return history_forecasts(spark, folder, as_of).groupBy("confidence", "handicap").agg(
        F.count("*").alias("fixtures")
    )


def value_bets(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """History forecasts whose probability beats the best price on the winner's side."""
    f = history_forecasts(spark, folder, as_of).where(F.col("conflict") == F.lit(False)).withColumn(
        "side", F.when(F.col("winner_is_home"), "home").otherwise("away")
    )
    best = best_prices(table(spark, folder, "price_quotes")).select(*KEY, "side", "best_odds")
    j = f.join(best, [*KEY, "side"]).withColumn("edge", F.col("p_win") * F.col("best_odds") - 1)
    return j.where(F.col("edge") > 0).select(
        *KEY, "winner", "p_win", "best_odds", "edge",
        kelly_fraction(F.col("p_win"), F.col("best_odds")).alias("stake"),
    )
