"""Jobs that fit the match models and store them as a coefficient table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.functions.maths import sigmoid
from setpoint.functions.text import season_start_year
from setpoint.operators import features as feat
from setpoint.operators import fitting as fit
from setpoint.operators.pairing import GAME_KEY
from setpoint.operators.scoring import LinearModel, load_linear_model, score_with
from setpoint.plans.common import as_date, table, totals_from_archive
from setpoint.sources.model_store import save_model_table
from setpoint.sources.workspace import cut_lineage, write_and_reload

FEATURES = feat.FEATURES


def training_rows(rows: DataFrame, spark: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    """Match feature rows written as a table, so that fits re-read it instead of replaying ratings."""
    rows = rows.select("pool_id", "game_date", "game_num", *features,
                       F.col("result_win").cast("double").alias("result_win"), "point_diff")
    return write_and_reload(rows, spark, "training_rows")


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return training_rows(feat.training_features(totals_from_archive(spark, folder)), spark)


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and population scale of each match feature, in model order."""
    rows = _training_rows(spark, folder)
    sc = fit.feature_scaling(rows, FEATURES)
    return spark.createDataFrame(
        [(i, f, m, s, sc.n) for i, (f, m, s) in enumerate(zip(sc.features, sc.means, sc.scales))],
        "position int, feature string, mean double, scale double, n bigint",
    )


def _scaled_rows(spark: SparkSession, folder: str):
    rows = _training_rows(spark, folder)
    sc = fit.feature_scaling(rows, FEATURES)
    return fit.scaled(rows, sc), sc


def margin_model_fit(spark: SparkSession, folder: str, alpha: float = 1.0) -> DataFrame:
    """Sign-constrained ridge of the home point margin on the scaled features."""
    rows, _ = _scaled_rows(spark, folder)
    w, b = fit.nonnegative_ridge(fit.total_moments(rows, FEATURES, "point_diff"), alpha)
    return spark.createDataFrame(
        [(i, f, float(w[i]), b) for i, f in enumerate(FEATURES)],
        "position int, feature string, margin_weight double, margin_intercept double",
    )


def alpha_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold chronological cross-validation of the ridge penalty."""
    rows, _ = _scaled_rows(spark, folder)
    folds = fit.fold_moments(fit.with_folds(rows), FEATURES, "point_diff")
    return spark.createDataFrame(fit.select_alpha(folds), "alpha double, cv_mse double, chosen boolean")


def win_model_fit(spark: SparkSession, folder: str, c: float = 1.0) -> DataFrame:
    """L2-penalised logistic regression of a home win on the scaled features."""
    rows, _ = _scaled_rows(spark, folder)
    w, b = fit.logistic_newton(rows, FEATURES, "result_win", c)
    return spark.createDataFrame(
        [(i, f, float(w[i]), b) for i, f in enumerate(FEATURES)],
        "position int, feature string, win_weight double, win_intercept double",
    )


def fit_models(rows: DataFrame, features: Sequence[str] = FEATURES) -> LinearModel:
    """Both match models, fitted on written training rows.

    Features are scaled, and the ridge penalty is chosen by chronological five-fold
    cross-validation. No row to fit on is an error.
    """
    sc = fit.feature_scaling(rows, features)
    if sc.n == 0:
        raise ValueError("no games to fit the match models on")
    scaled = fit.scaled(rows, sc)
    folds = fit.fold_moments(fit.with_folds(scaled), features, "point_diff")
    alpha = next(a for a, _, ok in fit.select_alpha(folds) if ok)
    mw, mb = fit.nonnegative_ridge(fit.total_moments(scaled, features, "point_diff"), alpha)
    ww, wb = fit.logistic_newton(scaled, features, "result_win")
    return LinearModel(
        features=tuple(features), means=sc.means, scales=sc.scales,
        win_weights=tuple(float(x) for x in ww), margin_weights=tuple(float(x) for x in mw),
        win_intercept=wb, margin_intercept=mb, alpha=alpha,
    )


def model_records(m: LinearModel) -> list[tuple]:
    """The rows of a model's coefficient table."""
    return [
        (i, f, m.means[i], m.scales[i], m.win_weights[i], m.margin_weights[i],
         m.win_intercept, m.margin_intercept, m.alpha)
        for i, f in enumerate(m.features)
    ]


def fit_match_models(spark: SparkSession, folder: str) -> DataFrame:
    """Train both models from player lines and save them as one coefficient table.

    The table is written, read back and checked against the fitted values
    before it is returned.
    """
    return save_model_table(spark, model_records(fit_models(_training_rows(spark, folder))))


def _latest_season_start(rows: DataFrame) -> dt.date:
    """1 August of the season holding the latest game, so the last season is held out."""
    start = rows.agg(F.max(season_start_year("game_date")).alias("y")).first()["y"]
    if start is None:
        raise ValueError("no match feature rows to split")
    return dt.date(int(start), 8, 1)


def held_out_scores(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Games from ``cutoff`` on, scored by a model fitted only on earlier games and by the stored one.

    Scaling, the ridge penalty (chronological five-fold cross-validation) and
    both fits use only games before ``cutoff`` (default: the start of the
    latest season). Features of every game are its pre-game ratings and form,
    so nothing after a game leaks into its own row. One row per held-out game
    and model ('refit' or 'stored') with ``prob_home`` and ``pred_diff``.
    """
    rows = _training_rows(spark, folder)
    cut = as_date(cutoff) if cutoff is not None else _latest_season_start(rows)
    before = F.col("game_date") < F.lit(cut)
    train = rows.where(before)
    refit = fit_models(train)
    train_games = train.count()
    stored = load_linear_model(table(spark, folder, "model_coefs"), "current")
    test = rows.where(~before)
    keep = ["pool_id", "game_date", "game_num", "result_win", "point_diff", "prob_home", "pred_diff"]
    scored = [
        score_with(test, m).select(*keep).withColumns({
            "model": F.lit(name), "cutoff": F.lit(cut), "train_games": F.lit(train_games).cast("bigint"),
            "alpha": F.lit(m.alpha).cast("double"),
        })
        for name, m in (("refit", refit), ("stored", stored))
    ]
    return scored[0].unionByName(scored[1])


# Probabilities are kept this far from 0 and 1 so the log loss stays finite.
LOG_LOSS_EPSILON = 1e-15


def held_out_backtest(spark: SparkSession, folder: str, cutoff=None) -> DataFrame:
    """Accuracy and errors on held-out games of a model refitted on earlier games, beside the stored model.

    Per model: held-out games, pick accuracy (home picked when prob_home > 0.5),
    Brier score, log loss, and the margin's mean absolute and root mean squared
    error in points. One aggregation over the scored rows.
    """
    s = held_out_scores(spark, folder, cutoff)
    p = F.least(F.greatest(F.col("prob_home"), F.lit(LOG_LOSS_EPSILON)), F.lit(1 - LOG_LOSS_EPSILON))
    y = F.col("result_win")
    err = F.col("pred_diff") - F.col("point_diff")
    return s.groupBy("model", "cutoff", "train_games", "alpha").agg(
        F.count("*").alias("test_games"),
        F.avg(((F.col("prob_home") > 0.5) == (y == 1)).cast("double")).alias("accuracy"),
        F.avg((F.col("prob_home") - y) ** 2).alias("brier"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.abs(err)).alias("margin_mae"),
        F.sqrt(F.avg(err ** 2)).alias("margin_rmse"),
    )



def feature_ablation(spark: SparkSession, folder: str) -> DataFrame:
    """What each match feature, and the rest difference, adds to the win forecast of an unseen season.

    A win model is fitted on all games before the latest season for each set of
    features, and judged on that season.
    """
    rated = cut_lineage(feat.rated_games(totals_from_archive(spark, folder)), spark)
    rest = feat.rest_days(rated.select(*GAME_KEY, "home_team", "away_team")).select(*GAME_KEY, "diff_rest")
    every = [*FEATURES, "diff_rest"]
    rows = training_rows(rated.dropna(subset=FEATURES).join(rest, GAME_KEY), spark, every)
    is_test = F.col("game_date") >= F.lit(_latest_season_start(rows))
    train, test = rows.where(~is_test), rows.where(is_test)
    sets = {"all": FEATURES, "with_diff_rest": every} | {
        f"without_{f}": [g for g in FEATURES if g != f] for f in FEATURES}
    won = F.col("result_win") == 1
    measures = []
    for name, features in sets.items():
        scaling = fit.feature_scaling(train, features)
        weights, intercept = fit.logistic_newton(fit.scaled(train, scaling), features, "result_win")
        z = F.lit(intercept)
        for f, m, s, w in zip(features, scaling.means, scaling.scales, weights):
            z = z + F.lit(float(w)) * (F.col(f) - m) / s
        p = sigmoid(z)
        measures += [F.avg(-F.log(F.when(won, p).otherwise(1 - p))).alias(f"loss_{name}"),
                     F.avg(((p > 0.5) == won).cast("double")).alias(f"hits_{name}")]
    row = test.agg(F.count("*").alias("n"), *measures).first()

    def change(loss: float | None) -> float | None:
        return None if loss is None else loss - row["loss_all"]

    return spark.createDataFrame(
        [(name, scaling.n, row["n"], row[f"loss_{name}"], row[f"hits_{name}"], change(row[f"loss_{name}"])) for name in sets],
        "feature_set string, train_games bigint, test_games bigint, log_loss double, hit_rate double, change double")
