"""Scoring matchups with a stored linear model.

A model is a handful of coefficient rows (one per feature). They are read into
the driver once, after a check on their count, and turned into literal column
arithmetic, so scoring is a narrow projection inside generated code with no
join at all.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from setpoint.functions.maths import sigmoid

MAX_MODEL_FEATURES = 256


@dataclass(frozen=True)
class LinearModel:
    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]
    win_weights: tuple[float, ...]
    margin_weights: tuple[float, ...]
    win_intercept: float
    margin_intercept: float
    alpha: float | None = None


def load_linear_model(coefs: DataFrame, name: str) -> LinearModel:
    """Read one model's coefficient rows, ordered by position.

    Repeated rows for a feature are copies and count once. The row count is
    checked against a fixed bound before anything reaches the driver.
    """
    rows = (
        coefs.where(F.col("model") == name)
        .dropDuplicates(["feature"])
        .orderBy("position", "feature")
        .limit(MAX_MODEL_FEATURES + 1)
        .collect()
    )
    if not rows:
        raise ValueError(f"no coefficients stored for model {name!r}")
    if len(rows) > MAX_MODEL_FEATURES:
        raise ValueError(f"model {name!r} has more than {MAX_MODEL_FEATURES} features")
    return LinearModel(
        features=tuple(r["feature"] for r in rows),
        means=tuple(float(r["mean"]) for r in rows),
        scales=tuple(float(r["scale"]) for r in rows),
        win_weights=tuple(float(r["win_weight"]) for r in rows),
        margin_weights=tuple(float(r["margin_weight"]) for r in rows),
        win_intercept=float(rows[0]["win_intercept"]),
        margin_intercept=float(rows[0]["margin_intercept"]),
        alpha=None if rows[0]["alpha"] is None else float(rows[0]["alpha"]),
    )


def _linear(model: LinearModel, weights: tuple[float, ...], intercept: float,
            scaled: bool) -> Column:
    total: Column = F.lit(float(intercept))
    for f, m, s, w in zip(model.features, model.means, model.scales, weights):
        x = (F.col(f) - F.lit(m)) / F.lit(s) if scaled else F.col(f)
        total = total + F.lit(w) * x
    return total


def win_probability(model: LinearModel, scaled: bool = True) -> Column:
    """Logistic home-win probability; any null feature gives null."""
    return sigmoid(_linear(model, model.win_weights, model.win_intercept, scaled))


def margin_prediction(model: LinearModel, scaled: bool = True) -> Column:
    """Linear margin prediction; any null feature gives null."""
    return _linear(model, model.margin_weights, model.margin_intercept, scaled)


def score_with(df: DataFrame, model: LinearModel, scaled: bool = True,
               prob_col: str = "prob_home", margin_col: str = "pred_diff") -> DataFrame:
    return df.withColumns({
        prob_col: win_probability(model, scaled),
        margin_col: margin_prediction(model, scaled),
    })
