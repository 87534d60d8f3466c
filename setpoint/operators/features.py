"""The match feature table: rating and form differences going into each game."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setpoint.functions.scores import parse_score
from setpoint.operators.form import GAME_ORDER, TEAM_KEY, lagged_form
from setpoint.operators.ordering import BLOCK_ROWS, in_blocks
from setpoint.operators.pairing import GAME_KEY, pair_sides
from setpoint.operators.ratings import pregame_elo
from setpoint.operators.teams import FORM_METRICS

FORM_FEATURES = ["diff_att", "diff_block", "diff_serve", "diff_recv", "diff_fault"]
FEATURES = ["diff_elo", *FORM_FEATURES]
ROLL_COLUMNS = [f"roll_{m}" for m in FORM_METRICS]


def matchups(totals: DataFrame, skip_invalid_scores: bool = False) -> DataFrame:
    """Paired games with the home-minus-away differences of lagged form, and their labels.

    Faults are negated (fewer is better). Form is computed on every team game before
    pairing, so games rejected by pairing still count in form. With
    ``skip_invalid_scores`` games whose set score does not parse are left out (the
    backtest rule); otherwise they count as home losses.
    """
    paired = pair_sides(lagged_form(totals), carry=ROLL_COLUMNS)
    if skip_invalid_scores:
        paired = paired.where(parse_score("score")["valid"])
    return paired.select(
        *GAME_KEY, "home_team", "away_team",
        (F.col("home_roll_attack_rate") - F.col("away_roll_attack_rate")).alias("diff_att"),
        (F.col("home_roll_bs") - F.col("away_roll_bs")).alias("diff_block"),
        (F.col("home_roll_ss") - F.col("away_roll_ss")).alias("diff_serve"),
        (F.col("home_roll_receive_rate") - F.col("away_roll_receive_rate")).alias("diff_recv"),
        (F.col("away_roll_err") - F.col("home_roll_err")).alias("diff_fault"),
        "result_win", "point_diff", "score",
    )


def rated_games(totals: DataFrame, skip_invalid_scores: bool = False) -> DataFrame:
    """All matchups, complete or not, with every feature in model order."""
    rated = pregame_elo(matchups(totals, skip_invalid_scores))
    return rated.withColumn("diff_elo", F.col("home_elo") - F.col("away_elo")).select(
        *GAME_KEY, "home_team", "away_team", *FEATURES, "result_win", "point_diff", "score")


def training_features(totals: DataFrame, skip_invalid_scores: bool = False) -> DataFrame:
    """Complete matchups only: rows with a null feature (a first game) are dropped
    after the ratings are computed, so those games still moved ratings."""
    return rated_games(totals, skip_invalid_scores).dropna(subset=FEATURES)


def rest_days(paired: DataFrame, default: int = 4, cap: int = 14, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each side's days since its previous valid game (same day allowed), capped.

    A team without a previous game gets ``default``; ``least`` skips nulls, so
    the default goes in before the cap.
    """
    sides = paired.select(
        *GAME_KEY,
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team_std"), F.lit(True).alias("is_home")),
            F.struct(F.col("away_team").alias("team_std"), F.lit(False).alias("is_home")),
        )),
    )
    w = Window.partitionBy("_block", *TEAM_KEY).orderBy(*GAME_ORDER)
    sides = in_blocks(sides, TEAM_KEY, GAME_ORDER, reach=1, block_rows=block_rows).withColumn(
        "rest",
        F.least(F.coalesce(F.datediff("game_date", F.lag("game_date").over(w)), F.lit(default)),
                F.lit(cap)).cast("int"),
    ).where(~F.col("_copy"))
    return sides.groupBy(*GAME_KEY).agg(
        F.max(F.when(F.col("is_home"), F.col("rest"))).alias("home_rest"),
        F.max(F.when(~F.col("is_home"), F.col("rest"))).alias("away_rest"),
    ).withColumn("diff_rest", F.col("home_rest") - F.col("away_rest"))
