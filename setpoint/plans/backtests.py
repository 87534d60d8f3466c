"""Jobs that score matchups with the stored model and report how it fared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.functions.maths import kelly_fraction
from setpoint.functions.scores import parse_score
from setpoint.functions.text import season_of_day
from setpoint.operators import backtest as bt
from setpoint.operators import features as feat
from setpoint.operators.market import usable_quotes
from setpoint.operators.pairing import GAME_KEY
from setpoint.operators.scoring import load_linear_model, score_with
from setpoint.operators.teams import team_game_totals, with_home_division
from setpoint.plans.common import all_lines, table, totals_from_archive


def score_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Every match feature row scored with the stored current model."""
    model = load_linear_model(table(spark, folder, "model_coefs"), "current")
    rows = feat.training_features(totals_from_archive(spark, folder))
    return score_with(rows, model).select(
        *GAME_KEY, "home_team", "away_team", "prob_home", "pred_diff", "result_win", "point_diff",
        parse_score("score")["set_diff"].alias("real_set_diff"),
    )


def scored_backtest(spark: SparkSession, folder: str, totals: DataFrame | None = None) -> DataFrame:
    """Complete matchups of valid-score games, scored, with division and set result.

    Games with an invalid set score are removed before the rating replay, as
    the backtests require, so they never move ratings. ``totals`` are the team
    games to score; by default those of the archived lines.
    """
    model = load_linear_model(table(spark, folder, "model_coefs"), "current")
    if totals is None:
        totals = totals_from_archive(spark, folder)
    rows = feat.training_features(totals, skip_invalid_scores=True)
    scored = score_with(rows, model)
    parsed = parse_score("score")
    scored = scored.withColumns({
        "real_set_diff": parsed["set_diff"], "is_full_set": parsed["five_sets"],
    })
    return with_home_division(scored, table(spark, folder, "team_aliases")).select(
        *GAME_KEY, "home_team", "away_team", "division", "prob_home", "pred_diff",
        "result_win", "real_set_diff", "is_full_set",
    )


def backtest_scored(spark: SparkSession, folder: str) -> DataFrame:
    return scored_backtest(spark, folder)


def backtest_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of each backtest cohort, per division."""
    s = scored_backtest(spark, folder)
    return s.groupBy("division").agg(
        F.count("*").alias("games"),
        F.count_if(F.col("prob_home") > 0.5).alias("prob_favourites"),
        F.count_if(F.col("pred_diff") > 0).alias("margin_favourites"),
        F.count_if(F.col("is_full_set")).alias("five_set"),
        F.count_if(F.col("result_win") == 1).alias("home_wins"),
    )


def probability_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return bt.probability_calibration(scored_backtest(spark, folder))


def calibration_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """The probability calibration report split by season, to show drift of the stored model.

    Same rows, bins and status rule as ``probability_calibration``; the season
    code comes from the game day (seasons start on 1 August).
    """
    s = scored_backtest(spark, folder).withColumn("season_code", season_of_day("game_date"))
    return bt.probability_calibration(s, by=["season_code"])


def margin_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return bt.margin_outcomes(scored_backtest(spark, folder))


def margin_outcomes_by_division(spark: SparkSession, folder: str) -> DataFrame:
    s = scored_backtest(spark, folder).where(F.col("division") != "Unknown")
    return bt.margin_outcomes(s, bt.DIVISION_MARGIN_EDGES, by=["division"])


def clutch_rates(spark: SparkSession, folder: str) -> DataFrame:
    return bt.clutch_rates(scored_backtest(spark, folder))


def probability_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Per division, the probability cutoff with the best F1 for a home win."""
    rows = scored_backtest(spark, folder).where(
        (F.col("prob_home") > 0.5) & (F.col("division") != "Unknown")
    )
    best = bt.f1_sweep(
        rows, "prob_home", bt.PROBABILITY_CANDIDATES, F.col("result_win") == 1, by=["division"],
    )
    return best.select(
        "division",
        F.coalesce("cutoff", F.lit(0.5)).alias("cutoff"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
        "games",
    )


def _margin_cutoff(spark: SparkSession, folder: str, candidates, set_diff: int, above: bool) -> DataFrame:
    rows = scored_backtest(spark, folder).where(F.col("pred_diff") > 0)
    best = bt.f1_sweep(rows, "pred_diff", candidates, F.col("real_set_diff") == set_diff, above, cutoff_type="int")
    # A global aggregate over the at most one sweep row yields one row even for an empty cohort.
    return best.agg(
        F.coalesce(F.max("cutoff"), F.lit(0)).alias("cutoff"),
        F.coalesce(F.max("f1"), F.lit(0.0)).alias("f1"),
        F.coalesce(F.max("games"), F.lit(0)).cast("bigint").alias("games"),
    )


def shutout_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The margin at or above which a 3:0 home win is best predicted."""
    return _margin_cutoff(spark, folder, bt.SHUTOUT_CANDIDATES, set_diff=3, above=True)


def close_game_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """The margin at or below which a 3:2 home win is best predicted."""
    return _margin_cutoff(spark, folder, bt.CLOSE_GAME_CANDIDATES, set_diff=1, above=False)


def _picked(spark: SparkSession, folder: str) -> DataFrame:
    return bt.pick_winner(scored_backtest(spark, folder))


def _pick_correct() -> Column:
    return F.when(F.col("winner_is_home"), F.col("result_win") == 1).otherwise(F.col("result_win") == 0)


def pick_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted winner, loser and winning probability of every backtest matchup."""
    p = _picked(spark, folder)
    return p.select(*GAME_KEY, "winner", "loser", "winner_is_home", "p_win", _pick_correct().alias("correct"))


def division_guidance(spark: SparkSession, folder: str) -> DataFrame:
    p = _picked(spark, folder)
    g = bt.division_guidance(F.col("division"), F.col("p_win"), F.col("pred_diff"))
    return p.select(*GAME_KEY, g["expected_score"].alias("expected_score"),
                    g["risk"].alias("risk"), g["advice"].alias("advice"))


def probability_guidance(spark: SparkSession, folder: str, upper: float = 0.75,
                         lower: float = 0.60) -> DataFrame:
    p = _picked(spark, folder)
    g = bt.probability_guidance(F.col("p_win"), upper, lower)
    return p.select(*GAME_KEY, g["expected_score"].alias("expected_score"),
                    g["risk"].alias("risk"), g["advice"].alias("advice"))


def guidance_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """How each division guidance band fared on the backtest.

    Every backtest matchup gets its pick and its band (division, expected score
    and risk) as the forecast slate would. Per band: games, and the share of
    games in which the favourite won, the underdog won, the favourite covered
    -1.5 sets (won 3:0 or 3:1), covered -2.5 sets (won 3:0), the underdog
    covered +1.5 sets (took at least two sets), and the game went to five sets.
    One grouped aggregation, combined map-side.
    """
    p = _picked(spark, folder)
    g = bt.division_guidance(F.col("division"), F.col("p_win"), F.col("pred_diff"))
    # Sets won minus sets lost, from the favourite's side.
    margin = F.when(F.col("winner_is_home"), F.col("real_set_diff")).otherwise(-F.col("real_set_diff"))

    def pct(cond):
        return F.lit(100.0) * F.count_if(cond) / F.count("*")

    return p.groupBy("division", g["expected_score"].alias("expected_score"), g["risk"].alias("risk")).agg(
        F.count("*").alias("games"),
        pct(margin > 0).alias("favourite_win_pct"),
        pct(margin < 0).alias("upset_pct"),
        pct(margin >= 2).alias("minus_1_5_pct"),
        pct(margin >= 3).alias("minus_2_5_pct"),
        pct(margin <= 1).alias("plus_1_5_pct"),
        pct(F.coalesce(F.col("is_full_set"), F.lit(False))).alias("five_set_pct"),
    )


def model_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Matchups whose probability pick and margin sign disagree: pass instead of bet."""
    p = _picked(spark, folder)
    conflict = bt.model_conflict(F.col("winner_is_home"), F.col("pred_diff"))
    return p.select(
        *GAME_KEY, "winner_is_home", "pred_diff", conflict.alias("conflict"),
        F.when(conflict, "pass").otherwise("bet").alias("action"),
    )


def stake_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """What half-Kelly stakes on the picks would have won or lost at each book's prices.

    Every game is scored from earlier games only and settled at the last price
    the book quoted before the day of the game. A stake is a share of one unit
    that never grows, so the games are independent of each other. One row per
    division and book: games with a price, bets (stakes above 0), bets won,
    sums staked and won, and the return on the sum staked.
    """
    totals = team_game_totals(all_lines(spark, folder), table(spark, folder, "team_aliases"))
    picks = bt.pick_winner(scored_backtest(spark, folder, totals).where(F.col("real_set_diff") != 0)).select(
        "pool_id", "game_date", F.col("game_num").alias("gnum"), "division", "p_win",
        F.when(F.col("winner_is_home"), "home").otherwise("away").alias("side"), _pick_correct().alias("correct"))
    game = ["pool_id", "game_date", "gnum"]
    prices = usable_quotes(table(spark, folder, "price_quotes"), F.col("game_date").cast("timestamp"), game)
    stake = kelly_fraction("p_win", "odds")
    settled = picks.join(prices, [*game, "side"]).withColumn("stake", stake)
    bet = F.col("stake") > 0
    profit = F.when(F.col("correct"), F.col("stake") * (F.col("odds") - 1)).otherwise(-F.col("stake"))
    return settled.groupBy("division", "book").agg(
        F.count("*").alias("priced"),
        F.count_if(bet).alias("bets"),
        F.count_if(bet & F.col("correct")).alias("won"),
        F.sum(F.when(bet, F.col("stake")).otherwise(0.0)).alias("staked"),
        F.sum(F.when(bet, profit).otherwise(0.0)).alias("profit"),
    ).withColumn("roi", F.when(F.col("bets") > 0, F.col("profit") / F.col("staked")))


def weight_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Features of each stored model ranked by absolute weight, with direction."""
    coefs = table(spark, folder, "model_coefs").dropDuplicates(["model", "feature"])
    long = coefs.select(
        "model", "feature",
        F.inline(F.array(
            F.struct(F.lit("win").alias("kind"), F.col("win_weight").alias("weight")),
            F.struct(F.lit("margin").alias("kind"), F.col("margin_weight").alias("weight")),
        )),
    )
    w = Window.partitionBy("model", "kind").orderBy(F.abs("weight").desc_nulls_last(), F.col("feature").asc())
    return long.select(
        "model", "kind", "feature", "weight",
        F.row_number().over(w).alias("rank"),
        F.when(F.col("weight") > 0, "favourable").otherwise("unfavourable").alias("direction"),
    )
