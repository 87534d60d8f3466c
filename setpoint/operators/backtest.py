"""Backtest reports over scored matchups, and the pick and guidance rules.

Every report is one grouped aggregation over the scored table; threshold
sweeps count the rows once by the thresholds that they pass, and add up these
few counts for each threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from setpoint.functions.maths import bin_bounds, bucket

PROBABILITY_EDGES = [0.5, 0.55, 0.6, 0.65, 0.7, 1.0]
MARGIN_EDGES = [0, 5, 10, 15, 20, 100]
DIVISION_MARGIN_EDGES = [0, 5, 10, 15, 100]
PROBABILITY_CANDIDATES = [i / 100 for i in range(50, 90)]
SHUTOUT_CANDIDATES = list(range(5, 25))
CLOSE_GAME_CANDIDATES = list(range(1, 15))


def _pct(count: Column, games: Column) -> Column:
    return F.lit(100.0) * count / games


def probability_calibration(scored: DataFrame, edges: Sequence[float] = PROBABILITY_EDGES,
                            by: Sequence[str] = ()) -> DataFrame:
    """Home-favourite win and loss rates per division and right-closed probability bin.

    ``by`` adds grouping columns in front of the division, such as a season.
    """
    rows = scored.where((F.col("prob_home") > 0.5) & (F.col("division") != "Unknown"))
    binned = rows.withColumn("_bin", bucket("prob_home", edges)).where(F.col("_bin").isNotNull())
    agg = binned.groupBy(*by, "division", "_bin").agg(
        F.count("*").alias("games"), F.count_if(F.col("result_win") == 1).alias("_wins")
    )
    lo, hi = bin_bounds("_bin", edges)
    win_pct = _pct(F.col("_wins"), F.col("games"))
    return agg.select(
        *by, "division", lo.alias("bin_lo"), hi.alias("bin_hi"), "games",
        win_pct.alias("win_pct"), (F.lit(100.0) - win_pct).alias("loss_pct"),
        F.when(win_pct >= 70, "safe").when(win_pct >= 55, "caution").otherwise("danger").alias("status"),
    )


def margin_outcomes(scored: DataFrame, edges: Sequence[float] = MARGIN_EDGES,
                    by: Sequence[str] = ()) -> DataFrame:
    """Share of each set result per right-closed predicted-margin bin."""
    rows = scored.where(F.col("pred_diff") > 0)
    binned = rows.withColumn("_bin", bucket("pred_diff", edges)).where(F.col("_bin").isNotNull())
    d = F.col("real_set_diff")
    agg = binned.groupBy(*by, "_bin").agg(
        F.count("*").alias("games"),
        F.count_if(d == 3).alias("_s30"), F.count_if(d == 2).alias("_s31"),
        F.count_if(d == 1).alias("_s32"), F.count_if(d < 0).alias("_loss"),
    )
    lo, hi = bin_bounds("_bin", edges)
    g = F.col("games")
    return agg.select(
        *by, lo.alias("bin_lo"), hi.alias("bin_hi"), "games",
        _pct(F.col("_s30"), g).alias("pct_3_0"), _pct(F.col("_s31"), g).alias("pct_3_1"),
        _pct(F.col("_s32"), g).alias("pct_3_2"), _pct(F.col("_loss"), g).alias("pct_loss"),
    )


def clutch_rates(scored: DataFrame, division: str = "Male", split: float = 0.65) -> DataFrame:
    """Favourite win rate in five-set games of one division, in left-closed bands."""
    rows = scored.where((F.col("division") == division) & F.col("is_full_set"))
    home_fav = F.col("prob_home") > 0.5
    p_win = F.when(home_fav, F.col("prob_home")).otherwise(F.lit(1.0) - F.col("prob_home"))
    fav_won = F.when(home_fav, F.col("result_win") == 1).otherwise(F.col("result_win") == 0)
    label_lo, label_hi = f"0.50-{split:.2f}", f"{split:.2f}-1.00"
    band = (
        F.when((p_win >= 0.5) & (p_win < split), F.lit(label_lo))
        .when((p_win >= split) & (p_win <= 1.0), F.lit(label_hi))
    )
    banded = rows.select(band.alias("band"), fav_won.alias("_won"))
    per_band = banded.groupBy("band").agg(F.count("*").alias("games"), F.count_if("_won").alias("_wins"))
    # At most three grouped rows, so an unpartitioned window total is cheap.
    everything = Window.partitionBy()
    fav = _pct(F.col("_wins"), F.col("games"))
    return per_band.withColumn("full_set_games", F.sum("games").over(everything)).where(
        F.col("band").isNotNull()
    ).select(
        "band", "games", fav.alias("fav_win_pct"), (F.lit(100.0) - fav).alias("upset_pct"),
        "full_set_games",
    )


def f1_sweep(rows: DataFrame, value: str, candidates: Sequence[float], actual: Column, above: bool = True,
             by: Sequence[str] = (), cutoff_type: str = "double") -> DataFrame:
    """Best threshold by F1 per group, from one histogram of the values.

    A row is predicted positive if its value is at least the threshold, or at most it
    when ``above`` is false. How many ``candidates`` (ascending) a value passes is its
    bin, and sums over the bins give the hits of every candidate. One row per group that
    has rows: ``games`` (its rows), and the best ``cutoff`` and its ``f1``: the highest F1
    above 0, ties to the lowest candidate, or null for both when no candidate beats 0.
    """
    x, k = F.col(value), len(candidates)
    passed = reduce(add, [((x >= t) if above else (x <= t)).cast("int") for t in candidates])
    bins = rows.groupBy(*by, passed.alias("_bin")).agg(F.count("*").alias("_n"), F.count_if(actual).alias("_hits"))
    least = [i + 1 if above else k - i for i in range(k)]
    sums = bins.groupBy(*by).agg(
        F.sum("_n").alias("games"), F.sum("_hits").alias("_positives"),
        *[F.sum(F.when(F.col("_bin") >= b, F.col(c)).otherwise(0)).alias(f"{c}_{i}")
          for i, b in enumerate(least) for c in ("_n", "_hits")])
    scores = [
        F.struct(F.try_divide(F.lit(2.0) * F.col(f"_hits_{i}"), F.col(f"_n_{i}") + F.col("_positives")).alias("f1"),
                 F.lit(-i).alias("order"), F.lit(t).cast(cutoff_type).alias("cutoff"))
        for i, t in enumerate(candidates)]
    best = F.array_max(F.filter(F.array(*scores), lambda s: s["f1"] > 0))
    return sums.select(*by, "games", best["cutoff"].alias("cutoff"), best["f1"].alias("f1")).where("games is not null")


def pick_winner(scored: DataFrame) -> DataFrame:
    """Home is picked when ``prob_home > 0.5``; exactly 0.5 goes to the away team."""
    home = F.col("prob_home") > 0.5
    return scored.withColumns({
        "winner_is_home": home,
        "winner": F.when(home, F.col("home_team")).otherwise(F.col("away_team")),
        "loser": F.when(home, F.col("away_team")).otherwise(F.col("home_team")),
        "p_win": F.when(home, F.col("prob_home")).otherwise(F.lit(1.0) - F.col("prob_home")),
    })


def model_conflict(winner_is_home: Column, margin: Column) -> Column:
    """True when the pick and the margin's sign disagree; a zero margin never does."""
    return (winner_is_home & (margin < 0)) | (~winner_is_home & (margin > 0))


def _guide(score: str, risk: str, advice: Sequence[str]) -> Column:
    return F.struct(
        F.lit(score).alias("expected_score"), F.lit(risk).alias("risk"),
        F.array(*[F.lit(a) for a in advice]).alias("advice"),
    )


def division_guidance(division: Column, p_win: Column, margin: Column) -> Column:
    """Expected score, risk and advice from division, win probability and |margin|.

    Men's games use the stricter rules; every other division, 'Unknown'
    included, uses the second set. The margin's sign is ignored.
    """
    m = F.abs(margin)
    men = (
        F.when(p_win < 0.65, _guide("3:2", "very high", ["pass_winner", "loser_plus_1_5"]))
        .when(m >= 10, _guide("3:0", "low", ["winner_minus_1_5_strong"]))
        .when(m >= 7, _guide("3:1", "medium", ["winner_outright", "winner_minus_1_5_small"]))
        .otherwise(_guide("3:2", "high", ["pass_winner", "loser_plus_1_5", "over"]))
    )
    others = (
        F.when(m >= 10, _guide("3:0", "very low", ["winner_minus_1_5_strong", "winner_minus_2_5"]))
        .when(m >= 5, _guide("3:0 or 3:1", "low", ["winner_minus_1_5", "winner_outright"]))
        .otherwise(_guide("3:2", "medium", ["winner_outright", "loser_plus_1_5_hedge"]))
    )
    return F.when(division == "Male", men).otherwise(others)


def probability_guidance(p_win: Column, upper: float = 0.75, lower: float = 0.60) -> Column:
    """Expected score, risk and advice from the win probability alone.

    The default tiers are 0.75 and 0.60; a second preset uses 0.60 and 0.53.
    """
    return (
        F.when(p_win >= upper, _guide("3:0", "low", ["winner_minus_1_5", "under"]))
        .when(p_win >= lower, _guide("3:1", "medium", ["winner_outright", "caution_minus_1_5", "over"]))
        .otherwise(_guide("3:2", "high", ["pass_winner", "loser_plus_1_5", "over"]))
    )
