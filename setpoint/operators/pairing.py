"""Pairing of team-game rows into one row per valid game."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GAME_KEY = ["pool_id", "game_date", "game_num"]
SIDE_VALUES = ["point", "attack_rate", "receive_rate", "bs", "ss", "err"]


def pair_sides(totals: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Keep games with exactly two team rows, one home and one away, as one row.

    Done as a single aggregation on the game key rather than a self-join, which
    would also admit three-team games. Output: ``home_team``/``away_team``,
    ``home_<v>``/``away_<v>`` for the side values and every ``carry`` column,
    ``score`` (the home row's set score), ``result_win`` (the home row's
    ``is_win``) and ``point_diff`` (home minus away summed player points).
    """
    carry = carry or []
    fields = ["team_std", "score", "is_win", *SIDE_VALUES, *carry]
    side = F.struct(*[F.col(f) for f in fields])
    grouped = totals.groupBy(*GAME_KEY).agg(
        F.count("*").alias("_rows"),
        F.count_if(F.col("is_home")).alias("_homes"),
        F.max(F.when(F.col("is_home"), side)).alias("_h"),
        F.max(F.when(~F.col("is_home"), side)).alias("_a"),
    )
    valid = grouped.where((F.col("_rows") == 2) & (F.col("_homes") == 1))
    return valid.select(
        *GAME_KEY,
        F.col("_h.team_std").alias("home_team"),
        F.col("_a.team_std").alias("away_team"),
        *[F.col(f"_h.{v}").alias(f"home_{v}") for v in SIDE_VALUES + carry],
        *[F.col(f"_a.{v}").alias(f"away_{v}") for v in SIDE_VALUES + carry],
        F.col("_h.score").alias("score"),
        F.col("_h.is_win").alias("result_win"),
        (F.col("_h.point") - F.col("_a.point")).alias("point_diff"),
    )
