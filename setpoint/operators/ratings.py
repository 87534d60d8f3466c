"""Elo ratings replayed game by game within each pool.

An Elo update needs both teams' current ratings, so it is a fold over a pool's
games in order and not a window function. Pools never share a team, so the
fold splits exactly by pool: games are hash-partitioned on ``pool_id`` and
sorted inside each partition, then one ``mapInPandas`` pass streams through
them. Only the ratings of the pool being replayed are held in memory, never the
pool's games, so a pool holding a large share of all games still replays in
one bounded-memory pass (it is inherently one sequential task).

Rated games can be kept. A later replay then starts, in each pool, on the day of the
first game that has changed since, from the ratings that the games before it left.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ELO_COLUMNS = ["home_elo", "away_elo", "expected_home", "home_change"]
COUNT_COLUMNS = ["home_seq", "away_seq"]


def _replay(k: float, initial: float, scale: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool = object()
        ratings: dict = {}
        played: dict = {}
        for pdf in batches:
            pools = pdf["pool_id"].tolist()
            homes = pdf["home_team"].tolist()
            aways = pdf["away_team"].tolist()
            results = pdf["result_win"].tolist()
            n = len(pools)
            he, ae, ex, ch = [0.0] * n, [0.0] * n, [0.0] * n, [0.0] * n
            hs, aws = [0] * n, [0] * n
            known, seqs = pdf["_elo"].tolist(), pdf["_seq"].tolist()
            for i in range(n):
                if pools[i] != pool:
                    pool = pools[i]
                    ratings = {}
                    played = {}
                if seqs[i] > 0:
                    ratings[homes[i]], played[homes[i]] = known[i], seqs[i]
                    continue
                h = ratings.get(homes[i], initial)
                a = ratings.get(aways[i], initial)
                e = 1.0 / (1.0 + 10.0 ** ((a - h) / scale))
                c = k * ((results[i] or 0) - e)
                he[i], ae[i], ex[i], ch[i] = h, a, e, c
                ratings[homes[i]] = h + c
                ratings[aways[i]] = a - c
                hs[i] = played[homes[i]] = played.get(homes[i], 0) + 1
                aws[i] = played[aways[i]] = played.get(aways[i], 0) + 1
            rated = pdf.assign(home_elo=he, away_elo=ae, expected_home=ex, home_change=ch,
                               home_seq=hs, away_seq=aws)
            yield rated[pdf["_seq"] == 0].drop(columns=["_elo", "_seq"])

    return run


def pregame_elo(games: DataFrame, k: float = 20.0, initial: float = 1500.0,
                scale: float = 400.0, start: DataFrame | None = None) -> DataFrame:
    """Add both teams' ratings before each game, its expectation and the home change.

    ``games`` needs ``pool_id, game_date, game_num, home_team, away_team,
    result_win``; any other columns ride along. Home gains ``k * (result - E)``
    and away loses the same; a tie or invalid score must arrive as result 0.
    ``home_seq``/``away_seq`` count each team's rated games so far, this one
    included, so per-team sequences need no second sort. ``start`` gives teams that
    have played before the rating and count to begin with: ``pool_id, team_std, elo, seq``.
    """
    schema = T.StructType(
        list(games.schema.fields)
        + [T.StructField(c, T.DoubleType()) for c in ELO_COLUMNS]
        + [T.StructField(c, T.LongType()) for c in COUNT_COLUMNS]
    )
    rows = games.withColumns({"_elo": F.lit(initial), "_seq": F.lit(0).cast("bigint")})
    if start is not None:
        rows = rows.unionByName(start.select(
            "pool_id", F.col("team_std").alias("home_team"), F.col("elo").alias("_elo"), F.col("seq").alias("_seq"),
            F.lit(0).cast("bigint").alias("game_num"), F.lit(0).alias("result_win"),
        ), allowMissingColumns=True)
    ordered = rows.repartition("pool_id").sortWithinPartitions("pool_id", F.col("_seq") == 0, "game_date", "game_num")
    return ordered.mapInPandas(_replay(k, initial, scale), schema)


def ratings_after(elo_games: DataFrame) -> DataFrame:
    """Two rows per rated game: each side's rating after it and its game count so far."""
    return elo_games.select(
        "pool_id", "game_date", "game_num",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team_std"), F.col("home_seq").alias("seq"),
                     (F.col("home_elo") + F.col("home_change")).alias("elo_after")),
            F.struct(F.col("away_team").alias("team_std"), F.col("away_seq").alias("seq"),
                     (F.col("away_elo") - F.col("home_change")).alias("elo_after")),
        )),
    ).select("pool_id", "team_std", "game_date", "game_num", "seq", "elo_after")


RATED_GAME = ["pool_id", "game_date", "game_num"]
OUTCOME = ["home_team", "away_team", "result_win"]
#: Where games without a date stand: before all others.
FIRST_DAY = "0001-01-01"


def game_day() -> Column:
    return F.coalesce("game_date", F.lit(FIRST_DAY).cast("date"))


def latest_ratings(rated: DataFrame) -> DataFrame:
    """Each team's rating after its last rated game, and how many it has played."""
    return ratings_after(rated).groupBy("pool_id", "team_std").agg(
        F.max_by("elo_after", "seq").alias("elo"), F.max("seq").alias("seq"))


def first_changes(games: DataFrame, rated: DataFrame) -> DataFrame:
    """Per pool with a change, the day of the first game that is new, gone or has another outcome."""
    key = ["pool_id", game_day().alias("day"), "game_num"]
    before = rated.select(*key, F.struct(*OUTCOME).alias("_before"))
    both = games.select(*key, F.struct(*OUTCOME).alias("_now")).join(before, ["pool_id", "day", "game_num"], "full")
    return both.where(~F.col("_now").eqNullSafe(F.col("_before"))).groupBy("pool_id").agg(
        F.min("day").alias("first_change"))


def resume_elo(games: DataFrame, rated: DataFrame, changes: DataFrame) -> DataFrame:
    """The ratings of ``pregame_elo`` over ``games``, of which ``rated`` holds those of an earlier replay.

    ``changes`` is what ``first_changes`` finds between the two. Games before a pool's
    first change are taken over as they are, and ``replayed`` tells which were not.
    """
    unchanged = F.col("first_change").isNull() | (game_day() < F.col("first_change"))
    kept = rated.join(changes, "pool_id", "left").where(unchanged)
    start = latest_ratings(kept.where("first_change is not null"))
    anew = games.join(changes, "pool_id").where(~unchanged).select(*RATED_GAME, *OUTCOME)
    return kept.select(*rated.columns).withColumn("replayed", F.lit(False)).unionByName(
        pregame_elo(anew, start=start).select(*rated.columns).withColumn("replayed", F.lit(True)))


def rating_losses(games: DataFrame, steps: Sequence[float], advantages: Sequence[float], initial: float = 1500.0,
                  scale: float = 400.0) -> DataFrame:
    """Per pool and choice, how many games were rated and the log-loss of the expectations before them.

    One replay carries a rating for every choice of step size ``k`` and home advantage,
    which is added to the home team's rating in the expectation only.
    """
    k, h = (np.array(x) for x in zip(*itertools.product(steps, advantages)))

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pool, ratings, loss, n = None, {}, np.zeros(len(k)), 0

        def done() -> pd.DataFrame:
            return pd.DataFrame({"pool_id": pool, "k": k, "home_advantage": h, "games": n, "loss": loss})

        for pdf in batches:
            for own, home, away, won in zip(*(pdf[c].tolist() for c in ("pool_id", "home_team", "away_team", "result_win"))):
                if own != pool:
                    if n:
                        yield done()
                    pool, ratings, loss, n = own, {}, np.zeros(len(k)), 0
                at_home, away_elo = ratings.get(home, initial), ratings.get(away, initial)
                expected = 1.0 / (1.0 + 10.0 ** ((away_elo - at_home - h) / scale))
                change = k * (won - expected)
                ratings[home], ratings[away] = at_home + change, away_elo - change
                loss, n = loss - np.log(expected if won else 1.0 - expected), n + 1
        if n:
            yield done()

    ordered = games.select(*RATED_GAME, *OUTCOME).repartition("pool_id").sortWithinPartitions(*RATED_GAME)
    return ordered.mapInPandas(replay, "pool_id int, k int, home_advantage int, games bigint, loss double")
