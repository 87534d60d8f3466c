"""Bookmaker prices: current quotes, best prices and stake sizing."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUOTE_GAME = ["pool_id", "season_code", "gnum"]


def usable_quotes(quotes: DataFrame, before: dt.datetime | Column | None = None,
                  game: Sequence[str] = QUOTE_GAME) -> DataFrame:
    """The current quote per game (named by the columns ``game``), book and side.

    Sides are lower-cased; null odds are skipped before choosing; with
    ``before`` only quotes strictly earlier count. The latest ``quoted_at``
    wins, ties to the larger ``quote_id``; exact repeats collapse into one.
    """
    q = quotes.withColumn("side", F.lower("side")).where(F.col("decimal_odds").isNotNull())
    if before is not None:
        q = q.where(F.col("quoted_at") < F.lit(before))
    return q.groupBy(*game, "book", "side").agg(
        F.max_by(F.struct("decimal_odds", "quoted_at", "quote_id"), F.struct("quoted_at", "quote_id")).alias("_q")
    ).select(*game, "book", "side", F.col("_q.decimal_odds").alias("odds"),
             F.col("_q.quoted_at").alias("quoted_at"), F.col("_q.quote_id").alias("quote_id"))


def best_prices(quotes: DataFrame) -> DataFrame:
    """Best current price per game and side, its book, the book count and the overround.

    Odds of 1 or below are dropped before choosing the current quote. The best
    book is the highest price, ties to the smallest book name, picked by one
    ``min`` over ``(-odds, book)``; the overround pairs the two sides of a game
    with a window over the few per-side rows instead of a join.
    """
    cur = usable_quotes(quotes.where(F.col("decimal_odds") > 1))
    best = cur.groupBy(*QUOTE_GAME, "side").agg(
        F.min(F.struct(F.negative("odds").alias("neg_odds"), F.col("book"))).alias("_b"),
        F.count("*").alias("books"),
    ).select(*QUOTE_GAME, "side", (-F.col("_b.neg_odds")).alias("best_odds"),
             F.col("_b.book").alias("book"), "books")
    game = Window.partitionBy(*QUOTE_GAME)
    home = F.max(F.when(F.col("side") == "home", F.col("best_odds"))).over(game)
    away = F.max(F.when(F.col("side") == "away", F.col("best_odds"))).over(game)
    return best.withColumn("overround", F.lit(1.0) / home + F.lit(1.0) / away)
