"""Incremental loading of game results and schedules into the stored tables.

The stored game table is keyed by ``(pool_id, season_code, gnum)``; game
numbers restart each season, so the season is part of the key. An upsert
replaces a stored game only with an accepted response and keeps every other
row unchanged, repeats included. All steps are anti/semi joins and grouped
aggregates on the key; no step gathers a table in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from setpoint.functions.scores import is_finished
from setpoint.functions.text import coerce_number, date_text, game_number, request_season, strip_space
from setpoint.sources.feeds import (
    STORE_COLUMNS, as_store_rows, is_backfill, is_strict, latest_per_key, parse_game_feeds,
    strict_reason,
)

GAME_KEY = ["pool_id", "season_code", "gnum"]
PLAYER_COUNTERS = ["point", "attackSuccessRate", "ats", "att", "bs", "ss", "rs", "rt", "err"]
PLAYER_TEXT = ["tsname", "pname", "position"]
PROFILE_KEYS = ["profileImg", "career", "birthDate", "teamCode"]
LINE_GAME_COLUMNS = {
    "game_date": "date", "season": "season_code", "home_team": "home", "away_team": "away",
    "round": "round", "game_num": "gnum", "set_score": "score",
}


def classify_feeds(feeds: DataFrame) -> DataFrame:
    """Per response: accepted for an incremental load, for a backfill, and why not."""
    p = parse_game_feeds(feeds)
    return p.select("feed_id", is_strict().alias("strict"), is_backfill().alias("backfill"),
                    strict_reason().alias("reason"))


def accepted_winners(feeds: DataFrame, backfill: bool = False) -> DataFrame:
    """Store rows of the latest accepted response per game key."""
    p = parse_game_feeds(feeds)
    ok = p.where(is_backfill() if backfill else is_strict())
    rows = as_store_rows(ok, keep=("fetched_at", "feed_id"))
    return latest_per_key(rows, GAME_KEY)


def game_responses(feeds: DataFrame, backfill: bool = False) -> DataFrame:
    """Every response's ``accepted`` flag and, of the accepted ones, the game to store."""
    p = parse_game_feeds(feeds).withColumn("accepted", is_backfill() if backfill else is_strict())
    games = as_store_rows(p, keep=("fetched_at", "feed_id", "accepted"))
    return games.select("fetched_at", "feed_id", "accepted",
                        *[F.when(F.col("accepted"), F.col(c)).alias(c) for c in STORE_COLUMNS])


def upsert_games(store: DataFrame, winners: DataFrame) -> DataFrame:
    """Stored rows whose key has no winner, unchanged, plus one row per winner.

    ``left_anti`` keeps stored rows with a null key part, since null equals nothing.
    """
    kept = store.join(winners.select(*GAME_KEY), GAME_KEY, "left_anti")
    return kept.select(*STORE_COLUMNS).unionByName(winners.select(*STORE_COLUMNS))


def stored_status(store: DataFrame) -> DataFrame:
    """One current score per stored game: the latest date's row, then the greatest score."""
    return store.groupBy(*GAME_KEY).agg(
        F.max_by("score", F.struct("date", F.col("score"))).alias("score"),
        F.count("*").alias("rows"),
    ).withColumn("finished", is_finished("score"))


def pending_games(fixtures: DataFrame, store: DataFrame, as_of) -> DataFrame:
    """Due fixtures whose request key is not stored with a finished score."""
    due = fixtures.where(F.col("gdate") <= F.lit(as_of)).select(
        "pool_id",
        request_season("gdate", "seasonCode").alias("season_code"),
        "gnum", "gdate", "round", F.col("leagueCode").alias("league_code"),
    )
    first = due.groupBy(*GAME_KEY).agg(
        F.min(F.struct("gdate", "round", "league_code")).alias("_f")
    ).select(*GAME_KEY, "_f.gdate", "_f.round", "_f.league_code")
    finished = stored_status(store).where(F.col("finished")).select(*GAME_KEY)
    return first.join(finished, GAME_KEY, "left_anti")


def flatten_players(store: DataFrame, counts: Observation | None = None) -> DataFrame:
    """One typed player line per element of each stored game's player array.

    Player text that is no array of objects only gives no lines, as do null and empty
    arrays. ``counts`` gets the number of such texts, ``malformed``, while the lines are
    computed.
    """
    arr = F.from_json(F.col("player_stats"), "array<map<string,string>>")
    clean = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull())
    with_arr = store.withColumns({"_players": arr, "_clean": F.coalesce(clean, F.lit(False))})
    if counts is not None:
        malformed = F.col("player_stats").isNotNull() & ~F.col("_clean")
        with_arr = with_arr.observe(counts, F.count_if(malformed).alias("malformed"))
    exploded = with_arr.where("_clean").select(*store.columns, F.explode("_players").alias("_p"))
    p = F.col("_p")

    def override(line_col: str, game_value):
        key = F.lit(line_col)
        return F.when(F.map_contains_key(p, key), F.element_at(p, key)).otherwise(game_value)

    typed_game = {
        "game_date": lambda v: F.when(F.map_contains_key(p, F.lit("game_date")),
                                      date_text(F.element_at(p, F.lit("game_date")))).otherwise(v),
        "game_num": lambda v: F.when(F.map_contains_key(p, F.lit("game_num")),
                                     game_number(F.element_at(p, F.lit("game_num")))).otherwise(v),
    }
    game_cols = {}
    for line_col, store_col in LINE_GAME_COLUMNS.items():
        v = F.col(store_col)
        game_cols[line_col] = typed_game[line_col](v) if line_col in typed_game else override(line_col, v)
    known = PLAYER_TEXT + PLAYER_COUNTERS + PROFILE_KEYS + list(LINE_GAME_COLUMNS) + ["pool_id"]
    extra = F.map_filter(p, lambda k, v: ~k.isin(*known))
    pool = F.when(F.map_contains_key(p, F.lit("pool_id")),
                  strip_space(F.element_at(p, F.lit("pool_id"))).try_cast("int")).otherwise(F.col("pool_id"))
    return exploded.select(
        pool.alias("pool_id"),
        game_cols["game_date"].alias("game_date"),
        game_cols["season"].alias("season"),
        game_cols["home_team"].alias("home_team"),
        game_cols["away_team"].alias("away_team"),
        *[F.element_at(p, F.lit(c)).alias(c) for c in PLAYER_TEXT[:3]],
        coerce_number(F.element_at(p, F.lit("point"))).alias("point"),
        game_cols["round"].alias("round"),
        game_cols["game_num"].alias("game_num"),
        game_cols["set_score"].alias("set_score"),
        *[coerce_number(F.element_at(p, F.lit(c))).alias(c) for c in PLAYER_COUNTERS if c != "point"],
        extra.alias("extra"),
    )


def typed_box_lines(lines: DataFrame) -> DataFrame:
    """Archived text lines in the typed player-line layout, for a union with flattened ones."""
    known = set(PLAYER_TEXT + PLAYER_COUNTERS + PROFILE_KEYS + list(LINE_GAME_COLUMNS) + ["pool_id"])
    rest = [c for c in lines.columns if c not in known]
    extra = (
        F.map_filter(F.map_from_arrays(F.array(*[F.lit(c) for c in rest]),
                                       F.array(*[F.col(c).cast("string") for c in rest])),
                     lambda k, v: v.isNotNull())
        if rest else F.create_map().cast(T.MapType(T.StringType(), T.StringType()))
    )
    return lines.select(
        "pool_id", date_text("game_date").alias("game_date"), "season", "home_team", "away_team",
        *PLAYER_TEXT, coerce_number("point").alias("point"), "round",
        game_number("game_num").alias("game_num"), "set_score",
        *[coerce_number(c).alias(c) for c in PLAYER_COUNTERS if c != "point"],
        extra.alias("extra"),
    )
