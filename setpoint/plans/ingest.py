"""Jobs that load landed responses into the stored schedule and game tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.functions.scores import is_finished
from setpoint.functions.text import date_text, game_number, request_season, season_from_date, season_text
from setpoint.operators.ordering import with_positions
from setpoint.operators import ingest as ing
from setpoint.plans.common import DEFAULT_AS_OF, as_date, table
from setpoint.sources.feeds import (
    STORE_COLUMNS, is_backfill, is_strict, latest_per_key, parse_game_feeds, parse_season_feeds,
    season_rows, store_row, strict_reason,
)
from setpoint.sources.tables import SCHEMAS, read_table, table_path
from setpoint.sources.workspace import cut_lineage, file_system, new_location, write_and_reload
from setpoint.streaming.game_stream import ingest_stream

log = logging.getLogger(__name__)


def accepted_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Each landed game response classified for incremental and backfill loads."""
    return ing.classify_feeds(table(spark, folder, "game_feeds"))


def normalize_feed_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Each response's request envelope as a typed game key."""
    f = table(spark, folder, "game_feeds")
    return f.select(
        "feed_id", "pool_id", season_text("season_code").alias("season_code"),
        game_number("gnum").alias("gnum"), date_text("date", trim=True).alias("game_date"),
    )


def payload_json(spark: SparkSession, folder: str) -> DataFrame:
    """Game object and player and team arrays of backfill-acceptable responses as JSON text."""
    p = parse_game_feeds(table(spark, folder, "game_feeds"))
    return p.where(is_backfill()).select(
        "feed_id", "home", "away", "score", "game_meta", "player_stats", "team_stats"
    )


def _snapshot(df: DataFrame, spark: SparkSession, name: str) -> DataFrame:
    """Write a table as a new snapshot folder (earlier ones stay) and read it back."""
    return write_and_reload(df, spark, name)


def game_ingest_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert accepted landed game responses into the stored game table.

    Every body is parsed once, into a table of responses. The rejected ones are written
    to a quarantine folder with their reason, and the new store is written as a new snapshot, leaving the old one intact.
    Rerunning on the same input yields the same table, since every winner
    replaces itself.
    """
    parsed = parse_game_feeds(table(spark, folder, "game_feeds")).withColumn("reason", strict_reason())
    rejected = F.col("reason").isNotNull()
    envelope = ["feed_id", "pool_id", "date", "season_code", "round", "gnum", "status", "fetched_at"]
    game = F.struct(*[c.alias(name) for name, c in store_row().items()])
    taken = write_and_reload(parsed.select(
        *envelope, F.when(rejected, F.col("body")).alias("body"), "reason", F.when(~rejected, game).alias("game"),
    ), spark, "game_responses")
    taken.where(rejected).drop("game").write.parquet(new_location(spark, "game_quarantine"))
    winners = latest_per_key(taken.where(~rejected).select("fetched_at", "feed_id", "game.*"), ing.GAME_KEY)
    store = table(spark, folder, "game_store")
    return _snapshot(ing.upsert_games(store, winners), spark, "game_store")


#: Landed files that a backfill takes in before it saves its progress.
BACKFILL_FILES = 64


def game_backfill(spark: SparkSession, folder: str, location: str | None = None,
                  files_per_batch: int = BACKFILL_FILES) -> DataFrame:
    """A fresh stored game table from every backfill-acceptable response.

    The load runs as the checkpointed file stream used for incremental loads,
    starting from an empty store: progress is saved after every micro-batch,
    and each key's winner is fixed by ``(fetched_at, feed_id)``, so a rerun gives
    the same table. An interrupted load resumes where it stopped if it is called
    again with the same ``location``; without one each call starts afresh.
    """
    base = location or new_location(spark, "game_backfill")
    empty = spark.createDataFrame([], SCHEMAS["game_store"]).select(*STORE_COLUMNS)
    return ingest_stream(
        spark, table_path(folder, "game_feeds"), empty, log=f"{base}/store", checkpoint=f"{base}/checkpoint",
        max_files_per_trigger=files_per_batch, backfill=True,
    )


def exclude_refreshed(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games whose key is not among the strictly accepted responses."""
    winners = ing.accepted_winners(table(spark, folder, "game_feeds"))
    store = table(spark, folder, "game_store")
    return store.join(winners.select(*ing.GAME_KEY), ing.GAME_KEY, "left_anti").select(
        "pool_id", "season_code", "gnum", "date", "score"
    )


def ingest_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of attempted, accepted and failed responses and of kept, added and total rows.

    Feed flags, kept stored rows and accepted keys are tagged and unioned, so
    every count comes out of one global aggregate with no join between them.
    """
    parsed = parse_game_feeds(table(spark, folder, "game_feeds"))
    feed_rows = parsed.select(
        F.lit("feed").alias("src"), is_strict().alias("ok"),
        ((F.col("status") == 200) & F.col("_malformed_players")).alias("bad"),
    )
    keys = parsed.where(is_strict()).select(
        "pool_id", F.col("key_season").alias("season_code"), F.col("key_gnum").alias("gnum")
    ).distinct()
    store = table(spark, folder, "game_store")
    kept = store.join(keys, ing.GAME_KEY, "left_anti").select(
        F.lit("kept").alias("src"), F.lit(None).cast("boolean").alias("ok"),
        F.lit(None).cast("boolean").alias("bad"),
    )
    marked = keys.join(store.select(*ing.GAME_KEY), ing.GAME_KEY, "left_semi").select(
        *ing.GAME_KEY, F.lit(True).alias("ok")
    )
    key_rows = keys.join(marked, ing.GAME_KEY, "left").select(
        F.lit("key").alias("src"), F.coalesce("ok", F.lit(False)).alias("ok"),
        F.lit(None).cast("boolean").alias("bad"),
    )
    tagged = feed_rows.unionByName(kept).unionByName(key_rows)
    src = F.col("src")
    totals = tagged.agg(
        F.count_if(src == "feed").alias("attempted"),
        F.count_if((src == "feed") & F.col("ok")).alias("accepted"),
        F.count_if(src == "kept").alias("kept"),
        F.count_if((src == "key") & ~F.col("ok")).alias("added"),
        F.count_if((src == "key") & F.col("ok")).alias("replaced"),
        F.count_if(src == "key").alias("_keys"),
        F.count_if((src == "feed") & F.col("bad")).alias("malformed"),
    )
    return totals.select(
        "attempted", "accepted", (F.col("attempted") - F.col("accepted")).alias("failed"),
        "kept", "added", "replaced", (F.col("kept") + F.col("_keys")).alias("total"), "malformed",
    )


def stored_game_status(spark: SparkSession, folder: str) -> DataFrame:
    """One current score per stored game and whether it counts as finished."""
    return ing.stored_status(table(spark, folder, "game_store")).select(
        *ing.GAME_KEY, "score", "finished", "rows"
    )


def pending_game_worklist(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Due fixtures not stored with a finished score, with their request keys."""
    return ing.pending_games(
        table(spark, folder, "fixture_store"), table(spark, folder, "game_store"), as_date(as_of)
    )


def finished_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct stored fixture score and whether it counts as finished."""
    return table(spark, folder, "fixture_store").groupBy("score").agg(
        F.count("*").alias("fixtures")
    ).select("score", is_finished("score").alias("finished"), "fixtures")


def season_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Request season code of every stored fixture, from its date when in range."""
    f = table(spark, folder, "fixture_store").select("pool_id", "gdate", "gnum", "seasonCode").distinct()
    derived = season_from_date("gdate")
    return f.select(
        "pool_id", "gdate", "gnum", "seasonCode",
        request_season("gdate", "seasonCode").alias("season_code"),
        derived.isNotNull().alias("derived"),
    )


def games_on_day(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, mode: str = "on") -> DataFrame:
    """Stored fixtures on a day ('on'), up to it ('through') or before it ('before')."""
    d = F.lit(as_date(as_of))
    cond = {"on": F.col("gdate") == d, "through": F.col("gdate") <= d, "before": F.col("gdate") < d}[mode]
    return table(spark, folder, "fixture_store").where(cond).select(
        "pool_id", "gdate", "gnum", "seasonCode", "hname", "aname", "score"
    )


def chronological_order(spark: SparkSession, folder: str) -> DataFrame:
    """Each pool's stored fixtures numbered from 1 in date and game-number order.

    Exact copies of a row are collapsed into one row with a count before the
    sort and expanded back into consecutive numbers after it. Numbers come from
    a global position (``with_positions``) minus the position where the pool
    starts, so a pool holding most fixtures is still sorted across many tasks.
    """
    cols = ["pool_id", "gdate", "gnum", "seasonCode"]
    copies = table(spark, folder, "fixture_store").groupBy(*cols).agg(F.count("*").alias("_copies"))
    order = [F.col("pool_id"), F.col("gdate").asc_nulls_last(), F.col("gnum").asc_nulls_last(),
             F.col("seasonCode")]
    placed = with_positions(copies, order, weight="_copies", name="_start")
    # Rows in earlier pools, from a table with one row per pool.
    earlier = Window.orderBy("pool_id").rowsBetween(Window.unboundedPreceding, -1)
    pool_start = copies.groupBy("pool_id").agg(F.sum("_copies").alias("_n")).select(
        "pool_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_pool_start")
    )
    first = F.col("_start") - F.col("_pool_start") + 1
    return placed.join(pool_start, "pool_id").select(
        *cols, F.explode(F.sequence(first, first + F.col("_copies") - 1)).alias("seq"),
    )


def recent_fixtures(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, n: int = 3) -> DataFrame:
    """The last ``n`` distinct fixtures of each pool dated up to a day."""
    cols = ["pool_id", "gdate", "gnum", "seasonCode", "hname", "aname", "score"]
    f = table(spark, folder, "fixture_store").where(F.col("gdate") <= F.lit(as_date(as_of))).select(*cols).distinct()
    w = Window.partitionBy("pool_id").orderBy(
        F.col("gdate").desc(), F.col("gnum").desc(), *[F.col(c).asc() for c in cols[3:]]
    )
    return f.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n).select(
        "pool_id", "rank", *cols[1:]
    )


SCHEDULE_COLUMNS = [
    "pool_id", "season_code", "gdate", "gnum", "league_code", "round", "gender", "hname", "aname",
    "score", *[f"hs{i}point" for i in range(1, 6)], *[f"as{i}point" for i in range(1, 6)],
    "place", "spectators", "gstime", "sptime", "referee",
]


def stored_schedule(fixtures: DataFrame) -> DataFrame:
    """The stored fixture table in the schedule layout."""
    return fixtures.select(
        "pool_id", F.col("seasonCode").alias("season_code"), "gdate", "gnum",
        F.col("leagueCode").alias("league_code"), *SCHEDULE_COLUMNS[5:],
    )


def refreshed_schedule_rows(season_feeds: DataFrame) -> DataFrame:
    """Rows of the winning usable response per ``(pool_id, season_code)``."""
    p = parse_season_feeds(season_feeds).where("usable")
    winners = latest_per_key(p.select("pool_id", "season_code", "fetched_at", "feed_id", "_content"),
                             ["pool_id", "season_code"])
    return season_rows(winners).select(*SCHEDULE_COLUMNS)


def schedule_refresh(spark: SparkSession, folder: str, location: str | None = None) -> DataFrame:
    """Replace the seasons each pool refreshed; keep every other stored fixture.

    The schedule is a table partitioned by season code, which is read back as text
    through the declared schema. Only seasons with refreshed pools are written anew,
    so applying the same refresh twice leaves the table as it was. ``location``
    keeps the table for later refreshes; without it each call starts from the stored
    fixtures.
    """
    path = location or new_location(spark, "schedule")
    stored = stored_schedule(table(spark, folder, "fixture_store"))
    fs, target = file_system(spark, path)
    if not fs.exists(target):
        _by_season(stored).parquet(path)
    schedule = spark.read.schema(stored.schema).parquet(path)
    fresh = cut_lineage(refreshed_schedule_rows(table(spark, folder, "season_feeds")), spark)
    others = schedule.join(fresh.select("season_code").distinct(), "season_code", "left_semi").join(
        fresh.select("pool_id", "season_code").distinct(), ["pool_id", "season_code"], "left_anti")
    # A copy, since its own partitions are overwritten.
    seasons = cut_lineage(others.select(*SCHEDULE_COLUMNS).unionByName(fresh), spark)
    _by_season(seasons).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    return spark.read.schema(stored.schema).parquet(path).select(*SCHEDULE_COLUMNS)


def _by_season(schedule: DataFrame) -> DataFrameWriter:
    """Rows are gathered by season, large seasons in several parts, so that a season has few files."""
    return schedule.hint("rebalance", F.col("season_code")).write.partitionBy("season_code")


def fixture_append(spark: SparkSession, folder: str) -> DataFrame:
    """Refreshed schedule rows appended to the stored ones, aligned by column name."""
    stored = stored_schedule(table(spark, folder, "fixture_store"))
    fresh = refreshed_schedule_rows(table(spark, folder, "season_feeds"))
    return stored.unionByName(fresh, allowMissingColumns=True)


def flatten_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Stored games' player arrays as typed player lines, written as a table.

    Stored games whose player array is malformed give no lines and are counted.
    """
    counts = Observation()
    out = write_and_reload(ing.flatten_players(table(spark, folder, "game_store"), counts), spark, "player_lines")
    log.info("stored games dropped for malformed player arrays: %d", counts.get["malformed"])
    return out


PROFILE_COLUMNS = ["profileImg", "career", "birthDate", "teamCode"]
FRONT_COLUMNS = ["game_date", "season", "home_team", "away_team", "tsname", "pname", "position", "point"]


def tidy_columns(df: DataFrame) -> DataFrame:
    """Drop profile columns and move the eight main columns to the front."""
    kept = [c for c in df.columns if c not in PROFILE_COLUMNS]
    front = [c for c in FRONT_COLUMNS if c in kept]
    return df.select(*front, *[c for c in kept if c not in front])


def tidy_player_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The player lines with their main columns first and without the players' profiles."""
    return tidy_columns(table(spark, folder, "box_lines"))


# Written for null cells so that they stay distinct from empty text on reading.
CSV_NULL = "\\N"
# Cells that read like it, which get one more backslash in the file.
LIKE_CSV_NULL = r"^\\+N$"
# A file whose cells may hold line breaks is read by one task, so none gets more lines than this.
LINES_PER_FILE = 100_000


def export_lines_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the player lines as headered UTF-8 CSV and read them back as text.

    Quotes are escaped by doubling them, which keeps JSON-bearing cells whole;
    surrounding spaces are kept, empty text is written as ``""``, null as ``\\N``
    and a cell of just that text with one more backslash, so the read-back rows equal the stored ones exactly.
    The files stay small however much a stored part holds, so that many tasks share the reading.
    """
    lines = read_table(spark, folder, "box_lines")
    cells = {c: F.col(c).cast("string") for c in lines.columns}
    text = lines.select(*[F.when(v.rlike(LIKE_CSV_NULL), F.concat(F.lit("\\"), v)).otherwise(v).alias(c) for c, v in cells.items()])
    path = new_location(spark, "lines_csv")
    (text.write.option("header", True).option("encoding", "UTF-8").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", CSV_NULL).option("emptyValue", '""')
     .option("maxRecordsPerFile", LINES_PER_FILE)
     .csv(path))
    schema = ", ".join(f"`{c}` string" for c in text.columns)
    back = (spark.read.schema(schema).option("header", True).option("encoding", "UTF-8")
            .option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", CSV_NULL).option("emptyValue", "")
            .csv(path))
    return back.select(*[
        F.when(F.col(c).rlike(LIKE_CSV_NULL), F.substring(c, 2, 1 << 30)).otherwise(F.col(c)).alias(c)
        for c in ("pool_id", "game_date", "tsname", "pname", "set_score", "att", "career")])
