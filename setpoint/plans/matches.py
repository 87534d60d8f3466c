"""Jobs that turn archived player lines into team games, ratings and features.

Each job takes a Spark session and the folder holding the league tables and
returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from setpoint.functions.scores import parse_score
from setpoint.functions.text import clean_name, coerce_number, date_text, is_decimal_text, season_of_day
from setpoint.operators import features as feat
from setpoint.operators.form import lagged_form as add_lagged_form
from setpoint.operators.ingest import flatten_players, typed_box_lines
from setpoint.operators.names import audit_names, name_map
from setpoint.operators.pairing import GAME_KEY, pair_sides
from setpoint.operators.ratings import first_changes, latest_ratings, rating_losses, ratings_after, resume_elo
from setpoint.operators.ratings import pregame_elo as replay_elo
from setpoint.operators.teams import COUNTERS, FORM_METRICS
from setpoint.operators.teams import distinct_teams as teams_of
from setpoint.operators.teams import team_divisions as divisions_of
from setpoint.operators.teams import team_game_totals as team_game_totals_of
from setpoint.plans.common import all_lines, table, totals_from_archive
from setpoint.plans.ingest import game_ingest_batch
from setpoint.sources.workspace import cut_lineage, new_location, write_and_reload


def standardize_team_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every team-name text of the player lines mapped to its pool's standard code."""
    lines = table(spark, folder, "box_lines")
    names = None
    for c in ("tsname", "home_team", "away_team"):
        part = lines.select("pool_id", F.col(c).alias("name"))
        names = part if names is None else names.unionByName(part)
    return name_map(names, table(spark, folder, "team_aliases"))


def alias_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Team names that the alias rules miss or could give to several teams, and where they occur."""
    lines, fixtures = table(spark, folder, "box_lines"), table(spark, folder, "fixture_store")

    def named(df: DataFrame, column: str, *keep: str) -> DataFrame:
        return df.where(F.col(column).isNotNull()).select("pool_id", clean_name(column).alias("name"), *keep)

    in_lines = named(lines, "tsname").groupBy("pool_id", "name").agg(F.count("*").alias("lines"))
    in_fixtures = named(fixtures, "hname", "seasonCode", "gnum").union(named(fixtures, "aname", "seasonCode", "gnum")).distinct(
    ).groupBy("pool_id", "name").agg(F.count("*").alias("fixtures"))
    store = table(spark, folder, "game_store")
    others = [named(lines, "home_team"), named(lines, "away_team"), named(store, "home"), named(store, "away")]
    counted = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [in_lines, in_fixtures, *others])
    names = cut_lineage(counted.groupBy("pool_id", "name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("lines", "fixtures")]), spark)
    return audit_names(names.select("pool_id", "name"), table(spark, folder, "team_aliases")).join(names, ["pool_id", "name"])


def rating_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """How well ratings predict results for each step size and home advantage, and the best choice."""
    totals = team_game_totals_of(all_lines(spark, folder), table(spark, folder, "team_aliases"))
    games = pair_sides(totals).where(F.coalesce(parse_score("score")["set_diff"] != 0, F.lit(False)))
    choices = rating_losses(games, (10, 20, 30, 40), (0, 25, 50, 100)).groupBy("k", "home_advantage").agg(
        F.sum("games").alias("games"), (F.sum("loss") / F.sum("games")).alias("log_loss"))
    # One row per choice, so a window over all of them is cheap.
    best = F.row_number().over(Window.orderBy("log_loss", "k", "home_advantage")) == 1
    return choices.withColumn("chosen", best)


def team_divisions(spark: SparkSession, folder: str) -> DataFrame:
    """Division of every standard team code, and the number of games it has lines in."""
    return divisions_of(totals_from_archive(spark, folder), table(spark, folder, "team_aliases"))


def coerce_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Per counter column: rows, rows repaired to 0, and the total after coercion."""
    lines = table(spark, folder, "box_lines")
    aggs = []
    for c in COUNTERS:
        aggs += [
            F.count_if(~is_decimal_text(c)).alias(f"{c}__repaired"),
            F.sum(coerce_number(c)).alias(f"{c}__total"),
        ]
    wide = lines.agg(F.count("*").alias("lines"), *aggs)
    return wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col("lines"),
                     F.col(f"{c}__repaired").alias("repaired"),
                     F.coalesce(F.col(f"{c}__total"), F.lit(0.0)).alias("total"))
            for c in COUNTERS
        ]))
    )


def parse_set_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct set-score text of lines and fixtures, parsed."""
    scores = (
        table(spark, folder, "box_lines").select(F.col("set_score").alias("score"))
        .unionByName(table(spark, folder, "fixture_store").select("score"))
        .distinct()
    )
    p = parse_score("score")
    return scores.select(
        "score", p["valid"].alias("valid"), p["home_sets"].alias("home_sets"),
        p["away_sets"].alias("away_sets"), p["set_diff"].alias("set_diff"),
        p["total_sets"].alias("total_sets"), p["five_sets"].alias("five_sets"),
        p["home_win"].alias("home_win"), p["away_win"].alias("away_win"),
    )


def game_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct game-date texts of the lines with the parsed day and line count."""
    return (
        table(spark, folder, "box_lines").groupBy("game_date").agg(F.count("*").alias("lines"))
        .select("game_date", date_text("game_date").alias("game_day"), "lines")
    )


def team_game_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Player lines rolled up to one row per team and game."""
    return totals_from_archive(spark, folder)


def lagged_form(spark: SparkSession, folder: str) -> DataFrame:
    """Each team-game with the team's mean form over its previous five games."""
    return add_lagged_form(totals_from_archive(spark, folder)).select(
        "pool_id", "game_date", "game_num", "team_std", *[f"roll_{m}" for m in FORM_METRICS]
    )


def paired_games(spark: SparkSession, folder: str) -> DataFrame:
    """Valid games (one home and one away team row) with both sides on one row."""
    p = pair_sides(totals_from_archive(spark, folder))
    return p.select(
        *GAME_KEY, "home_team", "away_team", "home_point", "away_point",
        "home_attack_rate", "away_attack_rate", "home_receive_rate", "away_receive_rate",
        "home_bs", "away_bs", "home_ss", "away_ss", "home_err", "away_err",
        "result_win", "point_diff",
    )


def _elo_games(spark: SparkSession, folder: str) -> DataFrame:
    p = pair_sides(totals_from_archive(spark, folder))
    return replay_elo(p.select(*GAME_KEY, "home_team", "away_team", "result_win"))


def pregame_elo(spark: SparkSession, folder: str) -> DataFrame:
    """Both teams' Elo ratings going into every valid game, per pool."""
    return _elo_games(spark, folder).select(
        *GAME_KEY, "home_team", "away_team", "home_elo", "away_elo", "expected_home", "home_change"
    )


def league_rating_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's rating after each of its valid games, with its game count so far."""
    return ratings_after(_elo_games(spark, folder))


def team_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per team and season: rating going into its first game, after its last, and the change.

    Built from the same all-pool replay as ``league_rating_replay``; ratings
    carry over between seasons, so a season's start is the previous end. One
    grouped aggregation over the team-game rows, combined map-side.
    """
    games = _elo_games(spark, folder)
    sides = games.select(
        "pool_id", "game_date", "game_num",
        F.inline(F.array(
            F.struct(F.col("home_team").alias("team_std"), F.col("home_elo").alias("before"),
                     (F.col("home_elo") + F.col("home_change")).alias("after")),
            F.struct(F.col("away_team").alias("team_std"), F.col("away_elo").alias("before"),
                     (F.col("away_elo") - F.col("home_change")).alias("after")),
        )),
    )
    order = F.struct("game_date", "game_num")
    return sides.groupBy("pool_id", "team_std", season_of_day("game_date").alias("season_code")).agg(
        F.count("*").alias("games"),
        F.min_by("before", order).alias("elo_start"),
        F.max_by("after", order).alias("elo_end"),
    ).withColumn("elo_change", F.col("elo_end") - F.col("elo_start"))


FEATURE_OUTPUT = [*GAME_KEY, "home_team", "away_team", *feat.FEATURES, "result_win", "point_diff"]


def training_features(spark: SparkSession, folder: str) -> DataFrame:
    """The match feature table, written once and read back for its consumers."""
    features = feat.training_features(totals_from_archive(spark, folder)).select(*FEATURE_OUTPUT)
    return write_and_reload(features, spark, "training_features")


def training_features_with_rest(spark: SparkSession, folder: str) -> DataFrame:
    """Capped rest days of both sides for every match feature row."""
    rated = cut_lineage(feat.rated_games(totals_from_archive(spark, folder)), spark)
    complete = rated.dropna(subset=feat.FEATURES).select(*GAME_KEY)
    rest = feat.rest_days(rated.select(*GAME_KEY, "home_team", "away_team"))
    return complete.join(rest, GAME_KEY).select(*GAME_KEY, "home_rest", "away_rest", "diff_rest")


def distinct_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Every team of each pool, seeded with the initial rating."""
    return teams_of(totals_from_archive(spark, folder))


def complete_matchups(spark: SparkSession, folder: str) -> DataFrame:
    """Per pool: paired games, complete feature rows and the difference.

    Ratings are never missing, so the form differences alone decide.
    """
    complete = reduce(and_, [F.col(c).isNotNull() for c in feat.FORM_FEATURES])
    return feat.matchups(totals_from_archive(spark, folder)).groupBy("pool_id").agg(
        F.count("*").alias("paired"), F.count_if(complete).alias("complete")
    ).withColumn("dropped", F.col("paired") - F.col("complete"))


def division_backtest_elo(spark: SparkSession, folder: str, division: str = "Male") -> DataFrame:
    """Ratings replayed on one division's team games only, against the all-games replay."""
    totals = cut_lineage(totals_from_archive(spark, folder), spark)
    divisions = divisions_of(totals, table(spark, folder, "team_aliases")).where(
        F.col("division") == division
    ).select("pool_id", "team_std")
    only = feat.training_features(totals.join(divisions, ["pool_id", "team_std"], "left_semi"))
    every = feat.training_features(totals).select(*GAME_KEY, F.col("diff_elo").alias("diff_elo_all"))
    return only.select(*GAME_KEY, "diff_elo").join(every, GAME_KEY, "left")


def update_ratings(spark: SparkSession, lines: DataFrame, aliases: DataFrame, path: str,
                   saved: str | None = None) -> DataFrame:
    """Rate the games of all ``lines`` and keep them at ``path``, starting from those ``saved`` by an earlier run.

    Only games from a pool's first change on are rated anew, late corrections
    included; without ``saved`` all are. The earlier run's table stays as it is, so a run
    that was broken off is repeated with the same arguments. Returns each team's rating
    and games, the day of its pool's first change and how many games were rated anew.
    """
    totals = cut_lineage(team_game_totals_of(lines, aliases), spark)
    games = cut_lineage(pair_sides(totals).select(*GAME_KEY, "home_team", "away_team", "result_win"), spark)
    rated = replay_elo(games.limit(0)) if saved is None else spark.read.parquet(saved).drop("replayed")
    changes = cut_lineage(first_changes(games, rated), spark)
    resume_elo(games, rated, changes).write.mode("overwrite").parquet(path)
    now = spark.read.parquet(path)
    anew = now.groupBy("pool_id").agg(F.count_if("replayed").alias("replayed"))
    return teams_of(totals).join(latest_ratings(now), ["pool_id", "team_std"], "left").join(
        changes, "pool_id", "left").join(anew, "pool_id", "left").select(
        "pool_id", "team_std", F.coalesce("elo", "initial_elo").alias("elo"),
        F.coalesce("seq", F.lit(0)).cast("bigint").alias("games"), "first_change",
        F.coalesce("replayed", F.lit(0)).cast("bigint").alias("replayed"))


def resumed_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the stored games, then with the landed results, then once more without news.

    Each run starts from the ratings that the one before saved.
    """
    aliases, archived = table(spark, folder, "team_aliases"), typed_box_lines(table(spark, folder, "box_lines"))
    stored, loaded = table(spark, folder, "game_store"), game_ingest_batch(spark, folder)
    saved, runs = None, []
    for run, games in enumerate([stored, loaded, loaded], 1):
        path = new_location(spark, "ratings")
        ratings = update_ratings(spark, archived.unionByName(flatten_players(games)), aliases, path, saved)
        saved = path
        runs.append(ratings.select(F.lit(run).alias("run"), "*"))
    return reduce(DataFrame.unionByName, runs)
