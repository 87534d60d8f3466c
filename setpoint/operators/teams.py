"""Player lines rolled up to team games, plus team lists and divisions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from setpoint.functions.maths import safe_rate
from setpoint.functions.scores import side_won
from setpoint.functions.text import coerce_number, date_text, game_number
from setpoint.operators.names import alias_division, standardize_columns
from setpoint.sources.workspace import cut_lineage

COUNTERS = ["point", "attackSuccessRate", "ats", "att", "bs", "ss", "rs", "rt", "err"]
SUMMED = ["ats", "att", "bs", "ss", "err", "rs", "rt", "point"]
FORM_METRICS = ["attack_rate", "bs", "ss", "err", "receive_rate"]
REQUIRED_LINE_COLUMNS = ["tsname", "set_score"]


def conform_line_columns(lines: DataFrame) -> DataFrame:
    """Accept the older column names and fail early when a required one is absent."""
    renames = {"team_name": "tsname", "score": "set_score"}
    for old, new in renames.items():
        if old in lines.columns and new not in lines.columns:
            lines = lines.withColumnRenamed(old, new)
    missing = [c for c in REQUIRED_LINE_COLUMNS if c not in lines.columns]
    if missing:
        raise ValueError(f"player lines lack required columns: {missing}")
    return lines


def keyed_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Player lines with typed game keys and numeric counters, and the columns ``keep`` as they are.

    Accepts raw text lines (dates and numbers as text) or typed lines.
    """
    lines = conform_line_columns(lines)
    gd = lines.schema["game_date"].dataType.simpleString()
    gn = lines.schema["game_num"].dataType.simpleString()
    return lines.select(
        "pool_id",
        (F.col("game_date") if gd == "date" else date_text("game_date")).alias("game_date"),
        (F.col("game_num").cast("bigint") if gn != "string" else game_number("game_num")).alias("game_num"),
        "tsname", "home_team", "set_score", *keep,
        *[
            (coerce_number(c) if lines.schema[c].dataType.simpleString() == "string"
             else F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(c)
            for c in SUMMED
        ],
    )


def team_game_totals(lines: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per ``(pool_id, game_date, game_num, team_std)`` with summed counters.

    ``home_team_std`` is the smallest standardised home team of the group and
    ``score`` its smallest non-null set score. Rates are 0 on a non-positive
    denominator; ``is_win`` reads the score from the team's side.

    Lines are first summed per game and raw team/home names, so the shuffle
    carries one row per team and game instead of one per player, and names are
    standardised on that much smaller table before the final roll-up. It is
    checkpointed, so the lines are read once for names and sums alike.
    """
    keyed = keyed_lines(lines)
    # The set score is a grouping key here rather than a min(): with only sums
    # left, this roll-up of the raw lines runs as a hash aggregate (a string
    # min would force a sort of every line). A team-game's lines nearly always
    # share one score, so the extra key adds almost no rows, and the min over
    # these partial rows below equals the min over the lines.
    raw_key = ["pool_id", "game_date", "game_num", "tsname", "home_team", "set_score"]
    partial = cut_lineage(keyed.groupBy(*raw_key).agg(*[F.sum(c).alias(c) for c in SUMMED]), lines.sparkSession)
    named = standardize_columns(partial, aliases, {"tsname": "team_std", "home_team": "home_std"})
    totals = named.groupBy("pool_id", "game_date", "game_num", "team_std").agg(
        *[F.sum(c).alias(c) for c in SUMMED],
        F.min("home_std").alias("home_team_std"),
        F.min("set_score").alias("score"),
    )
    is_home = F.col("team_std") == F.col("home_team_std")
    return totals.select(
        "pool_id", "game_date", "game_num", "team_std", "home_team_std", "score",
        *SUMMED,
        safe_rate("ats", "att").alias("attack_rate"),
        safe_rate("rs", "rt").alias("receive_rate"),
        is_home.alias("is_home"),
        side_won("score", is_home).alias("is_win"),
    )


def distinct_teams(totals: DataFrame, initial: float = 1500.0) -> DataFrame:
    """Every team code seen in the pool's team games, seeded with a rating."""
    return totals.groupBy("pool_id", "team_std").agg(
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    ).select("pool_id", "team_std", F.lit(float(initial)).alias("initial_elo"), "first_date", "last_date")


def team_divisions(totals: DataFrame, aliases: DataFrame) -> DataFrame:
    """Division and game count per standard team code of the team games.

    Each team-game row is one distinct game of that team, so the game count is
    a plain row count; codes without a rule (``''`` included) are 'Unknown'.
    """
    teams = totals.groupBy("pool_id", "team_std").agg(F.count("*").alias("games"))
    divisions = alias_division(aliases)
    return teams.join(divisions, ["pool_id", "team_std"], "left").select(
        "pool_id", "team_std",
        F.coalesce("division", F.lit("Unknown")).alias("division"),
        "games",
    )


def with_home_division(games: DataFrame, aliases: DataFrame, home_col: str = "home_team") -> DataFrame:
    """Attach the division of each game's home team; teams without rules are 'Unknown'."""
    d = alias_division(aliases).select(
        F.col("pool_id").alias("_d_pool"), F.col("team_std").alias("_d_team"), "division"
    )
    return (
        games.join(d, (games["pool_id"] == d["_d_pool"]) & (games[home_col] == d["_d_team"]), "left")
        .drop("_d_pool", "_d_team")
        .withColumn("division", F.coalesce("division", F.lit("Unknown")))
    )
