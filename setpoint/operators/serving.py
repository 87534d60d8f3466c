"""Team state as of a day and the fixtures of that day joined to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setpoint.operators.form import current_form, side_rows
from setpoint.operators.history import before_each_day
from setpoint.operators.names import standardize_columns
from setpoint.operators.ordering import in_blocks
from setpoint.operators.pairing import GAME_KEY, pair_sides
from setpoint.operators.ratings import pregame_elo, ratings_after
from setpoint.operators.teams import FORM_METRICS, distinct_teams

TEAM_KEY = ["pool_id", "team_std"]
FIXTURE_KEY = ["pool_id", "season_code", "gnum"]


def team_state(totals: DataFrame, initial: float = 1500.0, n: int = 5) -> DataFrame:
    """Per team: rating after its last valid game, that game's date, and current form.

    ``totals`` should already hold only games before the day of interest. A team
    without a valid game keeps the initial rating, a null date and zero form.
    """
    teams = distinct_teams(totals, initial)
    paired = pair_sides(totals)
    rated = pregame_elo(paired.select(*GAME_KEY, "home_team", "away_team", "result_win"))
    last = ratings_after(rated).groupBy(*TEAM_KEY).agg(
        F.max_by(F.struct("elo_after", "game_date"), F.struct("game_date", "game_num")).alias("_l")
    ).select(*TEAM_KEY, F.col("_l.elo_after").alias("elo"), F.col("_l.game_date").alias("last_date"))
    form = current_form(paired, teams, n)
    return (
        teams.select(*TEAM_KEY)
        .join(last, TEAM_KEY, "left")
        .join(form, TEAM_KEY, "left")
        .select(
            *TEAM_KEY, F.coalesce("elo", F.lit(float(initial))).alias("elo"), "last_date",
            *FORM_METRICS,
        )
    )


def states_on_days(totals: DataFrame, asked: DataFrame, initial: float = 1500.0, n: int = 5) -> DataFrame:
    """The rows of ``team_state`` for many days at once, with their ``day``.

    ``asked`` lists ``pool_id, team_std, day``. A team's state changes on the days it
    has games and holds until the next, so one table of these changes, carried forward
    to the days that are asked for, answers them all. A team without a game before a day
    is null in ``elo`` and form.
    """
    paired = pair_sides(totals)
    rated = ratings_after(pregame_elo(paired.select(*GAME_KEY, "home_team", "away_team", "result_win")))
    recent = Window.partitionBy("_block", *TEAM_KEY).orderBy("game_date", "game_num").rowsBetween(1 - n, 0)
    form = in_blocks(side_rows(paired), TEAM_KEY, ["game_date", "game_num"], reach=n - 1).withColumns(
        {m: F.avg(m).over(recent) for m in FORM_METRICS}).where(~F.col("_copy"))
    after = form.join(rated, [*TEAM_KEY, "game_date", "game_num"]).select(
        *TEAM_KEY, F.col("game_date").alias("day"), "game_num",
        F.struct(F.col("elo_after").alias("elo"), F.col("game_date").alias("last_date"), *FORM_METRICS).alias("after"))
    seen = totals.select(*TEAM_KEY, F.col("game_date").alias("day"), F.lit(True).alias("seen"))
    changes = seen.unionByName(after, allowMissingColumns=True).groupBy(*TEAM_KEY, "day").agg(
        F.max("seen").alias("seen"), F.max_by("after", F.struct(F.col("after").isNotNull(), "game_num")).alias("after"))
    found = before_each_day(changes, asked, TEAM_KEY, {"_days": F.count("seen"), "_last": F.last("after", ignorenulls=True)})
    zero = {"elo": F.lit(initial), "last_date": F.lit(None).cast("date")} | {m: F.lit(0.0) for m in FORM_METRICS}
    return found.where("_days > 0").select(*TEAM_KEY, "day", *[
        F.coalesce(F.col(f"_last.{c}"), default).alias(c) for c, default in zero.items()])


def day_fixtures(fixtures: DataFrame, as_of) -> DataFrame:
    """One row per fixture key dated on ``as_of``; repeated rows count once."""
    return (
        fixtures.where(F.col("gdate") == F.lit(as_of))
        .groupBy("pool_id", F.col("seasonCode").alias("season_code"), "gnum")
        .agg(F.min(F.struct("hname", "aname")).alias("_f"))
        .select(*FIXTURE_KEY, F.col("_f.hname").alias("hname"), F.col("_f.aname").alias("aname"))
    )


def attach_team_state(fixtures: DataFrame, state: DataFrame, aliases: DataFrame) -> DataFrame:
    """Both sides' state on each fixture, with a status flag for unknown teams."""
    return attach_states(standardize_columns(fixtures, aliases, {"hname": "home_team", "aname": "away_team"}), state)


def attach_states(fixtures: DataFrame, state: DataFrame) -> DataFrame:
    """Both sides' state on fixtures with standard team codes.

    If ``state`` is for many days, each fixture gets the state on its own ``day``.
    """

    by_day = [c for c in state.columns if c == "day"]

    def side(prefix: str) -> DataFrame:
        return state.select(
            F.col("pool_id").alias(f"_{prefix}_pool"), F.col("team_std").alias(f"_{prefix}_team"),
            F.lit(True).alias(f"_{prefix}_found"), *[F.col(c).alias(f"_{prefix}_{c}") for c in by_day],
            *[F.col(c).alias(f"{prefix}_{c}") for c in ["elo", "last_date", *FORM_METRICS]],
        )

    joined = fixtures
    for prefix in ("home", "away"):
        own = {"pool_id": f"_{prefix}_pool", f"{prefix}_team": f"_{prefix}_team"} | {c: f"_{prefix}_{c}" for c in by_day}
        joined = joined.join(side(prefix), [F.col(k) == F.col(v) for k, v in own.items()], "left")
    hf, af = F.col("_home_found").isNotNull(), F.col("_away_found").isNotNull()
    status = (
        F.when(hf & af, "ok").when(af, "no_home").when(hf, "no_away").otherwise("no_data")
    )
    return joined.withColumn("status", status).drop(
        *[f"_{prefix}_{c}" for prefix in ("home", "away") for c in ("pool", "team", "found", "day")])


def capped_rest(last_date, as_of, default: int = 4, cap: int = 14):
    """Days since the last game, ``default`` when there is none, at most ``cap``."""
    return F.least(F.coalesce(F.datediff(F.lit(as_of), last_date), F.lit(default)), F.lit(cap)).cast("int")
