"""Forecast inputs from the precomputed per-game history table.

Fixtures look back at each team's latest earlier history row and at the earlier
meetings of the two teams. For fixtures of one day both are grouped aggregates
on the history before it, joined on equality keys. For fixtures of many days the
history is first reduced to one row per team (or pair of teams) and day, and the
days that are asked for are put between those rows; one pass in the order of days
then carries the latest row, or the running counts, forward to them. Either way no
range join or pair of rows is formed, and no task holds more rows of a team than
there are days. Team names are matched exactly as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

METRICS = ["att", "recv", "blk", "srv", "err"]
FIXTURE_KEY = ["pool_id", "season_code", "gnum"]


def team_appearances(history: DataFrame) -> DataFrame:
    """One row per team and game: that side's averages and lineup power."""

    def side(prefix: str) -> F.Column:
        return F.struct(
            F.col(f"{prefix}_team").alias("team"), F.lit(prefix).alias("side"),
            *[F.col(f"{prefix}_avg_{m}").alias(f"avg_{m}") for m in METRICS],
            F.col(f"{prefix}_lineup_power").alias("lineup_power"),
        )

    return history.select("pool_id", "date", "game_num", F.inline(F.array(side("home"), side("away"))))


def latest_appearance(history: DataFrame, as_of) -> DataFrame:
    """Each team's latest appearance strictly before ``as_of`` (by date, then game number)."""
    apps = team_appearances(history).where(F.col("date") < F.lit(as_of))
    values = [f"avg_{m}" for m in METRICS] + ["lineup_power"]
    return apps.groupBy("pool_id", "team").agg(
        F.max(F.struct("date", "game_num", *values)).alias("_l")
    ).select("pool_id", "team", F.col("_l.date").alias("last_date"), *[F.col(f"_l.{v}").alias(v) for v in values])


def latest_before(fixtures: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Fixtures with both teams' last history row before the day, home minus away.

    ``fixtures`` holds ``FIXTURE_KEY, hname, aname``. A fixture lacking either
    side gets ``has_history`` false and null differences.
    """
    last = latest_appearance(history, as_of)

    def side(prefix: str) -> DataFrame:
        return last.select(
            F.col("pool_id").alias(f"_{prefix}_pool"), F.col("team").alias(f"_{prefix}_team"),
            F.col("last_date").alias(f"{prefix}_last_date"),
            *[F.col(f"avg_{m}").alias(f"{prefix}_{m}") for m in METRICS],
            F.col("lineup_power").alias(f"{prefix}_power"),
        )

    h, a = side("home"), side("away")
    j = (
        fixtures.join(h, (fixtures["pool_id"] == h["_home_pool"]) & (fixtures["hname"] == h["_home_team"]), "left")
        .join(a, (fixtures["pool_id"] == a["_away_pool"]) & (fixtures["aname"] == a["_away_team"]), "left")
    )
    has = F.col("_home_team").isNotNull() & F.col("_away_team").isNotNull()
    diffs = {
        f"diff_{m}": F.when(has, F.col(f"home_{m}") - F.col(f"away_{m}")) for m in METRICS + ["power"]
    }
    return j.select(
        *FIXTURE_KEY, F.col("hname").alias("home_team"), F.col("aname").alias("away_team"),
        "home_last_date", "away_last_date", *[v.alias(k) for k, v in diffs.items()],
        has.alias("has_history"),
    )


def head_to_head(fixtures: DataFrame, history: DataFrame, as_of) -> DataFrame:
    """Share of earlier meetings won by the fixture's home team; 0.5 with none.

    History is pre-aggregated per ``(pool, home, away)`` before the join, so a
    pair that met very often is a single row by then.
    """
    meets = history.where(F.col("date") < F.lit(as_of)).groupBy("pool_id", "home_team", "away_team").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("score_diff") > 0).alias("home_won"),
        F.count_if(F.col("score_diff") < 0).alias("away_won"),
    )
    same = meets.select(
        F.col("pool_id").alias("_s_pool"), F.col("home_team").alias("_s_h"), F.col("away_team").alias("_s_a"),
        F.col("n").alias("_s_n"), F.col("home_won").alias("_s_w"),
    )
    swapped = meets.select(
        F.col("pool_id").alias("_r_pool"), F.col("home_team").alias("_r_h"), F.col("away_team").alias("_r_a"),
        F.col("n").alias("_r_n"), F.col("away_won").alias("_r_w"),
    )
    f = fixtures
    j = (
        f.join(same, (f["pool_id"] == same["_s_pool"]) & (f["hname"] == same["_s_h"]) & (f["aname"] == same["_s_a"]), "left")
        .join(swapped, (f["pool_id"] == swapped["_r_pool"]) & (f["hname"] == swapped["_r_a"]) & (f["aname"] == swapped["_r_h"]), "left")
    )
    meetings = F.coalesce("_s_n", F.lit(0)) + F.when(F.col("hname") != F.col("aname"), F.coalesce("_r_n", F.lit(0))).otherwise(0)
    wins = F.coalesce("_s_w", F.lit(0)) + F.when(F.col("hname") != F.col("aname"), F.coalesce("_r_w", F.lit(0))).otherwise(0)
    return j.select(
        *FIXTURE_KEY, meetings.cast("bigint").alias("meetings"), wins.cast("bigint").alias("home_wins"),
    ).withColumn(
        "h2h_rate", F.when(F.col("meetings") > 0, F.col("home_wins") / F.col("meetings")).otherwise(F.lit(0.5))
    )


def before_each_day(events: DataFrame, asked: DataFrame, key: list[str], found: dict[str, Column]) -> DataFrame:
    """Aggregates of the events of earlier days, for every key and ``day`` in ``asked``.

    ``events`` has one row per key and ``day`` at most. A day without earlier events
    gets what the aggregates in ``found`` give for no rows.
    """
    rows = events.where("day is not null").withColumn("_asked", F.lit(False)).unionByName(
        asked.select(*key, "day").distinct().withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    earlier = Window.partitionBy(*key).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    return rows.select(*key, "day", "_asked", *[c.over(earlier).alias(name) for name, c in found.items()]).where(
        "_asked").drop("_asked")


def latest_rows(history: DataFrame, asked: DataFrame) -> DataFrame:
    """Each team's ``last`` history values (with their ``date``) before each ``day`` asked for.

    Of several rows of a team's last day the greatest game number counts, then the
    greatest row, its columns compared in their order.
    """
    order = F.struct("game_num", *[c for c in history.columns if c not in ("pool_id", "date", "game_num")])

    def side(prefix: str) -> Column:
        return F.struct(F.col(f"{prefix}_team").alias("team"), F.struct(
            F.col("date"), *[F.col(f"{prefix}_avg_{m}").alias(m) for m in METRICS],
            F.col(f"{prefix}_lineup_power").alias("power")).alias("values"))

    sides = history.select("pool_id", F.col("date").alias("day"), order.alias("order"),
                           F.inline(F.array(side("home"), side("away"))))
    daily = sides.groupBy("pool_id", "team", "day").agg(F.max_by("values", "order").alias("values"))
    return before_each_day(daily, asked, ["pool_id", "team"], {"last": F.last("values", ignorenulls=True)})


def running_meetings(history: DataFrame, asked: DataFrame) -> DataFrame:
    """Meetings of two teams, and the wins of each, before each ``day`` asked for.

    A pair is ``first`` and ``second`` in the order of their names, whoever is at home.
    """
    is_first = F.col("home_team") <= F.col("away_team")
    home_won, away_won = F.col("score_diff") > 0, F.col("score_diff") < 0
    daily = history.groupBy(
        "pool_id", F.least("home_team", "away_team").alias("first"), F.greatest("home_team", "away_team").alias("second"),
        F.col("date").alias("day"),
    ).agg(F.count("*").alias("n"), F.count_if(F.when(is_first, home_won).otherwise(away_won)).alias("first_won"),
          F.count_if(F.when(is_first, away_won).otherwise(home_won)).alias("second_won"))
    return before_each_day(daily, asked, ["pool_id", "first", "second"], {
        "meetings": F.sum("n"), "first_wins": F.sum("first_won"), "second_wins": F.sum("second_won")})


def history_features(games: DataFrame, history: DataFrame) -> DataFrame:
    """Add what the history of earlier days says about each game, whatever day it is on.

    ``games`` has ``pool_id, day, home_team, away_team``. Added are ``has_history``,
    the home-minus-away ``diff_*`` of the teams' last rows and of their idle days, and
    ``h2h_rate``, 0.5 without a meeting. All but the first are null if a side has no
    earlier game. Games of the same day never count, nor do later ones.
    """
    sides = games.select("pool_id", "day", F.explode(F.array("home_team", "away_team")).alias("team"))
    last = latest_rows(history, sides)
    pair = {"first": F.least("home_team", "away_team"), "second": F.greatest("home_team", "away_team")}
    met = running_meetings(history, games.select("pool_id", "day", *[c.alias(name) for name, c in pair.items()]))
    found = games.withColumns(pair)
    for side in ("home", "away"):
        found = found.join(last.select("pool_id", "day", F.col("team").alias(f"{side}_team"), F.col("last").alias(f"_{side}")),
                           ["pool_id", "day", f"{side}_team"], "left")
    found = found.join(met, ["pool_id", "day", "first", "second"], "left")
    known = F.col("_home").isNotNull() & F.col("_away").isNotNull()
    wins = F.when(F.col("home_team") == F.col("first"), F.col("first_wins")).otherwise(F.col("second_wins"))
    features = {f"diff_{m}": F.col(f"_home.{m}") - F.col(f"_away.{m}") for m in [*METRICS, "power"]} | {
        "diff_rest": F.datediff("_away.date", "_home.date"),
        "h2h_rate": F.when(F.col("meetings") > 0, wins / F.col("meetings")).otherwise(0.5)}
    return found.select(*games.columns, known.alias("has_history"),
                        *[F.when(known, c).alias(name) for name, c in features.items()])


def idle_days(last_date, as_of):
    """Days from the last game to ``as_of`` minus one, uncapped."""
    return (F.datediff(F.lit(as_of), last_date) - 1).cast("int")


def confidence(p_win, margin, conflict):
    """Confidence and handicap hints for a history forecast.

    Without a conflict and with ``m = |margin|`` in sets: 'strong' when
    ``p_win >= 0.65`` and ``m >= 1``, 'normal' when ``p_win >= 0.55``, else
    'toss_up'; the -1.5 handicap is 'likely' at ``m >= 1.8``, 'risky' at
    ``m <= 0.8``. A conflict means 'pass' and no handicap hint.
    """
    m = F.abs(margin)
    conf = (
        F.when(conflict, "pass")
        .when((p_win >= 0.65) & (m >= 1), "strong")
        .when(p_win >= 0.55, "normal")
        .otherwise("toss_up")
    )
    handicap = F.when(~conflict, F.when(m >= 1.8, "likely").when(m <= 0.8, "risky"))
    return conf, handicap
