"""Recent form: per-team means of per-game rates over a short window of games."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from setpoint.operators.ordering import BLOCK_ROWS, in_blocks
from setpoint.operators.teams import FORM_METRICS

TEAM_KEY = ["pool_id", "team_std"]
GAME_ORDER = ["game_date", "game_num"]


def lagged_form(totals: DataFrame, n: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``roll_<metric>``: the plain mean over the team's previous ``n`` games.

    The current game is excluded, so a team's first game has nulls and a later
    change to a game never alters its own or any earlier row. There is no season
    reset. All five means share one window over blocks of ``block_rows`` team games,
    so a team with very many games is spread over several tasks.
    """
    w = Window.partitionBy("_block", *TEAM_KEY).orderBy(*GAME_ORDER).rowsBetween(-n, -1)
    blocks = in_blocks(totals, TEAM_KEY, GAME_ORDER, reach=n, block_rows=block_rows)
    return blocks.withColumns({f"roll_{m}": F.avg(m).over(w) for m in FORM_METRICS}).where(~F.col("_copy")).drop(
        "_block", "_copy")


def side_rows(paired: DataFrame) -> DataFrame:
    """Unpivot paired games into one row per team and game with that side's values."""
    metrics = ["point", "attack_rate", "receive_rate", "bs", "ss", "err"]

    def side(prefix: str, is_home: bool):
        return F.struct(
            F.col(f"{prefix}_team").alias("team_std"),
            F.lit(is_home).alias("is_home"),
            *[F.col(f"{prefix}_{m}").alias(m) for m in metrics],
        )

    return paired.select(
        "pool_id", "game_date", "game_num",
        F.inline(F.array(side("home", True), side("away", False))),
    )


def current_form(paired: DataFrame, teams: DataFrame, n: int = 5) -> DataFrame:
    """Mean form over each team's last ``n`` valid games, the latest included.

    ``teams`` lists every ``(pool_id, team_std)`` to report; a team without a
    valid game gets zeros and ``games = 0``.
    """
    rows = side_rows(paired)
    w = Window.partitionBy(*TEAM_KEY).orderBy(F.col("game_date").desc(), F.col("game_num").desc())
    recent = (
        rows.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .groupBy(*TEAM_KEY)
        .agg(*[F.avg(m).alias(m) for m in FORM_METRICS], F.count("*").cast("int").alias("games"))
    )
    return teams.select(*TEAM_KEY).join(recent, TEAM_KEY, "left").select(
        *TEAM_KEY,
        *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in FORM_METRICS],
        F.coalesce(F.col("games"), F.lit(0)).alias("games"),
    )
