"""Shared loaders for the jobs: tables read from one folder, plus derived frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from setpoint.operators.ingest import flatten_players, typed_box_lines
from setpoint.operators.teams import team_game_totals
from setpoint.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2026, 2, 15)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def totals_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Team-game totals of the archived player lines."""
    return team_game_totals(table(spark, folder, "box_lines"), table(spark, folder, "team_aliases"))


def all_lines(spark: SparkSession, folder: str, before: dt.date | None = None) -> DataFrame:
    """Typed player lines of the archive and of the stored games, of all dates or those ``before`` a day."""
    archived = typed_box_lines(table(spark, folder, "box_lines"))
    lines = archived.unionByName(flatten_players(table(spark, folder, "game_store")))
    return lines if before is None else lines.where(F.col("game_date") < F.lit(before))


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)
