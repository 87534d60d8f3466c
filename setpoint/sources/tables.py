"""Readers for the stored and landed league tables, each with an explicit schema.

Reading with a declared schema keeps zero-padded codes such as ``022`` as text
and lets Spark prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BOX_LINE_TEXT_COLUMNS = [
    "game_date", "season", "home_team", "away_team", "tsname", "pname", "position",
    "point", "round", "game_num", "set_score", "attackSuccessRate", "ats", "att", "bs",
    "ss", "rs", "rt", "err", "backNo", "teamCode", "profileImg", "career", "birthDate",
]

SCHEMAS = {
    "box_lines": "pool_id int, " + ", ".join(f"{c} string" for c in BOX_LINE_TEXT_COLUMNS),
    "fixture_store": (
        "gdate date, gnum bigint, seasonCode string, leagueCode string, round string, "
        "gender string, hname string, aname string, score string, "
        + ", ".join(f"hs{i}point int" for i in range(1, 6)) + ", "
        + ", ".join(f"as{i}point int" for i in range(1, 6)) + ", "
        "place string, spectators string, gstime string, sptime string, referee string, "
        "pool_id int"
    ),
    "season_feeds": (
        "feed_id bigint, pool_id int, season_code string, league_code string, status int, "
        "fetched_at timestamp, body string"
    ),
    "game_store": (
        "date date, season_code string, round string, gnum bigint, home string, away string, "
        "score string, game_meta string, player_stats string, team_stats string, pool_id int"
    ),
    "game_feeds": (
        "feed_id bigint, pool_id int, date string, season_code string, round string, "
        "gnum string, status int, fetched_at timestamp, body string"
    ),
    "team_aliases": (
        "alias_id bigint, pool_id int, rule_order int, team_std string, alias string, "
        "division string"
    ),
    "legacy_history": (
        "pool_id int, date date, game_num bigint, home_team string, away_team string, "
        "score_diff double, "
        + ", ".join(f"home_avg_{m} double" for m in ("att", "recv", "blk", "srv", "err")) + ", "
        + ", ".join(f"away_avg_{m} double" for m in ("att", "recv", "blk", "srv", "err")) + ", "
        "home_lineup_power double, away_lineup_power double"
    ),
    "price_quotes": (
        "quote_id bigint, pool_id int, season_code string, gnum bigint, game_date date, "
        "side string, book string, decimal_odds double, quoted_at timestamp"
    ),
    "model_coefs": (
        "model string, position int, feature string, mean double, scale double, "
        "win_weight double, margin_weight double, win_intercept double, "
        "margin_intercept double, alpha double"
    ),
}


# Older names of player-line columns, and the columns that must not be filled with nulls when absent.
OLDER_LINE_COLUMNS = {"team_name": "tsname", "score": "set_score"}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one league table from ``folder`` with its declared schema.

    Declared columns that a file lacks come back as nulls, except the team and set
    score of player lines: those stay absent unless the file has them under an
    older name, so that jobs which need them fail.
    """
    path, schema = table_path(folder, name), SCHEMAS[name]
    if name == "box_lines":
        own = set(spark.read.parquet(path).columns)
        absent = {c for c in OLDER_LINE_COLUMNS.values() if c not in own}
        fields = [f for f in schema.split(", ") if f.split()[0] not in absent]
        older = [old for old, new in OLDER_LINE_COLUMNS.items() if old in own and new in absent]
        lines = spark.read.schema(", ".join(fields + [f"{c} string" for c in older])).parquet(path)
        return lines.withColumnsRenamed({c: OLDER_LINE_COLUMNS[c] for c in older})
    return spark.read.schema(schema).parquet(path)
