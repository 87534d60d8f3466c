"""Tables as they land in practice: replaced between runs, kept as folders, odd cells and bodies."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from setpoint.operators.names import name_map
from setpoint.plans import ingest, matches


@pytest.fixture
def folder(tmp_path, sf01):
    for name in ("box_lines", "team_aliases", "game_feeds", "game_store"):
        shutil.copyfile(f"{sf01}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def change_column(path, change):
    table = change(pq.read_table(path))
    pq.write_table(table, path)


def test_new_clubs_show_up_after_the_table_was_replaced(spark, folder):
    matches.team_game_totals(spark, str(folder)).count()

    def rename(table):
        at = table.schema.get_field_index("tsname")
        return table.slice(0, 40).set_column(at, "tsname", pa.array(["Newtown", "Oldham"] * 20))

    change_column(folder / "box_lines.parquet", rename)
    spark.catalog.refreshByPath(str(folder / "box_lines.parquet"))
    teams = {r[0] for r in matches.team_game_totals(spark, str(folder)).select("team_std").distinct().collect()}
    assert teams == {"NEWTOWN", "OLDHAM"}


def test_absent_team_column_fails_and_its_older_name_serves(spark, folder):
    expected = matches.team_game_totals(spark, str(folder)).collect()
    path = folder / "box_lines.parquet"
    change_column(path, lambda t: t.rename_columns(["team_name" if c == "tsname" else c for c in t.column_names]))
    spark.catalog.refreshByPath(str(path))
    assert_same(matches.team_game_totals(spark, str(folder)).collect(), expected)
    change_column(path, lambda t: t.drop_columns(["team_name"]))
    spark.catalog.refreshByPath(str(path))
    with pytest.raises(ValueError, match="tsname"):
        matches.training_features(spark, str(folder))


def test_cells_that_look_like_the_null_mark_survive_csv(spark, folder):
    marks = ["\\N", "\\\\N", "N", "", None]

    def mark(table):
        at = table.schema.get_field_index("career")
        return table.slice(0, 5).set_column(at, "career", pa.array(marks))

    change_column(folder / "box_lines.parquet", mark)
    spark.catalog.refreshByPath(str(folder / "box_lines.parquet"))
    assert {r["career"] for r in ingest.export_lines_csv(spark, str(folder)).collect()} == set(marks)


def test_first_rule_wins_even_in_a_very_long_name(spark):
    rules = spark.createDataFrame(
        [(1, 1, 2, "LATE", "AB", "Male"), (2, 1, 1, "EARLY", "XY", "Male")],
        "alias_id long, pool_id int, rule_order int, team_std string, alias string, division string")
    names = spark.createDataFrame([(1, "ab" + "q" * 16_000 + "x y"), (1, "ab"), (1, "Q q"), (2, "ab"), (1, None)],
                                  "pool_id int, name string")
    got = {(r.pool_id, (r.name or "")[:2]): r.team_std for r in name_map(names, rules).where(F.length("name") < 9).collect()}
    assert got == {(1, "ab"): "LATE", (1, "Q "): "QQ", (2, "ab"): "AB"}
    long = name_map(names, rules).where(F.length("name") > 9).first()
    assert long.team_std == "EARLY"
