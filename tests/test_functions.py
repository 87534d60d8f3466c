"""Edge cases of the column functions, rules and small operators, on made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from setpoint.functions.maths import bucket, kelly_fraction, safe_rate
from setpoint.functions.scores import is_finished, parse_score, side_won
from setpoint.functions.text import coerce_number, game_number, request_season, season_text
from setpoint.operators import backtest as bt
from setpoint.operators.form import current_form, lagged_form
from setpoint.operators.names import name_map
from setpoint.operators.pairing import pair_sides
from setpoint.operators.history import head_to_head, idle_days, latest_before
from setpoint.operators.serving import capped_rest


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_standardize_first_rule_wins(spark):
    aliases = spark.createDataFrame(
        [(1, 1, 1, "A", "WON", "Male"), (2, 1, 2, "B", "HILL", "Male")],
        "alias_id bigint, pool_id int, rule_order int, team_std string, alias string, division string",
    )
    names = spark.createDataFrame([(1, n) for n in ["Suwon Hill", "hill top", "new club", None]],
                                  "pool_id int, name string")
    got = {r["name"]: r["team_std"] for r in name_map(names, aliases).collect()}
    assert got == {"Suwon Hill": "A", "hill top": "B", "new club": "NEWCLUB", None: ""}


def test_season_codes(spark):
    df = spark.createDataFrame(
        [(dt.date(2021, 7, 31), "x"), (dt.date(2021, 8, 1), "x"), (dt.date(2026, 8, 1), "23.0")],
        "d date, s string",
    )
    assert [r[0] for r in df.select(request_season("d", "s")).collect()] == ["017", "018", "023"]
    assert [r[0] for r in one_col(spark, ["22", "022", "1234", "7.0"]).select(season_text("v")).collect()] == \
        ["022", "022", "1234", "007"]


def test_game_numbers(spark):
    got = [r[0] for r in one_col(spark, ["007.0", "120", "0", " 12 ", "x1"]).select(game_number("v")).collect()]
    assert got == [7, 120, 0, 12, None]


def test_coerce_numbers(spark):
    got = [r[0] for r in one_col(spark, ["12", " 3 ", "", "NaN", "1d", None, "-", "-2.5"]).select(
        coerce_number("v")).collect()]
    assert got == [12.0, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0, -2.5]


def test_finished_scores(spark):
    got = [r[0] for r in one_col(spark, ["3:1", "1:0", "0 : 0 (0 : 0)", "", None]).select(
        is_finished("v")).collect()]
    assert got == [True, True, False, False, False]


def test_home_side_wins(spark):
    df = one_col(spark, ["3:1", "3 : 1", "2:3", "0:0", "3", "3:1(98:90)"]).withColumn("h", F.lit(True))
    assert [r[0] for r in df.select(side_won("v", "h")).collect()] == [1, 1, 0, 0, 0, 0]
    p = one_col(spark, ["3 : 2"]).select(parse_score("v").alias("p")).first()["p"]
    assert (p["valid"], p["set_diff"], p["total_sets"], p["five_sets"]) == (True, 1, 5, True)


def test_safe_rate(spark):
    df = spark.createDataFrame([(5.0, 10.0), (5.0, 0.0), (5.0, -1.0)], "n double, d double")
    assert [r[0] for r in df.select(safe_rate("n", "d")).collect()] == [0.5, 0.0, 0.0]


def test_right_closed_bins(spark):
    got = [r[0] for r in one_col(spark, [0.0, 5.0, 100.0, 101.0], "double").select(
        bucket("v", [0, 5, 10, 15, 100])).collect()]
    assert got == [None, 0, 3, None]


def test_kelly(spark):
    df = spark.createDataFrame([(0.6, 2.0), (0.4, 2.0), (0.9, 1.0)], "p double, o double")
    got = [round(r[0], 9) for r in df.select(kelly_fraction("p", "o")).collect()]
    assert got == [0.1, 0.0, 0.0]


def test_rest_days(spark):
    as_of = dt.date(2026, 2, 15)
    df = spark.createDataFrame([(None,), (dt.date(2026, 2, 12),), (dt.date(2026, 1, 16),)], "d date")
    assert [r[0] for r in df.select(capped_rest(F.col("d"), as_of)).collect()] == [4, 3, 14]
    assert [r[0] for r in df.where("d is not null").select(idle_days(F.col("d"), as_of)).collect()] == [2, 29]


def _team_series(spark, values):
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), i, "A", "A", "3:0", 0.0, 0.0, float(v), 0.0,
             0.0, 0.0, 0.0, 0.0, 0.0, 0.0, True, 1) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "pool_id int, game_date date, game_num bigint, team_std string, home_team_std string, "
              "score string, ats double, att double, bs double, ss double, err double, rs double, "
              "rt double, point double, attack_rate double, receive_rate double, is_home boolean, "
              "is_win int")


def test_lagged_form_window(spark):
    got = lagged_form(_team_series(spark, [1, 4, 2, 8, 5, 7, 3, 9])).orderBy("game_num").select("roll_bs").collect()
    assert [None if r[0] is None else round(r[0], 6) for r in got] == \
        [None, 1.0, 2.5, 2.333333, 3.75, 4.0, 5.2, 5.0]


def test_current_form_includes_latest(spark):
    values = [1, 4, 2, 8, 5, 7, 3, 9]
    rows = [(1, dt.date(2024, 1, 1) + dt.timedelta(days=i), i, "A", "B", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
             0.0, 0.0, float(v), 0.0, 0.0, 0.0, 1, 0.0) for i, v in enumerate(values)]
    paired = spark.createDataFrame(
        rows, "pool_id int, game_date date, game_num bigint, home_team string, away_team string, "
              "home_point double, home_attack_rate double, home_receive_rate double, away_point double, "
              "away_attack_rate double, away_receive_rate double, away_bs double, away_ss double, "
              "home_bs double, home_ss double, home_err double, away_err double, result_win int, "
              "point_diff double")
    teams = spark.createDataFrame([(1, "A"), (1, "C")], "pool_id int, team_std string")
    got = {r["team_std"]: (round(r["bs"], 6), r["games"]) for r in current_form(paired, teams).collect()}
    assert got == {"A": (6.4, 5), "C": (0.0, 0)}


def test_pairing_rejects_odd_games(spark):
    # Made-up games: one team; three teams; two away teams; a proper pair.
    rows = []
    for g, teams in enumerate([[("A", True)], [("A", True), ("B", False), ("C", False)],
                               [("A", False), ("B", False)], [("A", True), ("B", False)]]):
        for t, h in teams:
            rows.append((1, dt.date(2024, 1, 1), g, t, "A", "3:0", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0,
                         0.0, 0.0, 0.0, h, 1))
    totals = spark.createDataFrame(
        rows, "pool_id int, game_date date, game_num bigint, team_std string, home_team_std string, "
              "score string, ats double, att double, bs double, ss double, err double, rs double, "
              "rt double, point double, attack_rate double, receive_rate double, is_home boolean, "
              "is_win int")
    got = pair_sides(totals).collect()
    assert [(r["game_num"], r["home_team"], r["away_team"]) for r in got] == [(3, "A", "B")]


def test_pick_and_guidance_rules(spark):
    df = spark.createDataFrame(
        [("H", "A", 0.5, 1.0, "Male"), ("H", "A", 0.649, 12.0, "Male"), ("H", "A", 0.65, 10.0, "Male"),
         ("H", "A", 0.65, 7.0, "Male"), ("H", "A", 0.65, 6.9, "Male"), ("H", "A", 0.7, -0.1, "Unknown"),
         ("H", "A", 0.7, 0.0, "Female")],
        "home_team string, away_team string, prob_home double, pred_diff double, division string",
    )
    p = bt.pick_winner(df)
    g = bt.division_guidance(F.col("division"), F.col("p_win"), F.col("pred_diff"))
    rows = p.select("winner", g["risk"].alias("risk"),
                    bt.model_conflict(F.col("winner_is_home"), F.col("pred_diff")).alias("c")).collect()
    assert rows[0]["winner"] == "A"
    assert [r["risk"] for r in rows[1:5]] == ["very high", "low", "medium", "high"]
    assert [r["c"] for r in rows[5:]] == [True, False]


def test_history_lookback_and_meetings(spark):
    hist_schema = ("pool_id int, date date, game_num bigint, home_team string, away_team string, "
                   "score_diff double, home_avg_att double, home_avg_recv double, home_avg_blk double, "
                   "home_avg_srv double, home_avg_err double, away_avg_att double, away_avg_recv double, "
                   "away_avg_blk double, away_avg_srv double, away_avg_err double, "
                   "home_lineup_power double, away_lineup_power double")
    as_of = dt.date(2026, 2, 15)
    z = [0.0] * 12
    history = spark.createDataFrame([
        (1, dt.date(2026, 1, 1), 1, "X", "Y", 2.0, *z),
        (1, dt.date(2026, 1, 2), 2, "Y", "X", 1.0, *z),
        (1, dt.date(2026, 1, 3), 3, "X", "Y", 0.0, *z),
        (1, as_of, 4, "Q", "X", 1.0, *z),
    ], hist_schema)
    fixtures = spark.createDataFrame([(1, "022", 1, "X", "Y"), (1, "022", 2, "Q", "Z")],
                                     "pool_id int, season_code string, gnum bigint, hname string, aname string")
    h2h = {r["gnum"]: (r["meetings"], round(r["h2h_rate"], 6)) for r in head_to_head(fixtures, history, as_of).collect()}
    assert h2h == {1: (3, round(1 / 3, 6)), 2: (0, 0.5)}
    latest = {r["gnum"]: r["has_history"] for r in latest_before(fixtures, history, as_of).collect()}
    assert latest == {1: True, 2: False}


def test_name_map_broadcast_checks_rows_and_bytes(spark):
    from setpoint.operators.names import bounded_broadcast

    # Made-up names: one of them very long, as landed text sometimes is.
    names = spark.createDataFrame([(1, "A" * 5000, "TA"), (1, "B", "TB")], "pool_id int, name string, team_std string")

    def broadcast_hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert broadcast_hinted(bounded_broadcast(names, max_rows=10))
    assert not broadcast_hinted(bounded_broadcast(names, max_rows=1))
    assert not broadcast_hinted(bounded_broadcast(names, max_rows=10, max_bytes=1000))
