"""Season simulations, rating choices and name audits against plain loops."""

from __future__ import annotations

import itertools
import math
import tracemalloc
import unicodedata
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck
from setpoint.plans import matches
from setpoint.plans.common import table
from test_ratings import replay


def test_rating_choices_equal_single_replays(spark, sf01):
    rows = {(r.k, r.home_advantage): r for r in matches.rating_tuning(spark, sf01).collect()}
    totals = matches.team_game_totals_of(matches.all_lines(spark, sf01), table(spark, sf01, "team_aliases"))
    paired = matches.pair_sides(totals).where(matches.parse_score("score")["set_diff"] != 0)
    games = [tuple(r) for r in paired.select("pool_id", "game_date", "game_num", "home_team", "away_team", "result_win").collect()]
    won = {g[:3]: g[5] for g in games}
    expected = [-math.log(g[7] if won[g[:3]] else 1 - g[7]) for g in replay(games)]
    assert rows[20, 0].games == len(games)
    assert rows[20, 0].log_loss == pytest.approx(sum(expected) / len(expected))
    assert [k for k, r in rows.items() if r.chosen] == [min(rows, key=lambda k: (rows[k].log_loss, k))]
    ratings, loss = {}, 0.0
    for pool, _, _, home, away, result in sorted(games, key=lambda g: g[:3]):
        h, a = ratings.get((pool, home), 1500.0), ratings.get((pool, away), 1500.0)
        e = 1 / (1 + 10 ** ((a - h - 50) / 400))
        ratings[pool, home], ratings[pool, away] = h + 30 * (result - e), a - 30 * (result - e)
        loss -= math.log(e if result else 1 - e)
    assert rows[30, 50].log_loss == pytest.approx(loss / len(games))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_alias_audit_equals_a_plain_loop(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    con = duck(folder)
    rules = con.sql("SELECT pool_id, alias, team_std FROM team_aliases ORDER BY pool_id, rule_order, alias_id").fetchall()

    def clean(name):
        return name.upper().replace(" ", "")

    lines = Counter((p, clean(n)) for p, n in con.sql("SELECT pool_id, tsname FROM box_lines WHERE tsname IS NOT NULL").fetchall())
    fixtures = Counter((key[0], name) for key, name in {
        ((p, s, g), clean(n)) for p, s, g, h, a in
        con.sql("SELECT pool_id, seasonCode, gnum, hname, aname FROM fixture_store").fetchall() for n in (h, a)})
    names = set(lines) | set(fixtures)
    for source in ("home_team FROM box_lines", "away_team FROM box_lines", "home FROM game_store", "away FROM game_store"):
        names |= {(p, clean(n)) for p, n in con.sql(f"SELECT DISTINCT pool_id, {source}").fetchall() if n is not None}
    expected = set()
    for pool, name in names:
        found = [team for p, alias, team in rules if p == pool and alias in name]
        if len(set(found)) != 1:
            plain = "".join(unicodedata.normalize("NFKC", name).upper().split())
            again = [team for p, alias, team in rules if p == pool and alias in plain]
            expected.add((pool, name, "ambiguous" if found else "unmatched", tuple(sorted(set(found))), found[0] if found else name,
                          None if found or not again else again[0], lines[pool, name], fixtures[pool, name]))
    got = matches.alias_audit(spark, folder).collect()
    assert {(*r[:3], tuple(r[3]), *r[4:]) for r in map(tuple, got)} == expected and len(got) == len(expected)
