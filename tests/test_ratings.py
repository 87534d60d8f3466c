"""Elo replay against a plain Python loop, and rating invariants."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import duck
from setpoint.operators.ratings import first_changes, pregame_elo, resume_elo
from setpoint.operators.serving import states_on_days, team_state
from setpoint.plans import matches, serving
from setpoint.plans.sql_matches import PAIRED_GAMES_SQL


def replay(games):
    """Brute-force Elo over (pool, date, num)-sorted games, one rating dict per pool."""
    ratings, out = {}, []
    for pool, date, num, home, away, result in sorted(games, key=lambda g: (g[0], g[1], g[2])):
        r = ratings.setdefault(pool, {})
        h, a = r.get(home, 1500.0), r.get(away, 1500.0)
        e = 1.0 / (1.0 + 10.0 ** ((a - h) / 400.0))
        c = 20.0 * (result - e)
        out.append((pool, date, num, home, away, h, a, e, c))
        r[home], r[away] = h + c, a - c
    return out


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_pregame_elo_matches_brute_force(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    paired = duck(folder).sql(PAIRED_GAMES_SQL).fetchall()
    cols = duck(folder).sql(PAIRED_GAMES_SQL).columns
    idx = [cols.index(c) for c in ["pool_id", "game_date", "game_num", "home_team", "away_team", "result_win"]]
    expected = replay([tuple(r[i] for i in idx) for r in paired])
    got = matches.pregame_elo(spark, folder).select(
        "pool_id", "game_date", "game_num", "home_team", "away_team", "home_elo", "away_elo",
        "expected_home", "home_change",
    ).collect()
    assert_same([tuple(r) for r in got], expected, digits=9)


def test_worked_example(spark):
    # Made-up games: A beats B at home; A wins at B; B wins at A; A hosts B again.
    rows = [(1, dt.date(2024, 1, d), d, h, a, r) for d, h, a, r in
            [(1, "A", "B", 1), (2, "B", "A", 0), (3, "A", "B", 0), (4, "A", "B", 1)]]
    df = spark.createDataFrame(rows, "pool_id int, game_date date, game_num bigint, home_team string, "
                                     "away_team string, result_win int")
    got = pregame_elo(df).orderBy("game_num").select(F.col("home_elo") - F.col("away_elo")).collect()
    assert [round(r[0], 6) for r in got] == [0.0, -20.0, 38.849977, 16.622867]


def test_pools_keep_their_rating_total(spark, sf01):
    state = serving.team_state(spark, sf01)
    per_pool = state.groupBy("pool_id").agg(F.sum("elo").alias("s"), F.count("*").alias("n")).collect()
    for r in per_pool:
        assert abs(r["s"] - 1500.0 * r["n"]) < 1e-6


def test_result_ignores_partitioning(spark, sf01):
    base = matches.pregame_elo(spark, sf01)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = matches.pregame_elo(spark, sf01)
        assert_same([tuple(r) for r in base.collect()], [tuple(r) for r in other.collect()], digits=9)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_team_rating_history_matches_brute_force(spark, sf01):
    con = duck(sf01)
    rel = con.sql(PAIRED_GAMES_SQL)
    cols = rel.columns
    idx = [cols.index(c) for c in ["pool_id", "game_date", "game_num", "home_team", "away_team", "result_win"]]
    replayed = replay([tuple(r[i] for i in idx) for r in rel.fetchall()])
    seasons = {}
    for pool, date, num, home, away, h, a, _e, c in replayed:
        start = date.year if date.month >= 8 else date.year - 1
        code = f"{start - 2003:03d}"
        for team, before, after in ((home, h, h + c), (away, a, a - c)):
            s = seasons.setdefault((pool, team, code), [0, None, None])
            s[0] += 1
            s[1] = before if s[1] is None else s[1]
            s[2] = after
    expected = [(p, t, code, n, b, e, e - b) for (p, t, code), (n, b, e) in seasons.items()]
    got = matches.team_rating_history(spark, sf01).select(
        "pool_id", "team_std", "season_code", "games", "elo_start", "elo_end", "elo_change"
    ).collect()
    assert_same([tuple(r) for r in got], expected, digits=9)


def test_changing_a_game_never_changes_its_own_or_earlier_features(spark, sf01):
    from setpoint.operators.features import FEATURES, training_features
    from setpoint.operators.teams import team_game_totals
    from setpoint.sources.tables import read_table

    lines = read_table(spark, sf01, "box_lines")
    aliases = read_table(spark, sf01, "team_aliases")
    base = training_features(team_game_totals(lines, aliases)).toPandas()
    pool1 = base[base.pool_id == base.pool_id.min()].sort_values(["game_date", "game_num"])
    target = pool1.iloc[len(pool1) // 2]
    # Rewrite that game's lines: every counter doubled and the result reversed.
    flipped = "0:3" if int(target.result_win) == 1 else "3:0"
    in_game = (F.col("pool_id") == int(target.pool_id)) & \
        (F.substring_index("game_date", " ", 1) == target.game_date.isoformat()) & \
        (F.regexp_replace(F.substring_index(F.trim("game_num"), ".", 1), "^0+", "") == str(int(target.game_num)))
    changed = lines.withColumns({
        **{c: F.when(in_game, (F.col(c).try_cast("double") * 2).cast("string")).otherwise(F.col(c))
           for c in ["ats", "att", "bs", "ss", "err", "rs", "rt", "point"]},
        "set_score": F.when(in_game, F.lit(flipped)).otherwise(F.col("set_score")),
    })
    after = training_features(team_game_totals(changed, aliases)).toPandas()
    key = ["pool_id", "game_date", "game_num"]
    merged = base.merge(after, on=key, suffixes=("", "_new"))
    same_pool = merged.pool_id == target.pool_id
    earlier_or_same = (merged.game_date < target.game_date) | \
        ((merged.game_date == target.game_date) & (merged.game_num <= target.game_num))
    kept = merged[same_pool & earlier_or_same]
    assert len(kept) > 10 and (kept.game_num == target.game_num).any()
    for f in FEATURES:
        assert (kept[f] - kept[f + "_new"]).abs().max() < 1e-12, f
    later = merged[same_pool & ~earlier_or_same]
    assert (later.diff_elo - later.diff_elo_new).abs().max() > 0
    other_pools = merged[~same_pool]
    for f in FEATURES:
        assert (other_pools[f] - other_pools[f + "_new"]).abs().max() < 1e-12, f


def test_season_start_rating_is_previous_season_end(spark, sf01):
    rows = matches.team_rating_history(spark, sf01).toPandas().sort_values(["pool_id", "team_std", "season_code"])
    checked = 0
    for _, g in rows.groupby(["pool_id", "team_std"]):
        ends = g.elo_end.tolist()
        starts = g.elo_start.tolist()
        for prev_end, start in zip(ends, starts[1:]):
            assert abs(prev_end - start) < 1e-9
            checked += 1
    assert checked > 0
    first = rows.groupby(["pool_id", "team_std"]).head(1)
    assert (abs(first.elo_start - 1500.0) < 1e-9).all()


GAME = "pool_id int, game_date date, game_num bigint, home_team string, away_team string, result_win int"


def test_a_resumed_replay_equals_a_full_one(spark):
    """Made-up seasons: games are added, corrected, moved to other teams and removed."""
    rng = random.Random(9)
    games = {(pool, dt.date(2020, 8, 1) + dt.timedelta(days=rng.randint(0, 90)), n): (*rng.sample("ABCDE", 2), rng.randint(0, 1))
             for pool in range(1, 7) for n in range(40)}
    later = dict(games)
    days = {}

    def change(pool, key, value):
        days[pool] = key[1]
        later.pop(key, None)
        if value:
            later[key] = value

    own = {pool: sorted(k for k in games if k[0] == pool) for pool in range(1, 7)}
    change(1, own[1][-3], None)
    change(2, own[2][20], (*games[own[2][20]][:2], 1 - games[own[2][20]][2]))
    change(3, own[3][5], ("X", "A", 1))
    change(4, (4, dt.date(2021, 3, 1), 7), ("A", "B", 0))
    change(5, own[5][0], None)

    def frame(rows):
        return spark.createDataFrame([(*k, *v) for k, v in rows.items()], GAME)

    rated = pregame_elo(frame(games))
    changes = first_changes(frame(later), rated)
    assert {r.pool_id: r.first_change for r in changes.collect()} == days
    resumed = resume_elo(frame(later), rated, changes)
    columns = rated.columns
    assert_same([tuple(r) for r in resumed.select(*columns).collect()],
                [tuple(r) for r in pregame_elo(frame(later)).select(*columns).collect()], digits=12)
    anew = {(r.pool_id, r.game_date, r.game_num) for r in resumed.where("replayed").collect()}
    assert anew == {k for k in later if k[0] in days and k[1] >= days[k[0]]}


def test_resumed_ratings_equal_the_full_replay(spark, sf01):
    rows = matches.resumed_ratings(spark, sf01).collect()
    by_run = {run: {(r.pool_id, r.team_std): (round(r.elo, 9), r.games) for r in rows if r.run == run} for run in (1, 2, 3)}
    state = {(r.pool_id, r.team_std): round(r.elo, 9) for r in serving.team_state(spark, sf01, "2030-01-01").collect()}
    assert {k: v[0] for k, v in by_run[1].items()} == state
    assert by_run[2] == by_run[3] != by_run[1]
    assert all(r.first_change is None and r.replayed == 0 for r in rows if r.run == 3)
    assert 0 < sum({r.pool_id: r.replayed for r in rows if r.run == 2}.values()) < sum(
        {r.pool_id: r.replayed for r in rows if r.run == 1}.values()) / 2


def test_states_on_many_days_equal_the_state_of_each(spark, odd):
    totals = serving.serving_totals(spark, odd, None)
    days = [r[0] for r in totals.select("game_date").distinct().orderBy("game_date").collect() if r[0]]
    days = [days[0], days[1], days[len(days) // 2], days[-1] + dt.timedelta(days=3)]
    teams = totals.select("pool_id", "team_std").distinct()
    asked = teams.join(spark.createDataFrame([(d,) for d in days], "day date"))
    found = states_on_days(totals, asked)
    columns = [c for c in found.columns if c != "day"]
    for day in days:
        one = team_state(totals.where(F.col("game_date") < F.lit(day)))
        assert_same([tuple(r) for r in found.where(F.col("day") == F.lit(day)).select(*columns).collect()],
                    [tuple(r) for r in one.select(*columns).collect()])


def test_the_backfill_forecasts_each_day_as_its_own_slate(spark, sf01):
    rows = serving.forecast_backfill(spark, sf01)
    columns = ["pool_id", "season_code", "gnum", "home_team", "away_team", "status", "prob_home", "pred_diff", "winner", "p_win"]
    for day in ("2021-12-04", "2026-02-15"):
        assert_same([tuple(r) for r in rows.where(F.col("gdate") == F.lit(day)).select(*columns).collect()],
                    [tuple(r) for r in serving.forecast_slate(spark, sf01, day).select(*columns).collect()])
    told = rows.where("correct is not null").agg(F.avg(F.col("correct").cast("int"))).first()[0]
    assert 0.4 < told < 1
