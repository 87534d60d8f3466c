"""Jobs that read JSON text, against the same rules applied with Python's json module."""

from __future__ import annotations

import datetime as dt
import json
import re

import duckdb
import pytest
from pyspark.sql import Observation

from compare import assert_same
from setpoint.operators.ingest import flatten_players
from setpoint.plans import ingest

COUNTERS = ["point", "attackSuccessRate", "ats", "att", "bs", "ss", "rs", "rt", "err"]
PROFILE = {"profileImg", "career", "birthDate", "teamCode"}
GAME = {"game_date": "date", "season": "season_code", "home_team": "home", "away_team": "away",
        "round": "round", "game_num": "gnum", "set_score": "score"}
WHITE = " \t\n\r\f\v"


class Num(str):
    """A JSON number, kept as its text."""


def loads(text):
    return json.loads(text, parse_int=Num, parse_float=Num)


def plain(v):
    """The value with tagged numbers turned back into numbers."""
    if isinstance(v, Num):
        return json.loads(v)
    if isinstance(v, dict):
        return {k: plain(x) for k, x in v.items()}
    if isinstance(v, list):
        return [plain(x) for x in v]
    return v


def as_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(plain(v), separators=(",", ":"), ensure_ascii=False)


def counter(v):
    if isinstance(v, Num):
        return float(v)
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v.strip(WHITE)):
        return float(v.strip(WHITE))
    return 0.0


def game_day(v):
    head = v.split(" ")[0] if v is not None else None
    return dt.date.fromisoformat(head) if head and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head) else None


def game_no(v):
    if v is None:
        return None
    digits = v.strip(WHITE).split(".")[0].lstrip("0")
    return 0 if digits == "" else (int(digits) if re.fullmatch(r"[0-9]+", digits) else None)


def expected_lines(stored):
    out = []
    for r in stored:
        try:
            players = loads(r["player_stats"]) if r["player_stats"] is not None else None
        except ValueError:
            continue
        if not isinstance(players, list) or not all(isinstance(p, dict) for p in players):
            continue
        for p in players:
            game = {k: r[v] for k, v in GAME.items()}
            for k in GAME:
                if k in p:
                    game[k] = as_text(p[k])
            if "game_date" in p:
                game["game_date"] = game_day(game["game_date"])
            if "game_num" in p:
                game["game_num"] = game_no(game["game_num"])
            pool = r["pool_id"]
            if "pool_id" in p:
                text = as_text(p["pool_id"])
                pool = int(text.strip(WHITE)) if text and re.fullmatch(r"[+-]?[0-9]+", text.strip(WHITE)) else None
            known = set(COUNTERS) | PROFILE | set(GAME) | {"tsname", "pname", "position", "pool_id"}
            extra = tuple(sorted((k, as_text(v)) for k, v in p.items() if k not in known))
            out.append((
                pool, game["game_date"], game["season"], game["home_team"], game["away_team"],
                as_text(p.get("tsname")), as_text(p.get("pname")), as_text(p.get("position")),
                game["round"], game["game_num"], game["set_score"],
                *[counter(p.get(c)) for c in COUNTERS], extra,
            ))
    return out


def spark_lines(df):
    cols = ["pool_id", "game_date", "season", "home_team", "away_team", "tsname", "pname", "position",
            "round", "game_num", "set_score", *COUNTERS]
    return [(*[r[c] for c in cols], tuple(sorted((r["extra"] or {}).items()))) for r in df.collect()]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_flatten_box_scores_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    stored = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/game_store.parquet')").df().to_dict("records")
    for r in stored:
        r["date"] = r["date"].date() if hasattr(r["date"], "date") else r["date"]
    expected = expected_lines(stored)
    got = spark_lines(ingest.flatten_box_scores(spark, folder))
    assert len(expected) > 0
    assert_same(got, expected)


def test_flatten_overrides_and_rejects(spark):
    # Made-up stored games: player keys that override game columns, a non-object element,
    # broken JSON, an empty array, a null array, and counters in every odd form.
    good = [
        {"tsname": "A", "pname": "p1", "position": "OH", "point": 12, "ats": " 7 ", "att": "1d",
         "bs": "NaN", "ss": "", "rs": None, "rt": 3.5, "err": "-", "attackSuccessRate": "41.2",
         "round": "R9", "game_num": "012", "pool_id": "9", "note": "late", "profileImg": "x.png"},
        {"tsname": "B", "pname": "p2", "game_date": "2025-11-02 19:00:00", "backNo": 7, "tag": {"k": 1}},
    ]
    rows = [
        (dt.date(2025, 11, 1), "022", "R1", 3, "A", "B", "3:1", json.dumps(good), 1),
        (dt.date(2025, 11, 1), "022", "R1", 4, "A", "B", "3:0", json.dumps([{"pname": "x"}, 5]), 1),
        (dt.date(2025, 11, 1), "022", "R1", 5, "A", "B", "3:0", '[{"pname": "x"', 1),
        (dt.date(2025, 11, 1), "022", "R1", 6, "A", "B", "3:0", "[]", 1),
        (dt.date(2025, 11, 1), "022", "R1", 7, "A", "B", "3:0", None, 1),
    ]
    schema = ("date date, season_code string, round string, gnum bigint, home string, away string, "
              "score string, player_stats string, pool_id int")
    store = spark.createDataFrame(rows, schema)
    counts = Observation()
    lines = flatten_players(store, counts)
    stored = [dict(zip(["date", "season_code", "round", "gnum", "home", "away", "score", "player_stats",
                        "pool_id"], r)) for r in rows]
    assert_same(spark_lines(lines), expected_lines(stored))
    got = {(r["pool_id"], r["round"], r["game_num"], r["game_date"]) for r in lines.collect()}
    assert got == {(9, "R9", 12, dt.date(2025, 11, 1)), (1, "R1", 3, dt.date(2025, 11, 2))}
    assert counts.get == {"malformed": 2}


def expected_payloads(feeds):
    out = []
    for r in feeds:
        if r["status"] != 200 or r["body"] is None:
            continue
        try:
            body = loads(r["body"])
        except ValueError:
            continue
        payload = body.get("payload") if isinstance(body, dict) else None
        if not isinstance(payload, dict) or not isinstance(payload.get("game"), dict) or "player" not in payload:
            continue
        game = payload["game"]
        team = payload.get("team", [])
        out.append((
            r["feed_id"], as_text(game.get("hname")), as_text(game.get("aname")), as_text(game.get("score")),
            canonical(game), canonical(payload["player"]), canonical([] if team is None else team),
        ))
    return out


def canonical(v):
    return json.dumps(plain(v), sort_keys=True, ensure_ascii=False)


def parsed(text):
    return None if text is None else canonical(loads(text))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_payload_json_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    feeds = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/game_feeds.parquet')").df().to_dict("records")
    expected = expected_payloads(feeds)
    got = [
        (r["feed_id"], r["home"], r["away"], r["score"], parsed(r["game_meta"]), parsed(r["player_stats"]),
         parsed(r["team_stats"]))
        for r in ingest.payload_json(spark, folder).collect()
    ]
    assert len(expected) > 0
    assert_same(got, expected)


def season_key(v):
    head = v.strip(WHITE).split(".")[0]
    return head.rjust(3, "0") if len(head) < 3 else head


def envelope_day(v):
    return game_day(v.strip(WHITE)) if v is not None else None


def feed_parts(r):
    """The parsed payload of a response, or None when the body is not a usable JSON object."""
    if r["status"] != 200 or r["body"] is None:
        return None
    try:
        body = loads(r["body"])
    except ValueError:
        return None
    payload = body.get("payload") if isinstance(body, dict) else None
    if not isinstance(payload, dict) or not isinstance(payload.get("game"), dict):
        return None
    return payload


def strictly_accepted(payload):
    players = payload.get("player")
    score = as_text(payload["game"].get("score"))
    return (isinstance(players, list) and len(players) > 0 and all(isinstance(p, dict) for p in players)
            and score is not None and re.search("[1-3]", score) is not None)


def winners(feeds, strict):
    best = {}
    for r in feeds:
        payload = feed_parts(r)
        if payload is None or (strict and not strictly_accepted(payload)) or (not strict and "player" not in payload):
            continue
        key = (r["pool_id"], season_key(r["season_code"]), game_no(r["gnum"]))
        rank = (r["fetched_at"], r["feed_id"])
        if key not in best or rank > best[key][0]:
            game = payload["game"]
            team = payload.get("team", [])
            best[key] = (rank, (
                envelope_day(r["date"]), key[1], r["round"], key[2], as_text(game.get("hname")),
                as_text(game.get("aname")), as_text(game.get("score")), canonical(game),
                canonical(payload.get("player")), canonical([] if team is None else team), key[0],
            ))
    return {k: v[1] for k, v in best.items()}


def json_or_text(v):
    try:
        return parsed(v)
    except ValueError:
        return v


STORE_COLUMNS = ["date", "season_code", "round", "gnum", "home", "away", "score", "game_meta",
                 "player_stats", "team_stats", "pool_id"]


def stored_rows(df):
    return [tuple(json_or_text(r[c]) if c in ("game_meta", "player_stats", "team_stats") else r[c]
                  for c in STORE_COLUMNS) for r in df.collect()]


def records(folder, name):
    rows = duckdb.sql(f"SELECT * FROM read_parquet('{folder}/{name}.parquet')").df().to_dict("records")
    for r in rows:
        for k, v in r.items():
            if hasattr(v, "to_pydatetime"):
                r[k] = v.to_pydatetime()
            elif v != v:
                r[k] = None
    return rows


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_game_backfill_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    expected = list(winners(records(folder, "game_feeds"), strict=False).values())
    assert len(expected) > 0
    assert_same(stored_rows(ingest.game_backfill(spark, folder)), expected)


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_game_ingest_batch_matches_python(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    won = winners(records(folder, "game_feeds"), strict=True)
    kept = []
    for r in records(folder, "game_store"):
        if (r["pool_id"], r["season_code"], r["gnum"]) in won:
            continue
        r["date"] = r["date"].date() if hasattr(r["date"], "date") else r["date"]
        kept.append(tuple(json_or_text(r[c]) if c in ("game_meta", "player_stats", "team_stats") else r[c]
                          for c in STORE_COLUMNS))
    assert len(won) > 0 and len(kept) > 0
    assert_same(stored_rows(ingest.game_ingest_batch(spark, folder)), kept + list(won.values()))
