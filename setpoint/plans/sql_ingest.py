"""DuckDB reference SQL for the ingest jobs in ``ingest.py``."""

# Request keys and acceptance flags of every landed game response.
FEEDS_CTE = r"""
feeds AS (
    SELECT *,
        coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS body_ok,
        regexp_replace(season_code, '^\s+|\s+$', '', 'g') AS s_t,
        ltrim(split_part(regexp_replace(gnum, '^\s+|\s+$', '', 'g'), '.', 1), '0') AS g_t
    FROM game_feeds
),
parsed AS (
    SELECT *, CASE WHEN body_ok THEN body END AS jb FROM feeds
),
flags AS (
    SELECT *,
        CASE WHEN length(split_part(s_t, '.', 1)) < 3 THEN lpad(split_part(s_t, '.', 1), 3, '0')
             ELSE split_part(s_t, '.', 1) END AS key_season,
        CASE WHEN g_t = '' THEN 0::BIGINT WHEN regexp_full_match(g_t, '[0-9]+') THEN try_cast(g_t AS BIGINT) END AS key_gnum,
        coalesce(json_type(jb, '$.payload.game') = 'OBJECT', false) AS game_ok,
        coalesce(json_type(jb, '$.payload.player') = 'ARRAY'
            AND json_array_length(jb, '$.payload.player') > 0
            AND list_bool_and(list_transform(json_extract(jb, '$.payload.player[*]'),
                                             lambda e: json_type(e) = 'OBJECT')), false) AS players_ok,
        coalesce(regexp_matches(json_extract_string(jb, '$.payload.game.score'), '[1-3]'), false) AS score_ok
    FROM parsed
),
strict AS (
    SELECT *, coalesce(status = 200, false) AND body_ok AND game_ok AND players_ok AND score_ok AS accepted
    FROM flags
)
"""

ACCEPTED_FEEDS_SQL = "WITH " + FEEDS_CTE + r"""
SELECT feed_id, accepted AS strict,
    coalesce(status = 200, false) AND body_ok AND game_ok
        AND coalesce(list_contains(json_keys(jb, '$.payload'), 'player'), false) AS backfill,
    CASE WHEN NOT coalesce(status = 200, false) THEN 'status'
         WHEN NOT body_ok THEN 'json'
         WHEN NOT game_ok THEN 'game'
         WHEN NOT players_ok THEN 'players'
         WHEN NOT score_ok THEN 'score' END AS reason
FROM strict
"""

NORMALIZE_FEED_KEYS_SQL = "WITH " + FEEDS_CTE + r"""
SELECT feed_id, pool_id, key_season AS season_code, key_gnum AS gnum,
    CASE WHEN regexp_full_match(split_part(regexp_replace(date, '^\s+|\s+$', '', 'g'), ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(split_part(regexp_replace(date, '^\s+|\s+$', '', 'g'), ' ', 1) AS DATE) END AS game_date
FROM flags
"""

STORED_STATUS_CTE = r"""
status AS (
    SELECT pool_id, season_code, gnum, score, rows FROM (
        SELECT pool_id, season_code, gnum, score, count(*) OVER w AS rows,
            row_number() OVER (PARTITION BY pool_id, season_code, gnum
                               ORDER BY date DESC, score DESC NULLS LAST) AS rk
        FROM game_store
        WINDOW w AS (PARTITION BY pool_id, season_code, gnum)
    ) WHERE rk = 1
)
"""

STORED_GAME_STATUS_SQL = "WITH " + STORED_STATUS_CTE + r"""
SELECT pool_id, season_code, gnum, score, coalesce(regexp_matches(score, '[1-3]'), false) AS finished, rows
FROM status
"""

PENDING_GAME_WORKLIST_SQL = "WITH " + STORED_STATUS_CTE + r""",
due AS (
    SELECT pool_id, gnum, gdate, round, leagueCode AS league_code,
        CASE WHEN (CASE WHEN month(gdate) >= 8 THEN year(gdate) ELSE year(gdate) - 1 END) BETWEEN 2020 AND 2025
             THEN lpad(CAST((CASE WHEN month(gdate) >= 8 THEN year(gdate) ELSE year(gdate) - 1 END) - 2003 AS VARCHAR), 3, '0')
             WHEN length(split_part(seasonCode, '.', 1)) < 3 THEN lpad(split_part(seasonCode, '.', 1), 3, '0')
             ELSE split_part(seasonCode, '.', 1) END AS season_code
    FROM fixture_store WHERE gdate <= DATE '2026-02-15'
),
first AS (
    SELECT pool_id, season_code, gnum, gdate, round, league_code FROM (
        SELECT *, row_number() OVER (PARTITION BY pool_id, season_code, gnum
                                     ORDER BY gdate, round NULLS FIRST, league_code NULLS FIRST) AS rk
        FROM due
    ) WHERE rk = 1
)
SELECT f.* FROM first f
WHERE NOT EXISTS (
    SELECT 1 FROM status s
    WHERE s.pool_id = f.pool_id AND s.season_code = f.season_code AND s.gnum = f.gnum
      AND coalesce(regexp_matches(s.score, '[1-3]'), false)
)
"""

FINISHED_SCORES_SQL = r"""
SELECT score, coalesce(regexp_matches(score, '[1-3]'), false) AS finished, count(*) AS fixtures
FROM fixture_store GROUP BY score
"""

SEASON_CODES_SQL = r"""
WITH f AS (SELECT DISTINCT pool_id, gdate, gnum, seasonCode FROM fixture_store),
y AS (SELECT *, CASE WHEN month(gdate) >= 8 THEN year(gdate) ELSE year(gdate) - 1 END AS sy FROM f)
SELECT pool_id, gdate, gnum, seasonCode,
    CASE WHEN sy BETWEEN 2020 AND 2025 THEN lpad(CAST(sy - 2003 AS VARCHAR), 3, '0')
         WHEN length(split_part(seasonCode, '.', 1)) < 3 THEN lpad(split_part(seasonCode, '.', 1), 3, '0')
         ELSE split_part(seasonCode, '.', 1) END AS season_code,
    coalesce(sy BETWEEN 2020 AND 2025, false) AS derived
FROM y
"""

GAMES_ON_DAY_SQL = r"""
SELECT pool_id, gdate, gnum, seasonCode, hname, aname, score FROM fixture_store WHERE gdate = DATE '2026-02-15'
"""

RECENT_FIXTURES_SQL = r"""
SELECT pool_id, CAST(rank AS INT) AS rank, gdate, gnum, seasonCode, hname, aname, score FROM (
    SELECT *, row_number() OVER (PARTITION BY pool_id ORDER BY gdate DESC, gnum DESC,
                                 seasonCode, hname, aname, score) AS rank
    FROM (SELECT DISTINCT pool_id, gdate, gnum, seasonCode, hname, aname, score
          FROM fixture_store WHERE gdate <= DATE '2026-02-15')
) WHERE rank <= 3
"""

ACCEPTED_KEYS_CTE = FEEDS_CTE + r""",
accepted_keys AS (SELECT DISTINCT pool_id, key_season AS season_code, key_gnum AS gnum FROM strict WHERE accepted)
"""

EXCLUDE_REFRESHED_SQL = "WITH " + ACCEPTED_KEYS_CTE + r"""
SELECT s.pool_id, s.season_code, s.gnum, s.date, s.score FROM game_store s
WHERE NOT EXISTS (SELECT 1 FROM accepted_keys k
                  WHERE k.pool_id = s.pool_id AND k.season_code = s.season_code AND k.gnum = s.gnum)
"""

INGEST_SUMMARY_SQL = "WITH " + ACCEPTED_KEYS_CTE + r""",
stored_keys AS (SELECT DISTINCT pool_id, season_code, gnum FROM game_store),
kept AS (
    SELECT count(*) AS kept FROM game_store s
    WHERE NOT EXISTS (SELECT 1 FROM accepted_keys k
                      WHERE k.pool_id = s.pool_id AND k.season_code = s.season_code AND k.gnum = s.gnum)
),
keys AS (
    SELECT count(*) FILTER (WHERE sk.pool_id IS NULL) AS added,
           count(*) FILTER (WHERE sk.pool_id IS NOT NULL) AS replaced, count(*) AS n
    FROM accepted_keys k LEFT JOIN stored_keys sk
      ON sk.pool_id = k.pool_id AND sk.season_code = k.season_code AND sk.gnum = k.gnum
),
feeds_n AS (
    SELECT count(*) AS attempted, count(*) FILTER (WHERE accepted) AS accepted,
        count(*) FILTER (WHERE status = 200 AND json_type(jb, '$.payload.player') = 'ARRAY'
            AND NOT list_bool_and(list_transform(json_extract(jb, '$.payload.player[*]'),
                                                 lambda e: json_type(e) = 'OBJECT'))) AS malformed
    FROM strict
)
SELECT attempted, accepted, attempted - accepted AS failed, kept, added, replaced, kept + n AS total, malformed
FROM feeds_n, kept, keys
"""

CHRONOLOGICAL_ORDER_SQL = r"""
SELECT pool_id, gdate, gnum, seasonCode,
    row_number() OVER (PARTITION BY pool_id ORDER BY gdate NULLS LAST, gnum NULLS LAST, seasonCode) AS seq
FROM fixture_store
"""

TIDY_PLAYER_COLUMNS_SQL = r"""
SELECT game_date, season, home_team, away_team, tsname, pname, position, point,
    pool_id, round, game_num, set_score, attackSuccessRate,
    ats, att, bs, ss, rs, rt, err, backNo
FROM box_lines
"""

SCHEDULE_CTE = r"""
WITH usable AS (
    SELECT *, row_number() OVER (PARTITION BY pool_id, season_code
                                 ORDER BY fetched_at DESC, feed_id DESC) AS rk
    FROM season_feeds
    WHERE status = 200 AND body IS NOT NULL AND json_valid(body)
        AND json_type(body, '$.payload.content') = 'ARRAY'
        AND json_array_length(body, '$.payload.content') > 0
),
win AS (SELECT * FROM usable WHERE rk = 1),
el AS (
    SELECT pool_id, season_code, unnest(json_extract(body, '$.payload.content[*]')) AS e FROM win
),
leaves AS (
    SELECT pool_id, season_code,
        json_extract_string(e, '$.gdate') AS gdate_text,
        trim(json_extract_string(e, '$.gnum')) AS gnum_text,
        json_extract_string(e, '$.leagueCode') AS league_code,
        json_extract_string(e, '$.round') AS round,
        json_extract_string(e, '$.gender') AS gender,
        json_extract_string(e, '$.hname') AS hname,
        json_extract_string(e, '$.aname') AS aname,
        json_extract_string(e, '$.score') AS score,
        trim(json_extract_string(e, '$.hs1point')) AS h1, trim(json_extract_string(e, '$.hs2point')) AS h2,
        trim(json_extract_string(e, '$.hs3point')) AS h3, trim(json_extract_string(e, '$.hs4point')) AS h4,
        trim(json_extract_string(e, '$.hs5point')) AS h5,
        trim(json_extract_string(e, '$.as1point')) AS a1, trim(json_extract_string(e, '$.as2point')) AS a2,
        trim(json_extract_string(e, '$.as3point')) AS a3, trim(json_extract_string(e, '$.as4point')) AS a4,
        trim(json_extract_string(e, '$.as5point')) AS a5,
        json_extract_string(e, '$.place') AS place,
        json_extract_string(e, '$.spectators') AS spectators,
        json_extract_string(e, '$.gstime') AS gstime,
        json_extract_string(e, '$.sptime') AS sptime,
        json_extract_string(e, '$.referee') AS referee
    FROM el
),
fresh AS (
    SELECT pool_id, season_code,
        CASE WHEN regexp_full_match(split_part(gdate_text, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(split_part(gdate_text, ' ', 1) AS DATE) END AS gdate,
        CASE WHEN ltrim(split_part(gnum_text, '.', 1), '0') = '' THEN CAST(0 AS BIGINT)
             WHEN regexp_full_match(ltrim(split_part(gnum_text, '.', 1), '0'), '[0-9]+')
             THEN try_cast(ltrim(split_part(gnum_text, '.', 1), '0') AS BIGINT) END AS gnum,
        league_code, round, gender, hname, aname, score,
        CASE WHEN regexp_full_match(h1, '[+-]?[0-9]+') THEN try_cast(h1 AS INT) END AS hs1point,
        CASE WHEN regexp_full_match(h2, '[+-]?[0-9]+') THEN try_cast(h2 AS INT) END AS hs2point,
        CASE WHEN regexp_full_match(h3, '[+-]?[0-9]+') THEN try_cast(h3 AS INT) END AS hs3point,
        CASE WHEN regexp_full_match(h4, '[+-]?[0-9]+') THEN try_cast(h4 AS INT) END AS hs4point,
        CASE WHEN regexp_full_match(h5, '[+-]?[0-9]+') THEN try_cast(h5 AS INT) END AS hs5point,
        CASE WHEN regexp_full_match(a1, '[+-]?[0-9]+') THEN try_cast(a1 AS INT) END AS as1point,
        CASE WHEN regexp_full_match(a2, '[+-]?[0-9]+') THEN try_cast(a2 AS INT) END AS as2point,
        CASE WHEN regexp_full_match(a3, '[+-]?[0-9]+') THEN try_cast(a3 AS INT) END AS as3point,
        CASE WHEN regexp_full_match(a4, '[+-]?[0-9]+') THEN try_cast(a4 AS INT) END AS as4point,
        CASE WHEN regexp_full_match(a5, '[+-]?[0-9]+') THEN try_cast(a5 AS INT) END AS as5point,
        place, spectators, gstime, sptime, referee
    FROM leaves
),
kept AS (
    SELECT f.pool_id, f.seasonCode AS season_code, f.gdate, f.gnum, f.leagueCode AS league_code,
        f.round, f.gender, f.hname, f.aname, f.score,
        f.hs1point, f.hs2point, f.hs3point, f.hs4point, f.hs5point,
        f.as1point, f.as2point, f.as3point, f.as4point, f.as5point,
        f.place, f.spectators, f.gstime, f.sptime, f.referee
    FROM fixture_store f
    WHERE NOT EXISTS (SELECT 1 FROM win w WHERE w.pool_id = f.pool_id AND w.season_code = f.seasonCode)
),
stored AS (
    SELECT f.pool_id, f.seasonCode AS season_code, f.gdate, f.gnum, f.leagueCode AS league_code,
        f.round, f.gender, f.hname, f.aname, f.score,
        f.hs1point, f.hs2point, f.hs3point, f.hs4point, f.hs5point,
        f.as1point, f.as2point, f.as3point, f.as4point, f.as5point,
        f.place, f.spectators, f.gstime, f.sptime, f.referee
    FROM fixture_store f
)
"""

# Refreshed seasons replace the stored rows of their pool and season.
SCHEDULE_REFRESH_SQL = SCHEDULE_CTE + "SELECT * FROM kept UNION ALL SELECT * FROM fresh"

# Appending keeps every stored row and adds every refreshed one.
FIXTURE_APPEND_SQL = SCHEDULE_CTE + "SELECT * FROM stored UNION ALL SELECT * FROM fresh"
