"""DuckDB reference SQL for the serving jobs in ``serving.py`` (as of 2026-02-15).

Serving lines are the archived player lines together with the player arrays
of the stored games, flattened with DuckDB's JSON functions; a stored game
whose array holds anything but objects gives no lines. From there the same
totals, pairing and recursive Elo CTEs as ``sql_matches`` apply.
"""

from setpoint.plans.sql_matches import CURRENT_MODEL_CTE, PAIRED_CTE, elo_cte, name_map_cte

COUNTERS = ["ats", "att", "bs", "ss", "err", "rs", "rt", "point", "attackSuccessRate"]

# The archived player lines and those of the stored games, of all dates.
ALL_LINES_CTE = r"""
gs AS (
    SELECT *, json_extract(player_stats, '$[*]') AS arr FROM game_store
    WHERE player_stats IS NOT NULL AND json_valid(player_stats) AND json_type(player_stats) = 'ARRAY'
),
gs_ok AS (
    SELECT * FROM gs WHERE coalesce(list_bool_and(list_transform(arr, lambda x: json_type(x) = 'OBJECT')), false)
),
fresh_raw AS (
    SELECT g.pool_id, CAST(g.date AS VARCHAR) AS game_date, CAST(g.gnum AS VARCHAR) AS game_num,
        json_extract_string(u.e, '$.tsname') AS tsname, g.home AS home_team, g.away AS away_team,
        g.score AS set_score, json_extract_string(u.e, '$.pname') AS pname, g.season_code AS season,
""" + ",\n".join(f"        json_extract_string(u.e, '$.{c}') AS {c}" for c in COUNTERS) + r"""
    FROM gs_ok g CROSS JOIN unnest(g.arr) AS u(e)
),
all_raw AS (
    SELECT pool_id, game_date, game_num, tsname, home_team, away_team, set_score, pname, season, """ + ", ".join(COUNTERS) + r"""
    FROM box_lines
    UNION ALL SELECT * FROM fresh_raw
)
"""

SERVING_LINES_CTE = ALL_LINES_CTE + r""",
slines_raw AS (
    SELECT * FROM all_raw
    WHERE CASE WHEN regexp_full_match(split_part(game_date, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_cast(split_part(game_date, ' ', 1) AS DATE) END < DATE '2026-02-15'
)
"""

FORM_STATE_CTE = "WITH RECURSIVE " + SERVING_LINES_CTE + "," + PAIRED_CTE.replace("box_lines", "slines_raw") + \
    "," + elo_cte("paired", "elo") + r""",
psides AS (
    SELECT pool_id, game_date, game_num, home_team AS team_std, home_attack_rate AS attack_rate,
        home_bs AS bs, home_ss AS ss, home_err AS err, home_receive_rate AS receive_rate FROM paired
    UNION ALL
    SELECT pool_id, game_date, game_num, away_team, away_attack_rate, away_bs, away_ss, away_err,
        away_receive_rate FROM paired
),
recent AS (
    SELECT pool_id, team_std, avg(attack_rate) AS attack_rate, avg(bs) AS bs, avg(ss) AS ss,
        avg(err) AS err, avg(receive_rate) AS receive_rate, count(*) AS games
    FROM (
        SELECT *, row_number() OVER (PARTITION BY pool_id, team_std ORDER BY game_date DESC, game_num DESC) AS rn
        FROM psides
    ) WHERE rn <= 5 GROUP BY ALL
),
teams AS (SELECT DISTINCT pool_id, team_std FROM totals),
cform AS (
    SELECT t.pool_id, t.team_std, coalesce(r.attack_rate, 0.0) AS attack_rate, coalesce(r.bs, 0.0) AS bs,
        coalesce(r.ss, 0.0) AS ss, coalesce(r.err, 0.0) AS err, coalesce(r.receive_rate, 0.0) AS receive_rate,
        CAST(coalesce(r.games, 0) AS INT) AS games
    FROM teams t LEFT JOIN recent r ON r.pool_id = t.pool_id AND r.team_std = t.team_std
),
after AS (
    SELECT pool_id, home_team AS team_std, game_date, game_num, home_elo + home_change AS elo_after FROM elo
    UNION ALL
    SELECT pool_id, away_team, game_date, game_num, away_elo - home_change FROM elo
),
lastg AS (
    SELECT pool_id, team_std, arg_max(elo_after, (game_date, game_num)) AS elo, max(game_date) AS last_date
    FROM after GROUP BY ALL
),
state AS (
    SELECT t.pool_id, t.team_std, coalesce(l.elo, CAST(1500.0 AS DOUBLE)) AS elo, l.last_date,
        f.attack_rate, f.bs, f.ss, f.err, f.receive_rate
    FROM teams t
    LEFT JOIN lastg l ON l.pool_id = t.pool_id AND l.team_std = t.team_std
    LEFT JOIN cform f ON f.pool_id = t.pool_id AND f.team_std = t.team_std
),
fx AS (
    SELECT pool_id, seasonCode AS season_code, gnum, min((hname, aname)) AS n
    FROM fixture_store WHERE gdate = DATE '2026-02-15' GROUP BY ALL
),
fixtures AS (SELECT pool_id, season_code, gnum, n[1] AS hname, n[2] AS aname FROM fx),
""" + name_map_cte(
    "SELECT pool_id, hname AS name FROM fixtures UNION ALL SELECT pool_id, aname FROM fixtures", "f"
) + r""",
std AS (
    SELECT x.pool_id, x.season_code, x.gnum, coalesce(h.team_std, '') AS home_team,
        coalesce(a.team_std, '') AS away_team
    FROM fixtures x
    LEFT JOIN fname_map h ON h.pool_id = x.pool_id AND h.name = x.hname
    LEFT JOIN fname_map a ON a.pool_id = x.pool_id AND a.name = x.aname
),
attached AS (
    SELECT s.pool_id, s.season_code, s.gnum, s.home_team, s.away_team,
        h.elo AS home_elo, a.elo AS away_elo, h.last_date AS home_last_date, a.last_date AS away_last_date,
        h.attack_rate AS home_attack_rate, a.attack_rate AS away_attack_rate, h.bs AS home_bs, a.bs AS away_bs,
        h.ss AS home_ss, a.ss AS away_ss, h.err AS home_err, a.err AS away_err,
        h.receive_rate AS home_receive_rate, a.receive_rate AS away_receive_rate,
        CASE WHEN h.team_std IS NOT NULL AND a.team_std IS NOT NULL THEN 'ok'
             WHEN a.team_std IS NOT NULL THEN 'no_home'
             WHEN h.team_std IS NOT NULL THEN 'no_away' ELSE 'no_data' END AS status
    FROM std s
    LEFT JOIN state h ON h.pool_id = s.pool_id AND h.team_std = s.home_team
    LEFT JOIN state a ON a.pool_id = s.pool_id AND a.team_std = s.away_team
)
"""

CURRENT_FORM_SQL = FORM_STATE_CTE + "SELECT * FROM cform"

TEAM_STATE_SQL = FORM_STATE_CTE + "SELECT * FROM state"

ATTACH_TEAM_STATE_SQL = FORM_STATE_CTE + r"""
SELECT pool_id, season_code, gnum, home_team, away_team, home_elo, away_elo, home_last_date,
    away_last_date, status
FROM attached
"""

CAPPED_REST_DIFF_SQL = FORM_STATE_CTE + r""",
rest AS (
    SELECT pool_id, season_code, gnum,
        CAST(least(coalesce(datediff('day', home_last_date, DATE '2026-02-15'), 4), 14) AS INT) AS home_rest,
        CAST(least(coalesce(datediff('day', away_last_date, DATE '2026-02-15'), 4), 14) AS INT) AS away_rest
    FROM attached WHERE status = 'ok'
)
SELECT pool_id, season_code, gnum, home_rest, away_rest, home_rest - away_rest AS diff_rest FROM rest
"""

_FEATURES = {
    "diff_elo": "home_elo - away_elo",
    "diff_att": "home_attack_rate - away_attack_rate",
    "diff_block": "home_bs - away_bs",
    "diff_serve": "home_ss - away_ss",
    "diff_recv": "home_receive_rate - away_receive_rate",
    "diff_fault": "away_err - home_err",
}

FORECASTS_CTE = FORM_STATE_CTE + "," + CURRENT_MODEL_CTE + r""",
feats AS (
    SELECT *, """ + ", ".join(f"{expr} AS {name}" for name, expr in _FEATURES.items()) + r"""
    FROM attached, mw
),
scored AS (
    SELECT *,
        CASE WHEN status = 'ok' THEN 1.0 / (1.0 + exp(-(w0 + """ + " + ".join(
    f"w_{f} * (({f} - mean_{f}) / scale_{f})" for f in _FEATURES) + r"""))) END AS prob_home,
        CASE WHEN status = 'ok' THEN m0 + """ + " + ".join(
    f"m_{f} * (({f} - mean_{f}) / scale_{f})" for f in _FEATURES) + r""" END AS pred_diff
    FROM feats
),
divs AS (SELECT pool_id, team_std, min(division) AS division FROM team_aliases GROUP BY ALL),
forecasts AS (
    SELECT s.*, coalesce(d.division, 'Unknown') AS division,
        CASE WHEN status = 'ok' THEN prob_home > 0.5 END AS winner_is_home,
        CASE WHEN status = 'ok' THEN CASE WHEN prob_home > 0.5 THEN home_team ELSE away_team END END AS winner,
        CASE WHEN status = 'ok' THEN CASE WHEN prob_home > 0.5 THEN prob_home ELSE 1.0 - prob_home END END AS p_win,
        abs(pred_diff) AS m
    FROM scored s LEFT JOIN divs d ON d.pool_id = s.pool_id AND d.team_std = s.home_team
)
"""

FORECAST_SLATE_SQL = FORECASTS_CTE + r"""
SELECT pool_id, season_code, gnum, home_team, away_team, division, home_elo, away_elo, status,
    prob_home, pred_diff, winner, p_win,
    CASE WHEN status <> 'ok' THEN NULL WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN '3:2' WHEN m >= 10 THEN '3:0' WHEN m >= 7 THEN '3:1' ELSE '3:2' END
    ELSE CASE WHEN m >= 10 THEN '3:0' WHEN m >= 5 THEN '3:0 or 3:1' ELSE '3:2' END END AS expected_score,
    CASE WHEN status <> 'ok' THEN NULL WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN 'very high' WHEN m >= 10 THEN 'low' WHEN m >= 7 THEN 'medium' ELSE 'high' END
    ELSE CASE WHEN m >= 10 THEN 'very low' WHEN m >= 5 THEN 'low' ELSE 'medium' END END AS risk,
    CASE WHEN status <> 'ok' THEN NULL WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN ['pass_winner', 'loser_plus_1_5']
             WHEN m >= 10 THEN ['winner_minus_1_5_strong']
             WHEN m >= 7 THEN ['winner_outright', 'winner_minus_1_5_small']
             ELSE ['pass_winner', 'loser_plus_1_5', 'over'] END
    ELSE CASE WHEN m >= 10 THEN ['winner_minus_1_5_strong', 'winner_minus_2_5']
              WHEN m >= 5 THEN ['winner_minus_1_5', 'winner_outright']
              ELSE ['winner_outright', 'loser_plus_1_5_hedge'] END END AS advice,
    CASE WHEN status = 'ok' THEN (winner_is_home AND pred_diff < 0) OR (NOT winner_is_home AND pred_diff > 0)
    END AS conflict
FROM forecasts
"""

KELLY_STAKES_SQL = FORECASTS_CTE + r""",
quotes AS (
    SELECT pool_id, season_code, gnum, book, lower(side) AS side, decimal_odds AS odds,
        row_number() OVER (PARTITION BY pool_id, season_code, gnum, book, lower(side)
                           ORDER BY quoted_at DESC, quote_id DESC) AS rk
    FROM price_quotes
    WHERE decimal_odds IS NOT NULL AND quoted_at < TIMESTAMP '2026-02-16 00:00:00'
        AND lower(side) IN ('home', 'away')
)
SELECT f.pool_id, f.season_code, f.gnum, q.book, q.side, q.odds, f.p_win,
    CASE WHEN q.odds <= 1 THEN 0.0
         ELSE greatest(0.5 * ((q.odds - 1) * f.p_win - (1 - f.p_win)) / (q.odds - 1), 0.0) END AS stake
FROM forecasts f
JOIN quotes q ON q.pool_id = f.pool_id AND q.season_code = f.season_code AND q.gnum = f.gnum AND q.rk = 1
    AND q.side = CASE WHEN f.prob_home > 0.5 THEN 'home' ELSE 'away' END
WHERE f.status = 'ok'
"""
