"""DuckDB reference SQL for the match-pipeline jobs in ``matches.py``.

Each ``*_SQL`` constant is one query over views named after the league tables;
the tests run it next to the Spark job and compare the results. The shared
``WITH`` blocks below spell out name cleaning, key parsing and counter repair
once, in SQL terms.
"""

def name_map_cte(names_sql: str, prefix: str = "") -> str:
    """Map every distinct (pool_id, name) of ``names_sql`` to its standard code.

    CTEs are named with ``prefix`` so several maps can live in one statement;
    the last one is ``{prefix}name_map``.
    """
    return rf"""
{prefix}names AS (
    SELECT DISTINCT pool_id, name FROM ({names_sql})
),
{prefix}cleaned AS (
    SELECT pool_id, name, replace(upper(name), ' ', '') AS c FROM {prefix}names
),
{prefix}matched AS (
    SELECT pool_id, name, team_std FROM (
        SELECT n.pool_id, n.name, a.team_std,
               row_number() OVER (PARTITION BY n.pool_id, n.name ORDER BY a.rule_order, a.alias_id) AS rk
        FROM {prefix}cleaned n JOIN team_aliases a ON a.pool_id = n.pool_id AND contains(n.c, a.alias)
    ) WHERE rk = 1
),
{prefix}name_map AS (
    SELECT c.pool_id, c.name,
           CASE WHEN c.name IS NULL THEN '' ELSE coalesce(m.team_std, c.c) END AS team_std
    FROM {prefix}cleaned c LEFT JOIN {prefix}matched m ON m.pool_id = c.pool_id AND m.name = c.name
)
"""


# Team-name map: every distinct (pool_id, name) of the player lines.
NAME_MAP_CTE = name_map_cte(
    "SELECT pool_id, tsname AS name FROM box_lines "
    "UNION ALL SELECT pool_id, home_team FROM box_lines "
    "UNION ALL SELECT pool_id, away_team FROM box_lines"
)

# Player lines with parsed keys, repaired counters and team codes.
LINES_CTE = NAME_MAP_CTE + r""",
trimmed AS (
    SELECT *,
        regexp_replace(game_num, '^\s+|\s+$', '', 'g') AS gn_t,
        split_part(game_date, ' ', 1) AS gd_head
    FROM box_lines
),
lines AS (
    SELECT t.pool_id,
        CASE WHEN regexp_full_match(gd_head, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(gd_head AS DATE) END AS game_date,
        CASE WHEN ltrim(split_part(gn_t, '.', 1), '0') = '' THEN 0::BIGINT
             WHEN regexp_full_match(ltrim(split_part(gn_t, '.', 1), '0'), '[0-9]+')
             THEN try_cast(ltrim(split_part(gn_t, '.', 1), '0') AS BIGINT) END AS game_num,
        coalesce(ts.team_std, '') AS team_std,
        coalesce(ht.team_std, '') AS home_std,
        t.set_score, t.tsname, t.pname, t.season,
        {counters}
    FROM trimmed t
    LEFT JOIN name_map ts ON ts.pool_id = t.pool_id AND ts.name = t.tsname
    LEFT JOIN name_map ht ON ht.pool_id = t.pool_id AND ht.name = t.home_team
)
""".replace("{counters}", ",\n        ".join(
    f"CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?') "
    f"THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END AS {c}"
    for c in ["ats", "att", "bs", "ss", "err", "rs", "rt", "point", "attackSuccessRate"]
))

# Set-score parts: split on ':', each part trimmed.
SCORE_FIELDS = r"""
    (len(p) >= 2 AND list_bool_and(list_transform(p, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))))
"""

TOTALS_CTE = LINES_CTE + r""",
grouped AS (
    SELECT pool_id, game_date, game_num, team_std,
        sum(ats) AS ats, sum(att) AS att, sum(bs) AS bs, sum(ss) AS ss, sum(err) AS err,
        sum(rs) AS rs, sum(rt) AS rt, sum(point) AS point,
        min(home_std) AS home_team_std, min(set_score) AS score
    FROM lines GROUP BY ALL
),
parts AS (
    SELECT *, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
    FROM grouped
),
totals AS (
    SELECT pool_id, game_date, game_num, team_std, home_team_std, score,
        ats, att, bs, ss, err, rs, rt, point,
        CASE WHEN att > 0 THEN ats / att ELSE 0.0 END AS attack_rate,
        CASE WHEN rt > 0 THEN rs / rt ELSE 0.0 END AS receive_rate,
        team_std = home_team_std AS is_home,
        CASE WHEN coalesce(""" + SCORE_FIELDS + r""", false) AND (
                (team_std = home_team_std AND CAST(p[1] AS INT) > CAST(p[2] AS INT)) OR
                (team_std <> home_team_std AND CAST(p[2] AS INT) > CAST(p[1] AS INT)))
             THEN 1 ELSE 0 END AS is_win
    FROM parts
)
"""

STANDARDIZE_TEAM_NAMES_SQL = "WITH " + NAME_MAP_CTE + "SELECT pool_id, name, team_std FROM name_map"

TEAM_GAME_TOTALS_SQL = "WITH " + TOTALS_CTE + "SELECT * FROM totals"

LAGGED_FORM_SQL = "WITH " + TOTALS_CTE + r"""
SELECT pool_id, game_date, game_num, team_std,
""" + ",\n".join(
    f"    avg({m}) OVER (PARTITION BY pool_id, team_std ORDER BY game_date, game_num "
    f"ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll_{m}"
    for m in ["attack_rate", "bs", "ss", "err", "receive_rate"]
) + "\nFROM totals"

# Valid games (one home and one away team row) from the team games in ``totals``.
PAIRED_TAIL = r"""
valid AS (
    SELECT pool_id, game_date, game_num FROM totals
    GROUP BY ALL HAVING count(*) = 2 AND count(*) FILTER (WHERE is_home) = 1
),
paired AS (
    SELECT h.pool_id, h.game_date, h.game_num, h.team_std AS home_team, a.team_std AS away_team,
        h.point AS home_point, a.point AS away_point,
        h.attack_rate AS home_attack_rate, a.attack_rate AS away_attack_rate,
        h.receive_rate AS home_receive_rate, a.receive_rate AS away_receive_rate,
        h.bs AS home_bs, a.bs AS away_bs, h.ss AS home_ss, a.ss AS away_ss,
        h.err AS home_err, a.err AS away_err, h.is_win AS result_win, h.point - a.point AS point_diff,
        h.score AS score
    FROM valid v
    JOIN totals h ON h.pool_id = v.pool_id AND h.game_date = v.game_date AND h.game_num = v.game_num AND h.is_home
    JOIN totals a ON a.pool_id = v.pool_id AND a.game_date = v.game_date AND a.game_num = v.game_num AND NOT a.is_home
)
"""

PAIRED_CTE = TOTALS_CTE + "," + PAIRED_TAIL

PAIRED_GAMES_SQL = "WITH " + PAIRED_CTE + r"""
SELECT pool_id, game_date, game_num, home_team, away_team, home_point, away_point,
    home_attack_rate, away_attack_rate, home_receive_rate, away_receive_rate,
    home_bs, away_bs, home_ss, away_ss, home_err, away_err, result_win, point_diff
FROM paired
"""


def elo_cte(source: str, name: str) -> str:
    """Elo replay of the games in CTE ``source`` as CTE ``name``, by a recursive CTE.

    Each pool's games are numbered in (game_date, game_num) order; step n
    carries the pool's ratings as a map after its n-th game. Constants: K 20,
    initial rating 1500, logistic scale 400.
    """
    return rf"""
{name}_seq AS (
    SELECT pool_id, game_date, game_num, home_team, away_team, result_win,
        row_number() OVER (PARTITION BY pool_id ORDER BY game_date, game_num) AS rn
    FROM {source}
),
{name}_steps AS (
    SELECT pool_id, CAST(0 AS BIGINT) AS rn, MAP([]::VARCHAR[], []::DOUBLE[]) AS ratings,
        NULL::DATE AS game_date, NULL::BIGINT AS game_num, NULL::VARCHAR AS home_team,
        NULL::VARCHAR AS away_team, NULL::DOUBLE AS home_elo, NULL::DOUBLE AS away_elo,
        NULL::DOUBLE AS expected_home, NULL::DOUBLE AS home_change
    FROM (SELECT DISTINCT pool_id FROM {name}_seq)
    UNION ALL
    SELECT pool_id, rn,
        map_concat(ratings, MAP([home_team, away_team], [h + c, a - c])),
        game_date, game_num, home_team, away_team, h, a, ex, c
    FROM (
        SELECT *, CAST(20.0 AS DOUBLE) * (result_win - ex) AS c FROM (
            SELECT *, 1.0 / (1.0 + pow(10.0, (a - h) / 400.0)) AS ex FROM (
                SELECT s.pool_id, s.rn, e.ratings, s.game_date, s.game_num, s.home_team, s.away_team,
                    s.result_win,
                    coalesce(e.ratings[s.home_team], CAST(1500.0 AS DOUBLE)) AS h,
                    coalesce(e.ratings[s.away_team], CAST(1500.0 AS DOUBLE)) AS a
                FROM {name}_steps e JOIN {name}_seq s ON s.pool_id = e.pool_id AND s.rn = e.rn + 1
            )
        )
    )
),
{name} AS (
    SELECT pool_id, game_date, game_num, home_team, away_team, home_elo, away_elo,
        expected_home, home_change
    FROM {name}_steps WHERE rn > 0
)
"""


PREGAME_ELO_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + elo_cte("paired", "elo") + r"""
SELECT pool_id, game_date, game_num, home_team, away_team, home_elo, away_elo, expected_home, home_change
FROM elo
"""

LEAGUE_RATING_REPLAY_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + elo_cte("paired", "elo") + r""",
sides AS (
    SELECT pool_id, home_team AS team_std, game_date, game_num, home_elo + home_change AS elo_after FROM elo
    UNION ALL
    SELECT pool_id, away_team, game_date, game_num, away_elo - home_change FROM elo
)
SELECT pool_id, team_std, game_date, game_num,
    row_number() OVER (PARTITION BY pool_id, team_std ORDER BY game_date, game_num) AS seq, elo_after
FROM sides
"""

TEAM_RATING_HISTORY_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + elo_cte("paired", "elo") + r""",
sides AS (
    SELECT pool_id, home_team AS team_std, game_date, game_num, home_elo AS before,
        home_elo + home_change AS after FROM elo
    UNION ALL
    SELECT pool_id, away_team, game_date, game_num, away_elo, away_elo - home_change FROM elo
),
seasons AS (
    SELECT *, lpad(CAST(year(game_date - INTERVAL 7 MONTH) - 2003 AS VARCHAR), 3, '0') AS season_code
    FROM sides
)
SELECT pool_id, team_std, season_code, count(*) AS games,
    arg_min(before, (game_date, game_num)) AS elo_start,
    arg_max(after, (game_date, game_num)) AS elo_end,
    arg_max(after, (game_date, game_num)) - arg_min(before, (game_date, game_num)) AS elo_change
FROM seasons GROUP BY ALL
"""

# Lagged form of every team game (the game itself excluded), before pairing.
FORM_CTE = r"""
form AS (
    SELECT pool_id, game_date, game_num, team_std,
""" + ",\n".join(
    f"        avg({m}) OVER (PARTITION BY pool_id, team_std ORDER BY game_date, game_num "
    f"ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS roll_{m}"
    for m in ["attack_rate", "bs", "ss", "err", "receive_rate"]
) + r"""
    FROM totals
)
"""


def features_cte(elo: str, name: str, paired: str = "paired", form: str = "form") -> str:
    """Complete feature rows of the games rated in CTE ``elo``, as CTE ``name``.

    ``paired`` and ``form`` name the CTEs holding the paired games and the
    lagged form of the same team games.
    """
    return rf"""
{name}_all AS (
    SELECT e.pool_id, e.game_date, e.game_num, e.home_team, e.away_team,
        e.home_elo - e.away_elo AS diff_elo,
        fh.roll_attack_rate - fa.roll_attack_rate AS diff_att,
        fh.roll_bs - fa.roll_bs AS diff_block,
        fh.roll_ss - fa.roll_ss AS diff_serve,
        fh.roll_receive_rate - fa.roll_receive_rate AS diff_recv,
        fa.roll_err - fh.roll_err AS diff_fault,
        p.result_win, p.point_diff, p.score
    FROM {elo} e
    JOIN {paired} p ON p.pool_id = e.pool_id AND p.game_date = e.game_date AND p.game_num = e.game_num
    JOIN {form} fh ON fh.pool_id = e.pool_id AND fh.game_date = e.game_date AND fh.game_num = e.game_num
        AND fh.team_std = e.home_team
    JOIN {form} fa ON fa.pool_id = e.pool_id AND fa.game_date = e.game_date AND fa.game_num = e.game_num
        AND fa.team_std = e.away_team
),
{name} AS (
    SELECT * FROM {name}_all
    WHERE diff_elo IS NOT NULL AND diff_att IS NOT NULL AND diff_block IS NOT NULL
        AND diff_serve IS NOT NULL AND diff_recv IS NOT NULL AND diff_fault IS NOT NULL
)
"""


TRAINING_FEATURES_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + elo_cte("paired", "elo") + \
    "," + features_cte("elo", "feats") + r"""
SELECT pool_id, game_date, game_num, home_team, away_team, diff_elo, diff_att, diff_block,
    diff_serve, diff_recv, diff_fault, result_win, point_diff
FROM feats
"""

COMPLETE_MATCHUPS_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + elo_cte("paired", "elo") + \
    "," + features_cte("elo", "feats") + r"""
SELECT p.pool_id, count(*) AS paired, count(f.pool_id) AS complete, count(*) - count(f.pool_id) AS dropped
FROM paired p LEFT JOIN feats f
    ON f.pool_id = p.pool_id AND f.game_date = p.game_date AND f.game_num = p.game_num
GROUP BY p.pool_id
"""

# The stored 'current' model: scaled features, weights read from model_coefs by name.
CURRENT_MODEL_CTE = r"""
cm AS (SELECT DISTINCT ON (feature) * FROM model_coefs WHERE model = 'current'),
mw AS (
    SELECT
""" + ",\n".join(
    f"        max(CASE WHEN feature = '{f}' THEN mean END) AS mean_{f}, "
    f"max(CASE WHEN feature = '{f}' THEN scale END) AS scale_{f}, "
    f"max(CASE WHEN feature = '{f}' THEN win_weight END) AS w_{f}, "
    f"max(CASE WHEN feature = '{f}' THEN margin_weight END) AS m_{f}"
    for f in ["diff_elo", "diff_att", "diff_block", "diff_serve", "diff_recv", "diff_fault"]
) + r""",
        max(win_intercept) AS w0, max(margin_intercept) AS m0
    FROM cm
)
"""


def scored_cte(feats: str, name: str) -> str:
    """Rows of CTE ``feats`` with the stored model's prob_home and pred_diff, as CTE ``name``."""
    fs = ["diff_elo", "diff_att", "diff_block", "diff_serve", "diff_recv", "diff_fault"]
    z = {f: f"(({f} - mean_{f}) / scale_{f})" for f in fs}
    win = " + ".join(f"w_{f} * {z[f]}" for f in fs)
    margin = " + ".join(f"m_{f} * {z[f]}" for f in fs)
    return rf"""
{name}_parts AS (
    SELECT *, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
    FROM {feats}, mw
),
{name} AS (
    SELECT pool_id, game_date, game_num, home_team, away_team,
        1.0 / (1.0 + exp(-(w0 + {win}))) AS prob_home,
        m0 + {margin} AS pred_diff,
        result_win, point_diff,
        CASE WHEN coalesce({SCORE_FIELDS}, false) THEN CAST(p[1] AS INT) - CAST(p[2] AS INT) END AS real_set_diff,
        CASE WHEN coalesce({SCORE_FIELDS}, false) THEN CAST(p[1] AS INT) + CAST(p[2] AS INT) = 5 END AS is_full_set
    FROM {name}_parts
)
"""


SCORE_MATCHUPS_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + elo_cte("paired", "elo") + \
    "," + features_cte("elo", "feats") + "," + CURRENT_MODEL_CTE + "," + scored_cte("feats", "scored") + r"""
SELECT pool_id, game_date, game_num, home_team, away_team, prob_home, pred_diff, result_win, point_diff,
    real_set_diff
FROM scored
"""

DISTINCT_TEAMS_SQL = "WITH " + TOTALS_CTE + r"""
SELECT pool_id, team_std, 1500.0 AS initial_elo, min(game_date) AS first_date, max(game_date) AS last_date
FROM totals GROUP BY ALL
"""

TEAM_DIVISIONS_SQL = "WITH " + TOTALS_CTE + r""",
div AS (SELECT pool_id, team_std, min(division) AS division FROM team_aliases GROUP BY ALL)
SELECT t.pool_id, t.team_std, coalesce(d.division, 'Unknown') AS division, count(*) AS games
FROM totals t LEFT JOIN div d ON d.pool_id = t.pool_id AND d.team_std = t.team_std
GROUP BY ALL
"""

COERCE_COUNTERS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) AS lines, "
    f"count(*) FILTER (WHERE NOT coalesce(regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
    f"'[+-]?[0-9]+(\\.[0-9]+)?'), false)) AS repaired, "
    f"coalesce(sum(CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+(\\.[0-9]+)?') "
    f"THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) ELSE 0.0 END), 0.0) AS total FROM box_lines"
    for c in ["point", "attackSuccessRate", "ats", "att", "bs", "ss", "rs", "rt", "err"]
)

PARSE_SET_SCORES_SQL = r"""
WITH s AS (
    SELECT DISTINCT score FROM (SELECT set_score AS score FROM box_lines UNION ALL SELECT score FROM fixture_store)
),
p AS (
    SELECT score, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p FROM s
),
v AS (
    SELECT score, coalesce(""" + SCORE_FIELDS + r""", false) AS valid, p FROM p
),
n AS (
    SELECT score, valid,
        CASE WHEN valid THEN CAST(p[1] AS INT) END AS home_sets,
        CASE WHEN valid THEN CAST(p[2] AS INT) END AS away_sets
    FROM v
)
SELECT score, valid, home_sets, away_sets, home_sets - away_sets AS set_diff,
    home_sets + away_sets AS total_sets, home_sets + away_sets = 5 AS five_sets,
    CASE WHEN valid AND home_sets > away_sets THEN 1 ELSE 0 END AS home_win,
    CASE WHEN valid AND away_sets > home_sets THEN 1 ELSE 0 END AS away_win
FROM n
"""

GAME_DATES_SQL = r"""
SELECT game_date,
    CASE WHEN regexp_full_match(split_part(game_date, ' ', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(split_part(game_date, ' ', 1) AS DATE) END AS game_day,
    count(*) AS lines
FROM box_lines GROUP BY game_date
"""

TRAINING_FEATURES_WITH_REST_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + \
    elo_cte("paired", "elo") + "," + features_cte("elo", "feats") + r""",
sides AS (
    SELECT pool_id, game_date, game_num, home_team AS team_std, true AS is_home FROM paired
    UNION ALL
    SELECT pool_id, game_date, game_num, away_team, false FROM paired
),
rest AS (
    SELECT *, CAST(least(coalesce(datediff('day',
        lag(game_date) OVER (PARTITION BY pool_id, team_std ORDER BY game_date, game_num), game_date), 4), 14)
        AS INT) AS rest
    FROM sides
)
SELECT f.pool_id, f.game_date, f.game_num, h.rest AS home_rest, a.rest AS away_rest, h.rest - a.rest AS diff_rest
FROM feats f
JOIN rest h ON h.pool_id = f.pool_id AND h.game_date = f.game_date AND h.game_num = f.game_num AND h.is_home
JOIN rest a ON a.pool_id = f.pool_id AND a.game_date = f.game_date AND a.game_num = f.game_num AND NOT a.is_home
"""

# The division replay keeps only team games of the division's teams, before pairing.
DIVISION_BACKTEST_ELO_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + \
    elo_cte("paired", "elo") + "," + features_cte("elo", "feats") + r""",
divs AS (SELECT pool_id, team_std, min(division) AS division FROM team_aliases GROUP BY ALL),
dtotals AS (
    SELECT t.* FROM totals t LEFT JOIN divs d ON d.pool_id = t.pool_id AND d.team_std = t.team_std
    WHERE coalesce(d.division, 'Unknown') = 'Male'
),
""" + PAIRED_TAIL.replace("totals", "dtotals").replace("valid", "dvalid").replace("paired", "dpaired") + \
    "," + FORM_CTE.replace("form AS", "dform AS").replace("FROM totals", "FROM dtotals") + "," + \
    elo_cte("dpaired", "delo") + "," + features_cte("delo", "dfeats", paired="dpaired", form="dform") + r"""
SELECT d.pool_id, d.game_date, d.game_num, d.diff_elo, f.diff_elo AS diff_elo_all
FROM dfeats d
LEFT JOIN feats f ON f.pool_id = d.pool_id AND f.game_date = d.game_date AND f.game_num = d.game_num
"""

