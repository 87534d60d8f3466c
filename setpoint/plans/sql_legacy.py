"""DuckDB reference SQL for the history and price jobs in ``legacy.py`` and ``serving.py``."""

from setpoint.plans.sql_matches import SCORE_FIELDS

FIXTURES_CTE = r"""
fx AS (
    SELECT pool_id, seasonCode AS season_code, gnum, min((hname, aname)) AS n
    FROM fixture_store WHERE gdate = DATE '2026-02-15' GROUP BY ALL
),
fixtures AS (SELECT pool_id, season_code, gnum, n[1] AS hname, n[2] AS aname FROM fx),
apps AS (
    SELECT pool_id, date, game_num, home_team AS team, home_avg_att AS att, home_avg_recv AS recv,
        home_avg_blk AS blk, home_avg_srv AS srv, home_avg_err AS err, home_lineup_power AS power
    FROM legacy_history
    UNION ALL
    SELECT pool_id, date, game_num, away_team, away_avg_att, away_avg_recv, away_avg_blk,
        away_avg_srv, away_avg_err, away_lineup_power
    FROM legacy_history
),
last AS (
    SELECT * EXCLUDE (rk) FROM (
        SELECT *, row_number() OVER (PARTITION BY pool_id, team
            ORDER BY date DESC, game_num DESC, att DESC NULLS LAST, recv DESC NULLS LAST,
                     blk DESC NULLS LAST, srv DESC NULLS LAST, err DESC NULLS LAST,
                     power DESC NULLS LAST) AS rk
        FROM apps WHERE date < DATE '2026-02-15'
    ) WHERE rk = 1
),
latest AS (
    SELECT f.pool_id, f.season_code, f.gnum, f.hname AS home_team, f.aname AS away_team,
        h.date AS home_last_date, a.date AS away_last_date,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.att - a.att END AS diff_att,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.recv - a.recv END AS diff_recv,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.blk - a.blk END AS diff_blk,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.srv - a.srv END AS diff_srv,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.err - a.err END AS diff_err,
        CASE WHEN h.team IS NOT NULL AND a.team IS NOT NULL THEN h.power - a.power END AS diff_power,
        h.team IS NOT NULL AND a.team IS NOT NULL AS has_history
    FROM fixtures f
    LEFT JOIN last h ON h.pool_id = f.pool_id AND h.team = f.hname
    LEFT JOIN last a ON a.pool_id = f.pool_id AND a.team = f.aname
)
"""

LATEST_HISTORY_BEFORE_SQL = "WITH " + FIXTURES_CTE + "SELECT * FROM latest"

TEAM_APPEARANCES_SQL = r"""
SELECT pool_id, date, game_num, home_team AS team, 'home' AS side, home_avg_att AS avg_att,
    home_avg_recv AS avg_recv, home_avg_blk AS avg_blk, home_avg_srv AS avg_srv, home_avg_err AS avg_err,
    home_lineup_power AS lineup_power
FROM legacy_history
UNION ALL
SELECT pool_id, date, game_num, away_team, 'away', away_avg_att, away_avg_recv, away_avg_blk,
    away_avg_srv, away_avg_err, away_lineup_power
FROM legacy_history
"""

HEAD_TO_HEAD_CTE = r"""
m AS (
    SELECT f.pool_id, f.season_code, f.gnum,
        count(h.pool_id) AS meetings,
        count(h.pool_id) FILTER (WHERE (h.home_team = f.hname AND h.score_diff > 0)
                                    OR (h.away_team = f.hname AND h.score_diff < 0)) AS home_wins
    FROM fixtures f
    LEFT JOIN legacy_history h ON h.pool_id = f.pool_id AND h.date < DATE '2026-02-15'
        AND ((h.home_team = f.hname AND h.away_team = f.aname) OR (h.home_team = f.aname AND h.away_team = f.hname))
    GROUP BY ALL
),
h2h AS (
    SELECT pool_id, season_code, gnum, meetings, home_wins,
        CASE WHEN meetings > 0 THEN home_wins / meetings ELSE 0.5 END AS h2h_rate
    FROM m
)
"""

HEAD_TO_HEAD_RATE_SQL = "WITH " + FIXTURES_CTE + "," + HEAD_TO_HEAD_CTE + "SELECT * FROM h2h"

IDLE_CTE = r"""
idle AS (
    SELECT *,
        CAST(DATE '2026-02-15' - home_last_date - 1 AS INT) AS home_idle,
        CAST(DATE '2026-02-15' - away_last_date - 1 AS INT) AS away_idle,
        CAST((DATE '2026-02-15' - home_last_date) - (DATE '2026-02-15' - away_last_date) AS INT) AS diff_rest
    FROM latest WHERE has_history
)
"""

IDLE_DAYS_DIFF_SQL = "WITH " + FIXTURES_CTE + "," + IDLE_CTE + r"""
SELECT pool_id, season_code, gnum, home_idle, away_idle, diff_rest FROM idle
"""

METRIC_EDGES_SQL = "WITH " + FIXTURES_CTE + "," + IDLE_CTE + r""",
long AS (
    SELECT pool_id, season_code, gnum, 'att' AS metric, diff_att AS diff FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'recv', diff_recv FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'blk', diff_blk FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'srv', diff_srv FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'err', diff_err FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'rest', CAST(diff_rest AS DOUBLE) FROM idle
    UNION ALL SELECT pool_id, season_code, gnum, 'power', diff_power FROM idle
)
SELECT pool_id, season_code, gnum, metric, diff,
    CASE WHEN (metric = 'err' AND diff < 0) OR (metric <> 'err' AND diff > 0) THEN 'home' ELSE 'away' END AS edge
FROM long
"""

# The legacy model scores unscaled history features; its weights are read from
# model_coefs by feature name, so the statement holds no coefficient values.
HISTORY_SLATE_CTE = "WITH " + FIXTURES_CTE + "," + HEAD_TO_HEAD_CTE + "," + IDLE_CTE + r""",
c AS (SELECT DISTINCT ON (feature) * FROM model_coefs WHERE model = 'legacy'),
w AS (
    SELECT
        max(CASE WHEN feature = 'diff_att' THEN win_weight END) AS w_att,
        max(CASE WHEN feature = 'diff_recv' THEN win_weight END) AS w_recv,
        max(CASE WHEN feature = 'diff_blk' THEN win_weight END) AS w_blk,
        max(CASE WHEN feature = 'diff_srv' THEN win_weight END) AS w_srv,
        max(CASE WHEN feature = 'diff_err' THEN win_weight END) AS w_err,
        max(CASE WHEN feature = 'diff_rest' THEN win_weight END) AS w_rest,
        max(CASE WHEN feature = 'diff_power' THEN win_weight END) AS w_power,
        max(CASE WHEN feature = 'h2h_rate' THEN win_weight END) AS w_h2h,
        max(CASE WHEN feature = 'diff_att' THEN margin_weight END) AS m_att,
        max(CASE WHEN feature = 'diff_recv' THEN margin_weight END) AS m_recv,
        max(CASE WHEN feature = 'diff_blk' THEN margin_weight END) AS m_blk,
        max(CASE WHEN feature = 'diff_srv' THEN margin_weight END) AS m_srv,
        max(CASE WHEN feature = 'diff_err' THEN margin_weight END) AS m_err,
        max(CASE WHEN feature = 'diff_rest' THEN margin_weight END) AS m_rest,
        max(CASE WHEN feature = 'diff_power' THEN margin_weight END) AS m_power,
        max(CASE WHEN feature = 'h2h_rate' THEN margin_weight END) AS m_h2h,
        max(win_intercept) AS w0, max(margin_intercept) AS m0
    FROM c
),
scored AS (
    SELECT i.pool_id, i.season_code, i.gnum, i.home_team, i.away_team,
        1.0 / (1.0 + exp(-(w0 + w_att * diff_att + w_recv * diff_recv + w_blk * diff_blk
            + w_srv * diff_srv + w_err * diff_err + w_rest * diff_rest + w_power * diff_power
            + w_h2h * h2h_rate))) AS prob_home,
        m0 + m_att * diff_att + m_recv * diff_recv + m_blk * diff_blk + m_srv * diff_srv
            + m_err * diff_err + m_rest * diff_rest + m_power * diff_power + m_h2h * h2h_rate AS pred_sets
    FROM idle i LEFT JOIN h2h USING (pool_id, season_code, gnum), w
),
picked AS (
    SELECT *,
        CASE WHEN prob_home > 0.5 THEN home_team WHEN prob_home IS NOT NULL THEN away_team END AS winner,
        CASE WHEN prob_home > 0.5 THEN prob_home ELSE 1.0 - prob_home END AS p_win,
        CASE WHEN prob_home IS NOT NULL THEN
            (prob_home > 0.5 AND pred_sets < 0) OR (prob_home <= 0.5 AND pred_sets > 0) END AS conflict
    FROM scored
),
slate AS (
    SELECT *,
        CASE WHEN prob_home IS NULL THEN NULL
             WHEN conflict THEN 'pass'
             WHEN p_win >= 0.65 AND abs(pred_sets) >= 1 THEN 'strong'
             WHEN p_win >= 0.55 THEN 'normal'
             ELSE 'toss_up' END AS confidence,
        CASE WHEN prob_home IS NULL OR conflict THEN NULL
             WHEN abs(pred_sets) >= 1.8 THEN 'likely'
             WHEN abs(pred_sets) <= 0.8 THEN 'risky' END AS handicap
    FROM picked
)
"""

HISTORY_SLATE_SQL = HISTORY_SLATE_CTE + r"""
SELECT pool_id, season_code, gnum, home_team, away_team, prob_home, pred_sets, winner, p_win,
    conflict, confidence, handicap
FROM slate
"""

CONFIDENCE_GUIDANCE_SQL = HISTORY_SLATE_CTE + r"""
SELECT confidence, handicap, count(*) AS fixtures FROM slate GROUP BY ALL
"""

BEST_ODDS_CTE = r"""
q AS (
    SELECT pool_id, season_code, gnum, lower(side) AS side, book, decimal_odds AS odds,
        row_number() OVER (PARTITION BY pool_id, season_code, gnum, book, lower(side)
                           ORDER BY quoted_at DESC, quote_id DESC) AS rk
    FROM price_quotes WHERE decimal_odds IS NOT NULL AND decimal_odds > 1
),
cur AS (SELECT * FROM q WHERE rk = 1),
best AS (
    SELECT pool_id, season_code, gnum, side, max(odds) AS best_odds,
        arg_min(book, (-odds, book)) AS book, count(*) AS books
    FROM cur GROUP BY ALL
)
"""

BEST_ODDS_SQL = "WITH " + BEST_ODDS_CTE + r"""
SELECT *, 1.0 / max(best_odds) FILTER (WHERE side = 'home') OVER g
        + 1.0 / max(best_odds) FILTER (WHERE side = 'away') OVER g AS overround
FROM best WINDOW g AS (PARTITION BY pool_id, season_code, gnum)
"""

VALUE_BETS_SQL = HISTORY_SLATE_CTE + "," + BEST_ODDS_CTE + r""",
v AS (
    SELECT s.pool_id, s.season_code, s.gnum, s.winner, s.p_win, b.best_odds,
        s.p_win * b.best_odds - 1 AS edge
    FROM slate s JOIN best b ON b.pool_id = s.pool_id AND b.season_code = s.season_code
        AND b.gnum = s.gnum AND b.side = CASE WHEN s.prob_home > 0.5 THEN 'home' ELSE 'away' END
    WHERE NOT s.conflict
)
SELECT *,
    CASE WHEN best_odds <= 1 THEN 0.0
         ELSE greatest(0.5 * ((best_odds - 1) * p_win - (1 - p_win)) / (best_odds - 1), 0.0) END AS stake
FROM v WHERE edge > 0
"""

WEIGHT_RANKING_SQL = r"""
WITH c AS (SELECT DISTINCT ON (model, feature) * FROM model_coefs),
l AS (
    SELECT model, 'win' AS kind, feature, win_weight AS weight FROM c
    UNION ALL SELECT model, 'margin', feature, margin_weight FROM c
)
SELECT model, kind, feature, weight,
    CAST(row_number() OVER (PARTITION BY model, kind ORDER BY abs(weight) DESC NULLS LAST, feature) AS INT) AS rank,
    CASE WHEN weight > 0 THEN 'favourable' ELSE 'unfavourable' END AS direction
FROM l
"""

HISTORY_COLUMNS = ["home_team", "away_team", "score_diff", *[f"{side}_avg_{m}" for side in ("home", "away")
                   for m in ("att", "recv", "blk", "srv", "err")], "home_lineup_power", "away_lineup_power"]
HISTORY_METRICS = {m: f"avg_{m}" for m in ("att", "recv", "blk", "srv", "err")} | {"power": "lineup_power"}

# For each fixture, every earlier row of both teams is ranked: a plain statement of what one ordered pass finds.
HISTORY_BACKTEST_SQL = rf"""
WITH fx AS (
    SELECT pool_id, seasonCode AS season_code, gnum, gdate, max((hname, aname)) AS n FROM fixture_store GROUP BY ALL
),
fixtures AS (SELECT pool_id, season_code, gnum, gdate, n[1] AS home_team, n[2] AS away_team FROM fx),
split AS (
    SELECT *, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p FROM fixture_store
),
results AS (
    SELECT pool_id, seasonCode AS season_code, gnum, gdate, try_cast(p[1] AS INT) - try_cast(p[2] AS INT) AS real_set_diff FROM (
        SELECT *, row_number() OVER (PARTITION BY pool_id, seasonCode, gnum, gdate ORDER BY score DESC) AS rk FROM split
        WHERE coalesce({SCORE_FIELDS} AND (try_cast(p[1] AS INT) = 3) <> (try_cast(p[2] AS INT) = 3), false)
    ) WHERE rk = 1
),
sides AS (
    SELECT *, 'home' AS side, home_team AS team FROM fixtures UNION ALL SELECT *, 'away', away_team FROM fixtures
),
ranked AS (
    SELECT s.pool_id, s.season_code, s.gnum, s.gdate, s.side, h.date,
        {", ".join(f"CASE WHEN h.home_team = s.team THEN h.home_{c} ELSE h.away_{c} END AS {m}" for m, c in HISTORY_METRICS.items())},
        row_number() OVER (PARTITION BY s.pool_id, s.season_code, s.gnum, s.gdate, s.side
            ORDER BY h.date DESC, h.game_num DESC, {", ".join(f"h.{c} DESC NULLS LAST" for c in HISTORY_COLUMNS)}) AS rk
    FROM sides s JOIN legacy_history h ON h.pool_id = s.pool_id AND h.date < s.gdate AND s.team IN (h.home_team, h.away_team)
),
met AS (
    SELECT f.pool_id, f.season_code, f.gnum, f.gdate, count(*) AS meetings, count(*) FILTER (WHERE
        (h.home_team = f.home_team AND h.score_diff > 0) OR (h.away_team = f.home_team AND h.score_diff < 0)) AS wins
    FROM fixtures f JOIN legacy_history h ON h.pool_id = f.pool_id AND h.date < f.gdate
        AND ((h.home_team = f.home_team AND h.away_team = f.away_team) OR (h.home_team = f.away_team AND h.away_team = f.home_team))
    GROUP BY ALL
),
known AS (
    SELECT f.*, h.date IS NOT NULL AND a.date IS NOT NULL AS has_history,
        {", ".join(f"h.{m} - a.{m} AS diff_{m}" for m in HISTORY_METRICS)},
        CAST(a.date - h.date AS INT) AS diff_rest,
        CASE WHEN h.date IS NOT NULL AND a.date IS NOT NULL THEN coalesce(wins / meetings, 0.5) END AS h2h_rate
    FROM fixtures f
    LEFT JOIN (FROM ranked WHERE rk = 1 AND side = 'home') h USING (pool_id, season_code, gnum, gdate)
    LEFT JOIN (FROM ranked WHERE rk = 1 AND side = 'away') a USING (pool_id, season_code, gnum, gdate)
    LEFT JOIN met USING (pool_id, season_code, gnum, gdate)
),
w AS (
    SELECT any_value(win_intercept) AS w0, any_value(margin_intercept) AS m0,
        map_from_entries(list((feature, win_weight))) AS w, map_from_entries(list((feature, margin_weight))) AS m
    FROM (SELECT DISTINCT ON (feature) * FROM model_coefs WHERE model = 'legacy')
),
scored AS (
    SELECT k.*,
        1.0 / (1.0 + exp(-(w0 + {" + ".join(f"w['{f}'] * {f}" for f in [*[f"diff_{m}" for m in HISTORY_METRICS], "diff_rest", "h2h_rate"])}))) AS prob_home,
        m0 + {" + ".join(f"m['{f}'] * {f}" for f in [*[f"diff_{m}" for m in HISTORY_METRICS], "diff_rest", "h2h_rate"])} AS pred_sets
    FROM known k, w
)
SELECT s.pool_id, s.season_code, s.gnum, s.gdate, home_team, away_team, has_history, diff_rest, h2h_rate, prob_home, pred_sets,
    CASE WHEN prob_home > 0.5 THEN home_team WHEN prob_home <= 0.5 THEN away_team END AS winner,
    greatest(prob_home, 1 - prob_home) AS p_win,
    (prob_home > 0.5 AND pred_sets < 0) OR (prob_home <= 0.5 AND pred_sets > 0) AS conflict,
    real_set_diff, (prob_home > 0.5) = (real_set_diff > 0) AS correct
FROM scored s LEFT JOIN results USING (pool_id, season_code, gnum, gdate)
"""
