"""DuckDB reference SQL for the jobs in ``seasons.py`` and the stake backtest, over lines of all dates."""

from setpoint.plans.sql_backtests import BACKTEST_CTE
from setpoint.plans.sql_matches import FORM_CTE, PAIRED_CTE, SCORE_FIELDS
from setpoint.plans.sql_serving import ALL_LINES_CTE, COUNTERS, FORECASTS_CTE

ALL_GAMES_CTE = "WITH RECURSIVE " + ALL_LINES_CTE + "," + PAIRED_CTE.replace("box_lines", "all_raw")


def sets_cte(source: str, name: str) -> str:
    """Rows of ``source`` with a readable ``score``, as sets ``h`` and ``a`` of the two sides."""
    return rf"""
{name} AS (
    SELECT * EXCLUDE (p), try_cast(p[1] AS INT) AS h, try_cast(p[2] AS INT) AS a FROM (
        SELECT *, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
        FROM {source}
    ) WHERE coalesce({SCORE_FIELDS}, false)
)
"""


ARCHIVE_COVERAGE_SQL = ALL_GAMES_CTE + "," + sets_cte("fixture_store", "fixture_sets") + "," + \
    sets_cte("totals", "line_sets") + r""",
results AS (
    SELECT DISTINCT pool_id, seasonCode AS season_code, gnum, h, a FROM fixture_sets WHERE (h = 3) <> (a = 3)
),
played AS (SELECT DISTINCT pool_id, season_code, gnum FROM results),
days AS (SELECT DISTINCT pool_id, seasonCode AS season_code, gnum, gdate FROM fixture_store),
found AS (
    SELECT p.*,
        EXISTS (SELECT 1 FROM days d JOIN totals t ON t.pool_id = d.pool_id AND t.game_num = d.gnum AND t.game_date = d.gdate
                WHERE d.pool_id = p.pool_id AND d.season_code = p.season_code AND d.gnum = p.gnum) AS has_lines,
        EXISTS (SELECT 1 FROM days d JOIN paired t ON t.pool_id = d.pool_id AND t.game_num = d.gnum AND t.game_date = d.gdate
                WHERE d.pool_id = p.pool_id AND d.season_code = p.season_code AND d.gnum = p.gnum) AS is_paired,
        EXISTS (SELECT 1 FROM days d JOIN line_sets t ON t.pool_id = d.pool_id AND t.game_num = d.gnum AND t.game_date = d.gdate
                WHERE d.pool_id = p.pool_id AND d.season_code = p.season_code AND d.gnum = p.gnum) AS is_readable
    FROM played p
),
conflicts AS (
    SELECT DISTINCT d.pool_id, d.season_code, d.gnum
    FROM days d JOIN line_sets t ON t.pool_id = d.pool_id AND t.game_num = d.gnum AND t.game_date = d.gdate
    LEFT JOIN results r ON r.pool_id = d.pool_id AND r.season_code = d.season_code AND r.gnum = d.gnum
        AND r.h = t.h AND r.a = t.a
    WHERE r.pool_id IS NULL
)
SELECT f.pool_id, f.season_code, count(*) AS played,
    count(*) FILTER (WHERE is_paired) AS complete,
    count(*) FILTER (WHERE has_lines AND NOT is_paired) AS partial,
    count(*) FILTER (WHERE NOT has_lines) AS missing,
    count(*) FILTER (WHERE has_lines AND NOT is_readable) AS unreadable,
    count(*) FILTER (WHERE c.pool_id IS NOT NULL) AS conflicting
FROM found f LEFT JOIN conflicts c ON c.pool_id = f.pool_id AND c.season_code = f.season_code AND c.gnum = f.gnum
GROUP BY ALL
"""

# One row per player and game: copies of a line count once.
PLAYER_GAMES_CTE = r"""
seasoned AS (
    SELECT *, CASE
        WHEN year(game_date - INTERVAL 7 MONTH) BETWEEN 2020 AND 2025
            THEN lpad(CAST(year(game_date - INTERVAL 7 MONTH) - 2003 AS VARCHAR), 3, '0')
        WHEN length(split_part(trim(season), '.', 1)) < 3 THEN lpad(split_part(trim(season), '.', 1), 3, '0')
        ELSE split_part(trim(season), '.', 1) END AS season_code
    FROM lines
),
once AS (
    SELECT pool_id, game_date, game_num, tsname, team_std, pname, """ + ", ".join(COUNTERS) + r""",
        min(season_code) AS season_code
    FROM seasoned GROUP BY ALL
),
player_games AS (
    SELECT pool_id, game_date, game_num, season_code, team_std, pname,
        """ + ", ".join(f"sum({c}) AS {c}" for c in COUNTERS) + r"""
    FROM once GROUP BY ALL
)
"""

PLAYER_SEASON_TABLE_SQL = ALL_GAMES_CTE + "," + PLAYER_GAMES_CTE + r""",
seasons AS (
    SELECT pool_id, season_code, team_std, pname, count(*) AS games, sum(point) AS points, sum(bs) AS blocks,
        sum(ss) AS serves, sum(err) AS faults,
        CASE WHEN sum(att) > 0 THEN sum(ats) / sum(att) ELSE 0.0 END AS attack_rate,
        CASE WHEN sum(rt) > 0 THEN sum(rs) / sum(rt) ELSE 0.0 END AS receive_rate
    FROM player_games GROUP BY ALL
)
SELECT *, points / games AS points_per_game,
    rank() OVER (PARTITION BY pool_id, season_code ORDER BY points DESC) AS point_rank
FROM seasons
"""

MATCH_HISTORY_BUILD_SQL = ALL_GAMES_CTE + "," + FORM_CTE + "," + PLAYER_GAMES_CTE + r""",
played AS (
    SELECT pool_id, game_date, game_num, team_std, pname, sum(point) AS point FROM player_games GROUP BY ALL
),
means AS (
    SELECT *, avg(point) OVER (PARTITION BY pool_id, team_std, pname ORDER BY game_date, game_num
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mean_point
    FROM played
),
power AS (
    SELECT pool_id, game_date, game_num, team_std, sum(mean_point) AS lineup_power FROM means GROUP BY ALL
),
""" + sets_cte("paired", "paired_sets") + r"""
SELECT g.pool_id, g.game_date AS date, g.game_num, g.home_team, g.away_team, CAST(s.h - s.a AS DOUBLE) AS score_diff,
""" + "\n".join(
    f"    {t}.roll_{metric} AS {side}_avg_{name}," for t, side in (("hf", "home"), ("af", "away"))
    for name, metric in (("att", "attack_rate"), ("recv", "receive_rate"), ("blk", "bs"), ("srv", "ss"), ("err", "err"))
) + r"""
    hp.lineup_power AS home_lineup_power, ap.lineup_power AS away_lineup_power
FROM paired g
LEFT JOIN paired_sets s USING (pool_id, game_date, game_num)
JOIN form hf ON hf.pool_id = g.pool_id AND hf.game_date = g.game_date AND hf.game_num = g.game_num AND hf.team_std = g.home_team
JOIN form af ON af.pool_id = g.pool_id AND af.game_date = g.game_date AND af.game_num = g.game_num AND af.team_std = g.away_team
JOIN power hp ON hp.pool_id = g.pool_id AND hp.game_date = g.game_date AND hp.game_num = g.game_num AND hp.team_std = g.home_team
JOIN power ap ON ap.pool_id = g.pool_id AND ap.game_date = g.game_date AND ap.game_num = g.game_num AND ap.team_std = g.away_team
"""

# The forecasts of one day, restated for every fixture of a season and for lines of all dates.
SEASON_FORECASTS_CTE = FORECASTS_CTE.replace("END < DATE '2026-02-15'", "END IS NOT NULL OR true").replace(
    "min((hname, aname)) AS n", "arg_max((hname, aname), (gdate, hname, aname)) AS n").replace(
    "WHERE gdate = DATE '2026-02-15'", "WHERE seasonCode = '022'")

SEASON_OUTLOOK_SQL = SEASON_FORECASTS_CTE + r""",
all_scores AS (
    SELECT pool_id, seasonCode AS season_code, gnum, score FROM fixture_store
    UNION ALL SELECT pool_id, season_code, gnum, score FROM game_store
),
""" + sets_cte("all_scores", "all_sets") + r""",
results AS (
    SELECT pool_id, season_code, gnum, arg_max(h > a, score) AS home_won FROM all_sets WHERE (h = 3) <> (a = 3) GROUP BY ALL
),
outcomes AS (
    SELECT f.pool_id, f.home_team, f.away_team, r.home_won IS NULL AS is_open,
        CASE WHEN r.home_won IS NULL THEN f.prob_home WHEN r.home_won THEN 1.0 ELSE 0.0 END AS home_wins
    FROM forecasts f LEFT JOIN results r ON r.pool_id = f.pool_id AND r.season_code = f.season_code AND r.gnum = f.gnum
),
both_sides AS (
    SELECT pool_id, home_team AS team, is_open, home_wins AS win FROM outcomes
    UNION ALL SELECT pool_id, away_team, is_open, 1.0 - home_wins FROM outcomes
)
SELECT *, wins + expected_wins AS projected_wins FROM (
    SELECT pool_id, team, count(*) FILTER (WHERE NOT is_open) AS played,
        CAST(coalesce(sum(win) FILTER (WHERE NOT is_open), 0) AS BIGINT) AS wins,
        count(*) FILTER (WHERE is_open) AS open_fixtures,
        count(*) FILTER (WHERE is_open AND win IS NULL) AS unrated,
        coalesce(sum(win) FILTER (WHERE is_open), 0.0) AS expected_wins
    FROM both_sides GROUP BY ALL
)
"""

STAKE_BACKTEST_SQL = "WITH RECURSIVE " + ALL_LINES_CTE + "," + \
    BACKTEST_CTE.removeprefix("WITH RECURSIVE ").replace("box_lines", "all_raw") + r""",
prices AS (
    SELECT pool_id, game_date, gnum, book, lower(side) AS side, decimal_odds AS odds,
        row_number() OVER (PARTITION BY pool_id, game_date, gnum, book, lower(side)
                           ORDER BY quoted_at DESC, quote_id DESC) AS rk
    FROM price_quotes WHERE decimal_odds IS NOT NULL AND quoted_at < CAST(game_date AS TIMESTAMP)
),
bets AS (
    SELECT g.division, q.book, q.odds,
        CASE WHEN winner_is_home THEN result_win = 1 ELSE result_win = 0 END AS correct,
        CASE WHEN q.odds <= 1 THEN 0.0
             ELSE greatest(0.5 * ((q.odds - 1) * p_win - (1 - p_win)) / (q.odds - 1), 0.0) END AS stake
    FROM picked g JOIN prices q ON q.pool_id = g.pool_id AND q.game_date = g.game_date AND q.gnum = g.game_num
        AND q.rk = 1 AND q.side = CASE WHEN winner_is_home THEN 'home' ELSE 'away' END
    WHERE g.real_set_diff <> 0
)
SELECT *, CASE WHEN bets > 0 THEN profit / staked END AS roi FROM (
    SELECT division, book, count(*) AS priced, count(*) FILTER (WHERE stake > 0) AS bets,
        count(*) FILTER (WHERE stake > 0 AND correct) AS won, sum(stake) AS staked,
        sum(CASE WHEN correct THEN stake * (odds - 1) ELSE -stake END) AS profit
    FROM bets GROUP BY ALL
)
"""
