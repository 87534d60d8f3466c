"""DuckDB reference SQL for the backtest jobs in ``backtests.py``.

The backtests score every complete matchup of the games with a valid set
score, replayed by the recursive Elo CTE of ``sql_matches``, with the stored
'current' model, and report on that table.
"""

from setpoint.plans.sql_matches import (
    CURRENT_MODEL_CTE, FORM_CTE, PAIRED_CTE, SCORE_FIELDS, elo_cte, features_cte, scored_cte,
)


def bin_case(col: str, edges: list[float]) -> str:
    """Lower edge of the right-closed bin (lo, hi] holding ``col``, null outside all bins."""
    return "CASE " + " ".join(
        f"WHEN {col} > {lo} AND {col} <= {hi} THEN {lo}" for lo, hi in zip(edges, edges[1:])
    ) + " END"


def upper_case(lo_col: str, edges: list[float]) -> str:
    """Upper edge of the bin whose lower edge is ``lo_col``."""
    return "CASE " + " ".join(f"WHEN {lo_col} = {lo} THEN {hi}" for lo, hi in zip(edges, edges[1:])) + " END"


# The backtests replay ratings on games with a valid set score only.
BACKTEST_CTE = "WITH RECURSIVE " + PAIRED_CTE + r""",
paired_valid AS (
    SELECT * FROM (
        SELECT *, list_transform(string_split(score, ':'), lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')) AS p
        FROM paired
    ) WHERE coalesce(""" + SCORE_FIELDS + r""", false)
),
""" + FORM_CTE + "," + elo_cte("paired_valid", "belo") + "," + features_cte("belo", "bfeats") + "," + \
    CURRENT_MODEL_CTE + "," + scored_cte("bfeats", "bscored") + r""",
divs AS (SELECT pool_id, team_std, min(division) AS division FROM team_aliases GROUP BY ALL),
backtest AS (
    SELECT s.pool_id, s.game_date, s.game_num, s.home_team, s.away_team,
        coalesce(d.division, 'Unknown') AS division, s.prob_home, s.pred_diff, s.result_win,
        s.real_set_diff, s.is_full_set
    FROM bscored s LEFT JOIN divs d ON d.pool_id = s.pool_id AND d.team_std = s.home_team
),
picked AS (
    SELECT *, prob_home > 0.5 AS winner_is_home,
        CASE WHEN prob_home > 0.5 THEN home_team ELSE away_team END AS winner,
        CASE WHEN prob_home > 0.5 THEN away_team ELSE home_team END AS loser,
        CASE WHEN prob_home > 0.5 THEN prob_home ELSE 1.0 - prob_home END AS p_win
    FROM backtest
)
"""

BACKTEST_SCORED_SQL = BACKTEST_CTE + r"""
SELECT pool_id, game_date, game_num, home_team, away_team, division, prob_home, pred_diff, result_win,
    real_set_diff, is_full_set
FROM backtest
"""

PICK_WINNER_SQL = BACKTEST_CTE + r"""
SELECT pool_id, game_date, game_num, winner, loser, winner_is_home, p_win,
    CASE WHEN winner_is_home THEN result_win = 1 ELSE result_win = 0 END AS correct
FROM picked
"""

MODEL_CONFLICTS_SQL = BACKTEST_CTE + r"""
SELECT pool_id, game_date, game_num, winner_is_home, pred_diff,
    (winner_is_home AND pred_diff < 0) OR (NOT winner_is_home AND pred_diff > 0) AS conflict,
    CASE WHEN (winner_is_home AND pred_diff < 0) OR (NOT winner_is_home AND pred_diff > 0)
         THEN 'pass' ELSE 'bet' END AS action
FROM picked
"""

BACKTEST_COHORTS_SQL = BACKTEST_CTE + r"""
SELECT division, count(*) AS games,
    count(*) FILTER (WHERE prob_home > 0.5) AS prob_favourites,
    count(*) FILTER (WHERE pred_diff > 0) AS margin_favourites,
    count(*) FILTER (WHERE is_full_set) AS five_set,
    count(*) FILTER (WHERE result_win = 1) AS home_wins
FROM backtest GROUP BY division
"""

PROBABILITY_CALIBRATION_SQL = BACKTEST_CTE + r""",
binned AS (
    SELECT *, CASE WHEN prob_home > 0.5 AND prob_home <= 0.55 THEN 0.5
                   WHEN prob_home > 0.55 AND prob_home <= 0.6 THEN 0.55
                   WHEN prob_home > 0.6 AND prob_home <= 0.65 THEN 0.6
                   WHEN prob_home > 0.65 AND prob_home <= 0.7 THEN 0.65
                   WHEN prob_home > 0.7 AND prob_home <= 1.0 THEN 0.7 END AS lo
    FROM backtest WHERE prob_home > 0.5 AND division <> 'Unknown'
),
agg AS (
    SELECT division, CAST(lo AS DOUBLE) AS bin_lo, count(*) AS games,
        100.0 * count(*) FILTER (WHERE result_win = 1) / count(*) AS win_pct
    FROM binned WHERE lo IS NOT NULL GROUP BY ALL
)
SELECT division, bin_lo,
    CAST(CASE bin_lo WHEN 0.5 THEN 0.55 WHEN 0.55 THEN 0.6 WHEN 0.6 THEN 0.65 WHEN 0.65 THEN 0.7 ELSE 1.0 END AS DOUBLE) AS bin_hi,
    games, CAST(win_pct AS DOUBLE) AS win_pct, CAST(100.0 - win_pct AS DOUBLE) AS loss_pct,
    CASE WHEN win_pct >= 70 THEN 'safe' WHEN win_pct >= 55 THEN 'caution' ELSE 'danger' END AS status
FROM agg
"""


def margin_outcomes_sql(edges: list[float], by_division: bool) -> str:
    keys = "division, " if by_division else ""
    where = "pred_diff > 0" + (" AND division <> 'Unknown'" if by_division else "")
    return BACKTEST_CTE + rf""",
mb AS (SELECT *, {bin_case("pred_diff", edges)} AS lo FROM backtest WHERE {where})
SELECT {keys}CAST(lo AS DOUBLE) AS bin_lo, CAST({upper_case("lo", edges)} AS DOUBLE) AS bin_hi,
    count(*) AS games,
    CAST(100.0 * count(*) FILTER (WHERE real_set_diff = 3) / count(*) AS DOUBLE) AS pct_3_0,
    CAST(100.0 * count(*) FILTER (WHERE real_set_diff = 2) / count(*) AS DOUBLE) AS pct_3_1,
    CAST(100.0 * count(*) FILTER (WHERE real_set_diff = 1) / count(*) AS DOUBLE) AS pct_3_2,
    CAST(100.0 * count(*) FILTER (WHERE real_set_diff < 0) / count(*) AS DOUBLE) AS pct_loss
FROM mb WHERE lo IS NOT NULL GROUP BY ALL
"""


MARGIN_OUTCOMES_SQL = margin_outcomes_sql([0, 5, 10, 15, 20, 100], by_division=False)

MARGIN_OUTCOMES_BY_DIVISION_SQL = margin_outcomes_sql([0, 5, 10, 15, 100], by_division=True)

CLUTCH_RATES_SQL = BACKTEST_CTE + r""",
men AS (
    SELECT *, CASE WHEN p_win >= 0.5 AND p_win < 0.65 THEN '0.50-0.65'
                   WHEN p_win >= 0.65 AND p_win <= 1.0 THEN '0.65-1.00' END AS band,
        CASE WHEN winner_is_home THEN result_win = 1 ELSE result_win = 0 END AS fav_won
    FROM picked WHERE division = 'Male' AND is_full_set
),
per_band AS (
    SELECT band, count(*) AS games,
        CAST(100.0 * count(*) FILTER (WHERE fav_won) / count(*) AS DOUBLE) AS fav_win_pct
    FROM men WHERE band IS NOT NULL GROUP BY band
)
SELECT band, games, fav_win_pct, 100.0 - fav_win_pct AS upset_pct,
    sum(games) OVER () AS full_set_games
FROM per_band
"""


def margin_cutoff_sql(first: int, last: int, predict: str, positive: str) -> str:
    """Best F1 cut-off over integer candidates ``first..last`` among home margin favourites."""
    return BACKTEST_CTE + rf""",
pos AS (SELECT * FROM backtest WHERE pred_diff > 0),
cand AS (SELECT CAST(t AS INT) AS t FROM range({first}, {last + 1}) r(t)),
counts AS (
    SELECT t,
        count(*) FILTER (WHERE {predict} AND coalesce({positive}, false)) AS tp,
        count(*) FILTER (WHERE {predict} AND NOT coalesce({positive}, false)) AS fp,
        count(*) FILTER (WHERE NOT ({predict}) AND coalesce({positive}, false)) AS fn
    FROM cand, pos GROUP BY t
),
f AS (
    SELECT t, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM counts
),
best AS (SELECT t, f1 FROM f WHERE f1 > 0 ORDER BY f1 DESC, t LIMIT 1)
SELECT CAST(coalesce((SELECT t FROM best), 0) AS INT) AS cutoff,
    CAST(coalesce((SELECT f1 FROM best), 0.0) AS DOUBLE) AS f1,
    (SELECT count(*) FROM pos) AS games
"""


SHUTOUT_CUTOFF_SQL = margin_cutoff_sql(5, 24, "pred_diff >= t", "real_set_diff = 3")

CLOSE_GAME_CUTOFF_SQL = margin_cutoff_sql(1, 14, "pred_diff <= t", "real_set_diff = 1")

PROBABILITY_CUTOFF_SQL = BACKTEST_CTE + r""",
fav AS (SELECT * FROM backtest WHERE prob_home > 0.5 AND division <> 'Unknown'),
cand AS (SELECT CAST(i AS DOUBLE) / CAST(100 AS DOUBLE) AS t FROM range(50, 90) r(i)),
counts AS (
    SELECT division, t,
        count(*) FILTER (WHERE prob_home >= t AND result_win = 1) AS tp,
        count(*) FILTER (WHERE prob_home >= t AND result_win <> 1) AS fp,
        count(*) FILTER (WHERE prob_home < t AND result_win = 1) AS fn
    FROM cand, fav GROUP BY ALL
),
f AS (
    SELECT division, t, CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
    FROM counts
),
best AS (
    SELECT division, t, f1 FROM (
        SELECT *, row_number() OVER (PARTITION BY division ORDER BY f1 DESC, t) AS rk FROM f WHERE f1 > 0
    ) WHERE rk = 1
),
games AS (SELECT division, count(*) AS games FROM fav GROUP BY division)
SELECT g.division, coalesce(b.t, 0.5) AS cutoff, CAST(coalesce(b.f1, 0.0) AS DOUBLE) AS f1, g.games
FROM games g LEFT JOIN best b ON b.division = g.division
"""

DIVISION_GUIDANCE_SQL = BACKTEST_CTE + r""",
g AS (
    SELECT *, abs(pred_diff) AS m FROM picked
)
SELECT pool_id, game_date, game_num,
    CASE WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN '3:2' WHEN m >= 10 THEN '3:0' WHEN m >= 7 THEN '3:1' ELSE '3:2' END
    ELSE CASE WHEN m >= 10 THEN '3:0' WHEN m >= 5 THEN '3:0 or 3:1' ELSE '3:2' END END AS expected_score,
    CASE WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN 'very high' WHEN m >= 10 THEN 'low' WHEN m >= 7 THEN 'medium' ELSE 'high' END
    ELSE CASE WHEN m >= 10 THEN 'very low' WHEN m >= 5 THEN 'low' ELSE 'medium' END END AS risk,
    CASE WHEN division = 'Male' THEN
        CASE WHEN p_win < 0.65 THEN ['pass_winner', 'loser_plus_1_5']
             WHEN m >= 10 THEN ['winner_minus_1_5_strong']
             WHEN m >= 7 THEN ['winner_outright', 'winner_minus_1_5_small']
             ELSE ['pass_winner', 'loser_plus_1_5', 'over'] END
    ELSE CASE WHEN m >= 10 THEN ['winner_minus_1_5_strong', 'winner_minus_2_5']
              WHEN m >= 5 THEN ['winner_minus_1_5', 'winner_outright']
              ELSE ['winner_outright', 'loser_plus_1_5_hedge'] END END AS advice
FROM g
"""

PROBABILITY_GUIDANCE_SQL = BACKTEST_CTE + r"""
SELECT pool_id, game_date, game_num,
    CASE WHEN p_win >= 0.75 THEN '3:0' WHEN p_win >= 0.60 THEN '3:1' ELSE '3:2' END AS expected_score,
    CASE WHEN p_win >= 0.75 THEN 'low' WHEN p_win >= 0.60 THEN 'medium' ELSE 'high' END AS risk,
    CASE WHEN p_win >= 0.75 THEN ['winner_minus_1_5', 'under']
         WHEN p_win >= 0.60 THEN ['winner_outright', 'caution_minus_1_5', 'over']
         ELSE ['pass_winner', 'loser_plus_1_5', 'over'] END AS advice
FROM picked
"""

CALIBRATION_BY_SEASON_SQL = BACKTEST_CTE + r""",
binned AS (
    SELECT *, lpad(CAST(year(game_date - INTERVAL 7 MONTH) - 2003 AS VARCHAR), 3, '0') AS season_code,
        """ + bin_case("prob_home", [0.5, 0.55, 0.6, 0.65, 0.7, 1.0]) + r""" AS lo
    FROM backtest WHERE prob_home > 0.5 AND division <> 'Unknown'
),
agg AS (
    SELECT season_code, division, lo, count(*) AS games,
        100.0 * count(*) FILTER (WHERE result_win = 1) / count(*) AS win_pct
    FROM binned WHERE lo IS NOT NULL GROUP BY ALL
)
SELECT season_code, division, CAST(lo AS DOUBLE) AS bin_lo,
    CAST(""" + upper_case("lo", [0.5, 0.55, 0.6, 0.65, 0.7, 1.0]) + r""" AS DOUBLE) AS bin_hi,
    games, CAST(win_pct AS DOUBLE) AS win_pct, CAST(100.0 - win_pct AS DOUBLE) AS loss_pct,
    CASE WHEN win_pct >= 70 THEN 'safe' WHEN win_pct >= 55 THEN 'caution' ELSE 'danger' END AS status
FROM agg
"""

GUIDANCE_OUTCOMES_SQL = BACKTEST_CTE + r""",
banded AS (
    SELECT division,
        CASE WHEN division = 'Male' THEN
            CASE WHEN p_win < 0.65 THEN '3:2' WHEN abs(pred_diff) >= 10 THEN '3:0'
                 WHEN abs(pred_diff) >= 7 THEN '3:1' ELSE '3:2' END
        ELSE CASE WHEN abs(pred_diff) >= 10 THEN '3:0' WHEN abs(pred_diff) >= 5 THEN '3:0 or 3:1'
                  ELSE '3:2' END END AS expected_score,
        CASE WHEN division = 'Male' THEN
            CASE WHEN p_win < 0.65 THEN 'very high' WHEN abs(pred_diff) >= 10 THEN 'low'
                 WHEN abs(pred_diff) >= 7 THEN 'medium' ELSE 'high' END
        ELSE CASE WHEN abs(pred_diff) >= 10 THEN 'very low' WHEN abs(pred_diff) >= 5 THEN 'low'
                  ELSE 'medium' END END AS risk,
        CASE WHEN winner_is_home THEN real_set_diff ELSE -real_set_diff END AS margin,
        coalesce(is_full_set, false) AS five
    FROM picked
)
SELECT division, expected_score, risk, count(*) AS games,
    CAST(100.0 * count(*) FILTER (WHERE margin > 0) / count(*) AS DOUBLE) AS favourite_win_pct,
    CAST(100.0 * count(*) FILTER (WHERE margin < 0) / count(*) AS DOUBLE) AS upset_pct,
    CAST(100.0 * count(*) FILTER (WHERE margin >= 2) / count(*) AS DOUBLE) AS minus_1_5_pct,
    CAST(100.0 * count(*) FILTER (WHERE margin >= 3) / count(*) AS DOUBLE) AS minus_2_5_pct,
    CAST(100.0 * count(*) FILTER (WHERE margin <= 1) / count(*) AS DOUBLE) AS plus_1_5_pct,
    CAST(100.0 * count(*) FILTER (WHERE five) / count(*) AS DOUBLE) AS five_set_pct
FROM banded GROUP BY ALL
"""
