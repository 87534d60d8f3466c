"""DuckDB reference SQL for the model jobs in ``models.py`` whose result SQL can state."""

from setpoint.plans.sql_matches import FORM_CTE, PAIRED_CTE, elo_cte, features_cte

STANDARDIZE_FEATURES_SQL = "WITH RECURSIVE " + PAIRED_CTE + "," + FORM_CTE + "," + \
    elo_cte("paired", "elo") + "," + features_cte("elo", "feats") + r""",
long AS (
    SELECT 0 AS position, 'diff_elo' AS feature, diff_elo AS x FROM feats
    UNION ALL SELECT 1, 'diff_att', diff_att FROM feats
    UNION ALL SELECT 2, 'diff_block', diff_block FROM feats
    UNION ALL SELECT 3, 'diff_serve', diff_serve FROM feats
    UNION ALL SELECT 4, 'diff_recv', diff_recv FROM feats
    UNION ALL SELECT 5, 'diff_fault', diff_fault FROM feats
)
SELECT CAST(position AS INT) AS position, feature, avg(x) AS mean,
    CASE WHEN coalesce(stddev_pop(x), 0) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale,
    count(*) AS n
FROM long GROUP BY position, feature
"""
