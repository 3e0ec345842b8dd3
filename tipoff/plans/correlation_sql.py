"""Reference SQL (DuckDB dialect) for the rank-correlation jobs."""

from __future__ import annotations

from itertools import combinations

from tipoff import spec
from tipoff.plans.games_sql import CLEAN_GAMES_SQL, ROLLING_ALL_MEANS_SQL, TEAM_GAMES_SQL

_PAIR_COLUMNS = spec.GAME_STATS + ["HOME_TEAM_WINS"]


def _avg_rank(col: str, part: str = "") -> str:
    p = f"PARTITION BY {part} " if part else ""
    q = f"{part}, " if part else ""
    return f"(rank() OVER ({p}ORDER BY {col}) + (COUNT(*) OVER (PARTITION BY {q}{col}) - 1) / 2.0)"


_COMPLETE = f"SELECT * FROM ({CLEAN_GAMES_SQL}) WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in _PAIR_COLUMNS)

_RANKED = f"SELECT {', '.join(f'{_avg_rank(c)} AS r_{c}' for c in _PAIR_COLUMNS)} FROM ({_COMPLETE})"

_PAIRS = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS COL_A, '{b}' AS COL_B, CASE WHEN stddev_pop(r_{a}) > 0 AND stddev_pop(r_{b}) > 0 THEN corr(r_{a}, r_{b}) END AS RHO FROM r"
    for a, b in (tuple(sorted(p)) for p in combinations(_PAIR_COLUMNS, 2))
)

SPEARMAN_PAIRS_SQL = f"""
WITH r AS ({_RANKED}), p AS (SELECT * FROM ({_PAIRS}) WHERE RHO IS NOT NULL)
SELECT 'top' AS RANK_TYPE, COL_A, COL_B, RHO FROM p QUALIFY row_number() OVER (ORDER BY RHO DESC, COL_A, COL_B) <= 30
UNION ALL
SELECT 'bottom', COL_A, COL_B, RHO FROM p QUALIFY row_number() OVER (ORDER BY RHO ASC, COL_A, COL_B) <= 30
"""

SPEARMAN_VS_TARGET_SQL = f"""
WITH ram AS ({ROLLING_ALL_MEANS_SQL}), tg AS ({TEAM_GAMES_SQL}),
x AS (
  SELECT r.MEASURE || '_' || CAST(r.N AS VARCHAR) AS FEATURE, r.VALUE AS v, CAST(t.TEAM1_win AS DOUBLE) AS y
  FROM ram r JOIN tg t USING (GAME_ID, TEAM1_home)
  WHERE r.TEAM1_home = 1 AND r.VALUE IS NOT NULL AND t.TEAM1_win IS NOT NULL
),
k AS (SELECT FEATURE, {_avg_rank('v', 'FEATURE')} AS rv, {_avg_rank('y', 'FEATURE')} AS ry FROM x)
SELECT FEATURE, corr(rv, ry) AS RHO, COUNT(*) AS PAIRS FROM k GROUP BY FEATURE
HAVING stddev_pop(rv) > 0 AND stddev_pop(ry) > 0
"""

SPEARMAN_BY_PERIOD_SQL = f"""
WITH ram AS ({ROLLING_ALL_MEANS_SQL}), tg AS ({TEAM_GAMES_SQL}),
h AS (
  SELECT r.MEASURE || '_' || CAST(r.N AS VARCHAR) AS FEATURE, r.VALUE AS v, CAST(t.TEAM1_win AS DOUBLE) AS y, t.SEASON
  FROM ram r JOIN tg t USING (GAME_ID, TEAM1_home) WHERE r.TEAM1_home = 1
),
s AS (SELECT SEASON, row_number() OVER (ORDER BY SEASON DESC) AS k FROM (SELECT DISTINCT SEASON FROM h)),
x AS (
  SELECT 'ALL' AS PERIOD, FEATURE, v, y FROM h
  UNION ALL SELECT 'LAST5', FEATURE, v, y FROM h JOIN s USING (SEASON) WHERE k <= 5
  UNION ALL SELECT 'LAST1', FEATURE, v, y FROM h JOIN s USING (SEASON) WHERE k = 1
),
p AS (SELECT * FROM x WHERE v IS NOT NULL AND y IS NOT NULL),
k AS (SELECT PERIOD, FEATURE, {_avg_rank('v', 'PERIOD, FEATURE')} AS rv, {_avg_rank('y', 'PERIOD, FEATURE')} AS ry FROM p),
r AS (
  SELECT PERIOD, FEATURE, CASE WHEN stddev_pop(rv) > 0 AND stddev_pop(ry) > 0 THEN corr(rv, ry) END AS RHO
  FROM k GROUP BY 1, 2
)
SELECT FEATURE,
       MAX(RHO) FILTER (WHERE PERIOD = 'ALL') AS RHO_ALL,
       MAX(RHO) FILTER (WHERE PERIOD = 'LAST5') AS RHO_LAST5,
       MAX(RHO) FILTER (WHERE PERIOD = 'LAST1') AS RHO_LAST1
FROM r GROUP BY FEATURE
"""
