"""Reference SQL (DuckDB dialect) for the jobs in ``reconcile``."""

from __future__ import annotations

from tipoff.plans.form_sql import BEST_RESULTS_SQL
from tipoff.plans.ingest_sql import BOXSCORES_TO_GAMES_SQL

RECONCILE_RESULTS_SQL = f"""
WITH h AS ({BEST_RESULTS_SQL}), f AS ({BOXSCORES_TO_GAMES_SQL}),
hs AS (
  SELECT GAME_ID, TEAM_ID, MAX(PTS) AS PTS FROM (
    SELECT GAME_ID, HOME_TEAM_ID AS TEAM_ID, PTS_home AS PTS FROM h UNION ALL SELECT GAME_ID, VISITOR_TEAM_ID, PTS_away FROM h
  ) GROUP BY ALL
),
fs AS (
  SELECT GAME_ID, TEAM_ID, MAX(PTS) AS PTS FROM (
    SELECT GAME_ID, HOME_TEAM_ID AS TEAM_ID, PTS_home AS PTS FROM f UNION ALL SELECT GAME_ID, VISITOR_TEAM_ID, PTS_away FROM f
  ) GROUP BY ALL
),
ps AS (
  SELECT GAME_ID, TEAM_ID, SUM(PTS) AS PTS
  FROM (SELECT GAME_ID, TEAM_ID, PLAYER_ID, MAX(PTS) AS PTS FROM player_lines GROUP BY ALL) GROUP BY ALL
),
k AS (SELECT GAME_ID, TEAM_ID FROM hs UNION SELECT GAME_ID, TEAM_ID FROM fs UNION SELECT GAME_ID, TEAM_ID FROM ps),
v AS (
  SELECT k.GAME_ID, k.TEAM_ID, hs.PTS AS HISTORY_PTS, fs.PTS AS FEED_PTS, ps.PTS AS PLAYER_PTS
  FROM k
  LEFT JOIN hs ON k.GAME_ID IS NOT DISTINCT FROM hs.GAME_ID AND k.TEAM_ID = hs.TEAM_ID
  LEFT JOIN fs ON k.GAME_ID IS NOT DISTINCT FROM fs.GAME_ID AND k.TEAM_ID = fs.TEAM_ID
  LEFT JOIN ps ON k.GAME_ID IS NOT DISTINCT FROM ps.GAME_ID AND k.TEAM_ID = ps.TEAM_ID
  WHERE k.TEAM_ID IS NOT NULL
)
SELECT *, CAST((HISTORY_PTS IS NOT NULL)::INT + (FEED_PTS IS NOT NULL)::INT + (PLAYER_PTS IS NOT NULL)::INT AS INTEGER) AS SOURCES,
       CASE WHEN SOURCES >= 2 THEN
         COALESCE(HISTORY_PTS = FEED_PTS, TRUE) AND COALESCE(HISTORY_PTS = PLAYER_PTS, TRUE) AND COALESCE(FEED_PTS = PLAYER_PTS, TRUE)
       END AS AGREE
FROM v
"""

PLAYER_ABSENCES_SQL = f"""
WITH g AS (SELECT * FROM ({BEST_RESULTS_SQL}) WHERE GAME_ID >= 2000000000000000 AND HOME_TEAM_WINS IS NOT NULL),
p AS (
  SELECT GAME_ID, PLAYER_ID, MIN(TEAM_ID) AS TEAM_ID,
         MAX(CASE WHEN strpos(trim(MIN), ':') > 0
                  THEN ABS(TRY_CAST(split_part(trim(MIN), ':', 1) AS DOUBLE) + TRY_CAST(split_part(trim(MIN), ':', 2) AS DOUBLE) / 60)
                  ELSE ABS(TRY_CAST(trim(MIN) AS DOUBLE)) END) IS NOT NULL AS played,
         COALESCE(bool_or(COMMENT ILIKE '%injury%'), FALSE) AS hurt
  FROM player_lines GROUP BY GAME_ID, PLAYER_ID
),
s AS (
  SELECT GAME_ID, SEASON, HOME_TEAM_ID AS TEAM_ID, HOME_TEAM_WINS = 1 AS won, PTS_home - PTS_away AS margin FROM g
  UNION ALL
  SELECT GAME_ID, SEASON, VISITOR_TEAM_ID, HOME_TEAM_WINS = 0, PTS_away - PTS_home FROM g WHERE VISITOR_TEAM_ID IS DISTINCT FROM HOME_TEAM_ID
)
SELECT SEASON, TEAM_ID, PLAYER_ID,
       COUNT(*) FILTER (played) AS PLAYED, COUNT(*) FILTER (NOT played) AS MISSED, COUNT(*) FILTER (NOT played AND hurt) AS INJURED,
       AVG(won::INT) FILTER (played) AS WIN_RATE_PLAYED, AVG(won::INT) FILTER (NOT played) AS WIN_RATE_MISSED,
       AVG(margin) FILTER (played) AS MARGIN_PLAYED, AVG(margin) FILTER (NOT played) AS MARGIN_MISSED
FROM p JOIN s USING (GAME_ID, TEAM_ID)
GROUP BY SEASON, TEAM_ID, PLAYER_ID
"""
