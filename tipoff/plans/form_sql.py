"""Reference SQL (DuckDB dialect) for the jobs in ``form``: plain window
functions and joins over whole keys."""

from __future__ import annotations

from tipoff.plans.games_sql import CLEAN_GAMES_SQL
from tipoff.plans.quality_sql import CLEAN_PLAYER_LINES_SQL, CLEAN_STANDINGS_SQL

# The best row of each game of the raw history.
BEST_RESULTS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER () AS file_row FROM games) WHERE PTS_home IS DISTINCT FROM 0
QUALIFY row_number() OVER (
  PARTITION BY GAME_ID
  ORDER BY CASE WHEN GAME_STATUS_TEXT ILIKE '%final%' THEN 1 ELSE 0 END
             + CASE WHEN PTS_home > 0 OR PTS_away > 0 THEN 1 ELSE 0 END DESC,
           GAME_DATE_EST DESC, LOADED_AT DESC, file_row DESC) = 1
"""

_SIDES = f"""
SELECT GAME_ID, 1 AS TEAM1_home, HOME_TEAM_ID AS TEAM1, GAME_DATE_EST, SEASON FROM ({CLEAN_GAMES_SQL})
UNION ALL
SELECT GAME_ID, 0, VISITOR_TEAM_ID, GAME_DATE_EST, SEASON FROM ({CLEAN_GAMES_SQL})
"""

STANDINGS_FEATURES_SQL = f"""
SELECT s.GAME_ID, s.TEAM1_home, s.TEAM1, t.STANDINGSDATE, t.CONFERENCE_CODE, t.G, t.W, t.L, t.W_PCT,
       t.HOME_W, t.HOME_L, t.HOME_PCT, t.ROAD_W, t.ROAD_L, t.ROAD_PCT
FROM ({_SIDES}) s
ASOF LEFT JOIN (SELECT *, SEASON_ID % 10000 AS SEASON FROM ({CLEAN_STANDINGS_SQL})) t
  ON s.TEAM1 = t.TEAM_ID AND s.SEASON = t.SEASON AND s.GAME_DATE_EST > t.STANDINGSDATE
"""

_PLAYERS = f"""
SELECT GAME_ID, PLAYER_ID, MIN(TEAM_ID) AS TEAM_ID, MAX(MIN_DECIMAL) AS MINUTES, MAX(PTS) AS POINTS, ANY_VALUE(GAME_DATE_EST) AS GAME_DATE_EST
FROM ({CLEAN_PLAYER_LINES_SQL}) JOIN (SELECT GAME_ID, GAME_DATE_EST FROM ({CLEAN_GAMES_SQL})) USING (GAME_ID)
GROUP BY GAME_ID, PLAYER_ID
"""

# Every line beside the player's earlier played games, the latest being number 1.
PLAYER_FORM_SQL = f"""
WITH p AS ({_PLAYERS}),
e AS (
  SELECT p.GAME_ID, p.PLAYER_ID, q.MINUTES, q.POINTS,
         row_number() OVER (PARTITION BY p.GAME_ID, p.PLAYER_ID ORDER BY q.GAME_DATE_EST DESC, q.GAME_ID DESC) AS rn
  FROM p JOIN p q ON p.PLAYER_ID = q.PLAYER_ID AND q.MINUTES IS NOT NULL AND (q.GAME_DATE_EST, q.GAME_ID) < (p.GAME_DATE_EST, p.GAME_ID)
),
v AS (
  SELECT GAME_ID, PLAYER_ID, MEASURE, N, AVG(VALUE) AS VALUE
  FROM (SELECT GAME_ID, PLAYER_ID, rn, 'MIN' AS MEASURE, MINUTES AS VALUE FROM e UNION ALL SELECT GAME_ID, PLAYER_ID, rn, 'PTS', POINTS FROM e),
       (SELECT unnest([3, 7, 10, 15]) AS N)
  WHERE rn <= N GROUP BY GAME_ID, PLAYER_ID, MEASURE, N HAVING COUNT(VALUE) = N
)
SELECT p.GAME_ID, p.PLAYER_ID, p.TEAM_ID, m.MEASURE, CAST(n.N AS INTEGER) AS N, v.VALUE
FROM p, (SELECT unnest(['MIN', 'PTS']) AS MEASURE) m, (SELECT unnest([3, 7, 10, 15]) AS N) n
LEFT JOIN v ON v.GAME_ID = p.GAME_ID AND v.PLAYER_ID = p.PLAYER_ID AND v.MEASURE = m.MEASURE AND v.N = n.N
"""

LINEUP_FEATURES_SQL = f"""
WITH p AS (SELECT * FROM ({_PLAYERS}) WHERE MINUTES IS NOT NULL),
s AS ({_SIDES}),
last_game AS (
  SELECT s.GAME_ID, s.TEAM1_home, MAX((p.GAME_DATE_EST, p.GAME_ID)) AS latest
  FROM s JOIN p ON p.TEAM_ID = s.TEAM1 AND (p.GAME_DATE_EST, p.GAME_ID) < (s.GAME_DATE_EST, s.GAME_ID)
  GROUP BY s.GAME_ID, s.TEAM1_home
),
members AS (
  SELECT s.*, p.PLAYER_ID FROM s JOIN last_game l USING (GAME_ID, TEAM1_home)
  JOIN p ON p.TEAM_ID = s.TEAM1 AND (p.GAME_DATE_EST, p.GAME_ID) = l.latest
),
latest AS (
  SELECT m.GAME_ID, m.TEAM1_home, m.PLAYER_ID, p.MINUTES, p.POINTS FROM members m
  JOIN p ON p.PLAYER_ID = m.PLAYER_ID AND (p.GAME_DATE_EST, p.GAME_ID) < (m.GAME_DATE_EST, m.GAME_ID)
  QUALIFY row_number() OVER (PARTITION BY m.GAME_ID, m.TEAM1_home, m.PLAYER_ID ORDER BY p.GAME_DATE_EST DESC, p.GAME_ID DESC) <= 10
),
strength AS (
  SELECT GAME_ID, TEAM1_home, CAST(COUNT(*) AS INTEGER) AS PLAYERS, SUM(m) AS LINEUP_MIN, SUM(p) AS LINEUP_PTS
  FROM (SELECT GAME_ID, TEAM1_home, PLAYER_ID, AVG(MINUTES) AS m, AVG(POINTS) AS p FROM latest GROUP BY ALL) GROUP BY ALL
)
SELECT s.GAME_ID, s.TEAM1_home, s.TEAM1, COALESCE(PLAYERS, 0) AS PLAYERS, LINEUP_MIN, LINEUP_PTS
FROM s LEFT JOIN strength USING (GAME_ID, TEAM1_home)
"""

STANDINGS_FROM_GAMES_SQL = f"""
WITH g AS (SELECT * FROM ({BEST_RESULTS_SQL}) WHERE GAME_ID >= 2000000000000000 AND GAME_ID < 3000000000000000),
c AS (
  SELECT s.TEAM_ID, s.STANDINGSDATE, s.SEASON_ID, s.W, s.L,
         CAST(COUNT(*) FILTER (s.TEAM_ID = g.HOME_TEAM_ID AND g.HOME_TEAM_WINS = 1) AS INTEGER) AS CALC_HOME_W,
         CAST(COUNT(*) FILTER (s.TEAM_ID = g.HOME_TEAM_ID AND g.HOME_TEAM_WINS = 0) AS INTEGER) AS CALC_HOME_L,
         CAST(COUNT(*) FILTER (s.TEAM_ID = g.VISITOR_TEAM_ID AND g.HOME_TEAM_WINS = 0) AS INTEGER) AS CALC_ROAD_W,
         CAST(COUNT(*) FILTER (s.TEAM_ID = g.VISITOR_TEAM_ID AND g.HOME_TEAM_WINS = 1) AS INTEGER) AS CALC_ROAD_L
  FROM ({CLEAN_STANDINGS_SQL}) s
  LEFT JOIN g ON g.SEASON = s.SEASON_ID % 10000 AND g.GAME_DATE_EST <= s.STANDINGSDATE AND s.TEAM_ID IN (g.HOME_TEAM_ID, g.VISITOR_TEAM_ID)
  GROUP BY s.TEAM_ID, s.STANDINGSDATE, s.SEASON_ID, s.W, s.L
)
SELECT *, W = CALC_HOME_W + CALC_ROAD_W AND L = CALC_HOME_L + CALC_ROAD_L AS MATCHES FROM c
"""
