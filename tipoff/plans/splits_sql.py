"""Reference SQL (DuckDB dialect) for the split jobs in ``splits``."""

from __future__ import annotations

from tipoff.plans.games_sql import CLEAN_GAMES_SQL

SPLIT_BY_SEASON_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL}), m AS (SELECT MAX(SEASON) AS M FROM clean)
SELECT GAME_ID, 'TRAIN' AS SPLIT, SEASON, FALSE AS OVERLAP FROM clean, m WHERE SEASON < M
UNION ALL
SELECT GAME_ID, 'TEST', SEASON, SEASON = M - 1 FROM clean, m WHERE SEASON >= M - 1
"""

SPLIT_BY_DAYS_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL})
SELECT GAME_ID, CASE WHEN GAME_DATE_EST < DATE '2024-01-16' THEN 'TRAIN' ELSE 'TEST' END AS SPLIT
FROM clean WHERE GAME_DATE_EST >= DATE '2014-10-01' AND GAME_DATE_EST <= DATE '2024-02-15'
"""

_TEST_ROWS = f"""
SELECT c.* FROM ({CLEAN_GAMES_SQL}) c WHERE SEASON = (SELECT MAX(SEASON) FROM ({CLEAN_GAMES_SQL}))
"""

SPLIT_AT_MEDIAN_DATE_SQL = f"""
WITH t AS ({_TEST_ROWS}),
cut AS (SELECT GAME_DATE_EST AS CUT FROM (SELECT GAME_DATE_EST, row_number() OVER (ORDER BY GAME_DATE_EST) - 1 AS i FROM t)
        WHERE i = (SELECT COUNT(*) // 2 FROM t))
SELECT GAME_ID, CASE WHEN GAME_DATE_EST < CUT THEN 'early' ELSE 'late' END AS HALF, CUT FROM t, cut
"""

_TRAIN_ROWS = f"""
SELECT c.* FROM ({CLEAN_GAMES_SQL}) c WHERE SEASON < (SELECT MAX(SEASON) FROM ({CLEAN_GAMES_SQL}))
"""

TIME_SERIES_FOLDS_SQL = f"""
WITH t AS (SELECT GAME_ID, row_number() OVER (ORDER BY GAME_DATE_EST, GAME_ID) - 1 AS p FROM ({_TRAIN_ROWS})),
n AS (SELECT COUNT(*) AS n, COUNT(*) // 6 AS b FROM t),
f AS (SELECT CAST(i AS INTEGER) AS FOLD FROM range(0, 5) r(i))
SELECT FOLD, GAME_ID, CASE WHEN p >= n - (5 - FOLD) * b AND p <= n - (5 - FOLD - 1) * b - 1 THEN 'test' ELSE 'train' END AS ROLE
FROM t, n, f WHERE p <= n - (5 - FOLD - 1) * b - 1
"""

ENCODE_CATEGORICALS_SQL = f"""
WITH s AS ({SPLIT_BY_SEASON_SQL}), clean AS ({CLEAN_GAMES_SQL}),
fit AS (SELECT MIN(HOME_TEAM_ID) AS MT, MIN(c.SEASON) AS MS FROM s JOIN clean c USING (GAME_ID) WHERE SPLIT = 'TRAIN')
SELECT s.GAME_ID, s.SPLIT, c.HOME_TEAM_ID - MT AS HOME_CODE, c.VISITOR_TEAM_ID - MT AS VISITOR_CODE,
       CAST(c.SEASON - MS AS INTEGER) AS SEASON_CODE
FROM s JOIN clean c USING (GAME_ID), fit
"""

CONSTANT_BASELINE_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_GAMES_SQL}) WHERE PTS_home IS DISTINCT FROM 0 AND HOME_TEAM_WINS IS NOT NULL),
m AS (SELECT MAX(SEASON) AS M FROM c)
SELECT 'train' AS SPLIT, COUNT(*) AS ROWS, AVG(HOME_TEAM_WINS) AS ACCURACY, 0.5 AS AUC FROM c, m WHERE SEASON < M
UNION ALL
SELECT 'test', COUNT(*), AVG(HOME_TEAM_WINS), 0.5 FROM c, m WHERE SEASON = M
"""
