"""Reference SQL (DuckDB dialect) for the feed jobs in ``ingest``."""

from __future__ import annotations


def _num(c: str, typ: str) -> str:
    return f"CASE WHEN trim({c}) IS NULL OR trim({c}) = '-' THEN 0 ELSE TRY_CAST(TRY_CAST(trim({c}) AS DOUBLE) AS {typ}) END"


def sides_sql(latest_rows: str) -> str:
    """Typed side rows of the chosen feed rows."""
    return f"""
SELECT COALESCE(CAST(try_strptime(trim(GAME_DATE), '%m/%d/%Y') AS DATE), CAST(try_strptime(trim(GAME_DATE), '%Y-%m-%d') AS DATE)) AS d,
       TRY_CAST(trim(GAME_ID) AS BIGINT) AS gid, TRY_CAST(trim(TEAM_ID) AS BIGINT) AS tid,
       CAST(2000 + TRY_CAST(substring(trim(GAME_ID), 4, 2) AS INTEGER) AS INTEGER) AS season,
       strpos(MATCHUP, '@') = 0 AS is_home, CAST(strpos(WL, 'W') > 0 AS INTEGER) AS won,
       {_num('PTS', 'INTEGER')} AS PTS, {_num('FG_PCT', 'DOUBLE')} / 100 AS FG_PCT, {_num('FT_PCT', 'DOUBLE')} / 100 AS FT_PCT,
       {_num('FG3_PCT', 'DOUBLE')} / 100 AS FG3_PCT, {_num('AST', 'INTEGER')} AS AST, {_num('REB', 'INTEGER')} AS REB,
       FETCHED_AT AS fetched
FROM ({latest_rows})
"""


# Each side's latest fetch, then rows without a result dropped.
_LATEST_FETCH = """
SELECT * FROM (
  SELECT * FROM boxscore_feed
  QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY FETCHED_AT DESC) = 1
) WHERE WL IS NOT NULL
"""

# Each side's latest fetch among rows carrying a result.
LATEST_RESULT_SQL = """
SELECT * FROM boxscore_feed WHERE WL IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY GAME_ID, TEAM_ID ORDER BY FETCHED_AT DESC) = 1
"""


def pair_sql(sides: str) -> str:
    return f"""
WITH s AS ({sides})
SELECT h.d AS GAME_DATE_EST, h.gid AS GAME_ID, h.tid AS HOME_TEAM_ID, v.tid AS VISITOR_TEAM_ID, h.season AS SEASON,
       h.PTS AS PTS_home, h.FG_PCT AS FG_PCT_home, h.FT_PCT AS FT_PCT_home, h.FG3_PCT AS FG3_PCT_home, h.AST AS AST_home, h.REB AS REB_home,
       v.PTS AS PTS_away, v.FG_PCT AS FG_PCT_away, v.FT_PCT AS FT_PCT_away, v.FG3_PCT AS FG3_PCT_away, v.AST AS AST_away, v.REB AS REB_away,
       h.won AS HOME_TEAM_WINS, greatest(h.fetched, v.fetched) AS FETCHED_AT
FROM s h LEFT JOIN s v ON h.gid = v.gid AND h.tid <> v.tid
WHERE h.is_home
"""

_FEED_GAMES = pair_sql(sides_sql(_LATEST_FETCH))

BOXSCORES_TO_GAMES_SQL = f"""
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, FG_PCT_home, FT_PCT_home, FG3_PCT_home,
       AST_home, REB_home, PTS_away, FG_PCT_away, FT_PCT_away, FG3_PCT_away, AST_away, REB_away, HOME_TEAM_WINS
FROM ({_FEED_GAMES})
"""

UPSERT_RESULTS_SQL = f"""
WITH hist AS (SELECT *, row_number() OVER () AS file_row FROM games),
h AS (
  SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, PTS_away, HOME_TEAM_WINS, GAME_STATUS_TEXT,
         CASE WHEN GAME_STATUS_TEXT ILIKE '%final%' THEN 1 ELSE 0 END
           + CASE WHEN PTS_home > 0 OR PTS_away > 0 THEN 1 ELSE 0 END AS q,
         0 AS batch, LOADED_AT AS arrived, file_row AS pos
  FROM hist WHERE PTS_home IS DISTINCT FROM 0
),
n AS (
  SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, PTS_away, HOME_TEAM_WINS,
         CAST(NULL AS VARCHAR) AS GAME_STATUS_TEXT,
         1 + CASE WHEN PTS_home > 0 OR PTS_away > 0 THEN 1 ELSE 0 END AS q, 1 AS batch, FETCHED_AT AS arrived, 0 AS pos
  FROM ({_FEED_GAMES})
)
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, PTS_away, HOME_TEAM_WINS, GAME_STATUS_TEXT
FROM (SELECT * FROM h UNION ALL SELECT * FROM n)
QUALIFY row_number() OVER (PARTITION BY GAME_ID ORDER BY q DESC, GAME_DATE_EST DESC, batch DESC, arrived DESC, pos DESC) = 1
"""

CATCH_UP_RESULTS_SQL = f"""
WITH b AS ({BOXSCORES_TO_GAMES_SQL})
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, PTS_away, HOME_TEAM_WINS FROM b
WHERE GAME_DATE_EST > (SELECT MAX(GAME_DATE_EST) FROM games WHERE PTS_home IS DISTINCT FROM 0)
"""
