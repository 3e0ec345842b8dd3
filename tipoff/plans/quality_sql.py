"""Reference SQL (DuckDB dialect) for the profiling jobs in ``quality``."""

from __future__ import annotations

from tipoff import spec
from tipoff.plans.games_sql import CLEAN_GAMES_SQL
from tipoff.sources.tables import GAMES, PLAYER_LINES, STANDINGS


def _null_profile(table: str, columns: list[str], floats: set[str]) -> str:
    def miss(c: str) -> str:
        return f'("{c}" IS NULL OR isnan("{c}"))' if c in floats else f'"{c}" IS NULL'

    parts = [
        f"SELECT '{table}' AS TABLE_NAME, '{c}' AS COLUMN_NAME, COUNT(*) FILTER (WHERE {miss(c)}) AS NULL_COUNT, "
        f"COUNT(*) AS ROW_COUNT FROM {table}"
        for c in columns
    ]
    any_null = " OR ".join(miss(c) for c in columns)
    parts.append(
        f"SELECT '{table}', '*', COUNT(*) FILTER (WHERE {any_null}), COUNT(*) FROM {table}"
    )
    return "\nUNION ALL\n".join(parts)


def _floats(schema) -> set[str]:
    return {f.name for f in schema.fields if f.dataType.typeName() == "double"}


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    _null_profile(t, [f.name for f in s.fields], _floats(s))
    for t, s in (("games", GAMES), ("standings", STANDINGS), ("player_lines", PLAYER_LINES))
)

_GAME_COLUMNS = ", ".join(f.name for f in GAMES.fields)

DUPLICATE_REPORT_SQL = f"""
SELECT GAME_ID, SUM(n) AS ROWS, COUNT(*) AS DISTINCT_ROWS, SUM(n) - COUNT(*) AS EXACT_REPEATS
FROM (SELECT {_GAME_COLUMNS}, COUNT(*) AS n FROM games GROUP BY ALL)
GROUP BY GAME_ID HAVING SUM(n) > 1
"""

RULE_VIOLATIONS_SQL = """
SELECT 'TEAM_ID_home=HOME_TEAM_ID' AS RULE, COUNT(*) FILTER (WHERE TEAM_ID_home IS DISTINCT FROM HOME_TEAM_ID) AS VIOLATIONS FROM games
UNION ALL
SELECT 'TEAM_ID_away=VISITOR_TEAM_ID', COUNT(*) FILTER (WHERE TEAM_ID_away IS DISTINCT FROM VISITOR_TEAM_ID) FROM games
"""

DESCRIBE_NUMERIC_SQL = f"WITH clean AS ({CLEAN_GAMES_SQL})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS COLUMN_NAME, COUNT({c}) AS COUNT, AVG({c}) AS MEAN,
       CASE WHEN COUNT({c}) >= 2 THEN STDDEV_SAMP({c}) END AS STD, CAST(MIN({c}) AS DOUBLE) AS MIN,
       QUANTILE_CONT({c}, 0.25) AS Q25, QUANTILE_CONT({c}, 0.5) AS Q50, QUANTILE_CONT({c}, 0.75) AS Q75,
       CAST(MAX({c}) AS DOUBLE) AS MAX FROM clean"""
    for c in spec.GAME_STATS + ["HOME_TEAM_WINS"]
)

DESCRIBE_CATEGORICAL_SQL = """
SELECT 'player_lines' AS TABLE_NAME, 'START_POSITION' AS COLUMN_NAME, START_POSITION AS VALUE, COUNT(*) AS COUNT FROM player_lines GROUP BY 3
UNION ALL SELECT 'player_lines', 'COMMENT', COMMENT, COUNT(*) FROM player_lines GROUP BY 3
UNION ALL SELECT 'standings', 'CONFERENCE', CONFERENCE, COUNT(*) FROM standings GROUP BY 3
UNION ALL SELECT 'standings', 'TEAM', TEAM, COUNT(*) FROM standings GROUP BY 3
"""

CLEAN_PLAYER_LINES_SQL = """
SELECT GAME_ID, TEAM_ID, PLAYER_ID,
       CASE WHEN MIN IS NULL THEN 'NP' ELSE COALESCE(START_POSITION, 'NS') END AS START_POSITION_CODE,
       ABS(CASE WHEN strpos(trim(MIN), ':') > 0
                THEN TRY_CAST(split_part(trim(MIN), ':', 1) AS DOUBLE) + TRY_CAST(split_part(trim(MIN), ':', 2) AS DOUBLE) / 60
                ELSE TRY_CAST(trim(MIN) AS DOUBLE) END) AS MIN_DECIMAL,
       FGM, FGA, FG_PCT, FG3M, FG3A, FG3_PCT, FTM, FTA, FT_PCT, OREB, DREB, REB, AST, STL, BLK, "TO", PF, PTS, PLUS_MINUS
FROM player_lines
"""


def _histogram(values_sql: str, bins: int, with_target: bool = False) -> str:
    """Equal-width bins of (COLUMN_NAME, VALUE) rows; edges lo + i*w."""
    extra = ", TARGET" if with_target else ""
    return f"""
WITH v AS ({values_sql}),
e AS (SELECT COLUMN_NAME, MIN(VALUE) AS v_min, (MAX(VALUE) - MIN(VALUE)) / {bins} AS w FROM v GROUP BY 1),
g AS (SELECT e.COLUMN_NAME, e.w, CAST(b AS INTEGER) AS BIN, v_min + (b - 1) * w AS LO, v_min + b * w AS HI
      FROM e, range(1, {bins} + 1) t(b)),
a AS (
  SELECT v.COLUMN_NAME, v.VALUE{extra}, g.BIN FROM v JOIN g ON v.COLUMN_NAME = g.COLUMN_NAME
  AND (g.w = 0 AND g.BIN = 1
       OR g.w > 0 AND v.VALUE >= g.LO AND (v.VALUE < g.HI OR g.BIN = {bins}) AND (g.BIN = 1 OR v.VALUE >= g.LO))
  QUALIFY row_number() OVER (PARTITION BY v.COLUMN_NAME, v.rid ORDER BY g.BIN) = 1
)
"""


_PTS_VALUES = f"""
SELECT * , row_number() OVER () AS rid FROM (
  SELECT 'PTS_home' AS COLUMN_NAME, CAST(PTS_home AS DOUBLE) AS VALUE FROM ({CLEAN_GAMES_SQL})
  UNION ALL SELECT 'PTS_away', CAST(PTS_away AS DOUBLE) FROM ({CLEAN_GAMES_SQL})
  UNION ALL SELECT 'MIN_DECIMAL', MIN_DECIMAL FROM ({CLEAN_PLAYER_LINES_SQL})
) WHERE VALUE IS NOT NULL
"""

HISTOGRAM_SQL = (
    _histogram(_PTS_VALUES, 20)
    + """
SELECT g.COLUMN_NAME, g.BIN, g.LO, g.HI, COUNT(a.BIN) AS COUNT
FROM g LEFT JOIN a ON a.COLUMN_NAME = g.COLUMN_NAME AND a.BIN = g.BIN
GROUP BY 1, 2, 3, 4
"""
)

_TARGET_VALUES = f"""
SELECT *, row_number() OVER () AS rid FROM (
""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS COLUMN_NAME, CAST({c} AS DOUBLE) AS VALUE, HOME_TEAM_WINS AS TARGET FROM ({CLEAN_GAMES_SQL}) WHERE HOME_TEAM_WINS IS NOT NULL"
    for c in spec.GAME_STATS
) + ") WHERE VALUE IS NOT NULL"

TARGET_PROFILE_SQL = (
    _histogram(_TARGET_VALUES, 10, with_target=True)
    + """
SELECT COLUMN_NAME, BIN, COUNT(*) AS COUNT, AVG(CAST(TARGET AS DOUBLE)) AS TARGET_RATE FROM a GROUP BY 1, 2
"""
)

OUTLIER_ROWS_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL}), pl AS ({CLEAN_PLAYER_LINES_SQL})
SELECT 'PTS_home>160' AS RULE, GAME_ID, GAME_ID AS ID, CAST(PTS_home AS DOUBLE) AS VALUE FROM clean WHERE PTS_home > 160
UNION ALL SELECT 'PTS_away>160', GAME_ID, GAME_ID, CAST(PTS_away AS DOUBLE) FROM clean WHERE PTS_away > 160
UNION ALL SELECT 'MIN>60', GAME_ID, PLAYER_ID, MIN_DECIMAL FROM pl WHERE MIN_DECIMAL > 60
UNION ALL SELECT 'FGA>40', GAME_ID, PLAYER_ID, FGA FROM pl WHERE FGA > 40
UNION ALL SELECT 'FTA>30', GAME_ID, PLAYER_ID, FTA FROM pl WHERE FTA > 30
"""

CLEAN_STANDINGS_SQL = """
WITH k AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM_ID, STANDINGSDATE ORDER BY file_row) AS rn
    FROM (SELECT *, row_number() OVER () AS file_row FROM standings)
    WHERE SEASON_ID >= 20000
  ) WHERE rn = 1
), p AS (
  SELECT *,
    CASE WHEN regexp_matches(trim(HOME_RECORD), '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(trim(HOME_RECORD), '-', 1) AS INTEGER) END AS HOME_W,
    CASE WHEN regexp_matches(trim(HOME_RECORD), '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(trim(HOME_RECORD), '-', 2) AS INTEGER) END AS HOME_L,
    CASE WHEN regexp_matches(trim(ROAD_RECORD), '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(trim(ROAD_RECORD), '-', 1) AS INTEGER) END AS ROAD_W,
    CASE WHEN regexp_matches(trim(ROAD_RECORD), '^[0-9]+-[0-9]+$') THEN TRY_CAST(split_part(trim(ROAD_RECORD), '-', 2) AS INTEGER) END AS ROAD_L
  FROM k
)
SELECT TEAM_ID, LEAGUE_ID, SEASON_ID, STANDINGSDATE, CASE WHEN CONFERENCE = 'East' THEN 0 ELSE 1 END AS CONFERENCE_CODE,
       G, W, L, W_PCT, HOME_W, HOME_L,
       CASE WHEN HOME_W + HOME_L > 0 THEN HOME_W / (HOME_W + HOME_L) END AS HOME_PCT,
       ROAD_W, ROAD_L,
       CASE WHEN ROAD_W + ROAD_L > 0 THEN ROAD_W / (ROAD_W + ROAD_L) END AS ROAD_PCT
FROM p
"""

MONOTONIC_VIOLATIONS_SQL = f"""
WITH s AS ({CLEAN_STANDINGS_SQL}),
f AS (
  SELECT SEASON_ID, TEAM_ID,
    G < lag(G) OVER w AS G, W < lag(W) OVER w AS W, L < lag(L) OVER w AS L
  FROM s WINDOW w AS (PARTITION BY SEASON_ID, TEAM_ID ORDER BY STANDINGSDATE)
)
SELECT * FROM (
  SELECT SEASON_ID, TEAM_ID, 'G' AS FIELD, COUNT(*) FILTER (WHERE G) AS DROPS FROM f GROUP BY 1, 2
  UNION ALL SELECT SEASON_ID, TEAM_ID, 'W', COUNT(*) FILTER (WHERE W) FROM f GROUP BY 1, 2
  UNION ALL SELECT SEASON_ID, TEAM_ID, 'L', COUNT(*) FILTER (WHERE L) FROM f GROUP BY 1, 2
) WHERE DROPS > 0
"""

OVERSIZED_GROUPS_SQL = """
SELECT LEAGUE_ID, STANDINGSDATE, COUNT(*) AS ROWS FROM standings GROUP BY 1, 2 HAVING COUNT(*) > 30
"""

FORMAT_VIOLATIONS_SQL = """
SELECT 'COMMENT' AS RULE, COMMENT AS VALUE, COUNT(*) AS COUNT FROM player_lines
WHERE COMMENT IS NOT NULL AND substring(COMMENT, 5, 1) IS DISTINCT FROM '-' GROUP BY 2
UNION ALL
SELECT 'MIN', MIN, COUNT(*) FROM player_lines
WHERE MIN IS NOT NULL AND NOT regexp_full_match(MIN, '[0-9]+') AND strpos(MIN, ':') = 0 GROUP BY 2
"""

_ANY_NULL = " OR ".join(
    (f'("{f.name}" IS NULL OR isnan("{f.name}"))' if f.dataType.typeName() == "double" else f'"{f.name}" IS NULL')
    for f in GAMES.fields
)

MISSING_ROWS_BY_TEAM_SQL = f"""
WITH bad AS (SELECT * FROM games WHERE {_ANY_NULL}),
h AS (SELECT HOME_TEAM_ID AS TEAM_ID, COUNT(*) AS HOME_ROWS FROM bad GROUP BY 1),
v AS (SELECT VISITOR_TEAM_ID AS TEAM_ID, COUNT(*) AS VISITOR_ROWS FROM bad GROUP BY 1)
SELECT h.TEAM_ID, HOME_ROWS, VISITOR_ROWS FROM h JOIN v USING (TEAM_ID)
"""

SEASON_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL})
SELECT SEASON, COUNT(*) AS GAMES, SUM(HOME_TEAM_WINS) AS HOME_WINS, SUM(HOME_TEAM_WINS) / COUNT(*) AS HOME_WIN_RATIO,
       {", ".join(f"AVG({c}) AS MEAN_{c}" for c in spec.GAME_STATS)}
FROM clean GROUP BY SEASON
"""

TEAM_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL})
SELECT HOME_TEAM_ID, COUNT(*) AS GAMES, SUM(HOME_TEAM_WINS) AS HOME_WINS, SUM(HOME_TEAM_WINS) / COUNT(*) AS HOME_WIN_RATIO,
       {", ".join(f"AVG({c}) AS MEAN_{c}" for c in spec.HOME_STATS)}
FROM clean WHERE SEASON = (SELECT MAX(SEASON) FROM clean) GROUP BY HOME_TEAM_ID
"""

SEASON_CALENDAR_SQL = """
SELECT GAME_DATE_EST, CAST(year(GAME_DATE_EST) - CASE WHEN month(GAME_DATE_EST) < 10 THEN 1 ELSE 0 END AS INTEGER) AS SEASON,
       CAST(month(GAME_DATE_EST) AS INTEGER) AS MONTH,
       CASE WHEN month(GAME_DATE_EST) BETWEEN 7 AND 9 THEN []::VARCHAR[]
            WHEN month(GAME_DATE_EST) >= 10 OR month(GAME_DATE_EST) <= 3 THEN ['regular']
            WHEN month(GAME_DATE_EST) = 4 THEN ['regular', 'play_in', 'playoffs']
            ELSE ['playoffs'] END AS PHASES
FROM (SELECT DISTINCT GAME_DATE_EST FROM games)
"""
