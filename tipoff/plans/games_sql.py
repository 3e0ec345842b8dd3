"""Reference SQL (DuckDB dialect) for the game-history jobs in ``games``.

Each constant states what its job returns, over tables registered as views
under their names (``games``, ...).  They are plain single-machine window
queries: the league mean explodes every team over every day instead of the
event sums the Spark job uses, so agreement checks the distributed design.
"""

from __future__ import annotations

from tipoff import spec

CLEAN_GAMES_SQL = """
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON,
       COALESCE(PTS_home, 0) AS PTS_home, FG_PCT_home, FT_PCT_home, FG3_PCT_home,
       COALESCE(AST_home, 0) AS AST_home, COALESCE(REB_home, 0) AS REB_home,
       COALESCE(PTS_away, 0) AS PTS_away, FG_PCT_away, FT_PCT_away, FG3_PCT_away,
       COALESCE(AST_away, 0) AS AST_away, COALESCE(REB_away, 0) AS REB_away,
       HOME_TEAM_WINS,
       CASE WHEN GAME_ID >= 3000000000000000 THEN 1 ELSE 0 END AS PLAYOFF
FROM (
  SELECT *, row_number() OVER (PARTITION BY GAME_ID ORDER BY LOADED_AT, file_row) AS rn
  FROM (SELECT *, row_number() OVER () AS file_row FROM games)
  WHERE GAME_ID >= 2000000000000000
) WHERE rn = 1
"""

TEAM_GAMES_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL})
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID AS TEAM1, 1 AS TEAM1_home, VISITOR_TEAM_ID AS TEAM2,
       HOME_TEAM_WINS AS TEAM1_win, SEASON, PTS_home AS PTS, FG_PCT_home AS FG_PCT, FT_PCT_home AS FT_PCT,
       FG3_PCT_home AS FG3_PCT, AST_home AS AST, REB_home AS REB
FROM clean
UNION ALL
SELECT GAME_DATE_EST, GAME_ID, VISITOR_TEAM_ID, 0, HOME_TEAM_ID,
       CASE WHEN HOME_TEAM_WINS = 0 THEN 1 WHEN HOME_TEAM_WINS IS NULL THEN NULL ELSE 0 END, SEASON,
       PTS_away, FG_PCT_away, FT_PCT_away, FG3_PCT_away, AST_away, REB_away
FROM clean
"""

_MEASURE_SQL = {"WIN": "TEAM1_win", **{s: s for s in spec.SIDE_STATS}}


def _rolling_sql(keys: str, windows: list[int], measures: dict[str, str], extra: str = "") -> str:
    parts = []
    for name, column in measures.items():
        for n in windows:
            frame = f"(PARTITION BY {keys} ORDER BY GAME_DATE_EST, GAME_ID ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
            parts.append(
                f"SELECT GAME_ID, TEAM1_home, TEAM1{extra}, '{name}' AS MEASURE, {n} AS N, "
                f"CASE WHEN COUNT({column}) OVER {frame} = {n} "
                f"THEN AVG(CAST({column} AS DOUBLE)) OVER {frame} END AS VALUE FROM tg"
            )
    return f"WITH tg AS ({TEAM_GAMES_SQL})\n" + "\nUNION ALL\n".join(parts)


ROLLING_ROLE_MEANS_SQL = _rolling_sql("TEAM1, TEAM1_home", spec.ROLE_WINDOWS, _MEASURE_SQL)
ROLLING_ALL_MEANS_SQL = _rolling_sql("TEAM1", spec.ALL_WINDOWS, _MEASURE_SQL)
MATCHUP_WIN_RATE_SQL = (
    f"SELECT GAME_ID, TEAM1_home, TEAM1, TEAM2, N, VALUE AS WIN_RATE FROM ("
    f"{_rolling_sql('TEAM1, TEAM2', spec.ROLE_WINDOWS, {'WIN': 'TEAM1_win'}, ', TEAM2')})"
)


def _streak_sql(kind: str, keys: str, x: str) -> str:
    w = f"(PARTITION BY {keys} ORDER BY GAME_DATE_EST, GAME_ID)"
    return f"""
SELECT GAME_ID, TEAM1_home, TEAM1, '{kind}' AS KIND,
       CAST(CASE WHEN rn = 1 OR p1 IS NULL THEN 0
            ELSE (rn - st + 1) * (CASE WHEN p1 = 1 THEN 1 ELSE -1 END) END AS INTEGER) AS STREAK
FROM (
  SELECT *, MAX(CASE WHEN rn = 2 OR (rn > 2 AND p1 IS DISTINCT FROM p2) THEN rn END)
           OVER (PARTITION BY {keys} ORDER BY GAME_DATE_EST, GAME_ID ROWS UNBOUNDED PRECEDING) AS st
  FROM (SELECT *, row_number() OVER {w} AS rn, lag({x}) OVER {w} AS p1, lag({x}, 2) OVER {w} AS p2 FROM tg)
)"""


STREAK_FEATURES_SQL = f"WITH tg AS ({TEAM_GAMES_SQL})\n" + "\nUNION ALL\n".join(
    [
        _streak_sql("WIN", "TEAM1", "TEAM1_win"),
        _streak_sql("ROLE_WIN", "TEAM1, TEAM1_home", "TEAM1_win"),
        _streak_sql("VENUE", "TEAM1", "TEAM1_home"),
        _streak_sql("MATCHUP", "TEAM1, TEAM2", "TEAM1_win"),
    ]
)

LEAGUE_DAILY_AVG_SQL = f"""
WITH ram AS ({ROLLING_ALL_MEANS_SQL}),
tg AS ({TEAM_GAMES_SQL}),
rows AS (
  SELECT r.*, t.GAME_DATE_EST FROM ram r JOIN tg t USING (GAME_ID, TEAM1_home)
),
day_last AS (
  SELECT TEAM1, GAME_DATE_EST AS d, MEASURE, N, VALUE FROM (
    SELECT *, row_number() OVER (PARTITION BY TEAM1, GAME_DATE_EST, MEASURE, N ORDER BY GAME_ID DESC) AS rn
    FROM rows) WHERE rn = 1
),
seg AS (
  SELECT *, COALESCE(lead(d) OVER (PARTITION BY TEAM1, MEASURE, N ORDER BY d) - INTERVAL 1 DAY, d) AS d_end
  FROM day_last
),
days AS (
  SELECT CAST(UNNEST(generate_series(MIN(GAME_DATE_EST), MAX(GAME_DATE_EST), INTERVAL 1 DAY)) AS DATE) AS day
  FROM tg
),
feats AS (SELECT DISTINCT MEASURE, N FROM ram)
SELECT days.day AS GAME_DATE_EST, feats.MEASURE, feats.N, AVG(seg.VALUE) AS LEAGUE_AVG
FROM days CROSS JOIN feats
LEFT JOIN seg ON seg.MEASURE = feats.MEASURE AND seg.N = feats.N AND days.day BETWEEN seg.d AND seg.d_end
GROUP BY 1, 2, 3
"""

MINUS_LEAGUE_AVG_SQL = f"""
WITH ram AS ({ROLLING_ALL_MEANS_SQL}),
tg AS ({TEAM_GAMES_SQL}),
lg AS ({LEAGUE_DAILY_AVG_SQL})
SELECT r.GAME_ID, r.TEAM1_home, r.MEASURE, r.N, r.VALUE - lg.LEAGUE_AVG AS VALUE_MINUS_LEAGUE_AVG
FROM ram r JOIN tg t USING (GAME_ID, TEAM1_home)
LEFT JOIN lg ON lg.GAME_DATE_EST = t.GAME_DATE_EST AND lg.MEASURE = r.MEASURE AND lg.N = r.N
"""

SIDE_DIFFERENCES_SQL = f"""
WITH ram AS ({ROLLING_ALL_MEANS_SQL}),
st AS ({STREAK_FEATURES_SQL}),
vals AS (
  SELECT GAME_ID, TEAM1_home, MEASURE || '_' || CAST(N AS VARCHAR) AS FEATURE, VALUE FROM ram
  UNION ALL
  SELECT GAME_ID, TEAM1_home, KIND || '_STREAK', CAST(STREAK AS DOUBLE) FROM st WHERE KIND IN ('WIN', 'VENUE')
)
SELECT h.GAME_ID, h.FEATURE, h.VALUE - v.VALUE AS DIFF
FROM vals h JOIN vals v ON h.GAME_ID = v.GAME_ID AND h.FEATURE = v.FEATURE AND h.TEAM1_home = 1 AND v.TEAM1_home = 0
"""

DETERMINE_SEASONS_SQL = f"""
WITH clean AS ({CLEAN_GAMES_SQL})
SELECT CAST(MAX(SEASON) AS INTEGER) AS UPCOMING_SEASON,
       CAST(COALESCE(MAX(CASE WHEN PTS_home IS DISTINCT FROM 0 THEN SEASON END), MAX(SEASON)) AS INTEGER) AS COMPLETED_SEASON
FROM clean
"""
