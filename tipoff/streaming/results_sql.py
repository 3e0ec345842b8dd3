"""Reference SQL (DuckDB dialect) for the streamed results table: per side
the latest fetched row carrying a result, paired into game rows."""

from __future__ import annotations

from tipoff.plans.ingest_sql import LATEST_RESULT_SQL, pair_sql, sides_sql

STREAM_RESULTS_SQL = f"""
SELECT GAME_DATE_EST, GAME_ID, HOME_TEAM_ID, VISITOR_TEAM_ID, SEASON, PTS_home, PTS_away, HOME_TEAM_WINS
FROM ({pair_sql(sides_sql(LATEST_RESULT_SQL))})
"""
