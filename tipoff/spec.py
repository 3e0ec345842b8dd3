"""Column names, measures and window lengths shared by the operators.

The defaults describe the basketball game history: one row per game with a
home side (suffix ``_home``) and a visitor side (suffix ``_away``).
"""

from __future__ import annotations

# The six per-side box-score stats, in the order the feature table lists them.
SIDE_STATS = ["PTS", "FG_PCT", "FT_PCT", "FG3_PCT", "AST", "REB"]
# Count stats: a missing value means "none recorded" and is zero-filled.
COUNT_STATS = ["PTS", "AST", "REB"]
# Rate stats keep their nulls.
RATE_STATS = ["FG_PCT", "FT_PCT", "FG3_PCT"]

HOME_STATS = [f"{s}_home" for s in SIDE_STATS]
AWAY_STATS = [f"{s}_away" for s in SIDE_STATS]
# The twelve side stats, home first.
GAME_STATS = HOME_STATS + AWAY_STATS

# Window lengths: role (home-only or away-only) and matchup windows, and
# all-games windows.
ROLE_WINDOWS = [3, 7, 10]
ALL_WINDOWS = [3, 7, 10, 15]

# Rolling measures of a team row: its result plus the six stats.
MEASURES = ["WIN"] + SIDE_STATS
# Team-row column holding each measure.
MEASURE_COLUMN = {"WIN": "TEAM1_win", **{s: s for s in SIDE_STATS}}

# Game id layout: a type digit, two digits of season year, then a serial.
GAME_ID_DIGITS = 16
PRESEASON_BELOW = 2 * 10**15
POSTSEASON_FROM = 3 * 10**15

# Columns known only after a game is played.
POST_GAME_COLUMNS = GAME_STATS + ["HOME_TEAM_WINS"]

BASE_GAME_COLUMNS = [
    "GAME_DATE_EST",
    "GAME_ID",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "SEASON",
    *GAME_STATS,
    "HOME_TEAM_WINS",
]

# Touring or neutral teams can play several games a day; every per-team
# series is ordered by date, then game id.
ORDER = ["GAME_DATE_EST", "GAME_ID"]
