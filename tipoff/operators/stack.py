"""Game rows to team rows: one row per side, with that side's stats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S

TEAM_GAME_COLUMNS = [
    "GAME_DATE_EST",
    "GAME_ID",
    "TEAM1",
    "TEAM1_home",
    "TEAM2",
    "TEAM1_win",
    "SEASON",
    *spec.SIDE_STATS,
]


def stack_sides(games: DataFrame) -> DataFrame:
    """Two team rows per game in one pass, no shuffle.

    The home row takes the ``_home`` stats and ``HOME_TEAM_WINS``; the
    visitor row takes the ``_away`` stats and wins when the home side lost.
    """

    def side(home: bool):
        sfx = "home" if home else "away"
        team, opp = ("HOME_TEAM_ID", "VISITOR_TEAM_ID") if home else ("VISITOR_TEAM_ID", "HOME_TEAM_ID")
        win = F.col("HOME_TEAM_WINS") if home else S.visitor_win("HOME_TEAM_WINS")
        return F.struct(
            F.col("GAME_DATE_EST").alias("GAME_DATE_EST"),
            F.col("GAME_ID").alias("GAME_ID"),
            F.col(team).alias("TEAM1"),
            F.lit(1 if home else 0).alias("TEAM1_home"),
            F.col(opp).alias("TEAM2"),
            win.cast("int").alias("TEAM1_win"),
            F.col("SEASON").alias("SEASON"),
            *[F.col(f"{s}_{sfx}").alias(s) for s in spec.SIDE_STATS],
        )

    return games.select(F.inline(F.array(side(True), side(False))))
