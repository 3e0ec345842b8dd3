"""Comparing sources about the same games: points per side from results, feed
and player lines, and how teams fare with and without each player."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.functions import scalars as S

POINTS = ["HISTORY_PTS", "FEED_PTS", "PLAYER_PTS"]


def side_points(games: DataFrame, name: str) -> DataFrame:
    """``GAME_ID, TEAM_ID`` and the side's points as ``name``."""
    side = lambda team, points: F.struct(F.col(team).alias("TEAM_ID"), F.col(points).alias(name))
    return games.select("GAME_ID", F.inline(F.array(side("HOME_TEAM_ID", "PTS_home"), side("VISITOR_TEAM_ID", "PTS_away"))))


def reconcile_points(history: DataFrame, feed_games: DataFrame, lines: DataFrame) -> DataFrame:
    """Per game and team the points that each source gives, how many sources
    know them (``SOURCES``) and whether these agree (null below two sources).

    ``history`` and ``feed_games`` hold a row per game; ``lines`` a row per
    player, whose repeats count once with the greatest points. Sides without a
    team id are left out. All sources meet in one aggregation, without joins.
    """
    once = lines.groupBy("GAME_ID", "TEAM_ID", "PLAYER_ID").agg(F.max("PTS").alias("PTS"))
    of_players = once.groupBy("GAME_ID", "TEAM_ID").agg(F.sum("PTS").alias("PLAYER_PTS"))
    known = side_points(history, "HISTORY_PTS").unionByName(side_points(feed_games, "FEED_PTS"), allowMissingColumns=True)
    known = known.unionByName(of_players, allowMissingColumns=True).where("TEAM_ID is not null")
    sides = known.groupBy("GAME_ID", "TEAM_ID").agg(*[F.max(c).alias(c) for c in POINTS])
    sources = sum((F.col(c).isNotNull().cast("int") for c in POINTS[1:]), F.col(POINTS[0]).isNotNull().cast("int"))
    # Nulls are skipped by both.
    agree = F.least(*POINTS) == F.greatest(*POINTS)
    return sides.select("*", sources.alias("SOURCES")).withColumn("AGREE", F.when(F.col("SOURCES") > 1, agree))


def player_absences(games: DataFrame, lines: DataFrame) -> DataFrame:
    """Per season, team and player: games played and missed, misses through
    injury, and the team's win rate and mean margin in either kind of game.

    ``games`` hold one row per game with a result. Repeated lines of a player
    count once, with the least team id; a player with minutes played, and
    games that don't list a player don't count. Lines of a team that isn't in
    the game are left out.
    """
    once = lines.groupBy("GAME_ID", "PLAYER_ID").agg(
        F.min("TEAM_ID").alias("TEAM_ID"),
        F.max(S.parse_minutes("MIN")).isNotNull().alias("_PLAYED"),
        F.coalesce(F.bool_or(F.lower("COMMENT").contains("injury")), F.lit(False)).alias("_HURT"),
    )
    results = games.select("GAME_ID", "SEASON", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "PTS_home", "PTS_away", "HOME_TEAM_WINS")
    home = F.col("TEAM_ID").eqNullSafe(F.col("HOME_TEAM_ID"))
    lead = F.col("PTS_home") - F.col("PTS_away")
    rows = once.join(results, "GAME_ID").where(home | (F.col("TEAM_ID") == F.col("VISITOR_TEAM_ID"))).where("TEAM_ID is not null")
    rows = rows.select(
        "SEASON", "TEAM_ID", "PLAYER_ID", "_PLAYED", "_HURT",
        (F.col("HOME_TEAM_WINS") == F.when(home, 1).otherwise(0)).cast("int").alias("_WON"),
        F.when(home, lead).otherwise(-lead).alias("_MARGIN"),
    )
    played, missed = F.col("_PLAYED"), ~F.col("_PLAYED")

    def mean_where(which: Column, value: str) -> Column:
        return F.avg(F.when(which, F.col(value)))

    return rows.groupBy("SEASON", "TEAM_ID", "PLAYER_ID").agg(
        F.count_if(played).alias("PLAYED"),
        F.count_if(missed).alias("MISSED"),
        F.count_if(missed & F.col("_HURT")).alias("INJURED"),
        mean_where(played, "_WON").alias("WIN_RATE_PLAYED"),
        mean_where(missed, "_WON").alias("WIN_RATE_MISSED"),
        mean_where(played, "_MARGIN").alias("MARGIN_PLAYED"),
        mean_where(missed, "_MARGIN").alias("MARGIN_MISSED"),
    )
