"""What is known of teams and players before a game: standings, the form of
players over their latest games, and the strength of the likely lineup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S
from tipoff.operators.asof import latest_before
from tipoff.operators.sequence import BLK, look_back, number_rows

FORM_MEASURES = {"MIN": "MINUTES", "PTS": "POINTS"}
STANDING_COLUMNS = ["STANDINGSDATE", "CONFERENCE_CODE", "G", "W", "L", "W_PCT", "HOME_W", "HOME_L", "HOME_PCT", "ROAD_W", "ROAD_L", "ROAD_PCT"]


def game_sides(games: DataFrame) -> DataFrame:
    """``GAME_ID, TEAM1_home, TEAM1, GAME_DATE_EST, SEASON``: two rows per game."""
    return games.select(
        "GAME_ID",
        F.inline(
            F.array(
                F.struct(F.lit(1).alias("TEAM1_home"), F.col("HOME_TEAM_ID").alias("TEAM1")),
                F.struct(F.lit(0).alias("TEAM1_home"), F.col("VISITOR_TEAM_ID").alias("TEAM1")),
            )
        ),
        "GAME_DATE_EST",
        "SEASON",
    )


def standing_before(games: DataFrame, standings: DataFrame) -> DataFrame:
    """Per game side the team's latest standing of the same season dated
    before the game; nulls where it has none yet. ``standings`` are clean."""
    dated = standings.select(
        F.col("TEAM_ID").alias("TEAM1"),
        (F.col("SEASON_ID") % 10000).alias("SEASON"),
        F.col("STANDINGSDATE").alias("GAME_DATE_EST"),
        *STANDING_COLUMNS,
    )
    found = latest_before(game_sides(games), dated, ["TEAM1", "SEASON"], ["GAME_DATE_EST"])
    return found.select("GAME_ID", "TEAM1_home", "TEAM1", *STANDING_COLUMNS)


def player_games(lines: DataFrame, games: DataFrame) -> DataFrame:
    """One row per player and game of ``games``: ``GAME_ID, PLAYER_ID, TEAM_ID,
    MINUTES, POINTS, GAME_DATE_EST``. Of repeated lines the least team and the
    greatest known minutes and points count; null minutes mean not played."""
    once = lines.groupBy("GAME_ID", "PLAYER_ID").agg(
        F.min("TEAM_ID").alias("TEAM_ID"), F.max(S.parse_minutes("MIN")).alias("MINUTES"), F.max("PTS").alias("POINTS")
    )
    return once.join(games.select("GAME_ID", "GAME_DATE_EST"), "GAME_ID")


def with_form(rows: DataFrame, build, depth: int) -> DataFrame:
    """``rows`` with the columns that ``build(frame)`` makes of the games their
    player played before them; ``frame(n)`` holds the latest ``n`` of these.

    Rows with ``MINUTES`` are games played. The others only look back, and
    don't fill the window. Rows without a player or date have no form.
    """
    played = F.col("MINUTES").isNotNull()
    rows = rows.withColumn("POINTS", F.when(played, F.col("POINTS"))).withColumn("_MONTH", F.trunc("GAME_DATE_EST", "month"))
    known = F.col("PLAYER_ID").isNotNull() & F.col("_MONTH").isNotNull()
    # A row's position is the number of games played before it, so a range of
    # positions holds as many games played, and rows that only look back between them.
    numbered = number_rows(rows.where(known), ["PLAYER_ID"], [*spec.ORDER, played], "_MONTH", pos="_AT", counted=played)
    seen = look_back(numbered, ["PLAYER_ID"], depth, lambda w: build(lambda n: w.rangeBetween(-n, -1)), pos="_AT")
    return seen.drop("_AT", BLK).unionByName(rows.where(~known), allowMissingColumns=True).drop("_MONTH")


def full_mean(column: str, n: int, frame) -> Column:
    """Mean over ``frame``; null unless ``n`` rows of it have a value."""
    return F.when(F.count(column).over(frame) == n, F.avg(column).over(frame))


def player_form(players: DataFrame, windows: Sequence[int] = spec.ALL_WINDOWS) -> DataFrame:
    """Per player, game, ``MEASURE`` and ``N``: the mean over the player's
    ``N`` latest games played before it, for any team; null until there are
    ``N`` of them that all have the measure."""
    names = [(measure, n) for measure in FORM_MEASURES for n in windows]

    def build(frame):
        return [full_mean(FORM_MEASURES[measure], n, frame(n)).alias(f"{measure}_{n}") for measure, n in names]

    known = with_form(players, build, max(windows))
    values = F.array(*[F.struct(F.lit(m).alias("MEASURE"), F.lit(n).alias("N"), F.col(f"{m}_{n}").alias("VALUE")) for m, n in names])
    return known.select("GAME_ID", "PLAYER_ID", "TEAM_ID", F.inline(values))


def lineup_strength(games: DataFrame, players: DataFrame, n: int = 10) -> DataFrame:
    """Per game side, upcoming games included, how many players its likely
    lineup has and the sums of their mean minutes and points.

    The lineup is everyone who played in the team's latest earlier game with
    any player line; a player's means are over the ``n`` latest games played
    before this one, or as many as there are.
    """
    sides = game_sides(games).drop("SEASON")
    played = players.where(F.col("MINUTES").isNotNull())
    team_games = played.select(F.col("TEAM_ID").alias("TEAM1"), *spec.ORDER, F.col("GAME_ID").alias("LINEUP_GAME")).distinct()
    lineup = played.select(F.col("TEAM_ID").alias("TEAM1"), F.col("GAME_ID").alias("LINEUP_GAME"), "PLAYER_ID")
    members = latest_before(sides, team_games, ["TEAM1"], spec.ORDER).join(lineup, ["TEAM1", "LINEUP_GAME"], "left")

    def build(frame):
        return [F.avg("MINUTES").over(frame(n)).alias("FORM_MIN"), F.avg("POINTS").over(frame(n)).alias("FORM_PTS")]

    asked = members.select("GAME_ID", "TEAM1_home", "TEAM1", "GAME_DATE_EST", "PLAYER_ID")
    past = played.select("PLAYER_ID", *spec.ORDER, "MINUTES", "POINTS")
    known = with_form(asked.unionByName(past, allowMissingColumns=True), build, n).where("TEAM1_home is not null")
    return known.groupBy("GAME_ID", "TEAM1_home", "TEAM1").agg(
        F.count("PLAYER_ID").cast("int").alias("PLAYERS"), F.sum("FORM_MIN").alias("LINEUP_MIN"), F.sum("FORM_PTS").alias("LINEUP_PTS")
    )


def standings_from_results(standings: DataFrame, results: DataFrame) -> DataFrame:
    """Beside each clean standings row, the team's wins and losses at home and
    on the road counted from the regular-season ``results`` up to its date."""
    regular = results.where(~S.is_preseason("GAME_ID") & (S.playoff_flag("GAME_ID") == 0) & F.col("HOME_TEAM_WINS").isNotNull())
    sides = regular.select(
        "SEASON",
        "GAME_DATE_EST",
        F.inline(
            F.array(
                F.struct(F.col("HOME_TEAM_ID").alias("TEAM_ID"), F.lit("HOME").alias("ROLE"), F.col("HOME_TEAM_WINS").alias("WON")),
                F.struct(F.col("VISITOR_TEAM_ID").alias("TEAM_ID"), F.lit("ROAD").alias("ROLE"), S.visitor_win("HOME_TEAM_WINS").alias("WON")),
            )
        ),
    )
    counts = {f"CALC_{role}_{r}": F.count_if((F.col("ROLE") == role) & (F.col("WON") == won)) for role in ("HOME", "ROAD") for r, won in (("W", 1), ("L", 0))}
    daily = sides.groupBy("TEAM_ID", "SEASON", "GAME_DATE_EST").agg(*[c.alias(name) for name, c in counts.items()])
    # One row per day of a season: a window over the calendar, not over the games.
    upto = Window.partitionBy("TEAM_ID", "SEASON").orderBy("GAME_DATE_EST").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("TEAM_ID", "SEASON", F.col("GAME_DATE_EST").alias("BEFORE"), *[F.sum(c).over(upto).cast("int").alias(c) for c in counts])
    asked = standings.select(
        "TEAM_ID", "STANDINGSDATE", "SEASON_ID", "W", "L", (F.col("SEASON_ID") % 10000).alias("SEASON"), F.date_add("STANDINGSDATE", 1).alias("BEFORE")
    )
    found = latest_before(asked, totals, ["TEAM_ID", "SEASON"], ["BEFORE"]).fillna(0, list(counts))
    same = (F.col("W") == F.col("CALC_HOME_W") + F.col("CALC_ROAD_W")) & (F.col("L") == F.col("CALC_HOME_L") + F.col("CALC_ROAD_L"))
    return found.select("TEAM_ID", "STANDINGSDATE", "SEASON_ID", "W", "L", *counts, same.alias("MATCHES"))
