"""Prediction accuracy over a season: per game, per team, per role, per day
and per period.

Inputs are scored games: one row per game with ``GAME_ID``,
``GAME_DATE_EST``, ``SEASON``, both team ids, points, ``HOME_TEAM_WINS`` and
``HOME_WIN_PROB``.  Running figures over dates aggregate to one row per day
first (a window over the calendar); running figures per team use the
blockwise series numbering, so no team's history sits in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.functions import scalars as S
from tipoff.operators.sequence import number_rows, running
from tipoff.operators.util import attach_one_row

SCORED_COLUMNS = [
    "GAME_ID",
    "GAME_DATE_EST",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "HOME_TEAM_WINS",
    "HOME_WIN_PROB",
    "PREDICTION",
    "CORRECT",
    "OVERALL_RUNNING_ACCURACY",
]


def determine_seasons(games: DataFrame) -> DataFrame:
    """One row: the upcoming season (the greatest) and the latest season
    with a played game, falling back to the upcoming one."""
    played = ~S.is_pending("PTS_home")
    return games.agg(
        F.max("SEASON").cast("int").alias("UPCOMING_SEASON"),
        F.coalesce(F.max(F.when(played, F.col("SEASON"))), F.max("SEASON")).cast("int").alias("COMPLETED_SEASON"),
    )


def completed(games: DataFrame) -> DataFrame:
    """Played games with a known result."""
    return games.where(~S.is_pending("PTS_home") & F.col("HOME_TEAM_WINS").isNotNull())


def mark_predictions(scored: DataFrame, threshold: float = 0.5, strict: bool = False) -> DataFrame:
    """Add ``PREDICTION`` (``p >= threshold``) and ``CORRECT``."""
    pred = S.classify("HOME_WIN_PROB", threshold, strict)
    return scored.withColumn("PREDICTION", pred).withColumn("CORRECT", F.col("PREDICTION") == F.col("HOME_TEAM_WINS"))


def daily_running(rows: DataFrame, group: list[str] | None = None, day: str = "GAME_DATE_EST") -> DataFrame:
    """Per (group, day): games and correct that day, and end-of-day
    cumulative ``GAMES``, ``CORRECT_COUNT`` and ``ACCURACY``."""
    group = group or []
    daily = rows.groupBy(*group, day).agg(
        F.count(F.lit(1)).alias("DAY_GAMES"), F.sum(F.col("CORRECT").cast("int")).alias("DAY_CORRECT")
    )
    upto = Window.partitionBy(*group).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        *group,
        day,
        "DAY_GAMES",
        "DAY_CORRECT",
        F.sum("DAY_GAMES").over(upto).cast("long").alias("GAMES"),
        F.sum("DAY_CORRECT").over(upto).cast("long").alias("CORRECT_COUNT"),
    ).withColumn("ACCURACY", F.col("CORRECT_COUNT") / F.col("GAMES"))


def scored_season(scored: DataFrame, season: int | DataFrame) -> DataFrame:
    """A season's completed games with prediction, correctness and the
    season's running accuracy up to each game's date.

    ``season`` is a number or a one-row frame holding ``SEASON``.
    """
    if isinstance(season, DataFrame):
        pick = attach_one_row(scored, season.select(F.col("SEASON").alias("_PICK")))
        rows = pick.where(F.col("SEASON") == F.col("_PICK")).drop("_PICK")
    else:
        rows = scored.where(F.col("SEASON") == season)
    rows = mark_predictions(completed(rows))
    running_day = daily_running(rows).select("GAME_DATE_EST", F.col("ACCURACY").alias("OVERALL_RUNNING_ACCURACY"))
    return rows.join(running_day, "GAME_DATE_EST", "left").select(*SCORED_COLUMNS, "SEASON")


def team_rows(season_rows: DataFrame) -> DataFrame:
    """Both teams of each scored game, sharing its ``CORRECT``; ``IS_HOME`` marks the role."""

    def side(team: str, home: bool):
        return F.struct(
            F.col("GAME_ID").alias("GAME_ID"),
            F.col("GAME_DATE_EST").alias("GAME_DATE_EST"),
            F.col(team).alias("TEAM_ID"),
            F.lit(home).alias("IS_HOME"),
            F.col("CORRECT").alias("CORRECT"),
        )

    return season_rows.select(F.inline(F.array(side("HOME_TEAM_ID", True), side("VISITOR_TEAM_ID", False))))


def team_running_accuracy(season_rows: DataFrame) -> DataFrame:
    """Per team, in (date, game) order: correct over games so far, both roles."""
    teams = team_rows(season_rows)
    numbered = number_rows(teams, ["TEAM_ID"], ["GAME_DATE_EST", "GAME_ID"], "GAME_DATE_EST", pos="_TP", ids="GAME_ID")
    run = running(numbered, ["TEAM_ID"], sums={"CUM_CORRECT": F.col("CORRECT").cast("long")}, pos="_TP")
    return run.select(
        "GAME_ID",
        "TEAM_ID",
        "GAME_DATE_EST",
        "IS_HOME",
        (F.col("_TP") + 1).cast("int").alias("GAME_NO"),
        F.col("CUM_CORRECT").cast("long").alias("CUM_CORRECT"),
        (F.col("CUM_CORRECT") / (F.col("_TP") + 1)).alias("RUNNING_ACCURACY"),
    )


def team_accuracy_detail(season_rows: DataFrame) -> DataFrame:
    """Per team-game: ordinal, cumulative correct and accuracy, and the
    team's accuracy over all its rows."""
    run = team_running_accuracy(season_rows)
    whole = team_rows(season_rows).groupBy("TEAM_ID").agg(F.avg(F.col("CORRECT").cast("double")).alias("SEASON_ACCURACY"))
    return run.join(whole, "TEAM_ID", "left").select(
        "GAME_ID", "TEAM_ID", "GAME_NO", "CUM_CORRECT", F.col("RUNNING_ACCURACY").alias("CUM_ACCURACY"), "SEASON_ACCURACY"
    )


ROLES = ["HOME", "AWAY", "OVERALL"]


def role_running_accuracy(season_rows: DataFrame) -> DataFrame:
    """End-of-day cumulative games, correct and accuracy per role.

    Each game gives one result to each role, so the three roles share one
    daily aggregate.
    """
    daily = daily_running(season_rows)
    return daily.select(
        "GAME_DATE_EST", F.explode(F.array(*[F.lit(r) for r in ROLES])).alias("ROLE"), "GAMES", "CORRECT_COUNT", "ACCURACY"
    )


def daily_accuracy(season_rows: DataFrame) -> DataFrame:
    """Games and share correct per date (not cumulative)."""
    return season_rows.groupBy("GAME_DATE_EST").agg(
        F.count(F.lit(1)).cast("long").alias("GAMES"), F.avg(F.col("CORRECT").cast("double")).alias("ACCURACY")
    )


def period_width(span: F.Column) -> F.Column:
    """7 days for a span of 90 days or more, 3 from 60, else 1."""
    return F.when(span >= 90, 7).when(span >= 60, 3).otherwise(1)


def period_accuracy(season_rows: DataFrame, label: str = "OVERALL_7_DAY_AVG") -> DataFrame:
    """Accuracy over tumbling periods counted back from the last game date;
    the oldest period is clipped at the first date and empty ones are omitted."""
    bounds = season_rows.agg(F.min("GAME_DATE_EST").alias("_FIRST"), F.max("GAME_DATE_EST").alias("_LAST"))
    bounds = bounds.withColumn("_W", period_width(F.datediff("_LAST", "_FIRST") + 1))
    rows = attach_one_row(season_rows, bounds)
    b = F.floor(F.datediff("_LAST", "GAME_DATE_EST") / F.col("_W"))
    per = rows.groupBy(b.alias("_B"), "_FIRST", "_LAST", "_W").agg(
        F.count(F.lit(1)).cast("long").alias("GAMES"), F.avg(F.col("CORRECT").cast("double")).alias("ACCURACY")
    )
    end = F.date_sub("_LAST", (F.col("_B") * F.col("_W")).cast("int"))
    start = F.greatest(F.col("_FIRST"), F.date_sub(end, (F.col("_W") - 1).cast("int")))
    return per.select(
        start.alias("PERIOD_START"), end.alias("PERIOD_END"), "GAMES", "ACCURACY", F.lit(label).alias("LABEL")
    )


def recent_games(season_rows: DataFrame, n: int = 25) -> DataFrame:
    """Flag the latest ``n`` games (by date, then id, descending); report their
    accuracy beside the whole season's on every row.

    The latest ``n`` come from a distributed top-k, so at most ``n`` keys are
    broadcast back.
    """
    latest = season_rows.orderBy(F.desc("GAME_DATE_EST"), F.desc("GAME_ID")).limit(n).select("GAME_ID", "CORRECT")
    recent_acc = latest.agg(F.avg(F.col("CORRECT").cast("double")).alias("RECENT_ACCURACY"))
    season_acc = season_rows.agg(F.avg(F.col("CORRECT").cast("double")).alias("SEASON_ACCURACY"))
    flagged = season_rows.join(F.broadcast(latest.select("GAME_ID", F.lit(True).alias("_R"))), "GAME_ID", "left")
    out = attach_one_row(attach_one_row(flagged, recent_acc), season_acc)
    return out.select(
        "GAME_ID", F.coalesce("_R", F.lit(False)).alias("RECENT_FLAG"), "RECENT_ACCURACY", "SEASON_ACCURACY"
    )


def season_summary(scored: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season in ``seasons``: completed games, correct predictions,
    accuracy, home wins and home-win rate; zeros for a season without games."""
    rows = mark_predictions(completed(scored))
    agg = rows.groupBy("SEASON").agg(
        F.count(F.lit(1)).cast("long").alias("TOTAL_GAMES"),
        F.sum(F.col("CORRECT").cast("int")).cast("long").alias("CORRECT_PREDICTIONS"),
        F.sum("HOME_TEAM_WINS").cast("long").alias("HOME_TEAM_WINS"),
    )
    out = seasons.select("SEASON").distinct().join(agg, "SEASON", "left")
    total = F.coalesce("TOTAL_GAMES", F.lit(0)).cast("long")
    return out.select(
        F.col("SEASON").cast("int").alias("SEASON"),
        total.alias("TOTAL_GAMES"),
        F.coalesce("CORRECT_PREDICTIONS", F.lit(0)).cast("long").alias("CORRECT_PREDICTIONS"),
        F.when(total > 0, F.col("CORRECT_PREDICTIONS") / total).otherwise(F.lit(0.0)).alias("ACCURACY"),
        F.coalesce("HOME_TEAM_WINS", F.lit(0)).cast("long").alias("HOME_TEAM_WINS"),
        F.when(total > 0, F.col("HOME_TEAM_WINS") / total).otherwise(F.lit(0.0)).alias("HOME_TEAM_WIN_PCT"),
    )


def carry_latest_accuracy(pending: DataFrame, team_running: DataFrame, season_rows: DataFrame) -> DataFrame:
    """Each pending game gets its home team's running accuracy from that
    team's latest scored home game, the visitor's from its latest away game,
    and the latest overall running accuracy (an as-of lookup by aggregation)."""
    latest = team_running.groupBy("TEAM_ID", "IS_HOME").agg(
        F.max_by("RUNNING_ACCURACY", F.struct("GAME_DATE_EST", "GAME_ID")).alias("_ACC")
    )
    home = latest.where(F.col("IS_HOME")).select(F.col("TEAM_ID").alias("HOME_TEAM_ID"), F.col("_ACC").alias("HOME_TEAM_RUNNING_ACCURACY"))
    away = latest.where(~F.col("IS_HOME")).select(
        F.col("TEAM_ID").alias("VISITOR_TEAM_ID"), F.col("_ACC").alias("VISITOR_TEAM_RUNNING_ACCURACY")
    )
    overall = season_rows.agg(
        F.max_by("OVERALL_RUNNING_ACCURACY", F.struct("GAME_DATE_EST", "GAME_ID")).alias("OVERALL_RUNNING_ACCURACY")
    )
    out = pending.select("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID").join(home, "HOME_TEAM_ID", "left").join(
        away, "VISITOR_TEAM_ID", "left"
    )
    return attach_one_row(out, overall).select(
        "GAME_ID", "HOME_TEAM_RUNNING_ACCURACY", "VISITOR_TEAM_RUNNING_ACCURACY", "OVERALL_RUNNING_ACCURACY"
    )
