"""Data-quality and profiling jobs over the raw and cleaned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S
from tipoff.operators import clean, profile
from tipoff.operators.rolling import to_long
from tipoff.plans.games import cleaned_games
from tipoff.sources.tables import GAMES, PLAYER_LINES, STANDINGS, load

GAME_COLUMNS = [f.name for f in GAMES.fields]


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column and rows with any null, for games, standings and player lines."""
    parts = [
        profile.null_profile(load(spark, data_dir, name), name, [f.name for f in schema.fields])
        for name, schema in (("games", GAMES), ("standings", STANDINGS), ("player_lines", PLAYER_LINES))
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game ids on several raw rows, with how many of those rows are exact repeats."""
    return profile.duplicate_report(load(spark, data_dir, "games"), "GAME_ID", GAME_COLUMNS)


def rule_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose redundant team id columns disagree with the main ones."""
    rules = {
        "TEAM_ID_home=HOME_TEAM_ID": ("TEAM_ID_home", "HOME_TEAM_ID"),
        "TEAM_ID_away=VISITOR_TEAM_ID": ("TEAM_ID_away", "VISITOR_TEAM_ID"),
    }
    return profile.rule_violations(load(spark, data_dir, "games"), rules)


DESCRIBED = spec.GAME_STATS + ["HOME_TEAM_WINS"]


def describe_numeric_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of the clean games' side stats and result."""
    return profile.describe_numeric(cleaned_games(spark, data_dir), DESCRIBED)


def clean_player_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player lines with decimal minutes and a start-position code."""
    return clean.clean_player_lines(load(spark, data_dir, "player_lines"))


def describe_numeric_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of minutes and points per team over all player lines."""
    lines = clean_player_lines_job(spark, data_dir)
    return profile.approx_quartiles(lines, "TEAM_ID", ["MIN_DECIMAL", "PTS"])


def describe_categorical_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of player-line positions and comments and standings
    conferences and team names."""
    lines = profile.value_counts(load(spark, data_dir, "player_lines"), "player_lines", ["START_POSITION", "COMMENT"])
    stand = profile.value_counts(load(spark, data_dir, "standings"), "standings", ["CONFERENCE", "TEAM"])
    return lines.unionByName(stand)


def histogram_job(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    """Equal-width bin counts of game points and player minutes."""
    games = cleaned_games(spark, data_dir)
    pts = to_long(games, [], {"PTS_home": ("PTS_home",), "PTS_away": ("PTS_away",)}, ["COLUMN_NAME"], "VALUE")
    mins = clean_player_lines_job(spark, data_dir).select(
        F.lit("MIN_DECIMAL").alias("COLUMN_NAME"), F.col("MIN_DECIMAL").alias("VALUE")
    )
    long = pts.select("COLUMN_NAME", F.col("VALUE").cast("double").alias("VALUE")).unionByName(mins)
    return profile.histogram(long, bins)


OUTLIER_GAME_RULES = {"PTS_home>160": ("PTS_home", 160), "PTS_away>160": ("PTS_away", 160)}
OUTLIER_PLAYER_RULES = {"MIN>60": ("MIN_DECIMAL", 60), "FGA>40": ("FGA", 40), "FTA>30": ("FTA", 30)}


def outlier_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows beyond plausible limits: team points, player minutes and attempts."""
    games = cleaned_games(spark, data_dir)
    lines = clean_player_lines_job(spark, data_dir)
    parts = []
    for rule, (c, limit) in OUTLIER_GAME_RULES.items():
        parts.append(
            games.where(F.col(c) > limit).select(
                F.lit(rule).alias("RULE"), "GAME_ID", F.col("GAME_ID").alias("ID"), F.col(c).cast("double").alias("VALUE")
            )
        )
    for rule, (c, limit) in OUTLIER_PLAYER_RULES.items():
        parts.append(
            lines.where(F.col(c) > limit).select(
                F.lit(rule).alias("RULE"), "GAME_ID", F.col("PLAYER_ID").alias("ID"), F.col(c).cast("double").alias("VALUE")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clean_standings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standings without preseason, one row per team and date, records parsed."""
    return clean.clean_standings(load(spark, data_dir, "standings", with_position=True))


def monotonic_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team-seasons whose running games, wins or losses fall from one date to the next.

    A team-season has one row per date, so its window is bounded by the calendar.
    """
    from pyspark.sql import Window

    st = clean_standings_job(spark, data_dir)
    w = Window.partitionBy("SEASON_ID", "TEAM_ID").orderBy("STANDINGSDATE")
    flagged = st.select(
        "SEASON_ID",
        "TEAM_ID",
        *[(F.col(c) < F.lag(c).over(w)).alias(c) for c in ("G", "W", "L")],
    )
    long = to_long(flagged, ["SEASON_ID", "TEAM_ID"], {c: (c,) for c in ("G", "W", "L")}, ["FIELD"], "_DROP")
    return (
        long.groupBy("SEASON_ID", "TEAM_ID", "FIELD")
        .agg(F.count_if(F.col("_DROP")).cast("long").alias("DROPS"))
        .where(F.col("DROPS") > 0)
    )


def oversized_groups_job(spark: SparkSession, data_dir: str, limit: int = 30) -> DataFrame:
    """League dates with more standings rows than teams in a league."""
    st = load(spark, data_dir, "standings")
    return (
        st.groupBy("LEAGUE_ID", "STANDINGSDATE")
        .agg(F.count(F.lit(1)).cast("long").alias("ROWS"))
        .where(F.col("ROWS") > limit)
    )


def format_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-line comments without a dash as fifth character, and minutes
    that are neither whole numbers nor contain ':'."""
    lines = load(spark, data_dir, "player_lines")
    bad_comment = lines.where(
        F.col("COMMENT").isNotNull() & ~F.coalesce(F.substring("COMMENT", 5, 1) == F.lit("-"), F.lit(False))
    ).select(F.lit("COMMENT").alias("RULE"), F.col("COMMENT").alias("VALUE"))
    bad_min = lines.where(
        F.col("MIN").isNotNull() & ~F.col("MIN").rlike("^[0-9]+$") & ~F.col("MIN").contains(":")
    ).select(F.lit("MIN").alias("RULE"), F.col("MIN").alias("VALUE"))
    return bad_comment.unionByName(bad_min).groupBy("RULE", "VALUE").agg(F.count(F.lit(1)).cast("long").alias("COUNT"))


def missing_rows_by_team_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team: raw game rows with any missing value, as home side and as visitor."""
    games = load(spark, data_dir, "games")
    bad = games.where(profile.incomplete(games, GAME_COLUMNS))
    home = bad.groupBy(F.col("HOME_TEAM_ID").alias("TEAM_ID")).agg(F.count(F.lit(1)).cast("long").alias("HOME_ROWS"))
    away = bad.groupBy(F.col("VISITOR_TEAM_ID").alias("TEAM_ID")).agg(
        F.count(F.lit(1)).cast("long").alias("VISITOR_ROWS")
    )
    return home.join(away, "TEAM_ID", "inner")


def season_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: games, home wins, home-win ratio and the side stat means."""
    g = cleaned_games(spark, data_dir)
    return g.groupBy("SEASON").agg(
        F.count(F.lit(1)).cast("long").alias("GAMES"),
        F.sum("HOME_TEAM_WINS").cast("long").alias("HOME_WINS"),
        (F.sum("HOME_TEAM_WINS") / F.count(F.lit(1))).alias("HOME_WIN_RATIO"),
        *[F.avg(c).alias(f"MEAN_{c}") for c in spec.GAME_STATS],
    )


def team_profile_job(spark: SparkSession, data_dir: str, season: int | None = None) -> DataFrame:
    """For one season (the latest by default), per home team: games, home
    wins, ratio and home stat means."""
    g = cleaned_games(spark, data_dir)
    if season is None:
        latest = g.agg(F.max("SEASON").alias("_S"))
        g = g.join(F.broadcast(latest), F.col("SEASON") == F.col("_S")).drop("_S")
    else:
        g = g.where(F.col("SEASON") == season)
    return g.groupBy("HOME_TEAM_ID").agg(
        F.count(F.lit(1)).cast("long").alias("GAMES"),
        F.sum("HOME_TEAM_WINS").cast("long").alias("HOME_WINS"),
        (F.sum("HOME_TEAM_WINS") / F.count(F.lit(1))).alias("HOME_WIN_RATIO"),
        *[F.avg(c).alias(f"MEAN_{c}") for c in spec.HOME_STATS],
    )


def sample_rows_job(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 42) -> DataFrame:
    """``n`` raw game rows chosen by a seeded hash of the whole row: a copy of
    the table gives the same rows, and every row can be drawn."""
    games = load(spark, data_dir, "games", with_position=True)
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in GAME_COLUMNS])
    picked = games.orderBy(h, "_FILE", "_ROW").limit(n)
    return picked.select("GAME_ID", "GAME_DATE_EST", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "PTS_home", "PTS_away", "LOADED_AT")


def season_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season, month and running competition phases of every game date."""
    days = load(spark, data_dir, "games").select("GAME_DATE_EST").distinct()
    return days.select(
        "GAME_DATE_EST",
        S.season_of_date("GAME_DATE_EST").alias("SEASON"),
        F.month("GAME_DATE_EST").alias("MONTH"),
        S.season_phases("GAME_DATE_EST").alias("PHASES"),
    )


def target_profile_job(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Home-win rate per equal-width bin of each side stat."""
    g = cleaned_games(spark, data_dir).where(F.col("HOME_TEAM_WINS").isNotNull())
    long = to_long(
        g.select("HOME_TEAM_WINS", *[F.col(c).cast("double").alias(c) for c in spec.GAME_STATS]),
        ["HOME_TEAM_WINS"],
        {c: (c,) for c in spec.GAME_STATS},
        ["COLUMN_NAME"],
        "VALUE",
    )
    return profile.target_profile(long, "HOME_TEAM_WINS", bins)
