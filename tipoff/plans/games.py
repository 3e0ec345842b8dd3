"""Jobs over the game history: cleaning, team rows, rolling and streak
features, league-relative values and the feature table.

Each job takes a Spark session and the folder holding the tables
(``<folder>/<table>.parquet``) and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.operators import clean, rolling
from tipoff.operators.league import league_daily_avg, league_daily_long, minus_league_avg
from tipoff.operators.stack import stack_sides
from tipoff.plans.features import build_features
from tipoff.session import cut_lineage, scratch_path
from tipoff.sources.tables import load


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "games", with_position=True)


def cleaned_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean games as a lazy plan (no table written)."""
    return clean.clean_games(raw_games(spark, data_dir))


def write_season_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` partitioned by ``SEASON`` and return the written table."""
    df.write.mode("errorifexists").partitionBy("SEASON").parquet(path)
    back = df.sparkSession.read.parquet(path)
    return back.select(*df.columns)


def clean_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw history to one typed row per regular or postseason game, written
    as a table partitioned by season under the shared folder."""
    table = cleaned_games(spark, data_dir)
    return write_season_table(table, scratch_path(spark, "clean_games"))


def team_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two team rows per clean game."""
    return stack_sides(cleaned_games(spark, data_dir))


MEASURE_LABELS = {m: m for m in spec.MEASURES}


def _long_means(df: DataFrame, windows, extra_ids=()) -> DataFrame:
    cols = {rolling.mean_name(m, n): (m, n) for m in spec.MEASURES for n in windows}
    long = rolling.to_long(df, ["GAME_ID", "TEAM1_home", "TEAM1", *extra_ids], cols, ["MEASURE", "N"], "VALUE")
    return long.withColumn("N", F.col("N").cast("int"))


def rolling_role_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure over the side's previous n games in the same role."""
    rows = rolling.role_means(team_games_job(spark, data_dir))
    return _long_means(rows, spec.ROLE_WINDOWS)


def all_means_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-games means, materialised: the league jobs read them three times."""
    return cut_lineage(rolling.all_means(team_games_job(spark, data_dir)))


def rolling_all_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each measure over the side's previous n games at any venue."""
    return _long_means(all_means_wide(spark, data_dir), spec.ALL_WINDOWS)


def matchup_win_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Win rate over the previous n meetings with the same opponent."""
    rows = rolling.matchup_rates(team_games_job(spark, data_dir))
    cols = {f"WIN_RATE_{n}": (n,) for n in spec.ROLE_WINDOWS}
    long = rolling.to_long(rows, ["GAME_ID", "TEAM1_home", "TEAM1", "TEAM2"], cols, ["N"], "WIN_RATE")
    return long.withColumn("N", F.col("N").cast("int"))


def streak_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed win, role-win, venue and head-to-head streaks before each game."""
    rows = rolling.streaks(team_games_job(spark, data_dir))
    cols = {f"STREAK_{k}": (k,) for k in rolling.STREAK_KINDS}
    return rolling.to_long(rows, ["GAME_ID", "TEAM1_home", "TEAM1"], cols, ["KIND"], "STREAK")


ALL_VALUES = [rolling.mean_name(m, n) for m in spec.MEASURES for n in spec.ALL_WINDOWS]


def league_daily_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily league mean of every all-games rolling measure."""
    wide = all_means_wide(spark, data_dir)
    long = league_daily_long(wide, ALL_VALUES, team_keys=["TEAM1"], until="UNTIL")
    return long.select(
        "GAME_DATE_EST",
        F.regexp_extract("NAME", r"^(.*)_([0-9]+)$", 1).alias("MEASURE"),
        F.regexp_extract("NAME", r"^(.*)_([0-9]+)$", 2).cast("int").alias("N"),
        "LEAGUE_AVG",
    )


def minus_league_avg_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's all-games rolling measure minus that day's league mean."""
    wide = all_means_wide(spark, data_dir)
    league = league_daily_avg(wide, ALL_VALUES, team_keys=["TEAM1"], until="UNTIL")
    rel = minus_league_avg(wide, league, ALL_VALUES)
    cols = {f"{v}_MINUS_LEAGUE_AVG": (m, n) for v, (m, n) in zip(ALL_VALUES, [(m, n) for m in spec.MEASURES for n in spec.ALL_WINDOWS])}
    long = rolling.to_long(rel, ["GAME_ID", "TEAM1_home"], cols, ["MEASURE", "N"], "VALUE_MINUS_LEAGUE_AVG")
    return long.withColumn("N", F.col("N").cast("int"))


def side_differences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home minus visitor for every all-games mean and the win and venue streaks."""
    teams = team_games_job(spark, data_dir)
    means = {rolling.mean_name(m, n): (F.col(spec.MEASURE_COLUMN[m]), n) for m in spec.MEASURES for n in spec.ALL_WINDOWS}
    rows = rolling.series_features(
        teams, ["TEAM1"], means, {"WIN_STREAK": "TEAM1_win", "VENUE_STREAK": "TEAM1_home"}, pos="POS_ALL"
    )
    features = ALL_VALUES + ["WIN_STREAK", "VENUE_STREAK"]
    sign = F.when(F.col("TEAM1_home") == 1, 1).otherwise(-1)
    # Each game has one home and one visitor row: the difference is a signed sum,
    # null as soon as either side is null.
    per_game = rows.groupBy("GAME_ID").agg(
        *[
            F.when(F.count(F.col(f)) == 2, F.sum(sign * F.col(f).cast("double"))).alias(f)
            for f in features
        ]
    )
    cols = {f: (f,) for f in features}
    return rolling.to_long(per_game, ["GAME_ID"], cols, ["FEATURE"], "DIFF")


def build_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 245-column feature table of the clean games."""
    return build_features(cleaned_games(spark, data_dir))


def determine_seasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The upcoming season and the latest season with a played game."""
    from tipoff.operators.accuracy import determine_seasons

    return determine_seasons(cleaned_games(spark, data_dir))
