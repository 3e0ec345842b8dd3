"""Split and fold jobs over the clean games."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import accuracy as A
from tipoff.operators import splits
from tipoff.plans.games import cleaned_games


def split_by_season_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on seasons before the last; test on the last two, the first of
    them flagged as warm-up overlap."""
    return splits.split_by_season(cleaned_games(spark, data_dir)).select("GAME_ID", "SPLIT", "SEASON", "OVERLAP")


def split_by_days_job(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2014, 10, 1),
    as_of: dt.date = dt.date(2024, 2, 15),
    days: int = 30,
) -> DataFrame:
    """Train from ``start`` to ``as_of - days``; test from there to ``as_of``."""
    return splits.split_by_days(cleaned_games(spark, data_dir), start, as_of, days).select("GAME_ID", "SPLIT")


def split_at_median_date_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The test seasons cut in two at the date of their middle row."""
    test = splits.test_rows(cleaned_games(spark, data_dir))
    return splits.split_at_median_date(test).select("GAME_ID", "HALF", "CUT")


def stratified_folds_job(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 13) -> DataFrame:
    """Class-balanced, seeded folds of the training games."""
    train = splits.train_rows(cleaned_games(spark, data_dir)).where(F.col("HOME_TEAM_WINS").isNotNull())
    return splits.stratified_folds(train, "HOME_TEAM_WINS", k, seed).select("GAME_ID", "FOLD")


def time_series_folds_job(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Expanding-window folds over the training games in time order."""
    train = splits.train_rows(cleaned_games(spark, data_dir))
    return splits.time_series_folds(train, k).select("FOLD", "GAME_ID", "ROLE")


def encode_categoricals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team and season offsets fitted on training rows, applied to all rows."""
    tagged = splits.split_by_season(cleaned_games(spark, data_dir))
    return splits.encode_categoricals(tagged).select("GAME_ID", "SPLIT", "HOME_CODE", "VISITOR_CODE", "SEASON_CODE")


def constant_baseline_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and AUC of always predicting a home win, on train and test seasons."""
    rows = A.completed(cleaned_games(spark, data_dir))
    train = splits.train_rows(rows).withColumn("SPLIT", F.lit("train"))
    test = splits.test_rows(rows).withColumn("SPLIT", F.lit("test"))
    return (
        train.unionByName(test)
        .groupBy("SPLIT")
        .agg(
            F.count(F.lit(1)).cast("long").alias("ROWS"),
            F.avg(F.col("HOME_TEAM_WINS").cast("double")).alias("ACCURACY"),
        )
        .withColumn("AUC", F.lit(0.5))
    )
