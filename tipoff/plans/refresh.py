"""The daily refresh and the feature-table backfill.

The refresh rebuilds everything from history each day, as streaks and league
means reach back over all earlier games: merge the last week's scraped
results, add today's scheduled games as pending rows, clean, build the
features and publish a snapshot for the day: the merged history and its
features.  Rerunning a day publishes the same rows again; the history tables
read are never written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators import clean, ingest
from tipoff.operators.util import union_all
from tipoff.plans.features import build_features
from tipoff.plans.games import cleaned_games
from tipoff.session import source_path
from tipoff.sources import feed as feed_src
from tipoff.sources import html
from tipoff.sources.feature_store import read_feature_table, write_feature_table
from tipoff.sources.published import current, new_run, publish
from tipoff.sources.tables import load

DEFAULT_AS_OF = dt.date(2024, 2, 15)


def merged_history(
    history: DataFrame, feed: DataFrame, pages: DataFrame, as_of: dt.date, lookback_days: int = 7
) -> DataFrame:
    """History with the recent scraped results merged in and today's
    scheduled games added as pending rows; one row per game."""
    new_games = ingest.catch_up_results(history, feed_src.boxscores_to_games(feed), as_of, "lookback", lookback_days)
    upserted = ingest.upsert_results(history, new_games)
    pending = ingest.pending_rows(html.extract_schedule(pages, as_of), history, as_of).withColumn(
        "GAME_STATUS_TEXT", F.lit(None).cast("string")
    )
    rows = union_all([upserted.withColumn("_NEW", F.lit(0)), pending.withColumn("_NEW", F.lit(1))])
    # A scheduled game already holding a result keeps the result.
    played = F.coalesce(F.col("PTS_home"), F.lit(1)) != 0
    return clean.keep_one(rows, ["GAME_ID"], [(~played).cast("int"), "_NEW"]).drop("_NEW")


def refresh_features(
    spark: SparkSession,
    history: DataFrame,
    feed: DataFrame,
    pages: DataFrame,
    as_of: dt.date,
    place: str,
    lookback_days: int = 7,
) -> DataFrame:
    """Merge, clean and build features; publish the merged history and the
    features, both partitioned by season, as the current snapshot of
    ``place``, and return the features."""
    out = new_run(f"{place}/as_of={as_of.isoformat()}")
    merged = merged_history(history, feed, pages, as_of, lookback_days)
    merged.write.partitionBy("SEASON").parquet(f"{out}/history")
    kept = spark.read.schema(merged.schema).parquet(f"{out}/history")
    games = clean.clean_games(kept.withColumn("LOADED_AT", F.lit(None).cast("timestamp")))
    build_features(games).write.partitionBy("SEASON").parquet(f"{out}/features")
    publish(spark, place, out)
    return current_features(spark, place)


def current_features(spark: SparkSession, place: str) -> DataFrame:
    """The features of the snapshot published last."""
    return spark.read.parquet(f"{current(spark, place)}/features")


def daily_refresh_job(spark: SparkSession, data_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The daily feature refresh for ``as_of``."""
    return refresh_features(
        spark,
        load(spark, data_dir, "games", with_position=True),
        load(spark, data_dir, "boxscore_feed"),
        load(spark, data_dir, "web_pages"),
        as_of,
        source_path(spark, data_dir, "refreshed"),
    )


GAME_DAY_KEY = ["GAME_DATE_EST", "HOME_TEAM_ID"]


def unique_key(features: DataFrame) -> list[str]:
    """The columns that tell games apart: date and home team, and the game id
    too if a team hosts several games on a day."""
    repeated = features.groupBy(*GAME_DAY_KEY).agg(F.count(F.lit(1)).alias("N")).where("N > 1")
    return GAME_DAY_KEY if repeated.isEmpty() else [*GAME_DAY_KEY, "GAME_ID"]


def backfill_feature_table(features: DataFrame, root: str, name: str, version: int) -> DataFrame:
    """Write all of ``features`` as version ``version`` of table ``name`` after
    finding its key; returns the key values of every row written, and the key.
    ``features`` are read several times."""
    key = unique_key(features)
    if features.select(*key).distinct().count() < features.count():
        raise ValueError(f"feature table {name} v{version} repeats games; not written")
    write_feature_table(features, root, name, version)
    written = read_feature_table(features.sparkSession, root, name, version)
    return written.select(*GAME_DAY_KEY, "GAME_ID", F.array(*[F.lit(c) for c in key]).alias("KEY_COLUMNS"))


def feature_table_backfill_job(spark: SparkSession, data_dir: str, name: str = "rolling_stats", version: int = 2) -> DataFrame:
    """Backfill the feature table ``name`` from the whole game history."""
    return backfill_feature_table(build_features(cleaned_games(spark, data_dir), stored=True), source_path(spark, data_dir, "feature_store"), name, version)
