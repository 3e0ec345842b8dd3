"""The game history carried forward day by day.

A day's snapshot holds one row per game: the history columns, whether the
row counts as final, and the days on which the game was added and its score
last changed. Each day is a function of the day before and the scraped rows
known by then, so running a day again gives the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.operators.ingest import HISTORY_COLUMNS, result_quality, upsert_results
from tipoff.functions import scalars as S
from tipoff.sources.feed import boxscores_to_games

SNAPSHOT_COLUMNS = [*HISTORY_COLUMNS, "IS_FINAL", "ADDED_ON", "CHANGED_ON"]


def fetch_day(fetched_at: str = "FETCHED_AT") -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(fetched_at) / F.lit(86_400_000_000)).cast("int"))


def first_snapshot(history: DataFrame) -> DataFrame:
    """The best row of each game of the raw ``history``, before any scraped result."""
    never = F.lit(None).cast("date")
    return upsert_results(history).withColumns(
        {"IS_FINAL": F.coalesce(F.col("GAME_STATUS_TEXT").rlike("(?i)final"), F.lit(False)), "ADDED_ON": never, "CHANGED_ON": never}
    )


def next_snapshot(previous: DataFrame, feed: DataFrame, day: dt.date) -> DataFrame:
    """The snapshot of ``day``: that of the day before merged with the results
    in all ``feed`` rows fetched up to ``day``.

    As when merging into the raw history, pending rows give way, and a game
    keeps the row of the highest quality, then the latest date, then the new
    one. Rows merged earlier stay final.
    """
    games = boxscores_to_games(feed.where(fetch_day() <= F.lit(day)))
    new = games.select(
        *[F.col(c) if c in games.columns else F.lit(None).cast("string").alias(c) for c in HISTORY_COLUMNS],
        F.lit(True).alias("IS_FINAL"),
        "FETCHED_AT",
    )
    both = previous.withColumn("_NEW", F.lit(0)).unionByName(new.withColumn("_NEW", F.lit(1)), allowMissingColumns=True)
    row = F.struct(*[c for c in [*HISTORY_COLUMNS, "IS_FINAL"] if c != "GAME_ID"])
    order = F.struct(result_quality(F.col("IS_FINAL")), "GAME_DATE_EST", "_NEW", "FETCHED_AT", row)
    # Rows without an order are never picked: pending ones of the day before.
    order = F.when((F.col("_NEW") == 1) | ~S.is_pending("PTS_home"), order)
    before = F.when(F.col("_NEW") == 0, F.struct("PTS_home", "PTS_away", "ADDED_ON", "CHANGED_ON"))
    picked = both.groupBy("GAME_ID").agg(F.max_by(row, order).alias("_ROW"), F.max(before).alias("_OLD"))
    old = F.col("_OLD")
    changed = ~(F.col("_ROW.PTS_home").eqNullSafe(old["PTS_home"]) & F.col("_ROW.PTS_away").eqNullSafe(old["PTS_away"]))
    return picked.where(F.col("_ROW").isNotNull()).select(
        "GAME_ID",
        "_ROW.*",
        F.when(old.isNull(), F.lit(day)).otherwise(old["ADDED_ON"]).alias("ADDED_ON"),
        F.when(old.isNotNull() & changed, F.lit(day)).otherwise(old["CHANGED_ON"]).alias("CHANGED_ON"),
    ).select(SNAPSHOT_COLUMNS)
