"""Merging scraped results and scheduled games into the game history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S
from tipoff.operators.clean import keep_one
from tipoff.operators.util import attach_one_row

HISTORY_COLUMNS = [
    "GAME_DATE_EST",
    "GAME_ID",
    "GAME_STATUS_TEXT",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "SEASON",
    *spec.GAME_STATS,
    "HOME_TEAM_WINS",
]


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def catch_up_results(history: DataFrame, new_games: DataFrame, as_of: str | dt.date, mode: str = "after_max", days: int = 7) -> DataFrame:
    """Which scraped games to ingest.

    ``after_max``: games dated after the newest played game in the history
    (a null score counts as played).  ``lookback``: games dated within
    ``days`` before ``as_of``, inclusive.
    """
    if mode == "after_max":
        newest = history.where(~S.is_pending("PTS_home")).agg(F.max("GAME_DATE_EST").alias("_NEWEST"))
        kept = attach_one_row(new_games, newest)
        return kept.where(F.col("_NEWEST").isNull() | (F.col("GAME_DATE_EST") > F.col("_NEWEST"))).drop("_NEWEST")
    if mode == "lookback":
        end = _date(as_of)
        start = end - dt.timedelta(days=days)
        return new_games.where(F.col("GAME_DATE_EST").between(F.lit(start), F.lit(end)))
    raise ValueError(f"unknown mode {mode!r}")


def result_quality(final: Column) -> Column:
    """1 for a final status and 1 for any points."""
    points = (F.col("PTS_home") > 0) | (F.col("PTS_away") > 0)
    return F.coalesce(final.cast("int"), F.lit(0)) + F.when(points, 1).otherwise(0)


def upsert_results(history: DataFrame, new_games: DataFrame | None = None) -> DataFrame:
    """History without its pending rows, plus the new rows, one row per game:
    the highest quality, then the latest date, then the latest arrival.

    New rows are final.  History rows arrive in ``LOADED_AT`` and file order;
    new rows arrive after them in fetch order.
    """
    hist = history.where(~S.is_pending("PTS_home"))
    hist_pos = [F.col(c) for c in ("_FILE", "_ROW") if c in history.columns]
    old = hist.select(
        *HISTORY_COLUMNS,
        F.col("GAME_STATUS_TEXT").rlike("(?i)final").alias("_FINAL"),
        F.lit(0).alias("_BATCH"),
        F.col("LOADED_AT").alias("_AT"),
        (F.struct(*hist_pos) if hist_pos else F.struct(F.lit(0).alias("col1"))).alias("_POS"),
    )
    if new_games is None:
        new_games = history.limit(0).drop("LOADED_AT")
    new_pos = (
        F.struct(F.lit("").alias("_FILE"), F.lit(0).cast("long").alias("_ROW"))
        if hist_pos
        else F.struct(F.lit(0).alias("col1"))
    )
    new = new_games.select(
        *[F.col(c) if c in new_games.columns else F.lit(None).cast("string").alias(c) for c in HISTORY_COLUMNS],
        F.lit(True).alias("_FINAL"),
        F.lit(1).alias("_BATCH"),
        F.col("FETCHED_AT").alias("_AT") if "FETCHED_AT" in new_games.columns else F.lit(None).cast("timestamp").alias("_AT"),
        new_pos.alias("_POS"),
    )
    both = old.unionByName(new)
    ranked = both.withColumn("_Q", result_quality(F.col("_FINAL")))
    order = ["_Q", "GAME_DATE_EST", "_BATCH", "_AT", "_POS"] + [c for c in HISTORY_COLUMNS if c != "GAME_ID"]
    best = keep_one(ranked, ["GAME_ID"], order, keep="last")
    return best.select(*HISTORY_COLUMNS)


def pending_rows(matchups: DataFrame, history: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """All-zero game rows dated ``as_of`` for scheduled matchups, one per game id.

    The season is the greatest season among history rows dated within
    ``days`` before ``as_of``, else the season of ``as_of``.
    """
    day = _date(as_of)
    recent = history.where(F.col("GAME_DATE_EST").between(F.lit(day - dt.timedelta(days=days)), F.lit(day)))
    season = recent.agg(F.max("SEASON").alias("_S"))
    fallback = S.season_of_date(F.lit(day))
    games = keep_one(
        matchups.where(F.col("GAME_ID").isNotNull()).select("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "page_id", "POS"),
        ["GAME_ID"],
        ["page_id", "POS", "HOME_TEAM_ID", "VISITOR_TEAM_ID"],
    )
    out = attach_one_row(games, season)
    zero = F.lit(0)
    return out.select(
        F.lit(day).alias("GAME_DATE_EST"),
        "GAME_ID",
        "HOME_TEAM_ID",
        "VISITOR_TEAM_ID",
        F.coalesce(F.col("_S"), fallback).cast("int").alias("SEASON"),
        *[
            (zero.cast("int") if s in spec.COUNT_STATS else zero.cast("double")).alias(f"{s}_{side}")
            for side in ("home", "away")
            for s in spec.SIDE_STATS
        ],
        zero.cast("int").alias("HOME_TEAM_WINS"),
    )
