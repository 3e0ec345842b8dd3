"""The scraped box-score feed: text rows as displayed, two per game per fetch.

``feed_sides`` types one feed row per team side; ``pair_sides`` joins each
game's home side to its other side, giving rows in the game-history schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S
from tipoff.operators.clean import keep_one

# Feed columns holding each side stat.
FEED_STATS = {"PTS": "PTS", "FG_PCT": "FG_PCT", "FT_PCT": "FT_PCT", "FG3_PCT": "FG3_PCT", "AST": "AST", "REB": "REB"}

GAME_ROW_COLUMNS = [
    "GAME_DATE_EST",
    "GAME_ID",
    "HOME_TEAM_ID",
    "VISITOR_TEAM_ID",
    "SEASON",
    *spec.GAME_STATS,
    "HOME_TEAM_WINS",
]


def latest_fetch(feed: DataFrame) -> DataFrame:
    """Per (game, team), the row of the latest fetch (equal repeats are interchangeable)."""
    others = [c for c in feed.columns if c not in ("GAME_ID", "TEAM_ID", "FETCHED_AT")]
    return keep_one(feed, ["GAME_ID", "TEAM_ID"], ["FETCHED_AT", *others], keep="last")


def feed_sides(feed: DataFrame, pct_scale: float = 100.0) -> DataFrame:
    """Typed side rows: ids as numbers, date parsed, numbers coerced (null or
    a lone ``-`` is 0) and percentages divided by ``pct_scale``."""
    stats = []
    for s, src in FEED_STATS.items():
        if s in spec.RATE_STATS:
            stats.append((S.coerce_numeric(src, "double") / F.lit(pct_scale)).alias(s))
        else:
            stats.append(S.coerce_numeric(src, "int").alias(s))
    return feed.select(
        S.parse_date_text("GAME_DATE").alias("GAME_DATE_EST"),
        F.trim("GAME_ID").try_cast("long").alias("GAME_ID"),
        F.trim("TEAM_ID").try_cast("long").alias("TEAM_ID"),
        S.season_from_game_code(F.trim("GAME_ID")).alias("SEASON"),
        (~F.col("MATCHUP").contains("@")).alias("IS_HOME"),
        F.col("WL").contains("W").cast("int").alias("WON"),
        "FETCHED_AT",
        *stats,
    )


def pair_sides(sides: DataFrame) -> DataFrame:
    """One game row per home side; the visitor fields come from the game's
    other team row, null when it is missing.  Games without a home row are
    absent.  ``FETCHED_AT`` is the later of the two sides' fetch times."""
    home = sides.where(F.col("IS_HOME")).alias("h")
    other = sides.alias("v")
    cond = (F.col("h.GAME_ID") == F.col("v.GAME_ID")) & (F.col("h.TEAM_ID") != F.col("v.TEAM_ID"))
    joined = home.join(other, cond, "left")
    return joined.select(
        F.col("h.GAME_DATE_EST").alias("GAME_DATE_EST"),
        F.col("h.GAME_ID").alias("GAME_ID"),
        F.col("h.TEAM_ID").alias("HOME_TEAM_ID"),
        F.col("v.TEAM_ID").alias("VISITOR_TEAM_ID"),
        F.col("h.SEASON").alias("SEASON"),
        *[F.col(f"h.{s}").alias(f"{s}_home") for s in spec.SIDE_STATS],
        *[F.col(f"v.{s}").alias(f"{s}_away") for s in spec.SIDE_STATS],
        F.col("h.WON").alias("HOME_TEAM_WINS"),
        F.greatest(F.col("h.FETCHED_AT"), F.col("v.FETCHED_AT")).alias("FETCHED_AT"),
    )


def boxscores_to_games(feed: DataFrame, pct_scale: float = 100.0) -> DataFrame:
    """Feed rows to game rows: each side's latest fetch, rows without a
    result dropped, sides typed and paired."""
    latest = latest_fetch(feed).where(F.col("WL").isNotNull())
    return pair_sides(feed_sides(latest, pct_scale))


def latest_results(feed: DataFrame, pct_scale: float = 100.0) -> DataFrame:
    """Per (game, team), the latest fetched row that carries a result, so
    later corrections win over earlier values."""
    with_result = feed.where(F.col("WL").isNotNull())
    return latest_fetch(with_result)
