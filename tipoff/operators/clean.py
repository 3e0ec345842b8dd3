"""Cleaning and de-duplication of the raw tables.

De-duplication is an aggregation (``min_by`` of the whole row by an ordering
struct) rather than a ``row_number`` window: aggregates combine map-side, so a
key with a huge number of copies never lands in one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff import spec
from tipoff.functions import scalars as S
from tipoff.sources.tables import PLAYER_STATS


def keep_one(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    keep: str = "first",
) -> DataFrame:
    """One row per key: the first (or last) row by ``order``.

    ``order`` must break ties among rows that differ; rows equal in every
    column are interchangeable.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    row = F.struct(*[F.col(f"`{c}`") for c in payload])
    by = F.struct(*[S.col(c) for c in order])
    pick = F.min_by(row, by) if keep == "first" else F.max_by(row, by)
    return df.groupBy(*keys).agg(pick.alias("_KEEP")).select(*keys, "_KEEP.*")


def drop_preseason(df: DataFrame, game_id: str = "GAME_ID") -> DataFrame:
    return df.where(~S.is_preseason(game_id))


def clean_games(raw: DataFrame) -> DataFrame:
    """Raw game history to one typed row per regular or postseason game.

    Preseason rows go; each game keeps its first row in arrival order
    (``LOADED_AT``, then file position), even when that is a stale pending
    row; null points, assists and rebounds become 0 while rates and the
    result keep their nulls; ``PLAYOFF`` flags postseason games.
    """
    order = [c for c in ["LOADED_AT", "_FILE", "_ROW"] if c in raw.columns]
    # Break remaining ties on the content so the choice never depends on row order.
    order += [c for c in raw.columns if c not in order and c != "GAME_ID"]
    first = keep_one(drop_preseason(raw), ["GAME_ID"], order)
    stats = []
    for side in ("home", "away"):
        for s in spec.SIDE_STATS:
            c = f"{s}_{side}"
            stats.append(F.coalesce(F.col(c), F.lit(0)).alias(c) if s in spec.COUNT_STATS else F.col(c))
    return first.select(
        "GAME_DATE_EST",
        "GAME_ID",
        "HOME_TEAM_ID",
        "VISITOR_TEAM_ID",
        "SEASON",
        *stats,
        "HOME_TEAM_WINS",
        S.playoff_flag("GAME_ID").alias("PLAYOFF"),
    )


def clean_standings(raw: DataFrame) -> DataFrame:
    """Daily standings without preseason rows, one row per team and date
    (first in file order), with both records parsed and the conference coded."""
    order = [c for c in ["_FILE", "_ROW"] if c in raw.columns]
    order += [c for c in raw.columns if c not in order and c not in ("TEAM_ID", "STANDINGSDATE")]
    kept = keep_one(raw.where(F.col("SEASON_ID") >= 20000), ["TEAM_ID", "STANDINGSDATE"], order)
    hw, hl, hp = S.parse_record("HOME_RECORD")
    rw, rl, rp = S.parse_record("ROAD_RECORD")
    return kept.select(
        "TEAM_ID",
        "LEAGUE_ID",
        "SEASON_ID",
        "STANDINGSDATE",
        S.conference_code("CONFERENCE").alias("CONFERENCE_CODE"),
        "G",
        "W",
        "L",
        "W_PCT",
        hw.alias("HOME_W"),
        hl.alias("HOME_L"),
        hp.alias("HOME_PCT"),
        rw.alias("ROAD_W"),
        rl.alias("ROAD_L"),
        rp.alias("ROAD_PCT"),
    )


def clean_player_lines(raw: DataFrame) -> DataFrame:
    """Player lines with minutes as numbers and a start-position code; the
    text columns are dropped and every row is kept."""
    return raw.select(
        "GAME_ID",
        "TEAM_ID",
        "PLAYER_ID",
        S.start_position("MIN", "START_POSITION").alias("START_POSITION_CODE"),
        S.parse_minutes("MIN").alias("MIN_DECIMAL"),
        *PLAYER_STATS,
    )


def remove_playoff(df: DataFrame, drop_rows: bool = False) -> DataFrame:
    """Drop the playoff flag; with ``drop_rows`` also drop playoff games."""
    out = df.where(F.col("PLAYOFF") == 0) if drop_rows else df
    return out.drop("PLAYOFF")


def normalize_types(
    df: DataFrame,
    dates: Sequence[str] = ("GAME_DATE_EST",),
    counts: Sequence[str] = ("PTS_home", "AST_home", "REB_home", "PTS_away", "AST_away", "REB_away"),
    ids: Sequence[str] = ("GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID"),
    seasons: Sequence[str] = ("SEASON",),
) -> DataFrame:
    """One projection of casts: dates parsed, ids as longs, counts as
    ``abs`` of zero-filled integers (through double, so '104.0' reads)."""
    out = []
    for c in df.columns:
        x = F.col(f"`{c}`")
        if c in dates:
            out.append(F.coalesce(x.try_cast("date"), S.parse_date_text(x.cast("string"))).alias(c))
        elif c in ids:
            out.append(x.try_cast("double").try_cast("long").alias(c))
        elif c in seasons:
            out.append(x.try_cast("double").try_cast("int").alias(c))
        elif c in counts:
            out.append(F.abs(F.coalesce(x.try_cast("double"), F.lit(0.0))).try_cast("int").alias(c))
        else:
            out.append(x)
    return df.select(*out)


def fill_missing(df: DataFrame, columns: Sequence[str], value: float = 0) -> DataFrame:
    """Zero-fill ``columns`` (all columns when empty)."""
    return df.fillna(value, subset=list(columns) or None)


def add_target(df: DataFrame) -> DataFrame:
    """``TARGET`` is the game's own home result."""
    return df.withColumn("TARGET", F.col("HOME_TEAM_WINS"))


def split_pending(games: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(pending, completed): pending rows score 0 points; null counts as played."""
    pend = S.is_pending("PTS_home")
    return games.where(pend), games.where(~pend)
