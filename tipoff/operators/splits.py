"""Train/test splits and cross-validation folds as DataFrame tags.

Splits never move rows to the driver: global facts (the last season, the
row count, the middle date) are one-row aggregates attached by broadcast,
and positions in time order come from the blockwise numbering in
``sequence``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.operators.sequence import number_rows
from tipoff.operators.util import attach_one_row


def split_by_season(games: DataFrame) -> DataFrame:
    """Tag rows ``TRAIN`` (seasons before the last) and ``TEST`` (the last two).

    The season before the last is in both; its test rows carry ``OVERLAP``
    true, as warm-up history that evaluation leaves out.
    """
    last = games.agg(F.max("SEASON").alias("_M"))
    tagged = attach_one_row(games, last)
    train = tagged.where(F.col("SEASON") < F.col("_M")).withColumn("SPLIT", F.lit("TRAIN")).withColumn(
        "OVERLAP", F.lit(False)
    )
    test = tagged.where(F.col("SEASON") >= F.col("_M") - 1).withColumn("SPLIT", F.lit("TEST")).withColumn(
        "OVERLAP", F.col("SEASON") == F.col("_M") - 1
    )
    return train.unionByName(test).drop("_M")


def train_rows(games: DataFrame) -> DataFrame:
    return split_by_season(games).where(F.col("SPLIT") == "TRAIN").drop("SPLIT", "OVERLAP")


def test_rows(games: DataFrame) -> DataFrame:
    """Test rows without the warm-up season."""
    return split_by_season(games).where((F.col("SPLIT") == "TEST") & ~F.col("OVERLAP")).drop("SPLIT", "OVERLAP")


def _date(d: str | dt.date) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(d)


def split_by_days(games: DataFrame, start: str | dt.date, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """``TRAIN`` from ``start`` up to ``as_of - days`` (exclusive), ``TEST``
    from that cut to ``as_of`` inclusive; other rows are dropped."""
    start_d, as_of_d = _date(start), _date(as_of)
    cut = as_of_d - dt.timedelta(days=days)
    d = F.col("GAME_DATE_EST")
    split = F.when((d >= F.lit(start_d)) & (d < F.lit(cut)), "TRAIN").when((d >= F.lit(cut)) & (d <= F.lit(as_of_d)), "TEST")
    return games.withColumn("SPLIT", split).where(F.col("SPLIT").isNotNull())


def split_at_median_date(rows: DataFrame, day: str = "GAME_DATE_EST") -> DataFrame:
    """Cut at the date of the middle row (index ``n div 2`` in date order):
    ``HALF`` is ``early`` before the cut and ``late`` from it on."""
    daily = rows.groupBy(day).agg(F.count(F.lit(1)).alias("_N"))
    # One row per date: a window over the calendar, not over the rows.
    upto = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    cum = daily.select(day, F.sum("_N").over(upto).alias("_CUM"))
    total = daily.agg(F.sum("_N").alias("_TOTAL"))
    cut = attach_one_row(cum, total).where(F.col("_CUM") > F.floor(F.col("_TOTAL") / 2)).agg(F.min(day).alias("CUT"))
    out = attach_one_row(rows, cut)
    return out.withColumn("HALF", F.when(F.col(day) < F.col("CUT"), "early").otherwise("late"))


def stratified_folds(rows: DataFrame, label: str, k: int = 5, seed: int = 13, id_col: str = "GAME_ID") -> DataFrame:
    """Class-balanced folds: within each label value, rows in seeded hash
    order are dealt round-robin, so fold sizes per label differ by at most 1.

    Positions within a label are numbered per hash bucket, so neither class
    is ever numbered by one task.
    """
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    tagged = rows.withColumn("_H", h).withColumn("_HB", F.shiftright(F.col("_H"), 52))
    numbered = number_rows(tagged, [label], ["_H", id_col], "_HB", pos="_FPOS")
    return numbered.withColumn("FOLD", (F.col("_FPOS") % k).cast("int")).drop("_H", "_HB", "_FPOS")


def time_series_folds(rows: DataFrame, k: int = 5, order=("GAME_DATE_EST", "GAME_ID")) -> DataFrame:
    """Expanding-window folds: rows positioned from 0 in time order; block
    size ``b = n div (k+1)``; fold i tests positions
    ``n-(k-i)b .. n-(k-i-1)b-1`` and trains on every lower position.

    ``order`` names a date and a whole-number id. Returns one row per (fold,
    row) with ``ROLE`` ``train`` or ``test``.
    """
    keyed = rows.withColumn("_ALL", F.lit(0))
    numbered = number_rows(keyed, ["_ALL"], list(order), order[0], pos="_TPOS", ids=order[1])
    n = rows.agg(F.count(F.lit(1)).alias("_NROWS"))
    with_n = attach_one_row(numbered, n)
    b = F.floor(F.col("_NROWS") / (k + 1))
    fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("FOLD")
    exploded = with_n.select("*", fold)
    start = F.col("_NROWS") - (F.lit(k) - F.col("FOLD")) * b
    end = F.col("_NROWS") - (F.lit(k) - F.col("FOLD") - 1) * b - 1
    role = F.when((F.col("_TPOS") >= start) & (F.col("_TPOS") <= end), "test").when(F.col("_TPOS") < start, "train")
    return (
        exploded.withColumn("ROLE", role)
        .where(F.col("ROLE").isNotNull())
        .withColumn("FOLD", F.col("FOLD").cast("int"))
        .drop("_ALL", "_TPOS", "_NROWS")
    )


def encode_categoricals(split: DataFrame) -> DataFrame:
    """Team and season codes as offsets from the least training values.

    ``split`` holds ``SPLIT``; the offsets are fitted on ``TRAIN`` rows only
    and applied to every row, so serving uses the same encoding.
    """
    fitted = split.where(F.col("SPLIT") == "TRAIN").agg(
        F.min("HOME_TEAM_ID").alias("MIN_TEAM"), F.min("SEASON").alias("MIN_SEASON")
    )
    return apply_encoding(split, fitted)


def apply_encoding(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    out = attach_one_row(rows, fitted)
    return out.select(
        *rows.columns,
        (F.col("HOME_TEAM_ID") - F.col("MIN_TEAM")).cast("long").alias("HOME_CODE"),
        (F.col("VISITOR_TEAM_ID") - F.col("MIN_TEAM")).cast("long").alias("VISITOR_CODE"),
        (F.col("SEASON") - F.col("MIN_SEASON")).cast("int").alias("SEASON_CODE"),
    )
