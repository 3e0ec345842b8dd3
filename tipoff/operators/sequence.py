"""Ordered per-key series without a whole key in one task.

A plain ``Window.partitionBy(team)`` sends every row of a team to one task.
One team, such as a touring side that plays every league, can hold a large
share of all rows, so the operators here split each key's series into
bounded blocks:

* :func:`number_rows` gives each row its 0-based position in its key's
  order.  Rows are counted per (key, bucket) where the bucket is a coarse
  column that follows the order (the game date, cut further by ranges of game
  ids); a small window over those counts gives each bucket's offset, and
  ``row_number`` within the bucket adds the rest.
* :func:`with_history` tags rows with a block of ``BLOCK`` positions and
  copies the last ``depth`` rows of each block into the next one, so any
  window looking at most ``depth`` rows back can run per (key, block).
* :func:`running` computes inclusive running sums and maxima per key: block
  totals are carried across blocks by a window over the (small) table of
  block totals, then combined with a running window inside each block.

Keys must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per block, and game ids per bucket: bounds the rows one task sorts for a
# window. Functions use it where their ``block`` is not given.
BLOCK = 4096

POS = "POS"
BLK = "_BLK"
OWN = "_OWN"
_IDS = "_IDS"


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: str,
    pos: str = POS,
    ids: str | None = None,
    until: str | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``pos``, the 0-based position of each row within its key by ``order``.

    ``bucket`` must not decrease along ``order`` (the leading order column is
    the usual choice); a bucket of one key is numbered by one task. ``ids``
    names the whole-number column that follows ``bucket`` in ``order``. Buckets
    are then cut every ``BLOCK`` ids, so a team with thousands of games on one
    day is numbered by several tasks. ``until`` names a column to add: the
    ``bucket`` of the key's next row, null for its last row. With ``counted``,
    ``pos`` is the number of earlier rows for which it is true.
    """
    keys, buckets = list(keys), [bucket]
    if ids is not None:
        # Null ids come first, as in the order itself.
        df = df.withColumn(_IDS, F.coalesce(F.floor(F.col(ids) / BLOCK), F.lit(-(2**62))))
        buckets.append(_IDS)
    size = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    counts = df.groupBy(*keys, *buckets).agg(size.alias("_N"))
    before = Window.partitionBy(*keys).orderBy(*buckets).rowsBetween(Window.unboundedPreceding, -1)
    following = F.lead(bucket).over(Window.partitionBy(*keys).orderBy(*buckets))
    offsets = counts.select(
        *keys,
        *buckets,
        F.coalesce(F.sum("_N").over(before), F.lit(0)).alias("_BASE"),
        *([F.struct("_N", following.alias("_NEXT")).alias("_END")] if until else []),
    )
    within = Window.partitionBy(*keys, *buckets).orderBy(*order)
    upto = F.row_number().over(within)
    if counted is not None:
        upto = F.count_if(counted).over(within.rowsBetween(Window.unboundedPreceding, -1)) + 1
    numbered = df.join(offsets, on=[*keys, *buckets], how="inner").withColumn("_ROW", upto)
    if until:
        last = F.col("_ROW") == F.col("_END._N")
        numbered = numbered.withColumn(until, F.when(last, F.col("_END._NEXT")).otherwise(F.col(bucket)))
    return numbered.withColumn(pos, (F.col("_BASE") + F.col("_ROW") - 1).cast("long")).drop("_BASE", "_ROW", "_END", _IDS)


def with_history(df: DataFrame, pos: str = POS, depth: int = 1, block: int | None = None) -> DataFrame:
    """Tag rows with block ``_BLK``; the last ``depth`` rows of every block are
    copied into the next block with ``_OWN`` false.

    Windows over ``partitionBy(*keys, _BLK).orderBy(pos)`` then see the
    ``depth`` rows before each block's first row; keep ``_OWN`` rows after.
    """
    block = block or BLOCK
    if depth >= block:
        raise ValueError("depth must be smaller than the block size")
    b = F.floor(F.col(pos) / block)
    tail = (F.col(pos) % block) >= block - depth
    copies = F.when(tail, F.array(b, b + 1)).otherwise(F.array(b))
    return df.withColumn(BLK, F.explode(copies)).withColumn(OWN, F.col(BLK) == b)


def block_window(keys: Sequence[str], pos: str = POS):
    return Window.partitionBy(*keys, BLK).orderBy(pos)


def look_back(
    df: DataFrame,
    keys: Sequence[str],
    depth: int,
    build: Callable[[Window], list[Column]],
    pos: str = POS,
    block: int | None = None,
) -> DataFrame:
    """Add the columns ``build(window)`` returns, where ``window`` orders each
    key's rows by ``pos`` and may look back at most ``depth`` rows.

    The result keeps the input rows once, with ``_BLK`` (the row's block) added.
    """
    tagged = with_history(df, pos, depth, block)
    w = block_window(keys, pos)
    return tagged.select("*", *build(w)).where(F.col(OWN)).drop(OWN)


def running(
    df: DataFrame,
    keys: Sequence[str],
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    pos: str = POS,
    block: int | None = None,
) -> DataFrame:
    """Add inclusive running sums and maxima per key in ``pos`` order.

    ``sums`` and ``maxes`` map output names to the column to accumulate;
    nulls are skipped, and a running sum over nothing but nulls is 0.
    """
    sums, maxes, block = sums or {}, maxes or {}, block or BLOCK
    keys = list(keys)
    base = df if BLK in df.columns else df.withColumn(BLK, F.floor(F.col(pos) / block))
    parts = [F.sum(c).alias(f"_S_{n}") for n, c in sums.items()]
    parts += [F.max(c).alias(f"_M_{n}") for n, c in maxes.items()]
    totals = base.groupBy(*keys, BLK).agg(*parts)
    before = Window.partitionBy(*keys).orderBy(BLK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(
        *keys,
        BLK,
        *[F.sum(f"_S_{n}").over(before).alias(f"_CS_{n}") for n in sums],
        *[F.max(f"_M_{n}").over(before).alias(f"_CM_{n}") for n in maxes],
    )
    inside = Window.partitionBy(*keys, BLK).orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    # Nothing is carried into a first block, and later blocks are few: one per
    # ``block`` rows at most. So the rows stay where they are.
    joined = base.join(F.broadcast(carry.where(F.col(BLK) > 0)), on=[*keys, BLK], how="left")
    out = [
        (F.coalesce(F.col(f"_CS_{n}"), F.lit(0)) + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(n)
        for n, c in sums.items()
    ]
    out += [F.greatest(F.col(f"_CM_{n}"), F.max(c).over(inside)).alias(n) for n, c in maxes.items()]
    drop = [f"_CS_{n}" for n in sums] + [f"_CM_{n}" for n in maxes]
    return joined.select("*", *out).drop(*drop)


def previous_run(x: str, pos: str = POS) -> Callable[[Window], list[Column]]:
    """Window columns for :func:`signed_streak`: the previous value and
    whether the run ending at the previous row starts there."""

    def build(w: Window) -> list[Column]:
        p1 = F.lag(x, 1).over(w)
        p2 = F.lag(x, 2).over(w)
        starts = (F.col(pos) == 1) | ((F.col(pos) > 1) & ~p1.eqNullSafe(p2))
        return [p1.alias(f"_P_{x}"), F.when(starts, F.col(pos)).alias(f"_START_{x}")]

    return build


def signed_streak(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    out: str,
    pos: str = POS,
    block: int | None = None,
) -> DataFrame:
    """Signed length of the run of equal ``x`` values ending at the previous row.

    Positive when that value is 1, negative when 0, and 0 for a key's first
    row or when the previous value is null.  Runs are unbounded, so the run
    start is a running maximum carried across blocks.
    """
    prev = look_back(df, keys, 2, previous_run(x, pos), pos, block)
    scanned = running(prev, keys, maxes={f"_RS_{x}": F.col(f"_START_{x}")}, pos=pos, block=block)
    p1 = F.col(f"_P_{x}")
    length = F.col(pos) - F.col(f"_RS_{x}") + 1
    streak = F.when((F.col(pos) == 0) | p1.isNull(), F.lit(0)).otherwise(
        length * F.when(p1 == 1, 1).otherwise(-1)
    )
    return scanned.withColumn(out, streak.cast("int")).drop(f"_P_{x}", f"_START_{x}", f"_RS_{x}")
