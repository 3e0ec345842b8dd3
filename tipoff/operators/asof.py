"""As-of joins: for each row, the latest row of another table before it.

Both sides are merged into one series per key and numbered in order; the
number of right rows before a left row says which right row is the latest,
so the match is an equi-join on (key, number). Numbering runs in the bounded
blocks of ``sequence``, and no task needs a whole key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.operators.sequence import BLK, number_rows, running
from tipoff.session import cut_lineage


def latest_before(
    left: DataFrame, right: DataFrame, keys: Sequence[str], order: Sequence[str], block: int | None = None
) -> DataFrame:
    """``left`` with the columns of the latest ``right`` row of the same
    ``keys`` whose ``order`` is strictly less; null where there is none.

    Both sides hold ``keys`` and ``order``; no other names may be shared.
    ``right`` must hold an order value once per key. Left rows with a null key
    or order match nothing.
    """
    keys, order = list(keys), list(order)
    known = " and ".join(f"`{c}` is not null" for c in [*keys, *order])
    payload = [c for c in right.columns if c not in [*keys, *order]]
    asked = left.where(known).select(*keys, *order).distinct().withColumn("_RIGHT", F.lit(0))
    given = right.where(known).withColumn("_RIGHT", F.lit(1))
    events = asked.unionByName(given, allowMissingColumns=True)
    # At equal order the left row comes first, so its own moment never counts.
    numbered = number_rows(events, keys, [*order, "_RIGHT"], order[0], pos="_AT")
    counted = running(numbered, keys, sums={"_SEEN": F.col("_RIGHT")}, pos="_AT", block=block).drop("_AT", BLK)
    counted = cut_lineage(counted)
    found = counted.where("_RIGHT = 0").select(*keys, *order, "_SEEN").join(
        counted.where("_RIGHT = 1").select(*keys, "_SEEN", *payload), [*keys, "_SEEN"]
    )
    return left.join(found.drop("_SEEN"), [*keys, *order], "left")
