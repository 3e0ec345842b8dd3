"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame (a global aggregate) to every row.

    A global aggregate has exactly one row, so it is broadcast; the join is an
    equi-join on a constant key rather than a cartesian product.
    """
    left = df.withColumn("_ONE", F.lit(1))
    right = F.broadcast(one_row.withColumn("_ONE", F.lit(1)))
    return left.join(right, "_ONE", "inner").drop("_ONE")


def union_all(frames: list[DataFrame]) -> DataFrame:
    """Union by column name, filling absent columns with nulls."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
