"""Expressions over text that several corpus operators share.

A word is a maximal run of characters other than the space and the control
characters tab to carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\f\r"


def table(spark, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def word_count(text: Column) -> Column:
    """Number of words without keeping them: a text has one word more than it
    has runs of white space between words."""
    parts = F.size(F.split(text, SPACE))
    edges = text.rlike(r"^[\x20\x09-\x0D]").cast("int") + text.rlike(r"[\x20\x09-\x0D]\z").cast("int")
    blank = ~text.rlike(r"[^\x20\x09-\x0D]")
    return F.when(blank, F.lit(0)).otherwise(parts - edges).cast("long")


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often
    ``body`` refers to it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def free_name(df: DataFrame, base: str) -> str:
    """A column name that ``df`` does not use in any letter case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base
