"""Exact de-duplication of new documents against an immutable snapshot.

The snapshot's digests lie in buckets, each with a static filter. New
documents are first grouped among themselves; their digests then pass the
filter of their bucket. Only digests that the filter may know are joined with
the bucket's exact rows, and texts that share a digest are compared byte by
byte before they count as equal.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.fuse_filter import build, may_contain
from tipoff.llm.text import free_name, table, text_or_empty
from tipoff.session import cut_lineage

#: Different digests per bucket, on average.
BUCKET = 50_000


def digest_rows(docs: DataFrame, is_new: Column) -> DataFrame:
    """``doc_id, digest, is_new`` for each row; null texts count as empty."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.sha2(text_or_empty().cast("binary"), 256)).alias("digest"),
        F.coalesce(is_new, F.lit(True)).alias("is_new"),
    )


def _groups(rows: DataFrame, buckets: int) -> DataFrame:
    """One row per digest with its size and largest id; counted before the
    shuffle, so a text that fills a third of the rows does no harm."""
    prefix = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    grouped = rows.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last_id"))
    return grouped.withColumn("bucket", (prefix % buckets).cast("int"))


def _keys(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(bytes(d[8:16]) for d in digests), "<u8")


def _build_filter(group: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"bucket": [group["bucket"].iloc[0]], "filter": [build(_keys(group["digest"]))]})


def _screen(new: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    known = np.zeros(len(new), bool)
    for f in filters["filter"]:
        known |= may_contain(f, _keys(new["digest"]))
    return new.assign(maybe_known=known)


def snapshot_filters(snapshot: DataFrame) -> DataFrame:
    """``bucket, filter`` for the grouped digests of a snapshot."""
    return snapshot.select("bucket", "digest").groupBy("bucket").applyInPandas(_build_filter, "bucket int, filter binary")


def merge_groups(rows: DataFrame) -> DataFrame:
    """``digest, n, last_id`` over snapshot and new rows of ``digest_rows``."""
    digests = rows.agg(F.approx_count_distinct("digest")).first()[0]
    buckets = max(1, -(-digests // BUCKET))
    snapshot = cut_lineage(_groups(rows.where("not is_new"), buckets))
    new = _groups(rows.where("is_new"), buckets)
    schema = "digest binary, n long, last_id long, bucket int, maybe_known boolean"
    screened = cut_lineage(new.groupBy("bucket").cogroup(snapshot_filters(snapshot).groupBy("bucket")).applyInPandas(_screen, schema))

    stored = snapshot.select("bucket", "digest", F.col("n").alias("old_n"), F.col("last_id").alias("old_id"))
    positive = cut_lineage(screened.where("maybe_known").join(stored, ["bucket", "digest"], "left"))
    total = (F.col("n") + F.coalesce("old_n", F.lit(0))).alias("n")
    merged = positive.select("digest", total, F.greatest("last_id", "old_id").alias("last_id"))
    fresh = screened.where("not maybe_known").select("digest", "n", "last_id")
    met = positive.where("old_n is not null").select("digest")
    untouched = snapshot.join(met, "digest", "left_anti").select("digest", "n", "last_id")
    return untouched.union(fresh).union(merged)


def check_bytes(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """``groups``, after comparing the texts of each digest byte by byte. Fails
    if two differ. Copies are merged before the shuffle, so that a text that
    fills a third of the rows leaves each task once."""
    digest = F.unhex(F.sha2(text_or_empty().cast("binary"), 256)).alias("digest")
    texts = docs.select(digest, text_or_empty().alias("text")).groupBy("digest").agg(F.collect_set("text").alias("texts"))
    clash = texts.where(F.size("texts") > 1).count()
    if clash:
        raise ValueError(f"{clash} digests stand for more than one text")
    return groups


def duplicate_groups(docs: DataFrame, is_new: Column) -> DataFrame:
    """``doc_id, digest, keep_id, group_size`` for every row of ``docs``.

    ``is_new`` tells the new rows from those of the snapshot (null: new). Of
    equal texts, the row with the largest id stays, wherever it came from.
    Null ids stay only if their group has no other.
    """
    rows = cut_lineage(digest_rows(docs, is_new))
    groups = check_bytes(docs, cut_lineage(merge_groups(rows)))
    joined = rows.join(groups, "digest")
    return joined.select("doc_id", "digest", F.col("last_id").alias("keep_id"), F.col("n").alias("group_size"))


def drop_exact_duplicates(docs: DataFrame, is_new: Column) -> DataFrame:
    """``docs`` with one row of each different text, the one with the largest
    id, and all columns. Of rows that also share the id, any one stays."""
    groups = duplicate_groups(docs, is_new).select("digest", "keep_id").distinct()
    digest, keep = free_name(docs, "text_digest"), free_name(docs, "keep_id")
    keyed = docs.withColumn(digest, F.unhex(F.sha2(text_or_empty().cast("binary"), 256)))
    kept = keyed.join(groups.toDF(digest, keep), digest).where(F.col("doc_id").cast("long").eqNullSafe(F.col(keep)))
    return kept.dropDuplicates([digest]).drop(digest, keep)


def later_quarter() -> Column:
    """The rows that stand for newly arrived documents: one id in four."""
    return F.pmod(F.col("doc_id"), F.lit(4)) == 3


def exact_duplicates(spark, folder: str) -> DataFrame:
    """Which row of each group of equal texts stays. One document in four is
    taken as new, the others as the snapshot it is checked against."""
    groups = duplicate_groups(table(spark, folder, "documents"), later_quarter())
    return groups.select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
