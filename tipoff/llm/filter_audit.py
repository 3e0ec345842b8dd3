"""What each quality filter removes, and what it would remove anyway.

Five filters run over every document: short texts (A), repeated words (B),
many capitals (C), symbols (D) and copies of another document (E). Which of
them a document fails doesn't depend on their order, so each order's losses
follow from the number of documents per set of failed filters. The texts are
read once, by the transducer of ``transducer``, and no later stage sees them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.text import table
from tipoff.llm.transducer import count_texts

FILTERS = "ABCDE"
#: Bits of the failed filters.
BIT = {name: 1 << i for i, name in enumerate(FILTERS)}
COPY = BIT["E"]
FIGURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def failed_filters(texts: pa.Array) -> np.ndarray:
    """The bits of the filters A to D that each text fails."""
    n = count_texts(texts)
    fails = {
        "A": n["n_words"] < 200,
        "B": 100 * n["n_distinct"] < 50 * n["n_words"],
        "C": 100 * n["n_capitals"] > 2 * n["n_code_points"],
        "D": n["n_symbols"] > 0,
    }
    return sum(BIT[name] * failed.astype(np.int32) for name, failed in fails.items())


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        digests = [sha256(t.as_py().encode() if t.is_valid else b"").digest() for t in texts]
        columns = [batch.column("doc_id"), batch.column("part"), pa.array(digests, pa.binary()), pa.array(failed_filters(texts), pa.int32())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "digest", "failed"])


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source and set of failed filters: ``part, failed, n, good, toxic``,
    the number of documents and of those labelled good and toxic.

    A document is a copy if another with a smaller id has the same text, in any
    source. Copies are counted per text, source and label before texts meet,
    so a text with very many copies is a few rows. Rows that repeat an id
    aren't copies of each other, and rows without one are never copies.
    """
    read = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.col("text").cast("string"))
    judged = read.mapInArrow(_judge, "doc_id long, part string, digest binary, failed int")
    known = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")
    )
    marks = judged.join(known, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["digest", "part", "failed", "good", "toxic"]
    per_id = marks.groupBy("doc_id", *kind).agg(F.count(F.lit(1)).alias("n"))
    has_id = F.col("doc_id").isNotNull()
    alike = per_id.groupBy(*kind).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(has_id, F.col("n"))), F.lit(0)).alias("with_id"),
        F.min(F.when(has_id, F.struct("doc_id", "n"))).alias("least"),
    )
    first = F.min("least.doc_id").over(Window.partitionBy("digest"))
    originals = F.when(F.col("least.doc_id") == first, F.col("least.n")).otherwise(0)
    copies = alike.withColumn("copies", F.when(F.col("with_id") > 0, F.col("with_id") - originals).otherwise(0))
    split = F.array(
        F.struct(F.col("failed"), (F.col("n") - F.col("copies")).alias("m")),
        F.struct((F.col("failed") + COPY).alias("failed"), F.col("copies").alias("m")),
    )
    return (
        copies.select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed")
        .agg(
            F.sum("m").alias("n"),
            F.sum(F.when(F.col("good"), F.col("m")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("m")).otherwise(0)).alias("toxic"),
        )
    )


def order_table() -> tuple[pd.DataFrame, dict[str, np.ndarray]]:
    """Every order and step, and for each the sets of failed filters (0 to 31)
    that make up its figures, as weights."""
    sets = np.arange(2 ** len(FILTERS))
    sizes = np.array([bin(s).count("1") for s in sets])
    rows, weights = [], {name: [] for name in FIGURES}
    orders = list(permutations(FILTERS))
    for order in orders:
        earlier = 0
        for step, name in enumerate(order, 1):
            fails, gone = sets & BIT[name] > 0, sets & earlier > 0
            rows.append(("".join(order), step))
            weights["kept"].append(~fails & ~gone)
            weights["removed"].append(fails & ~gone)
            weights["redundant"].append(fails & gone)
            weights["unique_fails"].append(sets == BIT[name])
            # Each of a document's failed filters comes first in equally many orders.
            weights["shapley"].append(np.where(fails, len(orders) // np.maximum(sizes, 1), 0))
            earlier |= BIT[name]
    weights["good_lost"] = weights["toxic_lost"] = weights["removed"]
    return pd.DataFrame(rows, columns=["filter_order", "step"]), {k: np.array(v, np.int64) for k, v in weights.items()}


def audit(counts: DataFrame) -> DataFrame:
    """The figures of every source, filter order and step from
    :func:`failure_counts`, zeros included: documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but gone before),
    failing only its filter, labelled good or toxic among the removed, and
    ``shapley``, what its filter removes over all orders together."""
    row = F.struct("failed", "n", "good", "toxic")
    per_part = counts.groupBy("part").agg(F.collect_list(row).alias("sets"))

    def orders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        steps, weights = order_table()
        for batch in batches:
            for part, sets in zip(batch["part"], batch["sets"]):
                n = {name: np.zeros(2 ** len(FILTERS), np.int64) for name in ("n", "good", "toxic")}
                for found in sets:
                    for name in n:
                        n[name][found["failed"]] = found[name]
                of = {"good_lost": n["good"], "toxic_lost": n["toxic"]}
                yield steps.assign(part=part, **{name: weights[name] @ of.get(name, n["n"]) for name in FIGURES})

    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in FIGURES)
    return per_part.mapInPandas(lambda b: (f[["part", "filter_order", "step", *FIGURES]] for f in orders(b)), schema)


def audited_corpus(spark, folder: str) -> DataFrame:
    """The figures of every filter order over the documents of the corpus."""
    return audit(failure_counts(table(spark, folder, "documents"), table(spark, folder, "labels")))
