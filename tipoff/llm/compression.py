"""Quality scores from how well a text compresses.

Two zstandard dictionaries are trained, one on good and one on bad labelled
documents. A text is cut into short blocks, so that the dictionaries matter
throughout, and every block is compressed with each. A text like the good
ones gets smaller with the good dictionary. The difference of the two sizes,
relative to their sum, is turned into a probability by a logistic curve. Its
second input is how small the text gets at all: endless repetition compresses
to nothing with either dictionary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import free_name, table, text_or_empty
from tipoff.operators.util import union_all

#: At most about this many labelled documents are read for the dictionaries,
#: and as many again for the curve; which ones is a matter of their ids' hashes.
LEARNED_FROM = 4_000
#: Bytes of a block, of a dictionary, and of the blocks that it is trained on.
BLOCK = 256
DICTIONARY = 32_768
TRAINED_ON = 4_000_000
#: zstandard needs some blocks before it can train a dictionary.
LEAST_BLOCKS = 16


class Compressors(NamedTuple):
    """The trained dictionaries and the curve: its constant and its factors of
    the size difference and of the logarithm of the compression ratio."""

    good: bytes
    bad: bytes
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)


def blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[i : i + BLOCK] for i in range(0, len(data), BLOCK)]


def measure(text: str, good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> tuple[float, float]:
    """How much smaller ``text`` gets with the good dictionary than with the bad
    one, relative to both, and the logarithm of its mean compression ratio;
    zeros for an empty text."""
    parts = blocks(text)
    if not parts:
        return 0.0, 0.0
    with_good = sum(len(good.compress(p)) for p in parts)
    with_bad = sum(len(bad.compress(p)) for p in parts)
    whole = with_good + with_bad
    return (with_bad - with_good) / whole, math.log(whole / 2 / sum(map(len, parts)))


def _measurer(trained: Compressors):
    @F.pandas_udf("difference double, ratio double")
    def sizes(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair = [
            zstandard.ZstdCompressor(
                dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_checksum=False, write_dict_id=False
            )
            for d in (trained.good, trained.bad)
        ]
        for texts in batches:
            yield pd.DataFrame([measure(t, *pair) for t in texts], columns=["difference", "ratio"], dtype="float64")

    return sizes


def third_of(doc_id: Column) -> Column:
    """One of three parts by id: dictionaries are trained on part 0, the curve
    on part 2, and part 1 is never learned from."""
    return F.crc32(F.coalesce(doc_id, F.lit(0)).cast("string").cast("binary")) % 3


def _labelled(docs: DataFrame, labels: DataFrame, part: int, most: int, kinds: tuple[str, ...]) -> DataFrame:
    """``text, good`` of at most ``most`` labelled documents in ``part`` for each of the conditions ``kinds``."""
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    known = known.where(third_of(F.col("doc_id")) == part)
    chosen = union_all([known.where(kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for kind in kinds])
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), "quality")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", (F.col("quality") == 1).alias("good"))


def _sample_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for text, good in zip(batch["text"], batch["good"]):
            yield pd.DataFrame({"good": good, "block": blocks(text)})


def train(docs: DataFrame, labels: DataFrame) -> Compressors | None:
    """Dictionaries and curve learned from ``labels`` (``doc_id, quality``) over
    the texts of ``docs``; None if good or bad texts are too few to learn from."""
    found = _labelled(docs, labels, 0, LEARNED_FROM // 2, ("quality = 1", "quality <> 1")).mapInPandas(_sample_blocks, "good boolean, block binary")
    most = TRAINED_ON // BLOCK
    samples = []
    for good in (True, False):
        rows = found.where(F.col("good") == good).select("block").distinct().orderBy(F.xxhash64("block"), "block").limit(most).collect()
        samples.append([bytes(r["block"]) for r in rows])
    # Equally much of both, so that neither dictionary knows more.
    even = min(map(len, samples))
    if even < LEAST_BLOCKS:
        return None
    size = min(DICTIONARY, even * BLOCK // 2)
    good, bad = (zstandard.train_dictionary(size, s[:even], k=64, d=8).as_bytes() for s in samples)
    trained = Compressors(good, bad)

    # Good and bad as often as they are, so that 0.5 means what it says.
    held = _labelled(docs, labels, 2, LEARNED_FROM, ("true",)).where("text <> ''")
    points = held.select(_measurer(trained)("text").alias("size"), F.col("good").cast("double").alias("good"))
    points = points.select("size.*", "good").persist()
    if points.select("good").distinct().count() < 2:
        points.unpersist()
        return None
    inputs = VectorAssembler(inputCols=["difference", "ratio"], outputCol="inputs")
    fitted = LogisticRegression(featuresCol="inputs", labelCol="good", regParam=1e-3).fit(inputs.transform(points))
    points.unpersist()
    return trained._replace(curve=(float(fitted.intercept), *map(float, fitted.coefficients)))


def quality_score(text: Column, trained: Compressors | None) -> Column:
    """The probability that ``text`` is good. Empty texts get 0, as nothing can
    be learned from them; without a trained model other texts get 0.5."""
    known = F.lit(0.5)
    if trained is not None:
        constant, difference, ratio = trained.curve
        size = _measurer(trained)(text)
        known = 1 / (1 + F.exp(-(constant + difference * size["difference"] + ratio * size["ratio"])))
    return F.when(text == "", F.lit(0.0)).otherwise(known)


def keep_good(docs: DataFrame, trained: Compressors | None) -> DataFrame:
    """The rows of ``docs`` (``text`` and any others) with a score of 0.5 or
    more, repeated rows and all columns included."""
    score = free_name(docs, "quality_score")
    return docs.withColumn(score, quality_score(text_or_empty(), trained)).where(F.col(score) >= 0.5).drop(score)


def scored_by_compression(spark, folder: str) -> DataFrame:
    """The quality score of each document of the corpus; null texts count as empty."""
    docs = table(spark, folder, "documents")
    trained = train(docs, table(spark, folder, "labels"))
    scored = docs.select("doc_id", (third_of(F.col("doc_id")) == 1).alias("held_out"), quality_score(text_or_empty(), trained).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
