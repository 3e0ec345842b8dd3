"""From raw documents to token ids: the corpus pipeline.

Each stage takes the documents that the one before kept, and is written as a
table before the next one starts, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.llm.exact_dedup import drop_exact_duplicates, later_quarter
from tipoff.llm.mixing import mix_documents
from tipoff.llm.near_dedup import drop_near_duplicates
from tipoff.llm.sentencepiece_bpe import encode_documents
from tipoff.llm.text import table
from tipoff.llm.toxicity import drop_toxic, learn_lexicon
from tipoff.session import cut_lineage


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the lexicon learned from the labels rejects."""
    return drop_toxic(docs, learn_lexicon(docs, table(spark, folder, "labels")))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return drop_exact_duplicates(docs, later_quarter())


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares most of its passages."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each document."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("token ids", encoded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = cut_lineage(stage(spark, docs, folder))
    return STAGES[-1][1](spark, docs, folder)
