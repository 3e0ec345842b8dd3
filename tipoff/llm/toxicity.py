"""Toxicity scores from a weighted lexicon matched by an automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become the plain letter, and everything
between words becomes one space. Lexicon entries are word beginnings with a
weight. Hits inside an exception phrase do not count. The sum of the weights,
relative to the text's length, gives the score.

The lexicon is learned from labelled documents, so it covers whatever
languages they are in.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import free_name, table, text_or_empty

#: At most this many labelled documents are read to learn the lexicon, and to
#: set the threshold; which ones is a matter of their ids' hashes.
LEARNED_FROM = 12_000
THRESHOLD_FROM = 4_000
#: Word beginnings that are looked at, the most frequent in toxic texts first.
CANDIDATES = 5_000
SHORTEST, LONGEST = 3, 8
#: Toxic documents that must have an entry, and how much more often than in
#: clean documents it must occur there.
LEAST_SUPPORT = 3
LEAST_RATIO = 3

# Letters of other scripts that look like Latin ones, digits and signs used as letters.
LOOK_ALIKES = dict(zip("авекморстухіјѕԁһӏαβεικνορτυχ", "abekmopctyxijsdhlabeiknoptux"))
SUBSTITUTES = dict(zip("01345789@$", "oieastbgas"))


class _Folding(dict):
    """Character map for ``str.translate`` that fills itself."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            char = chr(code - 0xFEE0)
        char = char.lower()
        char = SUBSTITUTES.get(char, LOOK_ALIKES.get(char, char))
        self[code] = char if char.isalpha() else " "
        return self[code]


_folding = _Folding()


def fold(text: str) -> str:
    """Folded words of ``text`` between single spaces, with one at each end."""
    return f" {' '.join(text.translate(_folding).split())} "


@dataclass
class Lexicon:
    """Weights of word beginnings, phrases that are harmless, and the weight
    relative to length from which a text counts as toxic."""

    weights: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    threshold: float = 1.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(f" {stem}", (len(stem) + 1, weight))
        for phrase in self.exceptions:
            folded = fold(phrase)
            found.add_word(folded, (len(folded), None))
        if not len(found):
            return None
        found.make_automaton()
        return found


def relative_weight(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Weight of all hits outside exceptions, by the logarithm of the length."""
    if automaton is None:
        return 0.0
    folded = fold(text)
    hits = [(end + 1 - n, end + 1, w) for end, (n, w) in automaton.iter(folded)]
    if not hits:
        return 0.0
    harmless = [(a, b) for a, b, w in hits if w is None]
    total = sum(w for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in harmless))
    return total / math.log2(2 + folded.count(" "))


def _weigher(lexicon: Lexicon):
    @F.pandas_udf("double")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series([relative_weight(t or "", automaton) for t in texts], dtype="float64")

    return weigh


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """A score from 0 (no hits, as in empty texts) to 1, 0.5 at the threshold."""
    weight = _weigher(lexicon)(text)
    return weight / (weight + lexicon.threshold)


def fold_of(doc_id: Column) -> Column:
    """One of five folds by id; fold 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def _labelled(docs: DataFrame, labels: DataFrame, folds: list[int], most: int) -> DataFrame:
    """``text, toxic`` of at most ``most`` labelled documents of ``folds``."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.where(fold_of(F.col("doc_id")).isin(folds)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = chosen.select(F.col("doc_id").alias("labelled_id"), "toxic")
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "toxic")


def _count_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents with each word beginning, and with each whole word, which
    ends in a space."""
    for batch in batches:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(fold(text).split())
            stems = {w[:n] for w in words for n in range(SHORTEST, min(LONGEST, len(w)) + 1)}
            counts[int(toxic > 0)].update(stems | {f"{w} " for w in words})
        for toxic, found in counts.items():
            yield pd.DataFrame({"stem": list(found), "toxic": toxic, "n": list(found.values())})


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """The lexicon of ``labels`` (``doc_id, toxic``) over the texts of ``docs``.

    Entries are learned from folds 1 to 3, the threshold from fold 4. Words
    that begin like an entry but are usual in clean documents become
    exceptions, next to the given phrases. Without toxic labels the lexicon
    is empty, and every score 0.
    """
    stems = _labelled(docs, labels, [1, 2, 3], LEARNED_FROM).mapInPandas(_count_stems, "stem string, toxic int, n long")
    counts = stems.groupBy("stem").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("bad"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("good"),
    ).persist()
    pure = (F.col("bad") >= LEAST_SUPPORT) & (F.col("bad") >= LEAST_RATIO * F.col("good"))
    rows = counts.where(pure).orderBy(F.desc("bad"), "stem").limit(CANDIDATES).collect()
    weights = _choose({r["stem"]: (r["bad"], r["good"]) for r in rows})
    begins = F.lit(False)
    if weights:
        begins = F.substring("stem", 1, LONGEST).isNotNull() & F.arrays_overlap(
            F.array(*[F.substring("stem", 1, n) for n in range(SHORTEST, LONGEST + 1)]), F.array(*[F.lit(w) for w in weights])
        )
    usual = counts.where(F.col("stem").endswith(" ") & begins & (F.col("good") >= 2) & (F.col("good") > F.col("bad")))
    harmless = [r["stem"] for r in usual.orderBy(F.desc("good"), "stem").limit(CANDIDATES).collect()]
    counts.unpersist()

    lexicon = Lexicon(weights, [*exceptions, *harmless])
    held = _labelled(docs, labels, [4], THRESHOLD_FROM).select(_weigher(lexicon)("text").alias("weight"), "toxic").collect()
    lexicon.threshold = best_threshold([(r["weight"], r["toxic"] > 0) for r in held])
    return lexicon


def _choose(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """Of entries that begin alike, the one that sets most toxic documents
    apart, with its weight."""
    chosen: dict[str, float] = {}
    begun: set[str] = set()
    value = lambda s: (counts[s][1] - counts[s][0], len(s), s)
    for stem in sorted(counts, key=value):
        beginnings = {stem[:n] for n in range(1, len(stem) + 1)}
        if stem in begun or any(b in chosen for b in beginnings):
            continue
        bad, good = counts[stem]
        chosen[stem] = math.log((bad + 0.5) / (good + 0.5))
        begun |= beginnings
    return chosen


def best_threshold(scored: list[tuple[float, bool]]) -> float:
    """The weight that separates toxic from clean rows with the fewest errors;
    of equally good ones, the middle of the widest gap."""
    values = sorted({0.0, *(w for w, _ in scored)})
    bad, good = Counter(w for w, t in scored if t), Counter(w for w, t in scored if not t)
    errors, best = sum(good.values()), (math.inf, 0.0, 1.0)
    for low, high in zip(values, values[1:]):
        errors += bad[low] - good[low]
        best = min(best, (errors, low - high, (low + high) / 2))
    return best[2]


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``docs`` with a score below 0.5, with all their columns."""
    score = free_name(docs, "toxicity")
    return docs.withColumn(score, toxicity_score(text_or_empty(), lexicon)).where(F.col(score) < 0.5).drop(score)


def scored_corpus(spark, folder: str) -> DataFrame:
    """The toxicity score of each document of the corpus."""
    docs = table(spark, folder, "documents")
    lexicon = learn_lexicon(docs, table(spark, folder, "labels"))
    scored = docs.select(
        "doc_id", (fold_of(F.coalesce("doc_id", F.lit(0))) == 0).alias("held_out"), toxicity_score(text_or_empty(), lexicon).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
