"""Stretches of a text that repeat the same words over and over.

A run is a stretch of words with a period, at least three periods long, that
can't be made longer on either side. Every run contains its period's words in
a rotation that is a Lyndon word, and for the alphabetical order or its
reverse that rotation is the longest Lyndon word from where it starts. So each
position gives one candidate per order, which is extended forwards in the
suffix tree of the words and backwards in that of their reversal.

Runs need words that recur soon, which most texts lack: trees are built only
for stretches in which some ``SCREEN`` words in a row come twice, and every
run lies whole in one of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.suffix_tree import Extensions
from tipoff.llm.text import free_name, text_or_empty

#: A run has at least this many words, and this many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Any run holds this many words in a row twice, one period apart.
SCREEN = 16

RUN = "struct<start: long, length: long, period: long>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    """Equal words get equal numbers, from 0 in order of appearance."""
    seen: dict[bytes, int] = {}
    return np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))


def repetitive_stretches(numbers: np.ndarray) -> list[tuple[int, int]]:
    """Stretches covered by ``SCREEN`` words in a row that come twice within the stretch."""
    if len(numbers) < LEAST_WORDS:
        return []
    grams = np.random.default_rng(7).integers(1, 2**63, numbers.max() + 1, np.uint64)[numbers]
    reach = 1
    while reach < SCREEN:
        factor = np.uint64(0x9E3779B97F4A7C15 + 2 * reach)
        grams = (grams[:-reach] * factor ^ (grams[:-reach] >> np.uint64(31))) + grams[reach:]
        reach *= 2
    order = np.argsort(grams, kind="stable")
    twice = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    if not len(twice):
        return []
    earlier, later = order[twice], order[twice + 1]
    change = np.zeros(len(numbers) + 1, np.int64)
    both = np.union1d(earlier, later)
    change[both] += 1
    change[both + SCREEN] -= 1
    covered = np.concatenate([[False], change.cumsum()[:-1] > 0, [False]])
    starts, ends = np.flatnonzero(covered[1:] & ~covered[:-1]), np.flatnonzero(~covered[1:] & covered[:-1])
    part = np.searchsorted(starts, earlier, "right")
    near = np.unique(part[part == np.searchsorted(starts, later, "right")]) - 1
    return [(int(starts[i]), int(ends[i])) for i in near]


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each position the next one of a lower rank; the last has the lowest."""
    after = [0] * len(rank)
    for i in range(len(rank) - 2, -1, -1):
        j, here = i + 1, rank[i]
        while rank[j] > here:
            j = after[j]
        after[i] = j
    return np.array(after[:-1], np.int64)


def runs_in(numbers: np.ndarray) -> np.ndarray:
    """``start, length, period`` of each run of a stretch."""
    n = len(numbers)
    forwards = Extensions(numbers.tolist())
    reverse_rank = np.empty(n + 1, np.int64)
    reverse_rank[forwards.walk(backwards=True)[0]] = np.arange(n + 1)
    at = np.arange(n)
    found = []
    for rank in (forwards.rank, reverse_rank):
        after = next_smaller(rank.tolist())
        ahead = np.zeros(n, np.int64)
        inner = after < n
        ahead[inner] = forwards.agree(at[inner], after[inner])
        # The first Lyndon root of a run starts within its first period.
        likely = inner & (ahead >= (LEAST_PERIODS - 2) * (after - at) - 1) & (after + ahead - at + after - at >= LEAST_WORDS)
        found.append(np.stack([at[likely], after[likely], ahead[likely]]))
    root, after, ahead = np.concatenate(found, axis=1)
    if not len(root):
        return np.zeros((0, 3), np.int64)
    behind = np.zeros(len(root), np.int64)
    inner = root > 0
    behind[inner] = Extensions(numbers[::-1].tolist()).agree(n - root[inner], n - after[inner])
    period, start = after - root, root - behind
    length = after + ahead - start
    whole = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * period)
    return np.unique(np.stack([start, length, period], axis=1)[whole], axis=0)


def find_runs(numbers: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a text's word numbers as (start, length, period), by start, then period."""
    runs = [(low + s, n, p) for low, high in repetitive_stretches(numbers) for s, n, p in runs_in(numbers[low:high]).tolist()]
    return sorted(runs, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` less those that a run contains after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, repeated in zip(words, change.cumsum()) if not repeated] if runs else words


def _search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            # Bytes are split at the space and at tab to carriage return only.
            words = text.encode().split()
            runs = find_runs(word_numbers(words))
            strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
            rows.append((runs, strongest, b" ".join(without_repeats(words, runs)).decode()))
        yield pd.DataFrame(rows, columns=["runs", "strongest", "collapsed"])


def with_runs(docs: DataFrame, name: str = "periodic") -> DataFrame:
    """``docs`` with a column ``name`` that holds each text's ``runs`` (``start``
    and ``length`` in words, and ``period``), the ``strongest`` of them, which
    has the most periods (the first on ties, null without runs), and the
    ``collapsed`` text, in which each run is left with its first period.

    Null texts count as empty and have no runs. Every row is kept, repeated
    ones too. A text is searched whole, whatever its length.
    """
    search = F.pandas_udf(_search, f"struct<runs: array<{RUN}>, strongest: {RUN}, collapsed: string>")
    # Kept as a step of its own, so that no later expression on the result repeats the search.
    search = search.asNondeterministic()
    return docs.withColumn(free_name(docs, name), search(text_or_empty()))
