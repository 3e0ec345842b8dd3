"""Periodic runs, compression scores and the filter audit against brute force and held-out rows."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tipoff.llm import compression, filter_audit, periodic, transducer
from tipoff.llm.suffix_tree import Extensions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def all_runs(words):
    """Runs found by comparing the text with itself at every distance."""
    found = []
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            length = i + p - start
            smaller = any(s <= start and start + length <= s + n and q < p for s, n, q in found)
            if length >= max(24, 3 * p) and not smaller:
                found.append((start, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repetitive(rng):
    """Made-up words with many repeated stretches, some within others."""
    words = []
    while len(words) < rng.choice([0, 20, 60, 150]):
        unit = [f"w{rng.randrange(3)}" for _ in range(rng.randint(1, 10))]
        words += unit * rng.randint(1, 9) + unit[: rng.randint(0, 9)]
        words += [f"x{rng.randrange(40)}" for _ in range(rng.randint(0, 5))]
    return words


def test_suffixes_agree_as_far_as_compared_symbol_by_symbol():
    rng = random.Random(2)
    for _ in range(40):
        s = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(2, 40))]
        pairs = [(i, j) for i in range(len(s)) for j in range(len(s)) if i != j]
        common = lambda i, j: next((k for k in range(len(s)) if i + k >= len(s) or j + k >= len(s) or s[i + k] != s[j + k]), len(s))
        got = Extensions(s).agree(*np.array(pairs).T)
        assert got.tolist() == [common(i, j) for i, j in pairs]


def test_runs_equal_brute_force():
    rng = random.Random(4)
    for _ in range(400):
        words = repetitive(rng)
        assert periodic.find_runs(periodic.word_numbers([w.encode() for w in words])) == all_runs(words)


def test_runs_of_odd_and_long_texts(spark, documents):
    long = "start " + "a b c " * 20_000 + "end"
    rows = documents.unionByName(spark.createDataFrame([(20, long, "en", "a")], documents.schema)).withColumn("Periodic", F.lit(1))
    got = periodic.with_runs(rows)
    assert got.count() == rows.count()
    name = got.columns[-1]
    found = {r["doc_id"]: r[name] for r in got.collect()}
    assert [tuple(r) for r in found[20]["runs"]] == [(1, 60_000, 3)] and found[20]["collapsed"] == "start a b c end"
    assert tuple(found[9]["strongest"]) == (0, 3000, 1) and found[9]["collapsed"] == "x"
    assert all(found[i]["runs"] == [] and found[i]["strongest"] is None for i in (1, 4, 5, 6))
    assert periodic.with_runs(documents.limit(0)).count() == 0


def test_transducer_counts_equal_brute_force(monkeypatch):
    rng = random.Random(1)
    texts = [None, "", " ", "x" * 500 + " " + "x" * 500 + " " + "x" * 499 + "y"]
    texts += ["".join(rng.choice("ab A#é\n\x1f中 \xa0𝒳") for _ in range(rng.choice([1, 9, 50, 900]))) for _ in range(200)]

    def counts(text):
        words = WORD.findall(text or "")
        patterns = (r"[A-Z]", r"[#$%&*|]")
        return (len(words), len(set(words)), *(len(re.findall(p, text or "")) for p in patterns), len(text or ""))

    for group in (1, 1000, 4_000_000):
        monkeypatch.setattr(transducer, "GROUP", group)
        for array, wanted in ((pa.array(texts), texts), (pa.array(texts)[5:50], texts[5:50]), (pa.array([], pa.string()), [])):
            got = transducer.count_texts(array)
            assert list(zip(*(v.tolist() for v in got.values()))) == [counts(t) for t in wanted]


def test_equal_hashes_of_different_words_are_told_apart(monkeypatch):
    monkeypatch.setattr(transducer.Words, "hashes", lambda self: np.zeros(len(self.start), np.uint64))
    got = transducer.count_texts(pa.array(["a b a c", "a", "b b"]))
    assert got["n_distinct"].tolist() == [3, 1, 1]


def audit_by_hand(docs, labels):
    """Every order applied to every document in turn."""
    texts = [(i, t or "", s or "") for i, t, s in docs]
    tests = {
        "A": lambda i, t: len(WORD.findall(t)) < 200,
        "B": lambda i, t: 2 * len(set(WORD.findall(t))) < len(WORD.findall(t)),
        "C": lambda i, t: 100 * len(re.findall("[A-Z]", t)) > 2 * len(t),
        "D": lambda i, t: bool(re.search(r"[#$%&*|]", t)),
        "E": lambda i, t: i is not None and any(j is not None and j < i and u == t for j, u, _ in texts),
    }
    out, over_all = {}, Counter()
    for i, t, s in texts:
        fails = {name for name, test in tests.items() if test(i, t)}
        good, toxic = labels.get(i, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, name in enumerate(order, 1):
                row = out.setdefault((s, "".join(order), step), Counter())
                if name in fails:
                    row["redundant" if gone else "removed"] += 1
                    row["unique_fails"] += fails == {name}
                    if not gone:
                        row["good_lost"] += good
                        row["toxic_lost"] += toxic
                        over_all[s, name] += 1
                    gone = True
                row["kept"] += not gone
    for (s, order, step), row in out.items():
        row["shapley"] = over_all[s, order[step - 1]]
    return out


def test_audit_equals_every_order_applied_in_turn(spark):
    rich = " ".join(f"word{i}" for i in range(210))
    texts = [rich, rich, rich + " #", "SHORT", None, "", rich.upper(), "a " * 300, "a " * 300, rich]
    rows = [(i, t, None if i % 4 == 3 else f"s{i % 2}") for i, t in enumerate(texts)] + [(9, rich, "s1"), (None, rich, "s0"), (None, rich, "s0")]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 8: (1, 0), 9: (1, 0)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    marks = spark.createDataFrame([(i, g, t) for i, (g, t) in labels.items()] + [(0, 1, 0), (77, 1, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failure_counts(docs, marks)).collect()
    wanted = audit_by_hand(rows, labels)
    assert len(got) == len(wanted)
    for r in got:
        assert [r[f] for f in filter_audit.FIGURES] == [wanted[r["part"], r["filter_order"], r["step"]][f] for f in filter_audit.FIGURES]
    assert filter_audit.audit(filter_audit.failure_counts(docs.limit(0), marks.limit(0))).count() == 0


def prose(rng, good):
    """Made-up text: plain words if good, shouted ones with signs if not."""
    words = ["".join(rng.choice("aeioubdgklmnrst") for _ in range(rng.randint(2, 8))) for _ in range(120)]
    return " ".join(words) if good else " ".join(f"{w.upper()}{rng.choice(['!!', '&&&', '***'])}" for w in words)


def test_compression_tells_held_out_texts_apart(spark):
    rng = random.Random(6)
    rows = [(i, prose(rng, i % 3 > 0), i % 3 > 0) for i in range(240)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(g)) for i, _, g in rows], "doc_id long, quality int")
    trained = compression.train(docs, labels)
    held = docs.where(compression.third_of(F.col("doc_id")) == 1)
    kept = {r["doc_id"] for r in compression.keep_good(held, trained).collect()}
    wrong = [r["doc_id"] for r in held.collect() if (r["doc_id"] in kept) != rows[r["doc_id"]][2]]
    assert len(wrong) <= 1


def test_compression_scores_odd_rows(spark, documents):
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    trained = compression.train(documents, labels)
    assert trained is None
    scores = documents.select("doc_id", compression.quality_score(F.coalesce("text", F.lit("")), trained).alias("s")).collect()
    assert {r["s"] for r in scores if r["doc_id"] in (4, 5)} == {0.0} and {r["s"] for r in scores if r["doc_id"] in (1, 9)} == {0.5}
    clashing = documents.withColumn("Quality_Score", F.lit(1))
    assert compression.keep_good(clashing, trained).columns == clashing.columns
    assert compression.keep_good(documents.limit(0), trained).count() == 0
