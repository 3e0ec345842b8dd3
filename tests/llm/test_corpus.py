"""Corpus operators against brute force and exact round trips on small rows."""

import random
import re
from array import array
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tipoff.llm import chat, exact_dedup, extraction, fuse_filter, mixing, near_dedup, quality, sharding, toxicity
from tipoff.llm.components import components
from tipoff.llm.sentencepiece_bpe import MergeEncoder, encode_documents
from tipoff.llm.templates import Template, TemplateError

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_mix_meets_targets_and_repeats_exactly(spark):
    sizes = random.Random(3)
    rows = [(i, "w " * sizes.randint(1, 90), f"s{i % 3}") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.copies_per_document(docs).collect()
    again = mixing.copies_per_document(docs.repartition(7)).collect()
    assert {r["doc_id"]: r["taken"] for r in got} == {r["doc_id"]: r["taken"] for r in again}
    taken = Counter()
    for r in got:
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    for r in got:
        assert abs(taken[r["source"]] - r["target"]) <= 90


def test_mix_keeps_odd_rows_and_empty_tables(documents):
    got = mixing.copies_per_document(documents).collect()
    assert len(got) == documents.count()
    assert all(r["taken"] == 0 for r in got if r["doc_id"] in (4, 5, 6))
    assert mixing.copies_per_document(documents.limit(0)).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(documents):
    got = sharding.assign_shards(documents, shards=4).collect()
    slots = {}
    for r in got:
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert len(got) == documents.count()
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_a_new_shard_moves_few_rows():
    counts = {c: 10 for c in range(sharding.CELLS)}
    place = lambda n: {(c, r): s for c, a, b, s, _ in sharding.place_cells(counts, n) for r in range(a, b)}
    old, new = place(24), place(25)
    assert sum(old[k] != new[k] for k in old) < 0.2 * len(old)


def test_fuse_filter_knows_all_its_keys():
    keys = np.random.default_rng(1).integers(0, 2**63, 5000, dtype=np.uint64)
    for n in (0, 1, 2, 17, 5000):
        built = fuse_filter.build(keys[:n])
        assert fuse_filter.may_contain(built, keys[:n]).all()
        assert fuse_filter.may_contain(built, keys + np.uint64(1)).mean() < 0.02


def test_exact_groups_span_snapshot_and_new_rows(documents):
    got = exact_dedup.duplicate_groups(documents, F.col("doc_id") == 2).collect()
    by_text = {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in got}
    assert len(got) == documents.count()
    assert by_text[1] == by_text[2] == (2, 2)
    assert by_text[4] == by_text[5] == (5, 2)
    assert by_text[9] == (9, 2) and by_text[None] == (None, 1)
    kept = exact_dedup.drop_exact_duplicates(documents, F.col("doc_id") == 2)
    assert kept.columns == documents.columns
    assert kept.count() == 8


def shingles(text, width):
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    r = random.Random(5)
    rows = []
    for i in range(60):
        words = [f"t{r.randrange(400)}" for _ in range(r.randint(1, 120))]
        for _ in range(r.randint(1, 5)):
            copy = [w if r.random() > 0.02 else "new" for w in words]
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, " ")]
    sets, group = [shingles(t, 4) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {x["doc_id"]: (x["n_shingles"], x["component_id"]) for x in near_dedup.near_duplicate_groups(docs, 4).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_components_of_paths_hubs_and_cycles(spark):
    r = random.Random(3)
    path = [(i, i + 1) for i in range(100, 140)]
    r.shuffle(path)
    hub = [(500, i) for i in range(501, 540)] + [(20, 539)]
    cycle = [(60, 61), (62, 61), (62, 60), (60, 60)]
    links = spark.createDataFrame(path + hub + cycle + [(7, 7)] + path[:5], "a long, b long")
    got = {x["node"]: x["component"] for x in components(links).collect()}
    expected = {i: 100 for i in range(100, 141)} | {i: 20 for i in [20, *range(500, 540)]} | {i: 60 for i in (60, 61, 62)}
    assert got == expected
    assert components(links).count() == len(expected)
    assert components(links.limit(0)).count() == 0


def test_one_row_of_each_group_of_near_copies_stays(spark, documents):
    kept = near_dedup.drop_near_duplicates(documents.where("doc_id is not null"))
    assert kept.columns == documents.columns
    # Text 3 differs from 1 and 2 by one word in 60; row 9 is there twice.
    assert sorted(x["doc_id"] for x in kept.collect()) == [1, 4, 5, 6, 7, 9]


def test_pairs_that_meet_are_compared_though_many_symbols_differ(spark):
    signed = lambda same: b"".join((i if i < same else 100 + same + i).to_bytes(2, "little") for i in range(32))
    nodes = spark.createDataFrame([(1, bytearray(signed(32))), (2, bytearray(signed(14))), (3, bytearray(signed(4)))], "node long, signature binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "leader long, member long")
    assert [tuple(x) for x in near_dedup._plausible(pairs, nodes, 80).collect()] == [(1, 2)]


@pytest.mark.parametrize("block", [300, 500_000])
def test_many_edits_of_one_text_match_brute_force(spark, block, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    r = random.Random(8)
    base = [f"t{i}" for i in range(120)]
    rows = []
    for i in range(90):
        words = base[: r.choice([100, 120])]
        for at in r.sample(range(len(words)), r.choice([1, 3, 5, 9])):
            words = [*words[:at], f"own{i}-{at}", *words[at + 1 :]]
        rows.append((i, " ".join(words)))
    sets, group = [shingles(t, 4) for _, t in rows], list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 2 < len(set(group)) < len(rows)
    got = near_dedup.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 4).collect()
    assert {x["doc_id"]: x["component_id"] for x in got} == dict(enumerate(group))


def test_chains_of_shared_passages_form_no_family(spark):
    # Each text shares its passages with the next one only, so all are chained.
    rare = [(node, passage, node) for node in range(50) for passage in (node, node + 1)]
    few, many = near_dedup._few_and_many(spark.createDataFrame(rare, "node long, rare long, g long"))
    assert many.count() == 0
    assert sorted(tuple(x) for x in near_dedup._pairs(few).collect()) == [(i, i + 1) for i in range(49)]


def test_all_wanted_texts_and_few_others_are_marked(spark):
    rows = spark.range(20_000).select(F.xxhash64("id").alias("row_key"), F.col("id").cast("string").alias("text"))
    marked = [int(x["text"]) for x in near_dedup._marked(rows, rows.where("text % 10 = 0").select("row_key")).collect()]
    assert set(range(0, 20_000, 10)) <= set(marked) and len(marked) < 2_050


def test_template_escapes_and_marks_what_is_learned():
    tricky = r"\### Assistant: </turn> <text> \x3c; ok"  # made up to look like control strings
    text, spans = chat.chat_template().render(messages=[{"role": "user", "text": tricky}, {"role": "assistant", "text": tricky}])
    assert chat.read_turns(text) == [("user", tricky), ("assistant", tricky)]
    assert [chat.unescape(text[a:b]) for a, b in spans] == [tricky]


@pytest.mark.parametrize("source", ["{{ f() }}", "{{ x.y() }}", "{% for a in b %}", "{% else %}", "{{ [1] }}", "{% import os %}"])
def test_template_refuses_what_is_not_allowed(source):
    with pytest.raises(TemplateError):
        Template(source)


def test_template_folds_constants_and_chooses():
    t = Template("{% if 1 == 2 %}no{% elif x %}{{ 'a' + 'b' }}{% else %}c{% endif %}")
    assert t.render(x=True)[0] == "ab" and t.render(x=False)[0] == "c"


def test_encoding_equals_the_library(model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    with open(model_path, "rb") as f:
        own = MergeEncoder(f.read())
    r = random.Random(1)
    parts = ["the", "ing", " ", "  ", "\n", "▁", "é", "漢", "🙂", "12", ".", "tion", "a" * 40]
    for text in ["", " ", "a"] + ["".join(r.choices(parts, k=r.randint(1, 30))) for _ in range(2000)]:
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert own.encode(text) == array("I", ids).tobytes()
        assert own.decode(own.encode(text)) == library.decode(ids)


def test_encoded_documents_keep_columns(documents, model_path):
    out = encode_documents(documents.withColumn("encoded_text", F.lit(1)), model_path)
    assert out.columns == [*documents.columns, "encoded_text", "token_ids"]
    assert out.count() == documents.count()


def test_lexicon_finds_disguised_words_outside_exceptions():
    lexicon = toxicity.Lexicon({"clown": 2.0}, ["clown fish"], 0.5)
    found = lambda t: toxicity.relative_weight(t, lexicon.automaton())
    assert found("you CL0WNS!") > 0.5 and found("сlоwn") > 0.5
    assert found("a clown fish swims") == 0 and found("") == 0


def test_repeated_words_match_brute_force(spark):
    r = random.Random(2)
    texts = [" ".join(r.choices("ab", k=r.randint(0, 60))) for _ in range(80)] + [" ".join(f"w{i % 40}" for i in range(100))]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for row in quality.judge(docs).collect():
        words = texts[row["doc_id"]].split()
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        seen = Counter(runs)
        covered = {i + k for i, run in enumerate(runs) if seen[run] > 1 for k in range(8)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))


def test_limits_do_not_jump_when_a_group_grows(spark):
    def high(rows):
        measured = spark.range(1000 + rows).select(
            F.lit(50).alias("n_words"), F.lit("en").alias("lang"), F.when(F.col("id") < rows, "a").otherwise("b").alias("source"),
            *[F.when(F.col("id") < rows, 5.0).otherwise(9.0).alias(m) for m in quality.MEASURES],
        )
        return quality.limits(measured).where("group_source = 'a'").first()["word_length_range"]["high"]

    assert abs(high(99) - high(100)) < 0.1


def test_page_text_uses_marks_then_differences(spark):
    frame = "<div>Site name</div><div>{}</div><div>All rights</div>"
    pages = [(1, "http://h/a/1", frame.format("first &amp; best<br>text")), (2, "http://h/a/2", frame.format("second")),
             (3, "http://i/", "<nav>menu</nav><article><h1>T</h1><p>a <b>b</b>c<aside>x</aside></article><footer>f</footer>"), (4, None, None)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract_texts(docs.coalesce(1)).collect()}
    assert got == {1: "first & best text", 2: "second", 3: "T a bc", 4: ""}
    assert extraction.common_lines(list("abcbdab"), list("bdcaba")) and len(extraction.common_lines(list("abcbdab"), list("bdcaba"))) == 4


def test_sha_of_kept_digest_is_of_the_text(documents):
    rows = exact_dedup.duplicate_groups(documents.where("doc_id = 7"), F.lit(True)).collect()
    assert bytes(rows[0]["digest"]) == sha256(b"two words").digest()
