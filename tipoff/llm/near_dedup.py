"""Near duplicates by a multi-index Hamming join of MinHash signatures.

A document's signature has 32 symbols of 16 bits, each the MinHash of its
shingle set under another hash function, and is cut into 8 chunks of 4. If two
signatures differ in at most 15 symbols, some chunk differs in at most one.
So each chunk is indexed four times, each time without one symbol: all pairs
up to that distance meet under one of the 32 keys, with no bound on how many
documents share a key. Documents with 80% similarity differ in more symbols
about once in 6,000 pairs, and nearly all of those meet as well.

Links are confirmed on full shingle sets. Equal sets are one node from the
start. Within a key not all pairs are tried: nodes are first compared with one
leader, then with the leaders of all their keys. Nodes of keys that still hold
several groups must also share a rare shingle: if each set is sorted by how
rare its shingles are, two sets that are 80% similar always share one of the
first 20%. Where few nodes share one, their pairs are compared. Nodes that share
one with many others, such as thousands of different edits of one text, form
families that are compared in blocks: a task gets the sets of two blocks and
returns only the links that join groups, never all pairs. Shingles of few nodes
form no families, as they would chain unlike texts into ever larger ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipoff.llm.components import components
from tipoff.llm.shingles import mix, shingle_sets
from tipoff.llm.text import free_name, table
from tipoff.session import cut_lineage

WIDTH = 5
SIMILAR_PERCENT = 80
SYMBOLS = 32
CHUNK = 4
#: Counters of how often shingles occur, four bytes each, whatever the corpus.
COUNTERS = 1 << 18
#: Counters that are added up together.
SLOT = 1 << 12
#: Shingles of a block of a family, eight bytes each.
BLOCK = 500_000
#: Members that are compared with one copy of their leader's set.
MEMBERS = 512
#: Nodes sharing a rare shingle that are compared pair by pair.
FEW = 8
#: Bits that tell which texts are needed, four megabytes whatever the corpus.
MARKS = 1 << 25
#: Bits of one bitmap of Spark's.
BITMAP = 1 << 15

_random = np.random.default_rng(7)
_FACTOR = (_random.integers(1, 2**63, SYMBOLS, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_SHIFT = _random.integers(0, 2**63, SYMBOLS, dtype=np.uint64)[:, None]


def most_different(percent: int) -> int:
    """Differing symbols beyond which two sets cannot be ``percent`` similar,
    short of a deviation of seven times the usual one: 22 at 80%."""
    alike = percent / 100
    return min(SYMBOLS, int(SYMBOLS * (1 - alike) + 7 * (SYMBOLS * alike * (1 - alike)) ** 0.5))


def signature(shingles: np.ndarray) -> bytes:
    """The low 16 bits of the least hash under each function."""
    blocks = (shingles[i : i + 4096] for i in range(0, len(shingles), 4096))
    least = np.min([np.min(b * _FACTOR + _SHIFT, axis=1) for b in blocks], axis=0)
    return least.astype("<u2").tobytes()


def _sketch(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for s in shingle_sets(batch.column("text"), width):
                sizes.append(len(s))
                keys.append(int(np.sum(mix(s + _BUMP), dtype=np.uint64).astype(np.int64)) if len(s) else None)
                signatures.append(signature(s) if len(s) else None)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(signatures, pa.binary())],
                ["doc_id", "row_key", "n_shingles", "node", "signature"],
            )

    return run


_BUMP = np.uint64(0x632BE59BD9B4E019)


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.astype("<u8").tobytes() for s in shingle_sets(batch.column("text"), width)]
            yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.zeros(0, np.uint64)
        for batch in batches:
            found_a, found_b = [], []
            columns = (batch.column(c).to_pylist() for c in ("leader", "member"))
            for a, b, shingles in zip(*columns, batch.column("shingles")):
                other = np.frombuffer(shingles.as_buffer(), "<u8")
                if b is None:
                    leader, own = a, other.copy()
                    continue
                assert a == leader
                low, high = sorted((len(own), len(other)))
                if 100 * low < percent * high:
                    continue
                both = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * both >= percent * (len(own) + len(other) - both):
                    found_a.append(a)
                    found_b.append(b)
            yield pa.record_batch([pa.array(found_a, pa.int64()), pa.array(found_b, pa.int64())], ["a", "b"])

    return run


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, b`` for the ``pairs`` (``leader, member``) that are similar enough.

    A leader's set is sent once for up to about 512 members, so neither long
    sets nor leaders of very many members gather in one task.
    """
    pairs = cut_lineage(pairs)
    spread = pairs.groupBy("leader").agg(F.ceil(F.count(F.lit(1)) / MEMBERS).alias("parts"))
    placed = pairs.join(spread, "leader").select("leader", F.pmod(F.xxhash64("member"), F.col("parts")).alias("part"), "member")
    members = placed.join(sets.withColumnRenamed("node", "member"), "member").select("leader", "part", "member", "shingles")
    leaders = spread.select("leader", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    leaders = leaders.join(sets.withColumnRenamed("node", "leader"), "leader").select("leader", "part", F.lit(None).cast("long").alias("member"), "shingles")
    together = leaders.union(members).repartition("leader", "part").sortWithinPartitions("leader", "part", F.col("member").asc_nulls_first())
    return together.mapInArrow(_confirm(percent), "a long, b long")


def near_duplicate_groups(docs: DataFrame, width: int = WIDTH, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, row_key, n_shingles, component_id`` for each row of ``docs``.

    Two rows are linked if their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the smallest id that links lead to. Rows
    without words are linked with nothing and have their own id. Ids may
    repeat or be null: rows are told apart by their text too.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("string").alias("text"))
    sketched = cut_lineage(keyed.mapInArrow(_sketch(width), "doc_id long, row_key long, n_shingles long, node long, signature binary"))
    nodes = cut_lineage(
        sketched.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("row_key").alias("row_key"), F.min("signature").alias("signature"))
    )
    keys = cut_lineage(shared_keys(nodes))
    # Shingle sets of the nodes that share a key, one text each.
    wanted = cut_lineage(keys.select("node").distinct().join(nodes.select("node", "row_key"), "node"))
    texts = _marked(keyed.select("row_key", "text"), wanted).join(wanted, "row_key").dropDuplicates(["row_key", "node"])
    sets = cut_lineage(texts.select("node", "text").mapInArrow(_sets(width), "node long, shingles binary"))

    leads = keys.groupBy("key").agg(F.min("node").alias("leader"))
    stars = keys.join(leads, "key").where("node <> leader").select("leader", F.col("node").alias("member")).distinct()
    stars = cut_lineage(_plausible(stars, nodes, percent))
    first = stars.groupBy("member").agg(F.min("leader").alias("leader")).select("leader", "member")
    groups = components(confirmed(first, sets, percent))
    rest = _between_groups(stars.join(first, ["leader", "member"], "left_anti"), groups)
    groups = _merge(groups, confirmed(rest, sets, percent))
    open_sets, rare = _rare_shingles(keys, sets, groups, percent)
    few, many = _few_and_many(rare)
    groups = _merge(groups, confirmed(_plausible(_pairs(few), nodes, percent), sets, percent))
    groups = _merge(groups, _family_links(_families(open_sets, many, groups), percent))

    grouped = nodes.select("node", "first_id").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = grouped.join(smallest, "component").select("node", "component_id")
    out = sketched.drop("signature").join(of_node, "node", "left")
    own = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "row_key", "n_shingles", own.alias("component_id"))


def shared_keys(nodes: DataFrame) -> DataFrame:
    """``key, node`` for the index keys that more than one node has."""
    symbol = lambda i: F.substring("signature", 2 * i + 1, 2)
    keys = []
    for chunk in range(0, SYMBOLS, CHUNK):
        for skipped in range(chunk, chunk + CHUNK):
            rest = [symbol(i) for i in range(chunk, chunk + CHUNK) if i != skipped]
            keys.append(F.xxhash64(F.lit(skipped), F.concat(*rest)))
    # One shuffle by key serves both the counts and the join with them.
    all_keys = nodes.select("node", F.explode(F.array(*keys)).alias("key")).repartition("key")
    shared = all_keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
    return all_keys.join(shared, "key").select("key", "node")


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``row_key`` is in ``wanted``, and a few others. Tells
    them by broadcast bitmaps, so that most texts are never shuffled."""
    bit = F.pmod("row_key", F.lit(MARKS))
    place = {"bitmap": F.floor(bit / BITMAP), "bit": bit % BITMAP}
    marks = wanted.withColumns(place).groupBy("bitmap").agg(F.bitmap_construct_agg("bit").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    met = rows.withColumns(place).join(F.broadcast(marks), "bitmap")
    return met.where(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1).select(*rows.columns)


def _labelled(df: DataFrame, groups: DataFrame, node: str, label: str) -> DataFrame:
    labels = groups.select(F.col("node").alias(node), F.col("component").alias(label))
    return df.join(labels, node, "left").withColumn(label, F.coalesce(label, node))


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose nodes are not connected yet."""
    return _labelled(_labelled(pairs, groups, "leader", "ga"), groups, "member", "gb").where("ga <> gb").select("leader", "member")


def _merge(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` after adding ``links``."""
    old = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    return components(old.union(links))


def _plausible(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """The ``leader, member`` whose signatures don't rule the similarity out."""
    signed = nodes.select("node", "signature")
    both = pairs.join(signed.toDF("leader", "sa"), "leader").join(signed.toDF("member", "sb"), "member")
    differs = [(F.substring("sa", 2 * i + 1, 2) != F.substring("sb", 2 * i + 1, 2)).cast("int") for i in range(SYMBOLS)]
    return both.where(sum(differs[1:], differs[0]) <= most_different(percent)).select("leader", "member")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of a task fall on each counter, a row per slot of counters."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for shingles in batch.column("shingles"):
            np.add.at(counts, _counter(np.frombuffer(shingles.as_buffer(), "<u8")), 1)
    slots = counts.reshape(-1, SLOT)
    used = np.flatnonzero(slots.any(axis=1))
    yield pa.record_batch([pa.array(used, pa.int64()), pa.array([slots[i].tobytes() for i in used], pa.binary())], ["slot", "counts"])


def _add_up(slot: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(c, np.int64) for c in slot["counts"])
    return pd.DataFrame({"slot": slot["slot"].iloc[:1], "counts": [np.minimum(total, 2**31 - 1).astype(np.int32).tobytes()]})


def _counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def _rarest(counts: np.ndarray, percent: int):
    """Of each set, the rarest shingles: as many as are needed for any set that
    is similar enough to share one of its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, shingles in zip(batch.column("node"), batch.column("shingles")):
                own = np.frombuffer(shingles.as_buffer(), "<u8")
                first = len(own) - -(-percent * len(own) // 100) + 1
                rare = own[np.lexsort((own, counts[_counter(own)]))[:first]]
                yield pa.record_batch([pa.array([node.as_py()] * first, pa.int64()), pa.array(rare.view(np.int64), pa.int64())], ["node", "rare"])

    return run


def _rare_shingles(keys: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """``node, n, shingles`` of the nodes whose index keys hold several groups,
    and ``node, rare, g`` for their rare shingles that do so too. Large groups
    of copies, being one group by now, do not take part."""
    labelled = cut_lineage(_labelled(keys, groups, "node", "g"))
    open_nodes = cut_lineage(_of_several_groups(labelled, "key").select("node", "g").distinct())
    open_sets = cut_lineage(sets.join(open_nodes.select("node"), "node").withColumn("n", F.length("shingles") / 8))
    slots = open_sets.mapInArrow(_count_shingles, "slot long, counts binary").groupBy("slot").applyInPandas(_add_up, "slot long, counts binary")
    counts = np.zeros((COUNTERS // SLOT, SLOT), np.int32)
    for row in slots.collect():
        counts[row["slot"]] = np.frombuffer(row["counts"], np.int32)
    rare = open_sets.select("node", "shingles").mapInArrow(_rarest(counts.ravel(), percent), "node long, rare long").join(open_nodes, "node")
    return open_sets, cut_lineage(_of_several_groups(cut_lineage(rare), "rare").select("node", "rare", "g"))


def _few_and_many(rare: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of rare shingles that at most ``FEW`` nodes have, and the others."""
    counted = cut_lineage(rare.join(rare.groupBy("rare").agg(F.count(F.lit(1)).alias("shared_by")), "rare"))
    return counted.where(F.col("shared_by") <= FEW), counted.where(F.col("shared_by") > FEW)


def _pairs(rare: DataFrame) -> DataFrame:
    """The ``leader, member`` of different groups that share a rare shingle."""
    one, other = (rare.select("rare", F.col("node").alias(node), F.col("g").alias(g)) for node, g in (("leader", "ga"), ("member", "gb")))
    return one.join(other, "rare").where("leader < member and ga <> gb").select("leader", "member").distinct()


def _families(open_sets: DataFrame, rare: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, g, family, n, shingles`` of the nodes that may still link groups
    by the shingles of ``rare``."""
    rare = cut_lineage(_of_several_groups(cut_lineage(_labelled(rare.select("node", "rare"), groups, "node", "g")), "rare"))
    first = rare.groupBy("rare").agg(F.min("node").alias("first"))
    families = components(rare.join(first, "rare").select(F.col("node").alias("a"), F.col("first").alias("b")))
    return _labelled(open_sets.join(families.withColumnRenamed("component", "family"), "node"), groups, "node", "g")


def _of_several_groups(nodes: DataFrame, key: str) -> DataFrame:
    """The rows of ``nodes`` whose ``key`` occurs in more than one group ``g``."""
    several = nodes.groupBy(key).agg(F.min("g").alias("low"), F.max("g").alias("high")).where("low <> high").select(key)
    return nodes.join(several, key)


def _family_links(families: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join the groups of each family.

    Similar sets have similar sizes, so nodes are put into size classes that
    only need comparing with themselves and the next. A class is cut into
    blocks of bounded total size, and each pair of blocks is a task.
    """
    step = float(np.log(100 / percent))
    classed = families.withColumn("class", F.floor(F.log("n") / step + 1e-9))
    sizes = classed.groupBy("family", "class").agg(F.ceil(F.sum("n") / BLOCK).alias("parts"))
    own = classed.join(sizes, ["family", "class"]).withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).drop("parts")
    other = sizes.select("family", F.col("class").alias("other"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other_part"))
    met = own.join(other, "family").where(F.abs(F.col("class") - F.col("other")) <= 1)
    mine, theirs = F.struct("class", "part"), F.struct(F.col("other").alias("class"), F.col("other_part").alias("part"))
    met = met.select("node", "g", "shingles", "family", F.least(mine, theirs).alias("low"), F.greatest(mine, theirs).alias("high"), (mine > theirs).alias("second"), (mine == theirs).alias("within"))
    return met.groupBy("family", "low", "high").applyInPandas(lambda block: _links_between(block, percent), "a long, b long")


def _links_between(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links that join groups, between the first and the ``second`` nodes of
    two blocks or ``within`` a single one."""
    sets = [np.frombuffer(s, "<u8") for s in block["shingles"]]
    length = np.array([len(s) for s in sets])
    _, symbols = np.unique(np.concatenate(sets), return_inverse=True)
    ends = length.cumsum()
    node, group, second = block["node"].to_numpy(), block["g"].to_numpy().copy(), block["second"].to_numpy()
    targets = np.flatnonzero(second | block["within"].to_numpy())
    if not len(targets) or (group == group[0]).all():
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    pool = np.concatenate([symbols[ends[i] - length[i] : ends[i]] for i in targets])
    starts = np.concatenate([[0], length[targets].cumsum()[:-1]])
    marked, links = np.zeros(symbols.max() + 1, np.uint8), []
    for i in np.flatnonzero(~second):
        own = symbols[ends[i] - length[i] : ends[i]]
        marked[own] = 1
        shared = np.add.reduceat(marked[pool], starts, dtype=np.int64)
        marked[own] = 0
        alike = targets[100 * shared >= percent * (length[i] + length[targets] - shared)]
        for j in alike[group[alike] != group[i]]:
            if group[j] != group[i]:
                links.append((node[i], node[j]))
                group[group == group[j]] = group[i]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with
    the smallest id. Of rows that repeat both id and text, any one stays;
    different texts that share a group's smallest id, or a group without any
    ids, all stay, as do rows without words."""
    key = free_name(docs, "row_key")
    groups = cut_lineage(near_duplicate_groups(docs, width, percent).where("n_shingles > 0").withColumnRenamed("row_key", key))
    dropped = groups.where("not doc_id <=> component_id").select(key).distinct()
    repeated = groups.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key)
    kept = docs.withColumn(key, F.xxhash64("doc_id", "text")).join(dropped, key, "left_anti")
    if not repeated.isEmpty():
        kept = kept.join(repeated, key, "left_anti").unionByName(kept.join(repeated, key, "left_semi").dropDuplicates([key]))
    return kept.drop(key)


def near_duplicates(spark, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by shingles of 4 words."""
    groups = near_duplicate_groups(table(spark, folder, "documents"), width=4)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
