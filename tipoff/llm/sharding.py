"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells. A document falls into the cell of its
hash, and belongs to the shard whose virtual node comes next clockwise. Shards
have exact capacities, so their row counts differ by one at most: documents
that find a shard full continue clockwise to the next node whose shard has
room. Only the counts per cell, a table of fixed size, decide how many rows of
each cell go where; the rows themselves are then placed by their rank in the
cell. Adding a shard moves the rows that its nodes take over, and few others.
"""

from __future__ import annotations

from bisect import bisect_left
from zlib import crc32

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.text import table, text_or_empty
from tipoff.session import cut_lineage

SHARDS = 24
#: Virtual nodes of each shard.
NODES = 256
#: Cells of the ring.
CELLS = 1 << 14


def ring(shards: int, nodes: int = NODES, cells: int = CELLS) -> list[tuple[int, int]]:
    """``(cell, shard)`` of every virtual node, clockwise. A shard's nodes do
    not depend on how many shards there are."""
    return sorted((crc32(f"shard {s} node {v}".encode()) % cells, s) for s in range(shards) for v in range(nodes))


def place_cells(counts: dict[int, int], shards: int, nodes: int = NODES, cells: int = CELLS) -> list[tuple[int, int, int, int, int]]:
    """Where the rows of each cell go: ``(cell, first rank, end rank, shard,
    first slot)``.

    First every cell gives its own shard as many rows as still fit; then the
    rows left over, again cell by cell, walk clockwise to the next shards with
    room. ``counts`` has at most one entry per cell.
    """
    total, points = sum(counts.values()), ring(shards, nodes, cells)
    starts = [c for c, _ in points]
    room = [total // shards + (s < total % shards) for s in range(shards)]
    slot, parts, waiting = [0] * shards, [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard])
        if n:
            parts.append((cell, first, first + n, shard, slot[shard]))
            room[shard] -= n
            slot[shard] += n
        return first + n

    for cell in sorted(counts):
        at = bisect_left(starts, cell) % len(points)
        first = put(cell, 0, counts[cell], points[at][1])
        if first < counts[cell]:
            waiting.append((cell, first, at))
    for cell, first, at in waiting:
        while first < counts[cell]:
            at = (at + 1) % len(points)
            first = put(cell, first, counts[cell], points[at][1])
    return parts


def assign_shards(docs: DataFrame, shards: int = SHARDS, nodes: int = NODES, cells: int = CELLS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 8, null texts count as empty, and
    slots number each shard's rows from 0 without gaps. Rows with the same id,
    and null ids, are told apart by their text; rows repeated in full get
    neighbouring places.
    """
    text = text_or_empty()
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    # Repeated rows are counted before any of them meet in one task.
    same = rows.groupBy("doc_id", "size", "text_crc32").agg(F.count(F.lit(1)).alias("n"))
    place = F.xxhash64("doc_id", "text_crc32")
    same = cut_lineage(same.withColumn("place", place).withColumn("cell", F.pmod(F.col("place"), F.lit(cells)).cast("int")))
    counts = {r["cell"]: r["n"] for r in same.groupBy("cell").agg(F.sum("n").alias("n")).collect()}

    by_cell: dict[int, list[tuple[int, int, int, int]]] = {}
    for cell, *part in place_cells(counts, shards, nodes, cells):
        by_cell.setdefault(cell, []).append(tuple(part))
    plan = docs.sparkSession.createDataFrame(
        list(by_cell.items()), "cell int, parts array<struct<first:bigint,end:bigint,shard:int,slot:bigint>>"
    )
    in_cell = Window.partitionBy("cell").orderBy("place", "doc_id", "size", "text_crc32")
    ranked = same.withColumn("rank", F.sum("n").over(in_cell) - F.col("n")).join(F.broadcast(plan), "cell")
    ranked = ranked.withColumn("rank", F.explode(F.sequence("rank", F.col("rank") + F.col("n") - 1)))
    mine = F.filter("parts", lambda p: (p["first"] <= F.col("rank")) & (F.col("rank") < p["end"]))
    ranked = ranked.withColumn("mine", F.element_at(mine, 1))
    return ranked.select(
        "doc_id", "size", "text_crc32", F.col("mine.shard").alias("shard"),
        (F.col("mine.slot") + F.col("rank") - F.col("mine.first")).alias("slot"),
    )


def sharded_corpus(spark, folder: str) -> DataFrame:
    """The shard and slot of each document; row counts are at most one apart."""
    placed = assign_shards(table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
