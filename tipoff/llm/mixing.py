"""Mixing sources to target weights by pivotal dependent rounding.

Each source gets a share of all words. Its documents are then taken a whole
number of times so that the words taken meet the share: every document starts
with the fractional number of copies ``target / source size``; the whole part
is taken outright, and the fractional parts are rounded in pairs. A pair
transfers words from one document to the other, in a random direction that
keeps each document's expected copies, until one of the two is taken wholly or
not at all. The other one carries the remaining fraction on. Documents are
rounded in small groups, the groups' residuals in groups again, and so on up a
tree, so no task ever holds more than one group. One fraction per source is
left in the end, often of a long document; what its rounding adds or lacks is
evened out over the documents of a single group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tipoff.llm.text import bind, free_name, table, text_or_empty, word_count
from tipoff.session import cut_lineage

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (5.0, 2.0, 1.0)
#: A source contributes at most this many times its own words.
MOST_REPEATS = 3
#: Documents, or residuals, that one step of the rounding tree combines.
GROUP = 64
#: Words are transferred in units of 2**-20, so that sums stay exact.
UNIT = 1 << 20


def source_targets(sizes: DataFrame, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source, source_size, n_docs, target`` for rows of ``source, size``.

    Targets share the total by weight. A source whose share exceeds ``most``
    times its size stops there, and the rest is shared by weight again. The
    final shares are ``min(most * size, level * weight)`` for one common level;
    sorted by the level at which they stop, the sources that stop form a
    prefix, so a running sum finds it. There is one row per source here.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    rank = (F.row_number().over(by_name) - 1) % len(weights)
    whole = Window.partitionBy(F.lit(0))
    by_stop = whole.orderBy("stop", F.col("source").asc_nulls_last())
    before = by_stop.rowsBetween(Window.unboundedPreceding, -1)
    weighted = (
        totals.withColumn("weight", F.element_at(cycle, (rank + 1).cast("int")))
        .withColumn("stop", most * F.col("source_size") / F.col("weight"))
        .withColumn("stopped", F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0)))
        .withColumn("open", F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("total", F.sum("source_size").over(whole))
        .withColumn("level", (F.col("total") - F.col("stopped")) / F.col("open"))
        # The first source that stays below its stop sets the level for all after it.
        .withColumn("common", F.min(F.when(F.col("stop") >= F.col("level"), F.struct("stop", "level"))).over(whole)["level"])
    )
    target = F.least(most * F.col("source_size").cast("double"), F.col("common") * F.col("weight"))
    return weighted.select("source", "source_size", "n_docs", F.coalesce(target, F.lit(0.0)).alias("target"))


def _chance(*keys: Column) -> Column:
    """A number in [0, 1) that depends on the keys alone."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def _round_group(items: Column, seed: int) -> Column:
    """Round an array of ``(size, item, mass)`` structs, ``mass`` being the
    words to take in units, strictly between none and all.

    Returns ``(done, left)``: decided items with their extra copy 0 or 1, and
    the one item whose fraction is still open (null for no items)."""

    def step(state: Column, x: Column) -> Column:
        a = state["left"]
        total = a["mass"] + x["mass"]
        gain_a = F.least(a["size"] * UNIT, total) - a["mass"]
        gain_x = F.least(x["size"] * UNIT, total) - x["mass"]
        first = _chance(a["item"], x["item"], total, F.lit(seed)) * (gain_a + gain_x) < gain_x

        def transfer(pair: Column) -> Column:
            to, source, whole = pair["to"], pair["source"], pair["to"]["size"] * UNIT
            full = pair["total"] > whole
            decided = F.when(full, _decided(to, 1)).otherwise(_decided(source, 0))
            open_item = F.when(full, _with_mass(source, pair["total"] - whole)).otherwise(_with_mass(to, pair["total"]))
            return F.struct(F.concat(state["done"], F.array(decided)).alias("done"), open_item.alias("left"))

        pair = F.struct(
            F.when(first, a).otherwise(x).alias("to"),
            F.when(first, x).otherwise(a).alias("source"),
            total.alias("total"),
        )
        return F.when(a.isNull(), F.struct(state["done"].alias("done"), x.alias("left"))).otherwise(bind(pair, transfer))

    none = F.expr("cast(array() as array<struct<size:bigint,item:struct<row_key:bigint,doc_id:bigint>,extra:bigint>>)")
    nobody = F.expr("cast(null as struct<size:bigint,item:struct<row_key:bigint,doc_id:bigint>,mass:bigint>)")
    return F.aggregate(items, F.struct(none.alias("done"), nobody.alias("left")), step)


def _decided(x: Column, extra: int) -> Column:
    return F.struct(x["size"].alias("size"), x["item"].alias("item"), F.lit(extra).cast("long").alias("extra"))


def _with_mass(x: Column, mass: Column) -> Column:
    return F.struct(x["size"].alias("size"), x["item"].alias("item"), mass.alias("mass"))


def _even_out(decided: Column, surplus: Column) -> Column:
    """Change decisions of one group, long documents first, wherever that
    brings the surplus (in units, negative if words lack) closer to none."""

    def step(state: Column, x: Column) -> Column:
        after = state["surplus"] + F.when(x["extra"] == 1, -x["size"]).otherwise(x["size"]) * UNIT
        change = F.abs(after) < F.abs(state["surplus"])
        extra = F.when(change, 1 - x["extra"]).otherwise(x["extra"])
        item = F.struct(x["size"].alias("size"), x["item"].alias("item"), extra.alias("extra"))
        return F.struct(
            F.concat(state["done"], F.array(item)).alias("done"),
            F.when(change, after).otherwise(state["surplus"]).alias("surplus"),
        )

    none = F.slice(decided, 1, 0)
    return F.aggregate(F.sort_array(decided, asc=False), F.struct(none.alias("done"), surplus.alias("surplus")), step)["done"]


def _items(exploded: DataFrame) -> DataFrame:
    return exploded.select("source", "d.item.*", "d.size", "d.extra")


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size, row_key``: size in words, key from id and text."""
    text = text_or_empty()
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("source").cast("string").alias("source"),
        word_count(text).alias("size"),
        F.xxhash64("doc_id", "text").alias("row_key"),
    )


def copies_per_document(docs: DataFrame, seed: int = 7, weights=WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, text, source``).

    Returns one row per input row: ``doc_id, row_key, source, size,
    source_size, target, copies, taken``. Rows without words are never taken.
    Null sources form one source. Rows repeated in full are rounded one by one.
    The same rows and seed give the same copies, however they are partitioned.
    """
    sized = cut_lineage(sized_documents(docs))
    targets = cut_lineage(source_targets(sized, weights, most))
    # Joined by an equality that also matches the null source; one row per source.
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    t = targets.withColumnRenamed("source", "target_source")
    rows = sized.join(t, sized["source"].eqNullSafe(t["target_source"])).drop("target_source")
    rows = rows.withColumn("base", F.floor(rate)).withColumn("mass", F.round((rate - F.col("base")) * F.col("size") * UNIT).cast("long"))
    is_open = (F.col("mass") > 0) & (F.col("mass") < F.col("size") * UNIT)
    plain = rows.where(~is_open).withColumn("extra", (F.col("mass") > 0).cast("long"))
    plain = plain.select("source", "row_key", "doc_id", "size", "extra")

    groups = F.greatest(F.ceil(F.col("n_docs") / GROUP), F.lit(1))
    item = F.struct("row_key", "doc_id")
    open_items = rows.where(is_open).select(
        "source",
        F.pmod(F.xxhash64("row_key", "doc_id", F.lit(seed)), groups).alias("bucket"),
        F.struct("size", item.alias("item"), "mass").alias("x"),
    )
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    buckets, decided, level = -(-largest // GROUP), [plain], 0
    first_groups = None
    while True:
        grouped = open_items.groupBy("source", "bucket").agg(F.sort_array(F.collect_list("x"), asc=False).alias("items"))
        rounded = cut_lineage(grouped.select("source", "bucket", _round_group(F.col("items"), seed + level).alias("r")))
        settled = rounded
        if first_groups is None:
            first_groups, settled = rounded.where("bucket = 0"), rounded.where("bucket > 0")
        decided.append(_items(settled.select("source", F.explode("r.done").alias("d"))))
        open_items = rounded.select("source", F.floor(F.col("bucket") / GROUP).alias("bucket"), F.col("r.left").alias("x"))
        if buckets <= 1:
            break
        buckets, level = -(-buckets // GROUP), level + 1
    # One fraction is left per source; the nearer whole number ends it.
    size = F.col("x.size") * UNIT
    last = (F.col("x.mass") * 2 >= size).cast("long")
    final = open_items.select(F.col("source").alias("final_source"), "x", last.alias("extra"), (last * size - F.col("x.mass")).alias("surplus"))
    decided.append(final.select(F.col("final_source").alias("source"), "x.item.*", "x.size", "extra"))
    evened = first_groups.join(final, F.col("source").eqNullSafe(F.col("final_source")))
    decided.append(_items(evened.select("source", F.explode(_even_out(F.col("r.done"), F.col("surplus"))).alias("d"))))

    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    out = out.join(t, out["source"].eqNullSafe(t["target_source"])).drop("target_source")
    copies = F.when(F.col("size") > 0, F.floor(rate) + F.col("extra")).otherwise(0).cast("long")
    return out.withColumn("copies", copies).select(
        "doc_id", "row_key", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def mix_documents(docs: DataFrame, seed: int = 7) -> DataFrame:
    """The mixed corpus: rows of ``docs``, all columns kept, each as often as
    the mix takes it. Rows that agree in id and text share their copies."""
    copies = copies_per_document(docs, seed).groupBy("doc_id", "row_key").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("n")
    )
    copies = copies.where("copies > 0").select(F.struct("doc_id", "row_key").alias("key"), "copies", "n")
    key, times = free_name(docs, "mix_key"), free_name(docs, "mix_times")
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key")))
    joined = keyed.join(copies.withColumnRenamed("key", key).withColumn(times, F.struct("copies", "n")).select(key, times), key)
    share, rest = F.floor(F.col(times)["copies"] / F.col(times)["n"]), F.col(times)["copies"] % F.col(times)["n"]
    extra = F.when(rest == 0, 0).otherwise((F.rand(seed) * F.col(times)["n"] < rest).cast("int"))
    repeats = F.array_repeat(F.lit(0), (share + extra).cast("int"))
    return joined.withColumn(times, F.explode(repeats)).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixed_corpus(spark, folder: str) -> DataFrame:
    """How many words the mix takes of each document of the corpus."""
    copies = copies_per_document(table(spark, folder, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")
