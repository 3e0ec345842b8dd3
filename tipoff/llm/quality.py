"""Quality rules with adaptive thresholds.

Documents are measured once. Quantile sketches of the measures, one per
language and source, are merged across the cluster, and each group's own
quartiles set its limits: a document is dropped where a measure lies far
outside the range that is usual for its language and source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tipoff.llm.text import SPACE_CHARS, bind, free_name, table, text_or_empty, words
from tipoff.session import cut_lineage

WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Measures with a limit, and the least distance of the limit from the usual
#: range. Where a group hardly varies, small deviations are no fault.
MEASURES = {
    "symbol_share": 0.1,
    "line_repeat_share": 0.5,
    "word_repeat_share": 0.3,
    "stutter_share": 0.1,
    "single_share": 0.1,
    "upper_share": 0.3,
    "word_length": 3.0,
}
#: A limit lies this many interquartile ranges outside the quartiles.
REACH = 4.0
#: Rows with which a group's own quartiles count as much as those of its
#: language, and a language's as much as those of all documents. The weight
#: grows smoothly with the rows, so no limit jumps when a group grows.
EVEN_ROWS = 100


def repeated_words(tokens: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words found twice or more."""

    def covered(marks: Column) -> Column:
        """Union length of the windows at the marked positions, in order."""
        step = lambda s, p: F.struct(
            (s["n"] + F.least(F.lit(window), p + window - s["end"])).alias("n"), (p + window).alias("end")
        )
        return F.aggregate(marks, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step)["n"]

    def positions(runs: Column) -> Column:
        """Start positions of runs whose hash occurs more than once: equal
        hashes are neighbours once sorted."""
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = lambda s: F.filter(
            s,
            lambda x, k: (F.get(s, k - 1)["h"] == x["h"]).eqNullSafe(F.lit(True)) | (F.get(s, k + 1)["h"] == x["h"]).eqNullSafe(F.lit(True)),
        )
        return F.array_sort(F.transform(bind(ordered, again), lambda x: x["i"]))

    def count(t: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(t) - window + 1)
        runs = F.transform(starts, lambda i: F.xxhash64(F.slice(t, i, window)))
        return bind(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(positions(r))))

    return F.when(F.size(tokens) <= window, F.lit(0)).otherwise(count(tokens)).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its counts; null texts have no words."""
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("doc_id", "text").alias("row_key"),
        F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"),
        bind(words(text), lambda t: F.struct(
            F.size(t).cast("long").alias("n_words"),
            F.size(F.filter(t, lambda w: F.length(w) == 1)).alias("n_single"),
            F.size(F.filter(t, lambda w, i: F.get(t, i - 1) == w)).alias("n_stutter"),
            repeated_words(t).alias("n_repeat_words"),
        )).alias("w"),
        F.length(F.translate(text, SPACE_CHARS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("again"))).alias("l"),
        (F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}", ""))).alias("n_upper"),
    )
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return counted.select(
        "doc_id", "row_key", "lang", "source", "w.n_words", "word_chars", "n_symbols",
        F.col("l.again").alias("n_dup_lines"), "w.n_repeat_words",
        share(F.col("n_symbols"), F.col("word_chars")).alias("symbol_share"),
        share(F.col("l.again"), F.col("l.n")).alias("line_repeat_share"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("word_repeat_share"),
        share(F.col("n_upper"), F.col("word_chars")).alias("upper_share"),
        share(F.col("word_chars"), F.col("w.n_words")).alias("word_length"),
        share(F.col("w.n_single"), F.col("w.n_words")).alias("single_share"),
        share(F.col("w.n_stutter"), F.col("w.n_words")).alias("stutter_share"),
    )


def limits(measured: DataFrame, reach: float = REACH, even_rows: int = EVEN_ROWS) -> DataFrame:
    """``lang, source`` and for each measure the range in which it is usual.

    The sketches of single groups are merged into those of their language and
    of the whole corpus, whose quartiles are blended with those of the group,
    the more so the fewer rows it has.
    """
    sketch = measured.where("n_words > 0").groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    sketch = cut_lineage(sketch)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_lang = sketch.groupBy(F.col("lang").alias("of_lang")).agg(*merged)
    overall = sketch.agg(*merged)
    pack = lambda df, name: df.select(*[c for c in df.columns if c.startswith("of_")], F.struct("n", *MEASURES).alias(name))
    wide = sketch.select("lang", "source", F.struct("n", *MEASURES).alias("own"))
    wide = wide.join(pack(by_lang, "near"), F.col("lang").eqNullSafe(F.col("of_lang"))).crossJoin(F.broadcast(pack(overall, "far")))

    def quartile(m: str, q: float) -> Column:
        value = lambda part: F.kll_sketch_get_quantile_double(F.col(f"{part}.{m}"), F.lit(q))
        blend = lambda part, wider: (F.col(f"{part}.n") * value(part) + even_rows * wider) / (F.col(f"{part}.n") + even_rows)
        return blend("own", blend("near", value("far")))

    # Computed once per group, since each limit needs both quartiles.
    quartiles = [F.struct(quartile(m, 0.25).alias("q1"), quartile(m, 0.75).alias("q3")).alias(m) for m in MEASURES]
    wide = wide.select("lang", "source", *quartiles)

    def usual(m: str) -> Column:
        q1, q3 = F.col(f"{m}.q1"), F.col(f"{m}.q3")
        distance = F.greatest(reach * (q3 - q1), F.lit(MEASURES[m]))
        return F.struct((q1 - distance).alias("low"), (q3 + distance).alias("high")).alias(f"{m}_range")

    return wide.select(F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), *[usual(m) for m in MEASURES])


def judge(docs: DataFrame) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (``doc_id, text, lang,
    source``). ``base_failed`` marks texts that are too short or repeat
    themselves; ``kept`` also needs every measure within its group's range."""
    measured = cut_lineage(measure(docs))
    ranges = cut_lineage(limits(measured))
    same_group = F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source"))
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_range.low"), F.col(f"{m}_range.high"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.join(ranges, same_group, "left").withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    return judged.withColumn("kept", kept).select(*measured.columns, "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    key = free_name(docs, "quality_key")
    good = judge(docs).where("kept").select(F.struct("doc_id", "row_key").alias(key)).distinct()
    keyed = docs.withColumn(key, F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("row_key")))
    return keyed.join(good, key, "left_semi").drop(key)


def judged_corpus(spark, folder: str) -> DataFrame:
    """Quality counts and verdict of each document of the corpus."""
    return judge(table(spark, folder, "documents")).drop("row_key")
