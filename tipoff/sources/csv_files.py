"""Folders of CSV files whose columns come in different orders.

Spark takes one header for all files of a read. Here every file is bound by
its own header line, and rows with text that doesn't fit its column's type are
set aside instead of losing the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tipoff.session import cut_lineage

#: Quoted text may hold commas, line breaks and doubled quotes, and keeps its spaces.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def typed(text: Column, dtype: T.DataType) -> Column:
    """``text`` as ``dtype``, null if it doesn't fit. Whole numbers may be
    written with zero decimals, such as ``104.0``."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.regexp_replace(text, r"\.0*$", "").try_cast(dtype)
    return text.try_cast(dtype)


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """The rows of all files under ``path`` as ``schema``, and those set aside.

    Every file starts with a header line that names all columns of ``schema``
    in any order. Empty text is null. The second frame holds the text of each
    damaged row in the order of ``schema``, with its ``FILE`` and the first
    ``DAMAGED_COLUMN``. Text may hold line breaks, so a file is read by one
    task: keep files to a size that a task can read. It is taken apart only
    once; all further work is on stored rows that any number of tasks share.
    """
    names = [f.name for f in schema.fields]
    places = [f"_c{i}" for i in range(len(names))]
    text = T.StructType([T.StructField(c, T.StringType()) for c in places])
    raw = spark.read.schema(text).options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True).csv(path)
    raw = cut_lineage(raw.select(F.col("_metadata.file_path").alias("FILE"), F.array(*places).alias("_VALUES")))
    is_header = F.sort_array("_VALUES") == F.array(*[F.lit(n) for n in sorted(names)])
    # Where each column stands is looked up once per file, not in every row.
    place = lambda n: (F.array_position("_VALUES", n) - 1).cast("int")
    headers = raw.where(is_header).distinct().select("FILE", *[place(n).alias(f"_AT{i}") for i, n in enumerate(names)])
    # A row per file, so it is broadcast: rows dealt by file would fill few tasks.
    rows = raw.where(~F.coalesce(is_header, F.lit(False))).join(F.broadcast(headers), "FILE")
    value = lambda i: F.nullif(F.get("_VALUES", F.col(f"_AT{i}")), F.lit(""))
    rows = rows.select("FILE", *[value(i).alias(n) for i, n in enumerate(names)])
    misfits = [F.when(F.col(f.name).isNotNull() & typed(F.col(f.name), f.dataType).isNull(), F.lit(f.name)) for f in schema.fields]
    marked = rows.withColumn("DAMAGED_COLUMN", F.coalesce(*misfits))
    good = marked.where("DAMAGED_COLUMN is null").select(*[typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    return good, marked.where("DAMAGED_COLUMN is not null")
