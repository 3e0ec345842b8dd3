"""Versioned feature tables stored as Parquet partitioned by season.

A table lives at ``<root>/<name>/v<version>`` with a small name map beside
it, so lower-cased column names (as some stores keep them) can be restored.
Writing a version again replaces what readers see, see ``published``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.sources.published import current, new_run, publish


def table_location(root: str, name: str, version: int) -> str:
    return f"{root.rstrip('/')}/{name}/v{version}"


def write_feature_table(df: DataFrame, root: str, name: str, version: int) -> None:
    """Write ``df`` partitioned by ``SEASON`` and save its column names."""
    spark, place = df.sparkSession, table_location(root, name, version)
    path = new_run(place)
    df.write.partitionBy("SEASON").parquet(f"{path}/data")
    names = spark.createDataFrame([(i, c.lower(), c) for i, c in enumerate(df.columns)], "POSITION int, LOWER string, ORIGINAL string")
    names.coalesce(1).write.json(f"{path}/names")
    publish(spark, place, path)


def table_files(spark: SparkSession, root: str, name: str, version: int) -> str:
    path = current(spark, table_location(root, name, version))
    if path is None:
        raise ValueError(f"no feature table {name} v{version} under {root}")
    return path


def read_feature_table(
    spark: SparkSession,
    root: str,
    name: str,
    version: int,
    columns: list[str] | None = None,
    season: int | None = None,
    start: dt.date | None = None,
    end: dt.date | None = None,
) -> DataFrame:
    """Read a feature table by columns, season (a partition filter) or an
    event-time range; filters reach the scan."""
    df = spark.read.parquet(f"{table_files(spark, root, name, version)}/data")
    names = saved_names(spark, root, name, version).orderBy("POSITION").collect()
    df = restore_column_names(df, {r["LOWER"]: r["ORIGINAL"] for r in names}).select(*[r["ORIGINAL"] for r in names])
    if season is not None:
        df = df.where(F.col("SEASON") == season)
    if start is not None:
        df = df.where(F.col("GAME_DATE_EST") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("GAME_DATE_EST") <= F.lit(end))
    return df.select(*columns) if columns else df


def restore_column_names(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """Rename lower-cased columns back by ``names`` (lower -> original);
    unknown names pass through."""
    return df.toDF(*[names.get(c, names.get(c.lower(), c)) for c in df.columns])


def saved_names(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    """The stored name map of a table (a small frame, one row per column)."""
    return spark.read.json(f"{table_files(spark, root, name, version)}/names")
