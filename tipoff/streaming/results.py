"""Structured Streaming over the box-score feed.

``stream_results`` keeps a results table current: each micro-batch keeps,
per (game, team), the latest fetched row that carries a result, and upserts
it into the table by writing a new snapshot (copy-on-write; Parquet has no
MERGE).  Snapshots are named by batch id and a commit marker is written
last, so a batch replayed after a failure rewrites the same snapshot and
readers only ever see committed ones.  The stream's checkpoint records
which files were processed, so a restart resumes without loss or double
counting.

``stream_refresh`` runs the daily refresh for each arriving batch.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tipoff.operators.clean import keep_one
from tipoff.plans.refresh import current_features, refresh_features
from tipoff.session import shared_root
from tipoff.sources import feed as feed_src
from tipoff.sources.tables import BOXSCORE_FEED, load, table_path

SIDE_KEY = ["GAME_ID", "TEAM_ID"]


def _tag(data_dir: str) -> str:
    """Stable folder name for the stream state of one source folder."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with a commit marker under ``root/_commits``."""
    fs, p = _fs(spark, f"{root}/_commits")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def _commit(spark: SparkSession, root: str, batch_id: int) -> None:
    fs, p = _fs(spark, f"{root}/_commits/{batch_id}")
    fs.create(p, True).close()


def snapshot(root: str, batch_id: int) -> str:
    return f"{root}/snapshots/{batch_id:012d}"


def latest_sides(rows: DataFrame) -> DataFrame:
    """Per (game, team), the latest fetched row with a result."""
    return keep_one(rows.where(F.col("WL").isNotNull()), SIDE_KEY, ["FETCHED_AT", *[c for c in rows.columns if c not in (*SIDE_KEY, "FETCHED_AT")]], keep="last")


def upsert_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into the newest committed snapshot before it."""
    earlier = [b for b in committed_batches(spark, root) if b < batch_id]
    fresh = latest_sides(batch.select(*[f.name for f in BOXSCORE_FEED.fields]))
    if earlier:
        current = spark.read.parquet(snapshot(root, earlier[-1]))
        fresh = latest_sides(current.unionByName(fresh))
    fresh.write.mode("overwrite").parquet(snapshot(root, batch_id))
    _commit(spark, root, batch_id)


def current_results(spark: SparkSession, root: str) -> DataFrame:
    """Game rows from the newest committed snapshot."""
    batches = committed_batches(spark, root)
    if not batches:
        empty = spark.createDataFrame([], BOXSCORE_FEED)
        return feed_src.pair_sides(feed_src.feed_sides(empty))
    sides = spark.read.parquet(snapshot(root, batches[-1]))
    return feed_src.pair_sides(feed_src.feed_sides(sides))


def feed_source(data_dir: str) -> str:
    """The feed files as a pattern: a stream source reads a folder or a glob,
    and new fetches arrive as new files beside the first."""
    return table_path(data_dir, "boxscore_feed").replace("boxscore_feed.parquet", "boxscore_feed*.parquet")


def feed_stream(spark: SparkSession, source: str, batch_bytes: int = 1 << 30) -> DataFrame:
    """The feed rows, those that have arrived together in one batch of at most
    about ``batch_bytes``: a fetch may be written as many files, and every batch
    goes through all results or the whole history again."""
    return spark.readStream.schema(BOXSCORE_FEED).option("maxBytesPerTrigger", batch_bytes).parquet(source)


def run_results_stream(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Process every available feed file into the results table under
    ``root`` and return the current game rows."""
    query = (
        feed_stream(spark, source)
        .writeStream.foreachBatch(lambda df, batch_id: upsert_batch(spark, root, df, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_results(spark, root)


RESULT_COLUMNS = ["GAME_DATE_EST", "GAME_ID", "HOME_TEAM_ID", "VISITOR_TEAM_ID", "SEASON", "PTS_home", "PTS_away", "HOME_TEAM_WINS"]


def stream_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a results table from the box-score feed read as a stream."""
    root = f"{shared_root(spark)}/tipoff/results_stream/{_tag(data_dir)}"
    out = run_results_stream(spark, feed_source(data_dir), root)
    return out.select(*RESULT_COLUMNS)


def refresh_batch(spark: SparkSession, data_dir: str, root: str, batch: DataFrame, batch_id: int) -> None:
    """Add the batch to the results under ``root`` and run the daily refresh
    with all results so far, for the day of the newest fetch among them."""
    upsert_batch(spark, root, batch, batch_id)
    fetches = spark.read.parquet(snapshot(root, batch_id)).select("FETCHED_AT").union(batch.select("FETCHED_AT"))
    newest = fetches.agg(F.max("FETCHED_AT").alias("_T")).first()["_T"]
    if newest is None:
        return
    as_of = newest.date() if isinstance(newest, dt.datetime) else newest
    refresh_features(
        spark,
        load(spark, data_dir, "games", with_position=True),
        spark.read.parquet(snapshot(root, batch_id)),
        load(spark, data_dir, "web_pages"),
        as_of,
        root,
        lookback_days=(as_of - dt.date(1900, 1, 1)).days,  # every result that the stream has seen
    )


def stream_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh run for each arriving batch of feed rows; returns
    the features after the last batch, which hold every result seen so far."""
    root = f"{shared_root(spark)}/tipoff/refresh_stream/{_tag(data_dir)}"
    query = (
        feed_stream(spark, feed_source(data_dir))
        .writeStream.foreachBatch(lambda df, batch_id: refresh_batch(spark, data_dir, root, df, batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return current_features(spark, root)
