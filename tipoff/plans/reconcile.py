"""Jobs that compare the sources of results and measure players' absences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import clean, reconcile
from tipoff.operators.ingest import upsert_results
from tipoff.plans.games import raw_games
from tipoff.plans.ingest import feed_games
from tipoff.sources.tables import load


def reconcile_results_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's points in the game history, the scraped feed and the player
    lines, with whether they agree."""
    history = upsert_results(raw_games(spark, data_dir))
    return reconcile.reconcile_points(history, feed_games(spark, data_dir), load(spark, data_dir, "player_lines"))


def player_absences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each team fares with and without each of its players."""
    history = clean.drop_preseason(upsert_results(raw_games(spark, data_dir))).where("HOME_TEAM_WINS is not null")
    return reconcile.player_absences(history, load(spark, data_dir, "player_lines"))
