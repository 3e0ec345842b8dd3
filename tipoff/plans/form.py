"""Jobs on standings and players: pre-game standings, player form, lineup
strength, and standings recomputed from results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tipoff.operators import clean, form
from tipoff.operators.ingest import upsert_results
from tipoff.plans.games import cleaned_games, raw_games
from tipoff.session import cut_lineage
from tipoff.sources.tables import load


def clean_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.clean_standings(load(spark, data_dir, "standings", with_position=True))


def players_in_games(spark: SparkSession, data_dir: str, games: DataFrame) -> DataFrame:
    return cut_lineage(form.player_games(load(spark, data_dir, "player_lines"), games))


def standings_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's latest standing of the season before the game's date."""
    return form.standing_before(cleaned_games(spark, data_dir), clean_standings(spark, data_dir))


def player_form_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's mean minutes and points over the latest games played before each game."""
    return form.player_form(players_in_games(spark, data_dir, cleaned_games(spark, data_dir)))


def lineup_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strength of each side's likely lineup before each game, upcoming games included."""
    games = cut_lineage(cleaned_games(spark, data_dir))
    return form.lineup_strength(games, players_in_games(spark, data_dir, games))


def standings_from_games_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored standings beside those counted from game results, with whether they agree."""
    return form.standings_from_results(clean_standings(spark, data_dir), upsert_results(raw_games(spark, data_dir)))
