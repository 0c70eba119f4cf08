"""Build one model from a folder of input tables, store it in a scratch warehouse and return it."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models import curated, star
from hoopmart.models.lineage import Mart
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse


def games_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each wide game row into a home row and an away row."""
    return _materialise_model(spark, data_dir, "games_union")


def int_player_game_stats(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Build box scores for players who played, with season, date, home/away and numeric minutes.

    If ``strict`` is set, a malformed clock string raises an error.
    """
    mart = Mart.from_folder(spark, data_dir)
    stats = star.int_player_game_stats(
        mart["players_fact"], mart["games_union"], strict=strict
    )
    return Warehouse.scratch(spark).replace("int_player_game_stats", stats)


def dim_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player dimension."""
    return _materialise_model(spark, data_dir, "dim_players")


def dim_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension."""
    return _materialise_model(spark, data_dir, "dim_teams")


def fct_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the player-game fact table with its 30-point flag."""
    return _materialise_model(spark, data_dir, "fct_player_games")


def fct_player_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate games played, averages and 30-point games by season and player."""
    return _materialise_model(spark, data_dir, "fct_player_season")


def rpt_player_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's totals and averages by season and team, with player and team names."""
    return _materialise_model(spark, data_dir, "rpt_player_season_stats")


def rpt_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each team's per-game averages by season."""
    return _materialise_model(spark, data_dir, "rpt_team_season_stats")


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one result per game with a winner. Invalid and conflicting rows are quarantined."""
    validation_result = curated.game_results(Mart.from_folder(spark, data_dir)["games"])
    return Warehouse.scratch(spark).publish("game_results", *validation_result)


@temporary_stages()
def clean_player_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one validated fact row per game and player. Rejected rows are quarantined."""
    facts = stage(Mart.from_folder(spark, data_dir)["fct_player_games"])
    validation_result = curated.clean_player_games(facts)
    return Warehouse.scratch(spark).publish("clean_player_games", *validation_result)


def _materialise_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Warehouse.scratch(spark).replace(
        name, Mart.from_folder(spark, data_dir)[name]
    )
