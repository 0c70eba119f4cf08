"""Queries that each train and apply a model using a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.learning import anomalies, forecasts, styles
from hoopmart.models.lineage import Mart
from hoopmart.storage.warehouse import Warehouse


def home_win_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the home team's win probability for each game of the latest season."""
    results = Mart.from_folder(spark, data_dir)["game_results"]
    return forecasts.home_win_forecast(results, Warehouse.scratch(spark))


def player_points_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each player's points in every game of the latest season."""
    clean_games = Mart.from_folder(spark, data_dir)["clean_player_games"]
    return forecasts.player_points_forecast(clean_games, Warehouse.scratch(spark))


def similar_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar seasons by other players for each player season."""
    return styles.find_similar_seasons(_profiles(spark, data_dir))


def player_archetypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster player seasons into six playing styles."""
    return styles.assign_archetypes(_profiles(spark, data_dir))


def flag_anomalous_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box score lines that pass the range checks but are likely recording errors."""
    mart = Mart.from_folder(spark, data_dir)
    return anomalies.detect_anomalous_lines(mart["players_fact"], mart["games_union"])


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return styles.build_profiles(
        Mart.from_folder(spark, data_dir)["clean_player_games"]
    )
