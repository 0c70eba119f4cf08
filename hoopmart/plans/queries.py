"""Run each job end to end on a folder of input tables, using defaults and a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models.lineage import SOURCES, Mart
from hoopmart.plans import backfill, build, corrections, ingest, refresh, update
from hoopmart.sources.game_log import DEFAULT_SEASON, get_complete_games, season_id_of
from hoopmart.sources.season_pages import with_plain_names
from hoopmart.sources.tables import InputFolder
from hoopmart.storage.partitions import PartitionedTable
from hoopmart.storage.scratch import new_folder, temporary_stages
from hoopmart.storage.warehouse import Warehouse


def ingest_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the default season's game-log responses into a table with one row per game."""
    return ingest.ingest_games(InputFolder(spark, data_dir), Warehouse.scratch(spark))


def ingest_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the default season's box scores into a table of player lines."""
    return ingest.ingest_box_scores(
        InputFolder(spark, data_dir), Warehouse.scratch(spark)
    )


def ingest_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest team totals from the season pages and return them with normalized column names."""
    totals = ingest.ingest_season_totals(
        InputFolder(spark, data_dir), Warehouse.scratch(spark)
    )
    return with_plain_names(totals)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the warehouse from the sources; return each model's control totals."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build.build_warehouse(
        inputs.as_written(*SOURCES), warehouse, inputs["lookup_files"]
    )
    return build.compute_control_totals(warehouse)


def refresh_from_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing data, build and validate the warehouse, and return the player report."""
    return refresh.refresh_from_landing(
        InputFolder(spark, data_dir), Warehouse.scratch(spark)
    )


def backfill_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the games of every landed season and season type into a partitioned table."""
    return backfill.backfill_games(
        InputFolder(spark, data_dir), Warehouse.scratch(spark)
    )


def upsert_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the incoming games into a copy of the games table."""
    inputs = InputFolder(spark, data_dir)
    target = corrections.open_games_table(new_folder(spark, "games"), inputs["games"])
    return corrections.upsert_games(target, inputs["game_log"])


@temporary_stages()
def upsert_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert landed box scores into a copy of the player lines, replacing each game's lines."""
    inputs = InputFolder(spark, data_dir)
    target = corrections.open_player_lines_table(
        new_folder(spark, "lines"), inputs["players_fact"]
    )
    changes = corrections.compute_box_score_changes(
        inputs["box_score_responses"], Warehouse.scratch(spark)
    )
    return corrections.upsert_box_scores(target, changes)


def reload_one_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team-game table, then reload the default season from the landed responses."""
    mart = Mart.from_folder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    target = PartitionedTable(
        warehouse, "games_union", mart["games_union"].schema, ["season_id"]
    )
    target.replace(mart["games_union"])
    games = ingest.ingest_games(mart, warehouse, DEFAULT_SEASON)
    return corrections.reload_season(target, games, season_id_of(DEFAULT_SEASON))


@temporary_stages()
def refresh_player_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the player season table from the landed box scores."""
    mart = Mart.from_folder(spark, data_dir)
    folder = new_folder(spark, "player-seasons")
    target = corrections.open_player_seasons_table(folder, mart["fct_player_season"])
    changes = corrections.compute_box_score_changes(
        mart["box_score_responses"], Warehouse.scratch(spark)
    )
    return corrections.refresh_player_season(
        target, mart["players_fact"], changes, mart["games_union"]
    )


def refresh_team_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the team report from the incoming games."""
    mart = Mart.from_folder(spark, data_dir)
    folder = new_folder(spark, "team-report")
    target = corrections.open_team_report_table(folder, mart["rpt_team_season_stats"])
    changes = get_complete_games(mart["game_log"])
    return corrections.refresh_team_report(
        target, mart["games"], changes, mart["seasons"]
    )


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models, apply box-score then game-log updates, and return the player report."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    build.build_models(inputs, warehouse, partition_facts=True)
    update.update_warehouse(
        inputs, warehouse, box_score_responses=inputs["box_score_responses"]
    )
    update.update_warehouse(inputs, warehouse, game_log=inputs["game_log"])
    return warehouse["rpt_player_season_stats"]
