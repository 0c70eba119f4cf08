"""Run individual readers on a folder of input tables. Side outputs go to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.dates import date_from_millis
from hoopmart.operators.reshape import require_all_paired
from hoopmart.schemas import GAME_LOG, PLAYERS_FACT
from hoopmart.sources import box_scores, files, game_log, lookups, season_pages
from hoopmart.sources.tables import InputFolder
from hoopmart.storage.scratch import new_folder, temporary_stages
from hoopmart.storage.warehouse import Warehouse


def read_game_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed team-game rows from each league's current response for the default season."""
    responses = InputFolder(spark, data_dir)["game_log_responses"]
    return game_log.read_game_log(responses, Warehouse.scratch(spark))


def read_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed player stat lines from the current box score of every requested game."""
    responses = InputFolder(spark, data_dir)["box_score_responses"]
    return box_scores.read_box_scores(responses, Warehouse.scratch(spark))


@temporary_stages()
def team_leagues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the team-to-league mapping from the landed game logs."""
    inputs = InputFolder(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    memberships = game_log.team_leagues(inputs["game_log_responses"], warehouse)
    return warehouse.replace("team_leagues", memberships)


@temporary_stages()
def pivot_game_sides(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Pivot home and away rows into one row per game. If ``strict``, fail on any rejected game."""
    games = game_log.pair_delivered_games(InputFolder(spark, data_dir)["game_log"])
    if strict:
        require_all_paired(games)
    return Warehouse.scratch(spark).publish("games", *games)


def first_game_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three lowest game ids, for a trial load of box scores."""
    return box_scores.first_game_ids(InputFolder(spark, data_dir)["games"])


def box_score_fetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored games with missing player stat lines, with their request id and fetch count."""
    inputs = InputFolder(spark, data_dir)
    return box_scores.build_fetch_list(
        inputs["games"], inputs["players_fact"], inputs["box_score_responses"]
    )


def season_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the page for each league and expected year has landed and is usable."""
    pages = InputFolder(spark, data_dir)["season_pages"]
    return season_pages.audit_pages(season_pages.season_tables(pages))


def extract_html_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the totals table of every landed page as one row per cell."""
    return season_pages.html_cells(InputFolder(spark, data_dir)["season_pages"])


def extract_html_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the totals table of every landed page as typed rows, with extra cells in a map."""
    return season_pages.html_rows(InputFolder(spark, data_dir)["season_pages"])


def infer_page_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column names and types across the totals tables of all landed pages."""
    return season_pages.infer_schema(extract_html_cells(spark, data_dir))


def load_lookup_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV lookup files into typed tables and return one row per cell."""
    lookup_files = InputFolder(spark, data_dir)["lookup_files"]
    return lookups.load_lookup_files(lookup_files, Warehouse.scratch(spark))


def json_records_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the game log as JSON records and read it back, converting epoch millis to dates."""
    source = InputFolder(spark, data_dir)["game_log"]
    path = files.write_json_records(source, new_folder(spark, "handover"), "game_log")
    reloaded = files.read_json_records(spark, path, GAME_LOG, multi_line=True)
    return reloaded.withColumn("game_date", date_from_millis(F.col("game_date")))


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the player stat lines as CSV, read them back and overwrite the target table."""
    source = InputFolder(spark, data_dir)["players_fact"]
    path = files.write_csv(source, new_folder(spark, "handover"), "players_fact")
    reloaded = files.read_csv(spark, path, PLAYERS_FACT)
    return Warehouse.scratch(spark).replace("players_fact", reloaded)
