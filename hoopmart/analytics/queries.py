"""Entry points that each run one analytics query on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from hoopmart.analytics import (
    dashboards,
    players,
    ratings,
    season_totals,
    teammates,
    teams,
)
from hoopmart.models.lineage import Mart
from hoopmart.sources import season_pages
from hoopmart.storage.warehouse import Warehouse


def team_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a table of each team's names with their validity dates."""
    history = teams.name_history(Mart.from_folder(spark, data_dir)["games_union"])
    return Warehouse.scratch(spark).replace("team_name_history", history)


def conference_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank teams within their conference for each season."""
    mart = Mart.from_folder(spark, data_dir)
    return teams.conference_standings(mart["team_results"], mart["teams_dictionary"])


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the all-time record for each pair of teams that have played each other."""
    return teams.head_to_head(Mart.from_folder(spark, data_dir)["team_results"])


def team_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's longest and final streaks per season."""
    return teams.streaks(Mart.from_folder(spark, data_dir)["team_results"])


def rest_day_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate game results by home/away and days of rest."""
    return teams.rest_day_splits(Mart.from_folder(spark, data_dir)["team_results"])


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's offensive and defensive rating (per 100 possessions) by season."""
    return teams.efficiency(Mart.from_folder(spark, data_dir)["games"])


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate teams by scoring margin, adjusted for strength of schedule."""
    return ratings.team_strength(Mart.from_folder(spark, data_dir)["team_results"])


def team_elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's weekly Elo ratings for each season."""
    return ratings.weekly_elo(Mart.from_folder(spark, data_dir)["team_results"])


def player_impact_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's effect on margin, adjusted for teammates, opponents and home court."""
    mart = Mart.from_folder(spark, data_dir)
    return ratings.player_impact(mart["clean_player_games"], mart["game_results"])


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's top ten players in points, rebounds and assists per game."""
    mart = Mart.from_folder(spark, data_dir)
    return players.season_leaders(mart["fct_player_season"], mart["dim_players"])


def player_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's season shooting percentages, weighted by attempts."""
    mart = Mart.from_folder(spark, data_dir)
    return players.shooting(mart["players_fact"], mart["games_union"])


def player_rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rolling scoring averages and season-to-date totals after every game."""
    return players.rolling_form(Mart.from_folder(spark, data_dir)["clean_player_games"])


def player_career_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's scoring change, career totals and percentile rank by season."""
    return players.career_progress(
        Mart.from_folder(spark, data_dir)["clean_player_games"]
    )


def player_team_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's team stints, from which trades can be inferred."""
    return players.team_stints(Mart.from_folder(spark, data_dir)["clean_player_games"])


def teammate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shared games, wins and average combined points for each pair of teammates."""
    mart = Mart.from_folder(spark, data_dir)
    return teammates.teammate_pairs(mart["clean_player_games"], mart["game_results"])


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the teammate graph across teams, leagues and seasons."""
    return teammates.teammate_components(
        Mart.from_folder(spark, data_dir)["clean_player_games"]
    )


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scoring metrics for every combination of season, team and home/away filters."""
    return dashboards.dashboard_cube(
        Mart.from_folder(spark, data_dir)["fct_player_games"]
    )


def scoring_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count player games by team, season and scoring tier."""
    mart = Mart.from_folder(spark, data_dir)
    return dashboards.scoring_tier_counts(
        mart["fct_player_games"], mart["scoring_tiers"]
    )


def position_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each team's season totals by position group, with the bench as its own group."""
    mart = Mart.from_folder(spark, data_dir)
    return dashboards.position_production(
        mart["players_fact"], mart["games_union"], mart["lookup_files"]
    )


def approx_distinct_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct players and games per team, per season and overall."""
    return dashboards.approx_distinct_players(
        Mart.from_folder(spark, data_dir)["fct_player_games"]
    )


def approx_stat_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the main box score stats for each season."""
    return dashboards.approx_stat_quantiles(
        Mart.from_folder(spark, data_dir)["fct_player_games"]
    )


def labelled_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the team totals from the season pages into one labelled row per statistic."""
    mart = Mart.from_folder(spark, data_dir)
    return season_totals.labelled_totals(_page_totals(mart), mart["lookup_files"])


def reconcile_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the team totals from the season pages against the stored games."""
    mart = Mart.from_folder(spark, data_dir)
    return season_totals.reconcile_totals(_page_totals(mart), mart["games"])


def _page_totals(mart: Mart) -> DataFrame:
    return season_pages.season_totals(season_pages.season_tables(mart["season_pages"]))
