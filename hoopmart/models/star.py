"""Staging, dimension and fact models.

These models preserve duplicates and invalid values from the sources so that data quality checks
can detect them. See ``hoopmart.models.curated`` for the cleaned versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.errors import require_no_rows
from hoopmart.functions.dates import clock_to_minutes
from hoopmart.functions.ids import season_from_code
from hoopmart.functions.numbers import nan_to_null, threshold_flag
from hoopmart.operators.joins import join_with_bounded_partitions
from hoopmart.operators.reshape import unpivot_sides

TEAM_GAME_KEY = ["game_id", "team_id"]
PLAYER_GAME_KEY = ["game_id", "player_id"]
PLAYER_SEASON_KEY = ["season_id", "player_id"]
TEAM_SEASON_KEY = ["season_id", "team_id"]
GAME_ORDER = ["game_date", "game_id"]

# Box-score columns used to build the fact tables.
LINE_COLUMNS = [
    "game_id",
    "team_id",
    "player_id",
    "pts",
    "reb",
    "ast",
    "min",
    "plus_minus",
]

# Points threshold for the ``is_30_plus`` flag.
BIG_GAME_POINTS = 30

# The length of a game without overtime.
REGULATION_MINUTES = 48

# Plausible (min, max) range, inclusive, for each of a player's single-game stats.
STAT_RANGES = {"pts": (0, 100), "min": (0, 60), "reb": (0, 50), "ast": (0, 30)}


def games_union(games: DataFrame) -> DataFrame:
    """Unpivot each game into a home row and an away row, even if a side's columns are all null."""
    stats = ["pts", "reb", "ast", "fg_pct", "plus_minus"]
    return unpivot_sides(
        games, ["season_id", "team_id", "team_name", "game_date", *stats]
    ).select(
        "game_id",
        season_from_code(F.col("season_id")).alias("season_id"),
        "team_id",
        "team_name",
        "game_date",
        "home_away",
        F.col("pts").alias("points"),
        F.col("reb").alias("rebounds"),
        F.col("ast").alias("assists"),
        nan_to_null(F.col("fg_pct")).alias("fg_pct"),
        nan_to_null(F.col("plus_minus")).alias("plus_minus"),
    )


def has_played() -> Column:
    """Check that ``pts`` has a value, even zero. It is null or NaN if the player did not play."""
    return F.col("pts").isNotNull() & ~F.isnan("pts")


def int_player_game_stats(
    players_fact: DataFrame,
    team_games: DataFrame,
    *,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build box scores for players who played, with season, date, home/away and numeric minutes.

    Game attributes come from ``team_games``, and rows with no match there are dropped. A malformed
    clock string yields null minutes, or raises ``DataError`` if ``strict`` is set. ``keep`` lists
    extra box-score columns to pass through.
    """
    game_info = team_games.select(*TEAM_GAME_KEY, "season_id", "game_date", "home_away")
    stats = join_with_bounded_partitions(
        players_fact.filter(has_played()), game_info, TEAM_GAME_KEY
    )
    minutes = clock_to_minutes(F.col("min"))
    if strict:
        malformed = stats.filter(F.col("min").isNotNull() & minutes.isNull())
        require_no_rows(
            malformed.select(*PLAYER_GAME_KEY, "min"), "Clocks are malformed"
        )
    return stats.select(
        "game_id",
        "season_id",
        "game_date",
        "player_id",
        "team_id",
        "home_away",
        "pts",
        nan_to_null(F.col("reb")).alias("reb"),
        nan_to_null(F.col("ast")).alias("ast"),
        minutes.alias("min"),
        nan_to_null(F.col("plus_minus")).alias("plus_minus"),
        *keep,
    )


def dim_players(players: DataFrame) -> DataFrame:
    """Build the player dimension, keeping every source row."""
    return players.select(
        F.col("id").alias("player_id"),
        "full_name",
        "first_name",
        "last_name",
        "is_active",
    )


def dim_teams(teams: DataFrame) -> DataFrame:
    """Build the team dimension, keeping every source row."""
    return teams.select(
        F.col("id").alias("team_id"),
        F.col("full_name").alias("team_name"),
        "abbreviation",
        "city",
        "state",
        "year_founded",
    )


def fct_player_games(player_game_stats: DataFrame) -> DataFrame:
    """Build the player-game fact table, flagging rows with at least 30 points."""
    return player_game_stats.withColumn(
        "is_30_plus", threshold_flag(F.col("pts"), BIG_GAME_POINTS)
    )


def fct_player_season(facts: DataFrame) -> DataFrame:
    """Aggregate games played, averages and 30-point games by season and player, across teams."""
    return facts.groupBy(*PLAYER_SEASON_KEY).agg(
        F.count_distinct("game_id").alias("games_played"),
        F.avg("pts").alias("avg_points"),
        F.avg("reb").alias("avg_rebounds"),
        F.avg("ast").alias("avg_assists"),
        F.sum("is_30_plus").alias("games_30_plus"),
    )
