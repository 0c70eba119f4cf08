"""Validated tables with one row per key, for analyses that are sensitive to duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.ids import season_from_code
from hoopmart.models.star import PLAYER_GAME_KEY, STAT_RANGES
from hoopmart.operators.reshape import explode_variants
from hoopmart.operators.sizing import repartition_by_size
from hoopmart.operators.versions import ValidationResult, validate_and_deduplicate


def game_results(games: DataFrame) -> ValidationResult:
    """Build one result per game with a winner, using the home team's season and date.

    Rejects rows with null fields, a tied score or the same home and away team, as well as games
    with conflicting results. The winner is derived from the points, not the ``wl`` columns.
    """
    scores = games.select(
        "game_id",
        season_from_code(F.col("season_id_hg")).alias("season_id"),
        F.col("game_date_hg").alias("game_date"),
        F.col("team_id_hg").alias("home_team_id"),
        F.col("team_id_ag").alias("away_team_id"),
        F.col("pts_hg").alias("home_points"),
        F.col("pts_ag").alias("away_points"),
    )
    home_team = F.col("home_team_id")
    away_team = F.col("away_team_id")
    home_points = F.col("home_points")
    away_points = F.col("away_points")
    reject_reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"null_{name}") for name in scores.columns],
        F.when(home_team == away_team, "same_team"),
        F.when(home_points == away_points, "level_score"),
    )
    winner = F.when(home_points > away_points, home_team).when(
        away_points > home_points, away_team
    )
    return validate_and_deduplicate(
        scores.withColumn("winner_id", winner), ["game_id"], reject_reason
    )


def team_results(results: DataFrame) -> DataFrame:
    """Unpivot each game result into one row for the home team and one for the away team."""
    projections = [
        {
            "team_id": F.col(f"{side}_team_id"),
            "opponent_id": F.col(f"{opponent}_team_id"),
            "home_away": F.lit(side.upper()),
            "points": F.col(f"{side}_points"),
            "margin": F.col(f"{side}_points") - F.col(f"{opponent}_points"),
            "won": F.col(f"{side}_points") > F.col(f"{opponent}_points"),
        }
        for side, opponent in (("home", "away"), ("away", "home"))
    ]
    return explode_variants(
        results, *projections, keep=["game_id", "season_id", "game_date"]
    )


def clean_player_games(facts: DataFrame) -> ValidationResult:
    """Validate and deduplicate the facts to one row per game and player.

    Rejects rows with a null player, season or date, or an out-of-range stat. If the remaining rows
    for a game and player conflict, they are all rejected too.
    """
    required_columns = ("player_id", "season_id", "game_date")
    reject_reason = F.coalesce(
        *[F.when(F.col(name).isNull(), f"null_{name}") for name in required_columns],
        *[
            F.when(~F.col(name).between(*bounds), f"{name}_out_of_range")
            for name, bounds in STAT_RANGES.items()
        ],
    )
    home_away = F.col("home_away")
    player_games = repartition_by_size(
        facts.withColumn("home_away", home_away == "HOME"), PLAYER_GAME_KEY
    )
    validation_result = validate_and_deduplicate(
        player_games, PLAYER_GAME_KEY, reject_reason
    )
    side_label = F.when(home_away, "HOME").when(~home_away, "AWAY")
    return ValidationResult(
        *[df.withColumn("home_away", side_label) for df in validation_result]
    )
