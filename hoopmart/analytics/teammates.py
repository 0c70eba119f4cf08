"""Teammate pair statistics and connected components.

Two players are teammates if both have a clean stat line for the same team in the same game.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.models.star import TEAM_GAME_KEY, TEAM_SEASON_KEY
from hoopmart.operators.components import connected_components
from hoopmart.operators.joins import flag_matches, join_null_safe
from hoopmart.operators.pairs import generate_member_pairs
from hoopmart.operators.sizing import shuffle_hash_if_large
from hoopmart.storage.scratch import checkpoint, stage


def teammate_pairs(clean_games: DataFrame, results: DataFrame) -> DataFrame:
    """Compute shared games, wins and average combined points per teammate pair and season."""
    winners = shuffle_hash_if_large(
        results.select("game_id", F.col("winner_id").alias("team_id"))
    )
    stat_lines = clean_games.select(*TEAM_GAME_KEY, "season_id", "player_id", "pts")
    stat_lines = stage(flag_matches(stat_lines, winners, TEAM_GAME_KEY, "won"))
    return (
        generate_member_pairs(
            stat_lines, TEAM_SEASON_KEY, ["game_id", "won"], "player_id"
        )
        .withColumns(
            {"player_a": F.col("a.player_id"), "player_b": F.col("b.player_id")}
        )
        .groupBy(*TEAM_SEASON_KEY, "player_a", "player_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
            F.avg(F.col("a.pts") + F.col("b.pts")).alias("avg_combined_points"),
        )
    )


def teammate_components(clean_games: DataFrame) -> DataFrame:
    """Return each player's connected component in the teammate graph and direct teammate count.

    ``pool_id`` is the component's smallest player id. Connecting each player to the smallest id in
    the lineup gives the same components as connecting all pairs, with only one edge per stat line.
    """
    lineups = stage(clean_games.select(*TEAM_GAME_KEY, "player_id"))
    min_player_ids = lineups.groupBy(*TEAM_GAME_KEY).agg(
        F.min("player_id").alias("anchor")
    )
    edges = join_null_safe(lineups, min_player_ids, TEAM_GAME_KEY).select(
        "player_id", "anchor"
    )
    components = connected_components(edges).withColumnRenamed("node", "player_id")
    player_components = checkpoint(
        lineups.select("player_id")
        .distinct()
        .join(components, "player_id", "left")
        .withColumn("component", F.coalesce("component", "player_id"))
    )
    component_stats = player_components.groupBy("component").agg(
        F.min("player_id").alias("pool_id"), F.count("*").alias("pool_size")
    )
    teammate_counts = (
        generate_member_pairs(lineups, ["team_id"], ["game_id"], "player_id")
        .selectExpr("a.player_id AS a", "b.player_id AS b")
        .distinct()
        .select(F.explode(F.array("a", "b")).alias("player_id"))
        .groupBy("player_id")
        .agg(F.count("*").alias("teammates"))
    )
    return (
        join_null_safe(player_components, component_stats, ["component"])
        .join(teammate_counts, "player_id", "left")
        .fillna({"teammates": 0})
        .drop("component")
    )
