"""Interdependent team and player ratings, solved iteratively with joins and aggregations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.functions.dates import week_start
from hoopmart.models.star import REGULATION_MINUTES, TEAM_GAME_KEY, TEAM_SEASON_KEY
from hoopmart.operators.joins import join_null_safe, repeated_block_joins, repeated_join
from hoopmart.operators.least_squares import solve_normal_equations
from hoopmart.operators.reshape import union_batches
from hoopmart.operators.sizing import broadcast_if_small, fits_broadcast
from hoopmart.storage.scratch import checkpoint, stage

AVERAGE_STRENGTH = 100.0

# Elo parameters: initial rating, maximum weekly change, and the rating difference for 10:1 odds.
ELO_INITIAL_RATING = 1500.0
ELO_K_FACTOR = 20.0
ELO_SCALE = 400.0

# Maximum absolute error of any strength rating compared with the exact solution.
_STRENGTH_TOLERANCE = 5e-8

_OPPONENT_SEASON_KEY = ["season_id", "opponent_id"]

# Identifies a term in the margin regression: one per player, plus one for home court.
_TERM_KEY = ["is_player", "player_id"]


def team_strength(team_results: DataFrame, prior_games: float = 5.0) -> DataFrame:
    """Rate each team's season by opponent-adjusted scoring margin, where 100 is average.

    A rating is the mean of margin plus opponent rating over the team's games, regularized with
    ``prior_games`` ties against an average team. ``schedule_strength`` is the mean opponent rating.
    """
    matchups = checkpoint(
        team_results.groupBy(*TEAM_SEASON_KEY, "opponent_id").agg(
            F.count("*").alias("games"), F.sum("margin").cast("double").alias("margin")
        )
    )
    teams = checkpoint(
        matchups.groupBy(*TEAM_SEASON_KEY)
        .agg(F.sum("games").alias("games"), F.sum("margin").alias("target"))
        .withColumns(
            dict.fromkeys(["diagonal", "own_weight"], F.col("games") + prior_games)
        )
    )
    with repeated_join(
        matchups, _OPPONENT_SEASON_KEY, teams.count()
    ) as join_on_opponent:

        def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
            opponent_values = join_on_opponent(
                vector.toDF(*_OPPONENT_SEASON_KEY, "value")
            )
            return opponent_values.selectExpr(
                *TEAM_SEASON_KEY, "-games * value AS product"
            )

        solution = solve_normal_equations(
            teams,
            TEAM_SEASON_KEY,
            multiply_off_diagonal,
            lambda squared_residual, _: squared_residual**0.5 / prior_games
            <= _STRENGTH_TOLERANCE,
        )
    ratings = solution.withColumn("rating", AVERAGE_STRENGTH + F.col("solution"))
    opponents = ratings.select(*TEAM_SEASON_KEY, "rating").toDF(
        *_OPPONENT_SEASON_KEY, "rating"
    )
    schedules = (
        matchups.join(opponents, _OPPONENT_SEASON_KEY)
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            (F.sum(F.col("games") * F.col("rating")) / F.sum("games")).alias(
                "schedule_strength"
            )
        )
    )
    return ratings.select(*TEAM_SEASON_KEY, "games", "rating").join(
        schedules, TEAM_SEASON_KEY
    )


def weekly_elo(team_results: DataFrame) -> DataFrame:
    """Compute each team's Elo rating after every week (Monday to Sunday) in which it played.

    Ratings reset to 1500 each season. Expected scores use the ratings at the start of the week, and
    the update is the K-factor times the mean of actual minus expected score. Each iteration
    processes one week of every season and reads only the games for those weeks.
    """
    matchups = team_results.groupBy(
        *TEAM_SEASON_KEY,
        "opponent_id",
        week_start(F.col("game_date")).alias("week_start"),
    ).agg(F.count("*").alias("games"), F.count_if("won").alias("wins"))
    week_key = ["season_id", "week_start"]
    week_no = F.row_number().over(Window.partitionBy("season_id").orderBy("week_start"))
    calendar = matchups.select(*week_key).distinct().withColumn("week_no", week_no)
    matchups = stage(
        join_null_safe(matchups, calendar, week_key), partition_by=["week_no"]
    )
    n_weeks, n_teams = matchups.agg(
        F.max("week_no"), F.count_distinct(*TEAM_SEASON_KEY)
    ).first()

    expected_score = 1 / (
        1 + F.pow(10.0, (F.col("opposing") - F.col("own")) / ELO_SCALE)
    )
    mean_residual = F.sum(F.col("wins") - F.col("games") * expected_score) / F.sum(
        "games"
    )
    weekly_aggs = [
        F.max("week_start").alias("week_start"),
        F.sum("games").alias("games"),
        (F.max("rating") + ELO_K_FACTOR * F.zeroifnull(mean_residual)).alias("rating"),
    ]
    ratings = matchups.groupBy(*TEAM_SEASON_KEY).agg(
        F.lit(ELO_INITIAL_RATING).alias("rating")
    )
    # Ratings are collected and rebroadcast every week, so the total across all weeks must fit
    # within the broadcast limit.
    total_broadcast_rows = n_teams * (n_weeks or 1)
    history = []
    for week in range(1, (n_weeks or 1) + 1):
        lookup = broadcast_if_small(ratings, total_broadcast_rows)
        if not fits_broadcast(total_broadcast_rows):
            lookup = lookup.hint("merge")
        updated_ratings = checkpoint(
            matchups.filter(f"week_no = {week}")
            .join(lookup.toDF(*TEAM_SEASON_KEY, "own"), TEAM_SEASON_KEY)
            .join(lookup.toDF(*_OPPONENT_SEASON_KEY, "opposing"), _OPPONENT_SEASON_KEY)
            .unionByName(ratings, allowMissingColumns=True)
            .groupBy(*TEAM_SEASON_KEY)
            .agg(*weekly_aggs)
        )
        history.append(updated_ratings)
        ratings = updated_ratings.select(*TEAM_SEASON_KEY, "rating")
    return union_batches(history).filter(F.col("games").isNotNull())


def player_impact(
    clean_games: DataFrame,
    results: DataFrame,
    penalty: float = 10.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Estimate player impact on margin per 48 minutes, adjusted for other players and home court.

    Fits a ridge regression of the home margin on each player's signed playing time, using games
    with recorded minutes for both teams. The loss is guaranteed to be within a relative
    ``tolerance`` of the minimum.
    """
    design_matrix = _build_regression_terms(clean_games, results)
    weight = F.col("weight")
    is_player = F.col("is_player")
    term_stats = checkpoint(
        design_matrix.groupBy(*_TERM_KEY).agg(
            F.count("*").alias("games"),
            F.sum(weight * F.col("margin")).alias("target"),
            F.when(is_player, penalty).otherwise(0.0).alias("own_weight"),
            (F.sum(weight**2) + F.when(is_player, penalty).otherwise(0.0)).alias(
                "diagonal"
            ),
            F.sum(weight).alias("net_weight"),
            F.sum(F.when(~is_player, F.col("margin") ** 2)).alias("initial_loss"),
        )
    )
    n_terms, n_games, initial_loss, net_weight_sq_sum = term_stats.agg(
        F.count("*"),
        F.max("games"),
        F.max("initial_loss"),
        F.sum(F.col("net_weight") ** 2),
    ).first()

    def has_converged(squared_residual: float, loss_reduction: float) -> bool:
        # The optimality gap is at most the squared residual divided by the smallest eigenvalue.
        # Eliminating the unpenalised home-court term bounds 1 / eigenvalue by the factor below.
        gap = squared_residual * (
            1 / n_games + net_weight_sq_sum / n_games**2 / penalty
        )
        return gap <= tolerance * max(
            initial_loss - loss_reduction - gap, 1e-20 * initial_loss
        )

    weights = design_matrix.drop("margin")
    # Blocking by team limits data movement per iteration: a player has few teams, a game has two.
    vector_sizes = {("game_id",): n_games or 0, tuple(_TERM_KEY): n_terms}
    with repeated_block_joins(weights, "team_id", vector_sizes) as (
        join_on_game,
        join_on_term,
    ):

        def multiply_gram_matrix(vector: DataFrame) -> DataFrame:
            predicted_margin = F.expr("sum(weight * value) AS value")
            margins = join_on_term(vector).groupBy("game_id").agg(predicted_margin)
            return join_on_game(margins).selectExpr(
                *_TERM_KEY, "weight * value AS product"
            )

        coefs = solve_normal_equations(
            term_stats, _TERM_KEY, multiply_gram_matrix, has_converged
        )
    home_advantage = coefs.filter(~is_player).agg(F.max("solution")).first()[0]
    return coefs.filter(is_player).select(
        "player_id",
        "games",
        F.col("solution").alias("impact"),
        F.lit(home_advantage).cast("double").alias("home_edge"),
    )


def _build_regression_terms(clean_games: DataFrame, results: DataFrame) -> DataFrame:
    """Build the sparse design matrix, with one row per game and term (player or home court).

    Each row holds the term's ``weight`` and the game's ``margin``.
    """
    is_home = F.col("home_away") == "HOME"
    weight = F.when(is_home, 1).otherwise(-1) * F.col("min") / REGULATION_MINUTES
    valid = clean_games.filter(F.col("min").isNotNull())
    weights = stage(
        valid.select(*TEAM_GAME_KEY, "player_id", "home_away", weight.alias("weight"))
    )
    sides = weights.groupBy("game_id").agg(
        (F.bool_or(is_home) & F.bool_or(~is_home)).alias("both")
    )
    games = results.join(sides.filter("both"), "game_id").select(
        "game_id",
        F.col("home_team_id").alias("team_id"),
        (F.col("home_points") - F.col("away_points")).cast("double").alias("margin"),
    )
    margins = games.drop("team_id")
    players = join_null_safe(weights, margins, ["game_id"]).withColumn(
        "is_player", F.lit(True)
    )
    home_court = games.selectExpr(
        "*", "false AS is_player", "0 AS player_id", "1 AS weight"
    )
    return stage(players.drop("home_away").unionByName(home_court))
