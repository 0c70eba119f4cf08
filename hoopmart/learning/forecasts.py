"""Forecasts for the latest season, from models trained on earlier seasons.

To prevent data leakage, a row's features use only earlier dates in its season and earlier seasons.
A game never contributes to its own forecast, and the latest season is excluded from training.
"""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.learning.linear import fit, linear_score, with_neutral_examples
from hoopmart.models.curated import team_results
from hoopmart.models.star import PLAYER_GAME_KEY
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.sizing import repartition_by_size
from hoopmart.storage.scratch import stage
from hoopmart.storage.warehouse import Warehouse

HOME_WIN_MODEL = "home_win_model"
PLAYER_POINTS_MODEL = "player_points_model"

# Pseudo-counts added to the number of games to shrink small-sample averages toward zero.
_TEAM_PRIOR_GAMES = 8
_PLAYER_PRIOR_GAMES = 1

# Weight of a game from the previous two seasons, relative to a current-season game.
_PAST_WEIGHT = 0.5

_MIN_PROBABILITY = 1e-3


def home_win_forecast(results: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the home win probability ``p_home`` and the outcome of each latest-season game.

    Fits a logistic regression on the difference between the teams' mean margins in the current
    season and the previous two. The model is saved to ``home_win_model`` and read back for scoring.
    """
    team_games = _with_history(stage(team_results(results)), "team_id", ["margin"])
    sign = F.when(F.col("home_away") == "HOME", 1).otherwise(-1)
    features = {
        f"{period}_gap": F.sum(
            sign
            * F.col(f"{period}_margin")
            / (F.col(f"{period}_games") + _TEAM_PRIOR_GAMES)
        )
        for period in ("season", "past")
    }
    games = team_games.groupBy("game_id", "season_id").agg(
        F.bool_or(sign * F.col("margin") > 0).alias("home_won"),
        *[value.alias(name) for name, value in features.items()],
    )
    train_df, forecast_df = _split_at_latest_season(games)

    examples = train_df.select(
        *features, F.col("home_won").cast("double").alias("label")
    )
    estimator = LogisticRegression(regParam=1e-3, maxIter=25)
    model = fit(estimator, with_neutral_examples(examples, [0.0, 1.0]), list(features))
    probability = 1 / (
        1 + F.exp(-linear_score(warehouse.replace(HOME_WIN_MODEL, model)))
    )
    p_home = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return forecast_df.select("game_id", "home_won", p_home.alias("p_home"))


def player_points_forecast(clean_games: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return ``predicted_pts`` and actual points for each player and game in the latest season.

    Fits a linear regression on the player's prior points and minutes, inverse game counts and a
    home court flag. The model is saved to ``player_points_model`` and read back for scoring.
    """
    stat_lines = stage(
        clean_games.select(
            *PLAYER_GAME_KEY, "season_id", "game_date", "home_away", "pts", "min"
        )
    )
    season_games = F.col("season_games") + _PLAYER_PRIOR_GAMES
    weighted_games = season_games + _PAST_WEIGHT * F.col("past_games")
    features = {
        "season_points": F.col("season_pts") / season_games,
        "season_novelty": 1 / season_games,
        "usual_points": (F.col("season_pts") + _PAST_WEIGHT * F.col("past_pts"))
        / weighted_games,
        "usual_minutes": (F.col("season_min") + _PAST_WEIGHT * F.col("past_min"))
        / weighted_games,
        "novelty": 1 / weighted_games,
        "at_home": (F.col("home_away") == "HOME").cast("double"),
    }
    games = _with_history(stat_lines, "player_id", ["pts", "min"]).withColumns(features)
    train_df, forecast_df = _split_at_latest_season(
        games.select(*PLAYER_GAME_KEY, "season_id", "pts", *features)
    )

    examples = train_df.select(*features, F.col("pts").alias("label"))
    estimator = LinearRegression(regParam=1e-3, solver="normal")
    model = fit(estimator, with_neutral_examples(examples, [0.0, 1.0]), list(features))
    points = linear_score(warehouse.replace(PLAYER_POINTS_MODEL, model))
    return forecast_df.select(
        *PLAYER_GAME_KEY, "pts", F.greatest(points, F.lit(0.0)).alias("predicted_pts")
    )


def _with_history(
    df: DataFrame, entity_col: str, stat_cols: Sequence[str]
) -> DataFrame:
    """Add point-in-time totals for a team or player, using only games before each row's date.

    For ``games`` and each stat, ``season_<name>`` sums the season's earlier dates and
    ``past_<name>`` the previous two seasons. The windows run over daily aggregates. Stats are
    summed as integer thousandths so that the results do not depend on row order.
    """
    daily_key = [entity_col, "season_id", "game_date"]
    season_window = Window.partitionBy(entity_col, "season_id").orderBy("game_date")
    windows = {
        "past": Window.partitionBy(entity_col)
        .orderBy("season_id")
        .rangeBetween(-2, -1),
        "season": season_window.rowsBetween(Window.unboundedPreceding, -1),
    }
    sum_cols = ["games", *stat_cols]
    daily_totals = (
        repartition_by_size(df, daily_key)
        .withColumn("games", F.lit(1))
        .groupBy(*daily_key)
        .agg(*[F.sum(F.floor(F.col(name) * 1000)).alias(name) for name in sum_cols])
    )
    daily_totals = repartition_by_size(daily_totals, [entity_col])
    history_cols = [
        (F.zeroifnull(F.sum(name).over(window)) / 1000).alias(f"{period}_{name}")
        for period, window in windows.items()
        for name in sum_cols
    ]
    return join_null_safe(df, daily_totals.select(*daily_key, *history_cols), daily_key)


def _split_at_latest_season(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    df = stage(df)
    season = F.col("season_id")
    latest_season = F.lit(df.agg(F.max("season_id")).first()[0])
    return df.filter(season < latest_season), df.filter(season == latest_season)
