"""Team analytics. The ``team_results`` table is defined in ``hoopmart.models.curated``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.functions.ids import season_from_code
from hoopmart.functions.numbers import ratio
from hoopmart.models.star import GAME_ORDER, TEAM_SEASON_KEY
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.reshape import unpivot_sides, explode_variants
from hoopmart.operators.sequences import (
    run_number,
    with_preceding_row_count,
    with_running_aggregates,
)
from hoopmart.storage.scratch import checkpoint

UNKNOWN_CONFERENCE = "Unknown"
MAX_REST_DAYS = 3

# Fraction of free throw attempts that end a possession.
FREE_THROW_WEIGHT = 0.44


def name_history(team_games: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of team names, each valid from its first date until the next.

    If a team has several names on one date, the lexicographically smallest is used. Games are
    pre-aggregated, so the windows process one row per team and date regardless of game count.
    """
    team_window = Window.partitionBy("team_id").orderBy("game_date")
    name_changes = (
        team_games.dropna(subset=["team_id", "team_name", "game_date"])
        .groupBy("team_id", "game_date")
        .agg(F.min("team_name").alias("team_name"))
        .withColumn("earlier_name", F.lag("team_name").over(team_window))
        .filter(~F.col("team_name").eqNullSafe(F.col("earlier_name")))
    )
    return name_changes.select(
        "team_id",
        F.row_number().over(team_window).cast("bigint").alias("version"),
        "team_name",
        F.col("game_date").alias("valid_from"),
        F.lead("game_date").over(team_window).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def conference_standings(
    team_results: DataFrame, teams_dictionary: DataFrame
) -> DataFrame:
    """Compute team records, ranks and games behind per conference and season. Ties share a rank."""
    conferences = teams_dictionary.groupBy("team_id").agg(
        F.min("conference").alias("conference")
    )
    records = checkpoint(
        team_results.groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count_if("won").alias("wins"),
            F.count_if(~F.col("won")).alias("losses"),
            (F.count_if("won") / F.count("*")).alias("win_pct"),
            F.sum("margin").alias("point_diff"),
        )
        .join(conferences, "team_id", "left")
        .fillna({"conference": UNKNOWN_CONFERENCE})
    )
    group_key = ["season_id", "conference"]
    net_wins = F.col("wins") - F.col("losses")
    leaders = records.groupBy(*group_key).agg(F.max(net_wins).alias("best_lead"))
    ranked = with_preceding_row_count(
        records, group_key, "win_pct", "teams_ahead", descending=True
    )
    return join_null_safe(ranked, leaders, group_key).select(
        *TEAM_SEASON_KEY,
        "conference",
        "wins",
        "losses",
        "win_pct",
        "point_diff",
        (F.col("teams_ahead") + 1).alias("place"),
        ((F.col("best_lead") - net_wins) / 2).alias("games_behind"),
    )


def head_to_head(team_results: DataFrame) -> DataFrame:
    """Compute the all-time record for each pair of opponents. ``team_a`` has the smaller id."""
    team = F.col("team_id")
    opponent = F.col("opponent_id")
    winner = F.when(F.col("won"), team).otherwise(opponent)
    return (
        team_results.filter(team < opponent)
        .groupBy(team.alias("team_a"), opponent.alias("team_b"))
        .agg(
            F.count("*").alias("games"),
            F.count_if("won").alias("wins_a"),
            F.count_if(~F.col("won")).alias("wins_b"),
            F.avg("margin").alias("avg_margin_a"),
            F.max("game_date").alias("last_date"),
            F.max_by(winner, F.struct(*GAME_ORDER)).alias("last_winner_id"),
        )
    )


def streaks(team_results: DataFrame) -> DataFrame:
    """Compute each team's longest winning and losing streaks and its final streak per season.

    ``final_streak`` is negative for a losing streak.
    """
    games = team_results.select(*TEAM_SEASON_KEY, *GAME_ORDER, "won")
    length, won = F.col("count"), F.col("won")
    return (
        with_running_aggregates(
            games, TEAM_SEASON_KEY, GAME_ORDER, streak_no=run_number(won)
        )
        .groupBy(*TEAM_SEASON_KEY, "streak_no", "won")
        .count()
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.sum(length).alias("games"),
            F.max(F.when(won, length).otherwise(0)).alias("longest_win"),
            F.max(F.when(~won, length).otherwise(0)).alias("longest_loss"),
            F.max_by(F.when(won, length).otherwise(-length), "streak_no").alias(
                "final_streak"
            ),
        )
    )


def rest_day_splits(team_results: DataFrame) -> DataFrame:
    """Aggregate results by season, home/away and rest days since the team's previous game.

    ``rest_days`` is capped at three and is null for a team's first game of a season. Only the first
    game of a day can have nonzero rest, so the window needs at most two rows per team and date,
    regardless of game count: one each for home and away, holding its first game and daily totals.
    """
    day_key = [*TEAM_SEASON_KEY, "game_date"]
    metrics = {
        "games": F.lit(1).cast("bigint"),
        "wins": F.col("won").cast("bigint"),
        "points": F.col("points"),
        "margin": F.col("margin"),
    }
    daily_totals = (
        team_results.withColumns(metrics)
        .groupBy(*day_key, "home_away")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.min(F.struct("game_id", *metrics)).alias("opener"),
        )
    )
    season_window = Window.partitionBy(*TEAM_SEASON_KEY).orderBy(
        "game_date", "opener.game_id"
    )
    gap = F.datediff("game_date", F.lag("game_date").over(season_window)) - 1
    rest_days = (
        F.when(gap > MAX_REST_DAYS, MAX_REST_DAYS).when(gap < 0, 0).otherwise(gap)
    )
    first_game_metrics = {name: F.col("opener")[name] for name in metrics}
    later_game_metrics = {
        name: F.col(name) - first_game_metrics[name] for name in metrics
    }
    splits = explode_variants(
        daily_totals.withColumn("rest", rest_days),
        {"rest_days": F.col("rest"), **first_game_metrics},
        {"rest_days": F.lit(0), **later_game_metrics},
        keep=["season_id", "home_away"],
    )
    return (
        splits.filter(F.col("games") > 0)
        .groupBy(
            "season_id",
            "home_away",
            F.col("rest_days").cast("bigint").alias("rest_days"),
        )
        .agg(
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
            (F.sum("points") / F.sum("games")).alias("avg_points"),
            (F.sum("margin") / F.sum("games")).alias("avg_margin"),
        )
    )


def efficiency(games: DataFrame) -> DataFrame:
    """Compute each team's pace and points scored and allowed per 100 possessions, by season.

    Games missing a required stat for either team are excluded.
    """
    required_cols = ["pts", "fga", "oreb", "tov", "fta"]
    possessions = _estimate_possessions("")
    opp_possessions = _estimate_possessions("opposing_")
    return (
        unpivot_sides(games, [*TEAM_SEASON_KEY, *required_cols], opposing=required_cols)
        .withColumn("season_id", season_from_code(F.col("season_id")))
        .drop("game_id")
        .dropna()
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("games"),
            F.avg(possessions).alias("pace"),
            ratio(100.0 * F.sum("pts"), F.sum(possessions)).alias("offense"),
            ratio(100.0 * F.sum("opposing_pts"), F.sum(opp_possessions)).alias(
                "defense"
            ),
        )
    )


def _estimate_possessions(prefix: str) -> Column:
    fga, oreb, tov, fta = (
        F.col(prefix + name) for name in ("fga", "oreb", "tov", "fta")
    )
    return fga - oreb + tov + FREE_THROW_WEIGHT * fta
