"""Player season and career metrics. ``clean_games`` is the ``clean_player_games`` table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.analytics.teams import FREE_THROW_WEIGHT
from hoopmart.functions.numbers import ratio
from hoopmart.models.reports import PLAYER_METRICS
from hoopmart.models.star import (
    GAME_ORDER,
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    int_player_game_stats,
)
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.reshape import explode_variants
from hoopmart.operators.sequences import (
    last_values,
    run_number,
    with_preceding_row_count,
    with_running_aggregates,
)
from hoopmart.operators.sizing import repartition_by_size, estimate_num_partitions
from hoopmart.storage.scratch import checkpoint, stage

SHOT_COLUMNS = ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta")


def season_leaders(
    player_seasons: DataFrame,
    dim_players: DataFrame,
    places: int = 10,
    min_games: int = 5,
) -> DataFrame:
    """Rank each season's top players by points, rebounds and assists per game. Ties share a rank.

    Spark pushes the rank limit down into each task, so only top-N candidates are shuffled.
    """
    eligible = player_seasons.dropna(subset=PLAYER_SEASON_KEY).filter(
        F.col("games_played") >= min_games
    )
    averages = explode_variants(
        eligible,
        *[
            {"metric": F.lit(name), "per_game": F.col(f"avg_{name}")}
            for name in PLAYER_METRICS
        ],
        keep=[*PLAYER_SEASON_KEY, "games_played"],
    )
    rank_window = Window.partitionBy("season_id", "metric").orderBy(F.desc("per_game"))
    player_names = dim_players.groupBy("player_id").agg(
        F.min("full_name").alias("player_name")
    )
    return (
        averages.dropna(subset=["per_game"])
        .withColumn("place", F.rank().over(rank_window))
        .filter(F.col("place") <= places)
        .join(player_names, "player_id", "left")
        .select(
            "season_id",
            "metric",
            "player_id",
            "player_name",
            F.col("place").cast("bigint"),
            "per_game",
            "games_played",
        )
    )


def shooting(players_fact: DataFrame, team_games: DataFrame) -> DataFrame:
    """Compute each player's season shooting percentages from total makes and attempts.

    Stat lines with a null in any of the six ``SHOT_COLUMNS`` are excluded.
    """
    stat_lines = int_player_game_stats(players_fact, team_games, keep=SHOT_COLUMNS)
    fg_made, fg_attempts = F.sum("fgm"), F.sum("fga")
    true_shooting_attempts = fg_attempts + FREE_THROW_WEIGHT * F.sum("fta")
    return (
        stat_lines.dropna(subset=[*PLAYER_SEASON_KEY, *SHOT_COLUMNS])
        .groupBy(*PLAYER_SEASON_KEY)
        .agg(
            fg_attempts.alias("attempts"),
            ratio(fg_made, fg_attempts).alias("fg_pct"),
            ratio(F.sum("fg3m"), F.sum("fg3a")).alias("fg3_pct"),
            ratio(F.sum("ftm"), F.sum("fta")).alias("ft_pct"),
            ratio(fg_made + 0.5 * F.sum("fg3m"), fg_attempts).alias("effective_pct"),
            ratio(F.sum("pts"), 2 * true_shooting_attempts).alias("true_pct"),
        )
    )


def rolling_form(clean_games: DataFrame) -> DataFrame:
    """Compute season-to-date games and points, and rolling scoring averages, after each game.

    ``avg_last_5`` covers the current game and the previous four; ``avg_last_14_days`` covers whole
    calendar days. Games are sorted only within each player and date. Aggregates over earlier dates
    are computed on one summary row per date, which is then prepended to that date's games.
    """
    games = clean_games.select(*PLAYER_GAME_KEY, "season_id", "game_date", "pts")
    day_key = [*PLAYER_SEASON_KEY, "game_date"]
    day_window = Window.partitionBy(*day_key).orderBy(F.asc_nulls_first("game_id"))
    running_window = day_window.rowsBetween(Window.unboundedPreceding, 0)
    intraday = stage(
        repartition_by_size(games, day_key).withColumns(
            {
                "games": F.count("*").over(running_window),
                "points": F.sum("pts").over(running_window),
                "last_5": F.collect_list("pts").over(day_window.rowsBetween(-4, 0)),
                "ends_day": F.lead("game_id").over(day_window).isNull(),
            }
        )
    )

    season_window = Window.partitionBy(*PLAYER_SEASON_KEY).orderBy(
        F.unix_date("game_date")
    )
    prior_days_window = season_window.rowsBetween(Window.unboundedPreceding, -1)
    window_14d = season_window.rangeBetween(-13, 0)
    carryover = F.struct(
        F.zeroifnull(F.sum("games").over(prior_days_window)).alias("games"),
        F.zeroifnull(F.sum("points").over(prior_days_window)).alias("points"),
        F.flatten(
            F.collect_list("last_5").over(season_window.rowsBetween(-4, -1))
        ).alias("last_5"),
        (F.sum("points").over(window_14d) / F.sum("games").over(window_14d)).alias(
            "fortnight"
        ),
    )
    daily_totals = repartition_by_size(intraday.filter("ends_day"), PLAYER_SEASON_KEY)
    carryover_rows = daily_totals.select(*day_key, carryover.alias("before"))

    last_5 = F.slice(F.reverse(F.concat("before.last_5", "last_5")), 1, 5)
    last_5_total = F.aggregate(last_5, F.lit(0.0), lambda total, points: total + points)
    return (
        repartition_by_size(
            intraday.unionByName(carryover_rows, allowMissingColumns=True), day_key
        )
        .withColumn("before", F.first("before").over(running_window))
        .filter(F.col("game_id").isNotNull())
        .select(
            *games.columns,
            (F.col("before.games") + F.col("games")).alias("game_no"),
            (F.col("before.points") + F.col("points")).alias("season_points"),
            (last_5_total / F.size(last_5)).alias("avg_last_5"),
            F.col("before.fortnight").alias("avg_last_14_days"),
        )
    )


def career_progress(clean_games: DataFrame) -> DataFrame:
    """Compute each player's season-over-season scoring change and running career totals.

    ``share_below`` is the fraction of that season's players with a lower scoring average.
    """
    player_seasons = checkpoint(
        clean_games.groupBy("player_id", "season_id").agg(
            F.count("*").alias("games"),
            F.avg("pts").alias("avg_points"),
            F.sum("pts").alias("points"),
        )
    )
    # Staging gives Spark size statistics for this small table, so the join does not shuffle the
    # larger side by season.
    player_counts = stage(
        player_seasons.groupBy("season_id").agg(F.count("*").alias("peers"))
    )
    ranked = with_preceding_row_count(
        player_seasons, ["season_id"], "avg_points", "peers_below"
    )
    ranked_with_counts = join_null_safe(ranked, player_counts, ["season_id"])
    career_window = Window.partitionBy("player_id").orderBy("season_id")
    prev_season_avg = F.max("avg_points").over(career_window.rangeBetween(-1, -1))
    return repartition_by_size(
        ranked_with_counts, ["player_id"], player_seasons.count()
    ).select(
        "player_id",
        "season_id",
        "games",
        "avg_points",
        (F.col("avg_points") - prev_season_avg).alias("points_change"),
        F.sum("games").over(career_window).alias("career_games"),
        F.sum("points").over(career_window).alias("career_points"),
        (F.col("peers_below") / F.col("peers")).alias("share_below"),
    )


def team_stints(clean_games: DataFrame) -> DataFrame:
    """Group each player's consecutive games for the same team into stints.

    Stints can span seasons, and each one includes the player's previous team.
    """
    games = clean_games.select("player_id", *GAME_ORDER, "team_id", "pts")
    team = F.col("team_id")
    aggs = {"stint_no": run_number(team), "teams": last_values(team, 2)}
    stint_games = with_running_aggregates(
        games, ["player_id"], GAME_ORDER, estimate_num_partitions(games), **aggs
    )
    return stint_games.groupBy("player_id", "stint_no", "team_id").agg(
        F.max(F.nullif(F.get("teams", 0), team)).alias("previous_team_id"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
        F.count("*").alias("games"),
        F.sum("pts").alias("points"),
    )
