"""Season reports for players and teams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_before_grouping

# Maps each report metric to its column in the fact table.
PLAYER_METRICS = {"points": "pts", "rebounds": "reb", "assists": "ast"}
TEAM_METRICS = ("points", "rebounds", "assists", "fg_pct", "plus_minus")

TEAM_REPORT_KEY = ["season", "team_id", "team_name"]


def rpt_player_season_stats(
    facts: DataFrame,
    team_games: DataFrame,
    dim_players: DataFrame,
    dim_teams: DataFrame,
    seasons: DataFrame,
) -> DataFrame:
    """Report each player's totals, averages and games played by season and team, with names.

    A fact row counts towards every season found on its game's home or away rows. Rows with no
    matching player, team or season are dropped, and a duplicated dimension row double-counts the
    matching facts.

    Dimensions are joined after aggregation, so the fact table is never shuffled by player or by
    team alone. Totals are then multiplied by the duplicate counts to reproduce the join fan-out.
    """
    game_seasons = team_games.select("game_id", "season_id").dropna().distinct()
    labelled_games = with_season_label(game_seasons, seasons).select(
        "game_id", "season"
    )
    season_stats = (
        join_before_grouping(facts, labelled_games, ["game_id"])
        .groupBy("season", "player_id", "team_id")
        .agg(
            *[F.sum(column).alias(metric) for metric, column in PLAYER_METRICS.items()],
            *[
                F.avg(column).alias(f"avg_{metric}")
                for metric, column in PLAYER_METRICS.items()
            ],
            F.count_distinct("game_id").alias("games_played"),
        )
    )
    players = _count_dimension_rows(
        dim_players, "player_id", "full_name", count_as="player_rows"
    )
    teams = _count_dimension_rows(
        dim_teams, "team_id", "team_name", count_as="team_rows"
    )
    enriched_stats = season_stats.join(players, "player_id").join(teams, "team_id")
    fanout = F.col("player_rows") * F.col("team_rows")
    return enriched_stats.select(
        "season",
        "player_id",
        F.col("full_name").alias("player_name"),
        "team_id",
        "team_name",
        *[
            (F.col(metric) * fanout).alias(f"total_{metric}")
            for metric in PLAYER_METRICS
        ],
        *[f"avg_{metric}" for metric in PLAYER_METRICS],
        "games_played",
    )


def rpt_team_season_stats(team_games: DataFrame, seasons: DataFrame) -> DataFrame:
    """Report each team's per-game averages for each season in ``seasons``.

    The team name comes from the game rows, so a renamed team gets one row per name.
    ``avg_fg_pct`` is the mean of per-game percentages, not total makes over total attempts.
    """
    return (
        with_season_label(team_games, seasons)
        .groupBy(*TEAM_REPORT_KEY)
        .agg(
            *[F.avg(metric).alias(f"avg_{metric}") for metric in TEAM_METRICS],
            F.count_distinct("game_id").alias("games_played"),
        )
    )


def with_season_label(df: DataFrame, seasons: DataFrame) -> DataFrame:
    """Join on ``season_id`` to add the season label as ``season``. Unmatched rows are dropped."""
    labels = seasons.select("season_id", F.col("season_label").alias("season"))
    return df.join(labels, "season_id")


def _count_dimension_rows(
    dim_df: DataFrame, key_col: str, name_col: str, count_as: str
) -> DataFrame:
    return dim_df.groupBy(key_col, name_col).agg(F.count("*").alias(count_as))
