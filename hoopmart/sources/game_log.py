"""Read team-game rows from fetched season logs and from the row-level delivery feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.dates import date_from_millis
from hoopmart.functions.ids import normalize_game_id
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.reshape import BAD_GAME_ID, get_paired_games, pivot_sides
from hoopmart.operators.versions import ValidationResult, latest_per_key
from hoopmart.schemas import TEAM_GAMES
from hoopmart.sources.responses import GAME_LOG_FEED, get_current_responses, decode
from hoopmart.sources.tables import replace_nan_with_null
from hoopmart.storage.scratch import stage
from hoopmart.storage.warehouse import Warehouse

# Default request parameters for loading a game log.
DEFAULT_SEASON = "2022-23"
DEFAULT_SEASON_TYPE = "Regular Season"

DELIVERY_ORDER = ["received_at", "delivery_id"]


def season_id_of(season: str) -> int:
    """Parse the season id from a request's season label, e.g. 2022 from ``2022-23``."""
    return int(season.partition("-")[0])


def read_game_log(
    responses: DataFrame,
    warehouse: Warehouse,
    season: str = DEFAULT_SEASON,
    season_type: str = DEFAULT_SEASON_TYPE,
) -> DataFrame:
    """Return the rows from each league's current response for the given season and season type.

    Unreadable responses to those requests are quarantined in ``warehouse``.
    """
    season_df = responses.filter(
        (F.col("season") == season) & (F.col("season_type") == season_type)
    )
    return decode(
        get_current_responses(season_df, GAME_LOG_FEED, warehouse), GAME_LOG_FEED
    )


def team_leagues(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the ``games`` count and first and last dates per team and league in the current logs.

    ``leagues`` is the number of leagues the team appears in. Unreadable responses are quarantined.
    """
    feed = GAME_LOG_FEED.only("game_id", "team_id", "game_date")
    memberships = stage(
        decode(get_current_responses(responses, feed, warehouse), feed, keep=["league"])
        .dropna(subset=["team_id"])
        .groupBy("team_id", "league")
        .agg(
            F.count_distinct("game_id").alias("games"),
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
        )
    )
    league_counts = memberships.groupBy("team_id").agg(F.count("*").alias("leagues"))
    return join_null_safe(memberships, league_counts, ["team_id"])


def normalize_deliveries(game_log: DataFrame) -> DataFrame:
    """Normalize game ids and dates, replace NaN with null, and drop rows with invalid game ids."""
    normalized_df = replace_nan_with_null(game_log).withColumns(
        {
            "game_id": normalize_game_id(F.col("game_id")),
            "game_date": date_from_millis(F.col("game_date")),
        }
    )
    return normalized_df.filter(F.col("game_id").isNotNull())


def pair_delivered_games(game_log: DataFrame) -> ValidationResult:
    """Pivot each team's latest delivery into one wide row per game, and report rejected rows."""
    games = pivot_sides(_latest_deliveries(game_log))
    invalid_id_rows = (
        game_log.filter(normalize_game_id(F.col("game_id")).isNull())
        .withColumn("game_date", date_from_millis(F.col("game_date")))
        .select(*TEAM_GAMES.names, F.lit(BAD_GAME_ID).alias("reason"))
        .distinct()
    )
    return ValidationResult(games.accepted, games.rejected.unionByName(invalid_id_rows))


def get_complete_games(game_log: DataFrame) -> DataFrame:
    """Return the delivered games that have both a home and an away side."""
    return get_paired_games(_latest_deliveries(game_log)).dropna(
        subset=["matchup_ag", "matchup_hg"]
    )


def _latest_deliveries(game_log: DataFrame) -> DataFrame:
    latest = latest_per_key(
        normalize_deliveries(game_log), ["game_id", "team_id"], DELIVERY_ORDER
    )
    return latest.select(*TEAM_GAMES.names)
