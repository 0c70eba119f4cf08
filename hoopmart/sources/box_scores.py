"""Build box-score requests and read player lines from the fetched responses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.functions.dates import utc_date
from hoopmart.functions.ids import normalize_game_id, request_id
from hoopmart.sources.responses import BOX_SCORE_FEED, get_current_responses, decode
from hoopmart.storage.warehouse import Warehouse


def build_game_requests(games: DataFrame) -> DataFrame:
    """Return each distinct valid ``game_id``, normalized, with its ``request_id``."""
    ids = (
        games.select(normalize_game_id(F.col("game_id")).alias("game_id"))
        .distinct()
        .dropna()
    )
    return ids.withColumn("request_id", request_id(F.col("game_id")))


def first_game_ids(games: DataFrame, count: int = 3) -> DataFrame:
    """Return the numerically smallest game ids with their rank (``place``), for a trial load."""
    numeric_order = [F.length("game_id"), "game_id"]
    first_games = build_game_requests(games).orderBy(*numeric_order).limit(count)
    rank = F.row_number().over(Window.orderBy(*numeric_order)).cast("bigint")
    return first_games.select(rank.alias("place"), "game_id", "request_id")


def build_fetch_list(
    games: DataFrame, players_fact: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return games with no player lines, with their fetch attempt count and last attempt date."""
    attempts = responses.groupBy(F.col("game_id").alias("request_id")).agg(
        F.count("*").alias("attempts"),
        utc_date(F.max("fetched_at")).alias("last_attempt"),
    )
    loaded_games = build_game_requests(players_fact.select("game_id").distinct())
    return (
        build_game_requests(games)
        .join(loaded_games, "game_id", "left_anti")
        .join(attempts, "request_id", "left")
        .fillna({"attempts": 0})
        .select("game_id", "request_id", "attempts", "last_attempt")
    )


def read_box_scores(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the player lines from each game's current box score, with their ``response_id``.

    Unreadable responses are quarantined in ``warehouse``.
    """
    current_responses = get_current_responses(responses, BOX_SCORE_FEED, warehouse)
    return decode(current_responses, BOX_SCORE_FEED, keep=["response_id"])
