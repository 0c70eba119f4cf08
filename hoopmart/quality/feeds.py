"""Feed audits: schema drift, data corrections and delivery delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.dates import utc_date
from hoopmart.functions.ids import season_from_code
from hoopmart.functions.numbers import to_plain_string
from hoopmart.models.star import TEAM_GAME_KEY
from hoopmart.operators.joins import join_before_grouping, join_null_safe
from hoopmart.operators.reshape import unpivot_sides, explode_variants
from hoopmart.operators.sequences import last_values, with_running_aggregates
from hoopmart.schemas import DOUBLE, SIDE
from hoopmart.sources.game_log import DELIVERY_ORDER, normalize_deliveries
from hoopmart.sources.responses import (
    BOX_SCORE_FEED,
    FETCH_ORDER,
    Feed,
    decode_numbered,
    is_first_row,
    parse,
    filter_by_response_id,
    with_result_set,
)
from hoopmart.storage.scratch import stage

COMPARED_STATS = ("pts", "reb", "ast")

_ROLES = ("old", "new")


def detect_schema_drift(responses: DataFrame, feed: Feed) -> DataFrame:
    """Report ``missing`` and ``extra`` headers in readable responses, and when they were seen."""
    expected = F.lit(list(feed.headers.values()))
    actual = F.array_compact("headers")
    drift_df = explode_variants(
        with_result_set(responses).filter("readable"),
        {"drift": F.lit("missing"), "names": F.array_except(expected, actual)},
        {"drift": F.lit("extra"), "names": F.array_except(actual, expected)},
        keep=["fetched_at"],
    )
    return (
        drift_df.withColumns({"feed": F.lit(feed.name), "header": F.explode("names")})
        .groupBy("feed", "header", "drift")
        .agg(
            F.count("*").alias("responses"),
            utc_date(F.min("fetched_at")).alias("first_seen"),
            utc_date(F.max("fetched_at")).alias("last_seen"),
        )
    )


def find_box_score_corrections(responses: DataFrame) -> DataFrame:
    """Return the players ``added``, ``removed`` or ``changed`` by each refetch of a box score.

    Each readable response is compared with the previous readable one, using each player's first
    line. Most games are fetched only once and are filtered out before parsing.
    """
    refetched_games = responses.groupBy("game_id").count().filter(F.col("count") > 1)
    refetched = filter_by_response_id(
        responses, join_null_safe(responses, refetched_games, ["game_id"], "left_semi")
    )
    feed = BOX_SCORE_FEED.only("player_id", *COMPARED_STATS)
    lines = stage(
        decode_numbered(parse(refetched), feed, keep=["game_id", *FETCH_ORDER])
    )
    fetches = lines.filter(is_first_row()).select("game_id", *FETCH_ORDER)
    comparison_df = (
        lines.dropna(subset=["player_id"])
        .select(
            "response_id",
            "player_id",
            F.struct("row_no", *COMPARED_STATS).alias("line"),
        )
        .join(_pair_consecutive_fetches(fetches), "response_id")
        .groupBy(F.col("later_id").alias("response_id"), "player_id", "game_id")
        .agg(
            *[
                F.min(F.when(F.col("role") == role, F.col("line"))).alias(role)
                for role in _ROLES
            ]
        )
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(
            F.col("old").dropFields("row_no") != F.col("new").dropFields("row_no"),
            "changed",
        )
    )
    stat_exprs = [
        f"{role}.{name} AS {role}_{name}" for name in COMPARED_STATS for role in _ROLES
    ]
    return (
        comparison_df.withColumn("change_type", change_type)
        .dropna(subset=["change_type"])
        .selectExpr("response_id", "player_id", "game_id", "change_type", *stat_exprs)
    )


def find_game_corrections(stored_games: DataFrame, new_games: DataFrame) -> DataFrame:
    """Return each value that merging ``new_games`` would change, as old and new strings.

    Numbers never use scientific notation. A stored NaN is rendered as ``NaN``, distinct from null.
    """

    def to_side_structs(games: DataFrame, role: str) -> DataFrame:
        sides = unpivot_sides(games, SIDE.names)
        return sides.select("game_id", "home_away", F.struct(*SIDE.names).alias(role))

    def format_value(role: str, name: str) -> Column:
        value = F.col(role)[name]
        text = (
            to_plain_string(value)
            if SIDE[name].dataType == DOUBLE
            else value.cast("string")
        )
        return text.alias(f"{role}_value")

    value_pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[format_value(role, name) for role in _ROLES],
        )
        for name in SIDE.names
    ]
    old_df = to_side_structs(stored_games, "old")
    new_df = to_side_structs(new_games, "new")
    return (
        join_before_grouping(old_df, new_df, ["game_id", "home_away"])
        .filter("old != new")
        .select("game_id", "home_away", F.inline(F.array(*value_pairs)))
        .filter("old_value IS DISTINCT FROM new_value")
        .distinct()
    )


def compute_delivery_delays(game_log: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Summarize, per season, the days from a game to the first and last delivery of its rows.

    These delays show how long a report must wait for its data to be complete and to be final.
    """
    latest = F.max_by(F.struct("season_id", "game_date"), F.struct(*DELIVERY_ORDER))
    team_games = (
        normalize_deliveries(game_log)
        .groupBy(*TEAM_GAME_KEY)
        .agg(
            season_from_code(latest["season_id"]).alias("season_id"),
            F.datediff(utc_date(F.min("received_at")), latest["game_date"]).alias(
                "first_days"
            ),
            F.datediff(utc_date(F.max("received_at")), latest["game_date"]).alias(
                "final_days"
            ),
            (F.min("delivery_id") != F.max("delivery_id")).alias("corrected"),
        )
    )
    return team_games.groupBy("season_id").agg(
        F.count("*").alias("team_games"),
        F.count_if(F.col("first_days") > late_after_days).alias("late"),
        F.count_if("corrected").alias("corrected"),
        F.avg("first_days").alias("avg_days_to_first"),
        F.max("final_days").cast("bigint").alias("max_days_to_final"),
    )


def _pair_consecutive_fetches(fetches: DataFrame) -> DataFrame:
    """Map each readable refetch (``later_id``) to its old and new ``response_id``, one row each."""
    last_two_ids = last_values(F.col("response_id"), 2)
    refetches = with_running_aggregates(
        fetches, ["game_id"], FETCH_ORDER, ids=last_two_ids
    )
    variants = [
        {
            "later_id": F.col("response_id"),
            "role": F.lit(role),
            "response_id": F.get("ids", index),
        }
        for index, role in enumerate(_ROLES)
    ]
    return explode_variants(
        refetches.filter(F.size("ids") == 2), *variants, keep=["game_id"]
    )
