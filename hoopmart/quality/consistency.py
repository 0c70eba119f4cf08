"""Cross-column consistency checks for source errors that single-column checks cannot detect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.dates import clock_to_minutes
from hoopmart.functions.numbers import nan_to_null


def find_line_inconsistencies(players_fact: DataFrame) -> DataFrame:
    """Return one row per box-score line and violated arithmetic rule, named in ``fault``.

    Null and NaN stats are not violations.
    """

    def stat_col(name: str) -> Column:
        return nan_to_null(F.col(name))

    expected_points = 2 * stat_col("fgm") + stat_col("fg3m") + stat_col("ftm")
    violation_conditions = {
        "points_differ_from_shots": stat_col("pts") != expected_points,
        "rebounds_differ_from_parts": stat_col("reb")
        != stat_col("oreb") + stat_col("dreb"),
        "more_field_goals_than_tried": stat_col("fgm") > stat_col("fga"),
        "more_threes_than_tried": stat_col("fg3m") > stat_col("fg3a"),
        "more_free_throws_than_tried": stat_col("ftm") > stat_col("fta"),
        "more_threes_than_field_goals": stat_col("fg3m") > stat_col("fgm"),
    }
    return _explode_violations(
        players_fact, ["game_id", "team_id", "player_id"], violation_conditions
    )


def find_game_inconsistencies(games: DataFrame) -> DataFrame:
    """Return one row per game and violated home/away consistency rule, named in ``fault``.

    Missing values are not violations.
    """
    home_margin = F.col("pts_hg") - F.col("pts_ag")

    def has_result_mismatch(suffix: str, margin: Column) -> Column:
        result = F.col(f"wl_{suffix}")
        return ((result == "W") & (margin <= 0)) | ((result == "L") & (margin >= 0))

    def has_margin_mismatch(suffix: str, margin: Column) -> Column:
        return nan_to_null(F.col(f"plus_minus_{suffix}")) != margin

    violation_conditions = {
        "seasons_differ": F.col("season_id_hg") != F.col("season_id_ag"),
        "dates_differ": F.col("game_date_hg") != F.col("game_date_ag"),
        "same_team": F.col("team_id_hg") == F.col("team_id_ag"),
        "result_differs_from_points": has_result_mismatch("hg", home_margin)
        | has_result_mismatch("ag", -home_margin),
        "margin_differs_from_points": has_margin_mismatch("hg", home_margin)
        | has_margin_mismatch("ag", -home_margin),
    }
    return _explode_violations(games, ["game_id"], violation_conditions)


def profile_clock_formats(players_fact: DataFrame) -> DataFrame:
    """Profile clock formats, masking each number as 9, and report whether they parse to minutes.

    Shows what a strict build would fail on, and whether the feed has changed its format.
    """
    clock = F.col("min")
    clock_format = F.regexp_replace(clock, "[0-9]+", "9").alias("shape")
    return (
        players_fact.filter(clock.isNotNull())
        .groupBy(clock)
        .count()
        .groupBy(clock_format)
        .agg(
            F.bool_and(clock_to_minutes(clock).isNotNull()).alias("readable"),
            F.sum("count").alias("line_count"),
            F.min(clock).alias("example"),
        )
    )


def _explode_violations(
    df: DataFrame, keys: Sequence[str], violation_conditions: Mapping[str, Column]
) -> DataFrame:
    violations = F.array(
        *[F.when(condition, name) for name, condition in violation_conditions.items()]
    )
    return df.select(*keys, F.explode(violations).alias("fault")).filter(
        F.col("fault").isNotNull()
    )
