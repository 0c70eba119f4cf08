"""Audits of the stored sources that go beyond passing or failing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numbers import nan_to_null, parse_double, sum_or_zero
from hoopmart.functions.sketches import distinct_sketch, sketch_input
from hoopmart.models.star import TEAM_GAME_KEY, has_played
from hoopmart.operators.joins import flag_matches, join_null_safe
from hoopmart.schemas import DOUBLE
from hoopmart.sources.lookups import read_lookup_records
from hoopmart.sources.tables import replace_nan_with_null
from hoopmart.storage.scratch import stage

RANGES_FILE = "stat_ranges.csv"


def audit_dropped_lines(
    players_fact: DataFrame,
    team_games: DataFrame,
    dim_players: DataFrame,
    dim_teams: DataFrame,
    seasons: DataFrame,
) -> DataFrame:
    """Lines and points by the first reason that keeps them out of the player report.

    Every line has exactly one ``outcome``; those that reach the report have ``reported``. Lines
    are summed per team game once their player is looked up, so the later joins are small.
    """
    lines = (
        flag_matches(players_fact, dim_players, ["player_id"], "player_listed")
        .groupBy(*TEAM_GAME_KEY, "player_listed", has_played().alias("played"))
        .agg(F.count("*").alias("lines"), F.sum(nan_to_null(F.col("pts"))).alias("pts"))
    )
    games = (
        flag_matches(
            team_games.dropna(subset=["game_id"]), seasons, ["season_id"], "listed"
        )
        .groupBy("game_id")
        .agg(F.bool_or("listed").alias("season_listed"))
    )
    lines = join_null_safe(lines, games, ["game_id"], "left")
    lines = flag_matches(lines, team_games, TEAM_GAME_KEY, "has_team_row")
    lines = flag_matches(lines, dim_teams, ["team_id"], "team_listed")
    outcome = (
        F.when(~F.col("played"), "did_not_play")
        .when(F.col("season_listed").isNull(), "no_game")
        .when(~F.col("has_team_row"), "no_team_row")
        .when(~F.col("player_listed"), "unknown_player")
        .when(~F.col("team_listed"), "unknown_team")
        .when(~F.col("season_listed"), "unknown_season")
        .otherwise("reported")
    )
    return lines.groupBy(outcome.alias("outcome")).agg(
        F.sum("lines").alias("line_count"), sum_or_zero("pts").alias("points")
    )


def read_range_rules(lookup_files: DataFrame) -> DataFrame:
    """The distinct hand-kept ranges. A bound that is not a number is null and limits nothing."""
    records = read_lookup_records(
        lookup_files, RANGES_FILE, ["metric", "min_value", "max_value"]
    )
    bounds = [
        parse_double(F.col(name)).alias(name) for name in ("min_value", "max_value")
    ]
    return records.select("metric", *bounds).distinct()


def build_range_report(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """For each rule on a double column of ``rows``: values checked, too low and too high.

    One pass counts how often each value occurs, and the rules are applied to those counts.
    """
    numeric = [column.name for column in rows.schema if column.dataType == DOUBLE]
    rules = stage(rules.filter(F.col("metric").isin(numeric)))
    # At most one name per column, and it keeps all other columns out of the scan.
    metrics = [rule.metric for rule in rules.select("metric").distinct().collect()]
    occurrences = (
        rows.unpivot([], metrics or numeric, "metric", "value")
        .dropna()
        .groupBy("metric", "value")
        .count()
    )
    value, count = F.col("value"), F.col("count")
    # In an inner join the few staged rules go to the counts. The union keeps rules without values.
    return (
        occurrences.join(rules, "metric")
        .unionByName(rules, allowMissingColumns=True)
        .groupBy(*rules.columns)
        .agg(
            sum_or_zero(count).alias("checked"),
            sum_or_zero(F.when(value < F.col("min_value"), count)).alias("too_low"),
            sum_or_zero(F.when(value > F.col("max_value"), count)).alias("too_high"),
        )
    )


def profile_columns(rows: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls or NaNs, and estimated distinct values of every column, in one pass."""
    hashes = replace_nan_with_null(rows).select(
        *[sketch_input(F.col(name)) for name in rows.columns]
    )
    summaries = [
        F.array(F.count(name), F.hll_sketch_estimate(distinct_sketch(name)))
        for name in rows.columns
    ]
    return (
        hashes.toDF(*rows.columns)
        .agg(F.count("*"), *summaries)
        .toDF("_rows", *rows.columns)
        .unpivot("_rows", rows.columns, "column_name", "summary")
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.col("_rows").alias("row_count"),
            (F.col("_rows") - F.get("summary", 0)).alias("null_count"),
            F.get("summary", 1).alias("distinct_values"),
        )
    )
