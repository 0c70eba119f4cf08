"""Label and reconcile team totals from the season pages. ``totals`` uses the stored schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.numbers import sum_or_zero
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.reshape import unpivot_sides
from hoopmart.sources.lookups import read_lookup_mapping
from hoopmart.sources.season_pages import TOTALS_HEADERS, clean_header

GLOSSARY_FILE = "stat_glossary.csv"

# A regular season's code is this offset plus its start year.
REGULAR_SEASON_BASE = 20_000


def labelled_totals(totals: DataFrame, lookup_files: DataFrame) -> DataFrame:
    """Unpivot to one row per ranked team and statistic, adding a description and per-game value."""
    glossary = read_lookup_mapping(
        lookup_files, GLOSSARY_FILE, "Abbreviation", "Description"
    )
    stat_cols = [
        F.col(clean_header(header)).cast("double").alias(header)
        for header in TOTALS_HEADERS
        if header not in ("Rk", "Team", "G")
    ]
    unpivoted = (
        totals.filter(F.col("Rk").isNotNull())
        .unpivot(["league", "season_year", "Team", "G"], stat_cols, "stat", "total")
        .filter(F.col("total").isNotNull())
    )
    per_game = F.when(~F.col("stat").endswith("%"), F.try_divide("total", "G"))
    return join_null_safe(
        unpivoted, glossary.toDF("stat", "description"), ["stat"], "left"
    ).select(
        "league",
        "season_year",
        F.col("Team").alias("team"),
        "stat",
        "description",
        "total",
        per_game.alias("per_game"),
    )


def reconcile_totals(totals: DataFrame, games: DataFrame) -> DataFrame:
    """Reconcile each team's season-page games and points against its stored regular-season games.

    ``outcome`` is ``equal``, ``differs`` or ``not_stored``. Teams are joined by name after
    stripping the trailing asterisks that the pages add to some names.
    """
    join_keys = ["season_year", "team_name"]
    page_totals = (
        totals.dropna(subset=["Rk", "Team"])
        .groupBy("season_year", F.rtrim("Team", F.lit("*")).alias("team_name"))
        .agg(
            sum_or_zero("G").alias("page_games"),
            sum_or_zero("PTS").alias("page_points"),
        )
    )
    game_totals = (
        unpivot_sides(games, ["season_id", "team_name", "pts"])
        .withColumn("season_year", F.col("season_id") - REGULAR_SEASON_BASE + 1)
        .groupBy(*join_keys)
        .agg(F.count("*").alias("stored_games"), F.sum("pts").alias("stored_points"))
    )
    game_counts_match = F.col("page_games") == F.col("stored_games")
    outcome = (
        F.when(F.col("stored_games") == 0, "not_stored")
        .when(
            game_counts_match & (F.col("page_points") == F.col("stored_points")),
            "equal",
        )
        .otherwise("differs")
    )
    return (
        page_totals.join(game_totals, join_keys, "left")
        .fillna(0)
        .withColumn("outcome", outcome)
    )
