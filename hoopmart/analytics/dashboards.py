"""Precomputed fact table aggregates for dashboards."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.functions.numbers import sum_or_zero
from hoopmart.functions.sketches import distinct_sketch, sketch_input
from hoopmart.models.reports import PLAYER_METRICS
from hoopmart.models.star import TEAM_SEASON_KEY, int_player_game_stats
from hoopmart.operators.joins import join_null_safe
from hoopmart.sources.lookups import read_lookup_mapping

CUBE_FILTERS = ("season_id", "team_id", "home_away")
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
POSITIONS_FILE = "player_positions.csv"

# Maximum rank error of an approximate quantile, as a fraction of the number of values.
_QUANTILE_RELATIVE_ERROR = 1 / 5000


def dashboard_cube(facts: DataFrame) -> DataFrame:
    """Aggregate scoring metrics over all eight grouping sets of season, team and home/away.

    ``grain`` is a bitmask of the rolled-up dimensions (4, 2 and 1 respectively). A single pass
    pre-aggregates the facts by game and by player, so the cube expands only those rows. They are
    then merged within each cell and counted to give exact distinct game and player counts.
    """
    sum_cols = ["line_count", "pts", "is_30_plus"]
    id_cols = ["game_id", "player_id"]
    is_game_grain = F.grouping("game_id") == 0
    pre_aggregated = (
        facts.withColumn("line_count", F.lit(1))
        .groupingSets(
            [[*CUBE_FILTERS, name] for name in id_cols], *CUBE_FILTERS, *id_cols
        )
        .agg(*[F.when(is_game_grain, F.sum(name)).alias(name) for name in sum_cols])
    )
    sizes = range(len(CUBE_FILTERS) + 1)
    grouping_sets = [
        [*id_cols, *dims] for n in sizes for dims in combinations(CUBE_FILTERS, n)
    ]
    return (
        pre_aggregated.groupingSets(grouping_sets, *id_cols, *CUBE_FILTERS)
        .agg(
            F.grouping_id().alias("grain"),
            *[F.sum(name).alias(name) for name in sum_cols],
        )
        .groupBy("grain", *CUBE_FILTERS)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("game_id").alias("games"),
            F.count("player_id").alias("players"),
            F.sum("pts").alias("total_points"),
            (F.sum("pts") / F.sum("line_count")).alias("avg_points"),
            F.sum("is_30_plus").alias("games_30_plus"),
        )
    )


def scoring_tier_counts(facts: DataFrame, scoring_tiers: DataFrame) -> DataFrame:
    """Count stat lines and players per scoring tier, with the tier's share of the team's season.

    A stat line counts in every tier whose range contains its points, or as ``untiered`` if none do.
    """
    tiered = _with_tiers(
        facts.select(*TEAM_SEASON_KEY, "player_id", "pts"), scoring_tiers
    )
    counts = (
        tiered.select("*", F.posexplode_outer("tiers").alias("tier_index", "tier"))
        .fillna({"tier_index": 0, "tier": "untiered"})
        .groupBy(*TEAM_SEASON_KEY, "tier")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("player_id").alias("players"),
            F.count_if(F.col("tier_index") == 0).alias("counted_once"),
        )
    )
    total_lines = F.sum("counted_once").over(Window.partitionBy(*TEAM_SEASON_KEY))
    return counts.withColumn("share", F.col("line_count") / total_lines).drop(
        "counted_once"
    )


def position_production(
    players_fact: DataFrame, team_games: DataFrame, lookup_files: DataFrame
) -> DataFrame:
    """Aggregate each team's season totals by starting position group.

    Starters with an unmapped position are grouped as ``Other``, and non-starters as ``Bench``.
    """
    positions = read_lookup_mapping(
        lookup_files, POSITIONS_FILE, "position_code", "position_group"
    )
    position_code = F.coalesce(F.upper(F.trim("start_position")), F.lit("")).alias(
        "position_code"
    )
    metrics = {"line_count": F.lit(1), "minutes": "min", **PLAYER_METRICS}
    position_totals = (
        int_player_game_stats(players_fact, team_games, keep=["start_position"])
        .groupBy(*TEAM_SEASON_KEY, position_code)
        .agg(*[F.sum(value).alias(name) for name, value in metrics.items()])
    )
    bench_label = F.when(F.col("position_code") == "", "Bench")
    return (
        join_null_safe(position_totals, positions, ["position_code"], "left")
        .withColumn(
            "position_group", F.coalesce(bench_label, "position_group", F.lit("Other"))
        )
        .groupBy(*TEAM_SEASON_KEY, "position_group")
        .agg(*[sum_or_zero(name).alias(name) for name in metrics])
    )


def approx_distinct_players(facts: DataFrame) -> DataFrame:
    """Count stat lines and estimate distinct players and games per team, per season and overall.

    HyperLogLog sketches are built once per season and team, then merged for the coarser grains.
    """
    id_cols = {"players": "player_id", "games": "game_id"}
    grain = (
        F.when(F.grouping("team_id") == 0, "team")
        .when(F.grouping("season_id") == 0, "season")
        .otherwise("all")
    )
    # A zero-count placeholder ensures the "all" grain has a row even when the input is empty.
    placeholder_row = facts.sparkSession.range(1, numPartitions=1).toDF("lines")
    return (
        facts.filter(F.col("season_id").isNotNull())
        .withColumns(
            {name: sketch_input(F.col(column)) for name, column in id_cols.items()}
        )
        .groupBy(*TEAM_SEASON_KEY)
        .agg(
            F.count("*").alias("lines"),
            *[distinct_sketch(name).alias(name) for name in id_cols],
        )
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupingSets([["team_id"], ["season_id"], []], *TEAM_SEASON_KEY)
        .agg(
            grain.alias("grain"),
            F.sum("lines").alias("line_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ],
        )
        .filter((F.col("line_count") > 0) | (F.col("grain") == "all"))
        .select("grain", *TEAM_SEASON_KEY, "line_count", *id_cols)
    )


def approx_stat_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of points, rebounds, assists and minutes for each season."""
    metrics = ("pts", "reb", "ast", "min")
    probs = list(QUANTILES.values())
    summaries = [
        F.struct(
            F.count(metric).alias("n"),
            F.percentile_approx(metric, probs, int(1 / _QUANTILE_RELATIVE_ERROR)).alias(
                "values"
            ),
        ).alias(metric)
        for metric in metrics
    ]
    return (
        facts.filter(F.col("season_id").isNotNull())
        .groupBy("season_id")
        .agg(*summaries)
        .unpivot("season_id", list(metrics), "metric", "summary")
        .filter(F.col("summary.n") > 0)
        .select(
            "season_id",
            "metric",
            "summary.n",
            *[
                F.get("summary.values", index).alias(name)
                for index, name in enumerate(QUANTILES)
            ],
        )
    )


def _with_tiers(stat_lines: DataFrame, scoring_tiers: DataFrame) -> DataFrame:
    """Add a ``tiers`` array of the distinct tiers whose range contains each row's points.

    The range join runs as an equi-join on logarithmic buckets, so each range spans only a few keys.
    """
    points = F.col("pts")
    low = F.col("min_points")
    high = F.col("max_points")
    bands_by_bucket = (
        scoring_tiers.filter(F.col("tier").isNotNull() & (low <= high))
        .withColumn(
            "magnitude",
            F.explode(F.sequence(_magnitude_bucket(low), _magnitude_bucket(high))),
        )
        .groupBy("magnitude")
        .agg(F.collect_set(F.struct("tier", low, high)).alias("bands"))
    )
    matches = F.filter(
        "bands", lambda band: points.between(band["min_points"], band["max_points"])
    )
    return (
        stat_lines.withColumn("magnitude", _magnitude_bucket(points))
        .join(bands_by_bucket, "magnitude", "left")
        .select(*stat_lines.columns, F.array_distinct(matches["tier"]).alias("tiers"))
    )


def _magnitude_bucket(value: Column) -> Column:
    return F.floor(F.signum(value) * F.log1p(F.abs(value.cast("double"))))
