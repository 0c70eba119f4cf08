"""Test the ML models for holdout accuracy and data leakage."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopmart.expected import expected_sql
from hoopmart.learning import anomalies, forecasts, queries, styles
from hoopmart.models.lineage import Mart
from tests.compare import assert_rows, run_sql
from tests.rows import make_df, make_game, make_stat_line, make_mart

PROFILES_SCHEMA = (
    "season_id bigint, player_id bigint, z_pts double, z_reb double, z_ast double"
)


def split_sample(name, data_dir):
    df = run_sql(expected_sql(name), data_dir).to_pandas()
    is_latest_season = df.season_id == df.season_id.max()
    return df[~is_latest_season], df[is_latest_season]


def test_home_win_model_beats_home_win_rate_baseline(spark, data_root):
    train_df, test_df = split_sample("game_results", f"{data_root}/sf0.1")
    predictions = queries.home_win_model(spark, f"{data_root}/sf0.1").toPandas()
    labels = (test_df.home_points > test_df.away_points).set_axis(test_df.game_id)
    assert predictions.set_index("game_id").home_won.to_dict() == labels.to_dict()

    def log_loss(probability):
        return -np.log(
            np.where(predictions.home_won, probability, 1 - probability)
        ).mean()

    home_win_rate = (train_df.home_points > train_df.away_points).mean()
    assert log_loss(predictions.p_home) <= 0.97 * log_loss(home_win_rate)


def test_points_forecast_beats_mean_baseline(spark, data_dir):
    train_df, test_df = split_sample("clean_player_games", data_dir)
    predictions = queries.player_points_forecast(spark, data_dir).toPandas()
    assert (
        len(predictions.merge(test_df, on=["game_id", "player_id", "pts"]))
        == len(predictions)
        == len(test_df)
    )
    assert predictions.predicted_pts.between(0, 100).all()
    error = np.linalg.norm(predictions.pts - predictions.predicted_pts)
    assert error <= 0.85 * np.linalg.norm(predictions.pts - train_df.pts.mean())


def make_synthetic_seasons(spark, points_override):
    """Build a two-season mart, overriding game 25's points. Prior-season games 0-19 postdate 20-29."""
    rng = random.Random(6)
    games, lines = [], []
    for n in range(30):
        teams = rng.sample(range(1, 4), 2)
        points = [
            20 * team + rng.randrange(0, 30, 2) + side
            for side, team in enumerate(teams)
        ]
        if n == 25:
            points = points_override
        day_offset, season_code = (100 + n, 22021) if n < 20 else (n // 2, 22022)
        games.append(
            make_game(str(n), *teams, *points, on=day_offset, season=season_code)
        )
        lines += [
            make_stat_line(str(n), team, team, pts)
            for team, pts in zip(teams, points, strict=True)
        ]
    return make_mart(spark, games=games, players_fact=lines)


@pytest.mark.parametrize(
    ("forecast", "source", "prediction"),
    [
        (forecasts.home_win_forecast, "game_results", "p_home"),
        (forecasts.player_points_forecast, "clean_player_games", "predicted_pts"),
    ],
)
class TestForecasts:
    def test_score_change_affects_only_later_forecasts(
        self, spark, warehouse, forecast, source, prediction
    ):
        before, after = (
            set(
                forecast(make_synthetic_seasons(spark, points)[source], warehouse)
                .select("game_id", prediction)
                .collect()
            )
            for points in ([99, 0], [0, 99])
        )
        assert min(int(row.game_id) for row in before ^ after) > 25

    def test_forecasts_first_season_without_history(
        self, spark, warehouse, forecast, source, prediction
    ):
        single_game_mart = make_mart(
            spark,
            games=[make_game("1", 1, 2)],
            players_fact=[make_stat_line("1", 1, 1)],
        )
        assert_rows(
            forecast(single_game_mart[source], warehouse).select(prediction), [(0.5,)]
        )


@pytest.fixture(scope="module")
def exact_profiles(data_dir):
    lines = run_sql(expected_sql("clean_player_games"), data_dir).to_pandas()
    complete_lines = lines[lines["min"] > 0].dropna(subset=["reb", "ast"])
    player_seasons = complete_lines.groupby(["season_id", "player_id"])
    totals = player_seasons[["pts", "reb", "ast", "min"]].sum()[
        player_seasons.size() >= 5
    ]
    rates = totals[["pts", "reb", "ast"]].div(totals["min"], axis=0)
    return (rates - rates.mean()) / rates.std(ddof=0)


def test_similar_seasons_match_exact_nearest_neighbours(
    spark, data_dir, exact_profiles
):
    actual = queries.similar_player_seasons(spark, data_dir).toPandas()
    actual = actual.pivot(
        index=["season_id", "player_id"], columns="place", values="distance"
    )
    features = exact_profiles.to_numpy()
    player_ids = exact_profiles.index.get_level_values(1).to_numpy()
    distances = np.linalg.norm(features[:, None] - features, axis=2)
    distances[player_ids[:, None] == player_ids] = np.inf
    assert actual.index.equals(exact_profiles.index)
    np.testing.assert_allclose(actual, np.sort(distances)[:, :5], atol=1e-9)


def test_archetypes_are_tight_clusters(spark, data_dir, exact_profiles):
    actual = queries.player_archetypes(spark, data_dir).toPandas()
    actual = actual.set_index(["season_id", "player_id"]).sort_index()
    np.testing.assert_allclose(
        actual[styles.FEATURE_COLUMNS], exact_profiles, atol=1e-9
    )
    centroids = actual.groupby("archetype").mean()
    assert centroids.index.tolist() == list(range(6))
    sq_distances = (
        (exact_profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (sq_distances.argmin(axis=1) == actual.archetype).mean() >= 0.97
    within_cluster_sq_distances = sq_distances[np.arange(len(actual)), actual.archetype]
    assert (
        within_cluster_sq_distances.sum()
        <= 0.35 * (exact_profiles.to_numpy() ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [0, 2, 6])
def test_every_archetype_is_assigned_despite_duplicate_profiles(spark, distinct):
    values = [*range(distinct), *[0] * 100 * distinct]
    profiles = make_df(
        spark,
        PROFILES_SCHEMA,
        [(2022, n, value**4, 0, 0) for n, value in enumerate(values)],
    )
    assert_rows(
        styles.assign_archetypes(profiles).select("archetype").distinct(),
        zip(range(distinct)),
    )


def test_detects_injected_errors_with_few_false_positives(spark, data_dir):
    tables = Mart.from_folder(spark, data_dir)
    # Inject errors into 2% of stat lines, keeping each value within its fixed valid range.
    bucket = F.pmod(F.xxhash64("game_id", "player_id"), F.lit(100))
    offsets = {
        "pts": F.when(bucket == 0, 10).otherwise(0),
        "reb": F.when(bucket == 1, 9).otherwise(0),
    }
    lines = tables["players_fact"].withColumns(
        {name: offsets[name] + F.col(name) for name in offsets}
    )
    flagged = anomalies.detect_anomalous_lines(lines, tables["games_union"])
    flagged = flagged.withColumn("lot", bucket).toPandas()

    clean_df = tables["clean_player_games"]
    assert (flagged.lot <= 1).sum() >= 0.95 * clean_df.where(bucket <= 1).count()
    assert (flagged.lot > 1).sum() <= 0.002 * clean_df.count()
    assert flagged.observed.between(0, 100).all()


def test_detects_errors_despite_missing_and_extreme_values(spark, data_dir):
    tables = Mart.from_folder(spark, data_dir)
    # Inject incorrect points into stat lines with null minutes and steals, plus some extreme values.
    bucket = F.pmod(F.xxhash64("game_id", "player_id"), F.lit(100))
    corrupted_columns = {
        "min": F.when(bucket > 1, F.col("min")),
        "stl": F.when(bucket > 1, F.col("stl")),
        "pts": F.col("pts") + F.when(bucket == 0, 10).otherwise(0),
        "fga": F.when(bucket == 2, 1e12)
        .when(bucket == 3, float("inf"))
        .otherwise(F.col("fga")),
    }
    lines = tables["players_fact"].withColumns(corrupted_columns)
    flagged_counts_df = (
        anomalies.detect_anomalous_lines(lines, tables["games_union"])
        .groupBy(bucket)
        .count()
    )
    flagged_counts = dict(flagged_counts_df.collect())
    clean_counts_df = tables["clean_player_games"].groupBy(bucket).count()
    flag_rates = {
        key: flagged_counts.get(key, 0) / count
        for key, count in clean_counts_df.collect()
    }
    assert min(flag_rates[0], flag_rates[2], flag_rates[3]) >= 0.95
    assert flag_rates[1] <= 0.02


def test_empty_input_returns_no_anomalies(spark):
    empty_mart = make_mart(spark)
    assert_rows(
        anomalies.detect_anomalous_lines(
            empty_mart["players_fact"], empty_mart["games_union"]
        ),
        [],
    )
