"""Large-input execution paths must match small-input results. All test data is synthetic."""

import random
import re
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from hoopmart.analytics import players, ratings, teammates
from hoopmart.learning import forecasts, styles
from hoopmart.models.lineage import MODELS, Mart
from hoopmart.operators import joins, neighbours, sequences, sizing
from hoopmart.plans import build, corrections, update
from hoopmart.quality.suite import CheckSuite
from hoopmart.sources import files, html_tables
from hoopmart.storage.scratch import stage
from hoopmart.streaming.facts import PlayerFacts
from tests.compare import assert_rows
from tests.rows import (
    make_box_score_response,
    make_delivery,
    make_df,
    make_game,
    inputs,
    make_stat_line,
    make_season,
)
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, LOW_SKEW_THRESHOLDS, settings


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    """Return a Parquet directory with two two-week seasons for four teams of three players."""
    rng = random.Random(3)
    folder = tmp_path_factory.mktemp("a league")
    games = []
    lines = []
    for n in range(60):
        teams = rng.sample(range(4), 2)
        games.append(
            make_game(
                str(n), *teams, rng.randrange(70, 120), on=n % 9, season=22022 + n % 2
            )
        )
        for team, roster_slot in (
            (team, roster_slot) for team in teams for roster_slot in range(3)
        ):
            pts, reb, ast, minutes = (
                rng.randrange(1, upper_bound) for upper_bound in (30, 9, 9, 52)
            )
            lines.append(
                make_stat_line(
                    str(n),
                    team,
                    10 * team + roster_slot,
                    pts,
                    f"{minutes}:00",
                    reb,
                    ast,
                )
            )
    for name, rows in {"games": games, "players_fact": lines}.items():
        make_df(spark, name, rows).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture
def as_if_large(spark, league, monkeypatch):
    """Run a job with default, then lowered, size limits; compare rows and return the rerun's plans."""
    input_bytes = sum(path.stat().st_size for path in league.rglob("part-*.parquet"))
    plans = []

    def capture_plans(cls, method_name, get_df=lambda df: df):
        original_method = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_df(self)._jdf.queryExecution().executedPlan().toString())
            return original_method(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    def run(job, **limits):
        expected = list(map(tuple, job(Mart.from_folder(spark, str(league))).collect()))
        task_bytes = input_bytes // (spark.sparkContext.defaultParallelism + 9)
        limits = limits or {
            "MAX_BROADCAST_FILE_BYTES": 0,
            "TASK_FILE_BYTES": task_bytes,
        }
        for name, limit in limits.items():
            monkeypatch.setattr(sizing, name, limit, raising=False)
        capture_plans(DataFrameWriter, "parquet", lambda writer: writer._df)
        capture_plans(type(spark.range(0)), "checkpoint")
        with settings(spark, {"spark.sql.debug.maxToStringFields": "999"}):
            assert_rows(stage(job(Mart.from_folder(spark, str(league)))), expected)
        return "".join(plans)

    return run


def test_impact_ratings_partition_stat_lines_by_team(as_if_large):
    def compute_impact(tables):
        clean_df = tables["clean_player_games"]
        results_df = tables["game_results"]
        return ratings.player_impact(clean_df, results_df, tolerance=0.01)

    plans = as_if_large(compute_impact, MAX_BROADCAST_ROWS=0)
    assert re.search(r"hashpartitioning\(team_id#\w+, piece#", plans)


def test_block_joins_split_skewed_block_and_match_every_row(spark):
    df = spark.range(900).selectExpr(
        "id % 90 AS a", "id % 7 AS b", "greatest(id, 890) AS block"
    )
    lengths = dict.fromkeys([("a",), ("b",)], sizing.MAX_BROADCAST_ROWS + 1)
    with joins.repeated_block_joins(df, "block", lengths, block_rows=30) as join_fns:
        for key, join in zip("ab", join_fns, strict=True):
            vector = spark.range(90).selectExpr(f"id AS {key}", "-id AS value")
            actual = join(vector).withColumn("task", F.spark_partition_id()).toPandas()
            assert len(actual) == 900 and (actual.value == -actual[key]).all()
            assert actual.task.value_counts().max() < 450


def test_elo_ratings_are_broadcast_only_if_all_weeks_together_fit(as_if_large):
    plans = as_if_large(
        lambda mart: ratings.weekly_elo(mart["team_results"]), MAX_BROADCAST_ROWS=8
    )
    weekly_joins = re.findall(
        r"(\w+Join) \[season_id#\w+, (?:team|opponent)_id#", plans
    )
    assert weekly_joins == ["SortMergeJoin"] * 4


def has_explicit_partition_count(plans, *keys):
    """Return whether a plan hash-partitions by ``keys`` with an explicit partition count."""
    keys_pattern = "".join(rf"{key}#\w+, " for key in keys)
    return bool(
        re.search(rf"hashpartitioning\({keys_pattern}\d+\), REPARTITION_BY_NUM", plans)
    )


def test_forecasts_clean_and_aggregate_stat_lines_in_bounded_partitions(
    as_if_large, warehouse
):
    plans = as_if_large(
        lambda tables: forecasts.player_points_forecast(
            tables["clean_player_games"], warehouse
        )
    )
    assert "BroadcastHashJoin [game_id" not in plans
    assert has_explicit_partition_count(
        plans, "game_id", "player_id"
    ) and has_explicit_partition_count(plans, "player_id")


def test_partition_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(sizing, "TASK_FILE_BYTES", 1)
    first_df, second_df = (stage(spark.range(1000).coalesce(1)) for _ in range(2))
    assert sizing.estimate_num_partitions(
        first_df.union(second_df)
    ) == 2 * sizing.estimate_num_partitions(first_df)


def test_rolling_form_sorts_in_bounded_partitions(as_if_large):
    plans = as_if_large(
        lambda tables: players.rolling_form(tables["clean_player_games"])
    )
    assert has_explicit_partition_count(plans, "season_id", "player_id", "game_date")
    assert has_explicit_partition_count(plans, "season_id", "player_id")


def test_stints_sort_in_bounded_partitions(as_if_large):
    plans = as_if_large(
        lambda tables: players.team_stints(tables["clean_player_games"])
    )
    assert has_explicit_partition_count(plans, "player_id", "_slice")


def test_unmatched_stat_lines_are_selected_by_broadcast_semi_join(
    spark, as_if_large, tmp_path_factory
):
    unmatched_lines = [
        make_stat_line("1", 9, 1),
        make_stat_line("1", 9, 1),
        make_stat_line(None, 1, 2),
        make_stat_line("1", None, 3),
    ]
    extra_df = stage(
        make_df(
            spark, "players_fact", [*unmatched_lines, make_stat_line("99", 1, 4, None)]
        )
    )

    def get_unmatched_lines(tables):
        job = PlayerFacts(
            spark, str(tmp_path_factory.mktemp("facts")), tables["games"], buckets=1
        )
        job.store(tables["players_fact"].union(extra_df), 0)
        assert_rows(job.unmatched.read().select("player_id"), [(1,), (1,), (2,), (3,)])
        return job.unmatched.read()

    assert re.search(
        "BroadcastHashJoin.*team_id.*LeftSemi", as_if_large(get_unmatched_lines)
    )


def test_update_recomputes_only_season_rows_with_changed_facts(
    spark, warehouse, monkeypatch
):
    games = [make_game("1", 1, 2), make_game("2", 1, 2, season_id_ag=22023)]
    line_keys = [("1", 1, 1), ("1", 1, 2), ("1", 2, 3), ("2", 1, 4), ("2", 2, 5)]
    sources = inputs(
        spark,
        games=games,
        players_fact=[
            make_stat_line(*keys, 10, None, None, None) for keys in line_keys
        ],
        players=[{"id": n} for n in range(1, 6)],
        teams=[{"id": 1}, {"id": 2}],
        seasons=[make_season(2022), make_season(2023)],
    )
    sources = {name: df.coalesce(1) for name, df in sources.items()}
    build.build_models(sources, warehouse)
    original_merge, recomputed = warehouse.merge, {}

    def merge_spy(name, rows, touched):
        if "player_id" in touched.columns:
            recomputed[name] = {row.player_id for row in touched.collect()}
        return original_merge(name, rows, touched)

    monkeypatch.setattr(warehouse, "merge", merge_spy)
    # Player 1 is unchanged, 2 is corrected and 3 is duplicated. Player 4's opponents change season.
    box_score = make_box_score_response(
        1, 1, "1", [(1, 1, 10), (1, 2, 11), (2, 3, 10), (2, 3, 10)]
    )
    game_log = make_df(
        spark,
        "game_log",
        [make_delivery(1, 1, "2", 1, "vs."), make_delivery(2, 1, "2", 2, "@")],
    )
    responses = make_df(spark, "box_score_responses", [box_score])
    update.update_warehouse(sources, warehouse, game_log, responses)

    season_tables = ["fct_player_season", "rpt_player_season_stats"]
    assert recomputed == dict.fromkeys(season_tables, {2, 3, 4, 5})
    folder = f"{warehouse.folder}/merged"
    merged = {
        "games": corrections.open_games_table(
            f"{folder}/games", sources["games"]
        ).read(),
        "players_fact": corrections.open_player_lines_table(
            f"{folder}/lines", sources["players_fact"]
        ).read(),
    }
    for name in MODELS:
        assert_rows(warehouse[name], Mart(sources | merged)[name])


@pytest.mark.parametrize("words", [1, 1024])
def test_anti_join_is_exact_regardless_of_bitmap_saturation(spark, monkeypatch, words):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(joins, "_BITMAP_WORDS", words)
    df = spark.range(600).selectExpr("id", "string(nullif(id % 200, 0)) AS key")
    unmatched_df = joins.anti_join_null_safe(
        df, stage(df.where("id < 40").select("key")), ["key"]
    )
    assert_rows(unmatched_df.select("id"), [(n,) for n in range(600) if n % 200 >= 40])


def test_teammate_components_generate_pairs_in_bounded_partitions(as_if_large):
    plans = as_if_large(
        lambda tables: teammates.teammate_components(tables["clean_player_games"])
    )
    assert has_explicit_partition_count(plans, "game_id", "player_id")
    assert has_explicit_partition_count(plans, "team_id", "salt", "low", "high")


def test_profiles_are_built_in_bounded_partitions(as_if_large):
    plans = as_if_large(
        lambda tables: styles.build_profiles(tables["clean_player_games"])
    )
    assert (
        has_explicit_partition_count(plans, "game_id", "player_id")
        and "Broadcast" not in plans
    )


@pytest.mark.parametrize("tasks", [20, 40])
def test_games_join_partition_count_scales_with_file_size(as_if_large, league, tasks):
    input_bytes = sum(path.stat().st_size for path in league.rglob("part-*.parquet"))
    plans = as_if_large(
        lambda tables: styles.build_profiles(tables["clean_player_games"]),
        MAX_BROADCAST_FILE_BYTES=0,
        JOIN_FILE_BYTES=input_bytes // tasks + 1,
    )
    partition_counts = re.findall(
        r"\(game_id#\w+, team_id#\w+, (\d+)\), REPARTITION_BY_NUM", plans
    )
    assert partition_counts == [str(tasks)] * 2


def test_bounded_join_splits_hot_key_and_preserves_duplicates(spark, monkeypatch):
    key_expr = "if(id < 600, string(nullif(id % 200, 0)), '7') AS key"
    df = stage(spark.range(0, 30_000, 1, 8).selectExpr("id", key_expr))
    lookup = stage(
        spark.range(300).selectExpr("string(nullif(id % 150, 0)) AS key", "-id AS copy")
    )
    monkeypatch.setattr(sizing, "MAX_BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(
        sizing, "JOIN_FILE_BYTES", sizing.estimate_input_bytes(df) // 40
    )
    with settings(spark, LOW_SKEW_THRESHOLDS):
        assert sizing.estimate_join_partitions(df, lookup) > 40
        joined = joins.join_with_bounded_partitions(
            df, lookup, ["key"], bucket_rows=1000
        )
        assert_rows(joined, df.join(lookup, "key"))
        actual = joined.withColumn("task", F.spark_partition_id()).toPandas()
    assert actual.task.value_counts().max() < len(actual) / 2


def test_streaming_stat_lines_can_join_large_games_table(spark, league, monkeypatch):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_FILE_BYTES", 0)
    monkeypatch.setattr(sizing, "JOIN_FILE_BYTES", 1, raising=False)
    mart = Mart.from_folder(spark, str(league))
    stream_reader = spark.readStream.schema(mart["players_fact"].schema)
    mart["players_fact"] = stream_reader.parquet(f"{league}/players_fact.parquet")
    assert mart["int_player_game_stats"].isStreaming


def test_career_progress_aggregates_in_bounded_partitions(as_if_large):
    plans = as_if_large(
        lambda tables: players.career_progress(tables["clean_player_games"])
    )
    assert (
        has_explicit_partition_count(plans, "game_id", "player_id")
        and "BroadcastHashJoin [game_id" not in plans
    )


def test_sort_partition_count_scales_with_player_seasons(spark, monkeypatch):
    num_partitions = spark.sparkContext.defaultParallelism + 3
    columns = ["id DIV 4 AS player_id", "id % 2 AS season_id", "double(id % 7) AS pts"]
    lines = spark.range(20 * num_partitions).selectExpr(*columns)
    expected = players.career_progress(lines)
    monkeypatch.setattr(sizing, "TASK_ROWS", 10, raising=False)
    actual = players.career_progress(lines)
    assert actual.rdd.getNumPartitions() == num_partitions
    assert_rows(actual, expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_ranking_uses_sort_merge_join_only_above_broadcast_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", limit)
    scores = spark.range(100).selectExpr("id % 2 AS key", "id % 5 AS value")
    with settings(spark, NO_BROADCASTS):
        actual = sequences.with_preceding_row_count(scores, ["key"], "value", "ahead")
        plan = actual._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"\w+Join", plan).group() == join
        assert_rows(actual, [(n % 2, n % 5, n % 5 * 10) for n in range(100)])


def test_teammate_pairs_are_aggregated_in_bounded_partitions(spark, as_if_large):
    with settings(spark, MANY_PARTITIONS):
        plans = as_if_large(
            lambda mart: teammates.teammate_pairs(
                mart["clean_player_games"], mart["game_results"]
            )
        )
    assert has_explicit_partition_count(
        plans, "season_id", "team_id", "salt", "low", "high"
    )
    assert not re.search(r"BroadcastHashJoin \[coalesce\(game_id", plans)


def test_html_batch_is_not_materialised_as_python_objects(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    page = "<table id=t><tr>" + "<td>1234" * 50

    def measure_peak_memory(num_pages):
        pages = pa.array([page] * num_pages + [None])
        tracemalloc.start()
        tables = html_tables.html_table(pages, "t")
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert tables.to_pylist() == [[["1234"] * 50]] * num_pages + [None]
        return peak_bytes

    assert 2 * measure_peak_memory(100) > measure_peak_memory(1000)


def test_neighbours_are_compared_in_bounded_partitions(spark, as_if_large, monkeypatch):
    task_row_limits = [10**6, 300 // spark.sparkContext.defaultParallelism + 1]

    def compute_similar_seasons(tables):
        monkeypatch.setattr(
            neighbours, "_TASK_ROWS", task_row_limits.pop(0), raising=False
        )
        return styles.find_similar_seasons(
            styles.build_profiles(tables["clean_player_games"])
        )

    cell_columns = [f"cell_{axis}" for axis in styles.FEATURE_COLUMNS]
    assert has_explicit_partition_count(
        as_if_large(compute_similar_seasons), "level", *cell_columns, "salt"
    )


def test_minutes_check_does_not_broadcast_games(as_if_large):
    assert "Broadcast" not in as_if_large(
        lambda tables: CheckSuite(tables).minutes().violations()
    )


def test_one_task_writes_several_csv_files_of_bounded_size(spark, tmp_path):
    df = spark.range(0, 250_000, 1, 1).withColumn("text", F.lit("two\nlines"))
    path = files.write_csv(df, str(tmp_path), "rows")
    assert len(list(Path(path).glob("part-*"))) == 3
    actual = (
        files.read_csv(spark, path, df.schema)
        .groupBy("text")
        .agg(F.count("*"), F.sum("id"))
    )
    assert_rows(actual, [("two\nlines", 250_000, sum(range(250_000)))])


def test_upsert_does_not_shuffle_stat_lines_of_unchanged_games(
    spark, as_if_large, warehouse, tmp_path_factory
):
    response_rows = [make_box_score_response(n, n, "007", [(1, 1, n)]) for n in (1, 2)]

    def run_upsert(tables):
        folder = str(tmp_path_factory.mktemp("lines"))
        target = corrections.open_player_lines_table(folder, tables["players_fact"])
        responses = make_df(spark, "box_score_responses", response_rows)
        changes = corrections.compute_box_score_changes(responses, warehouse)
        return corrections.upsert_box_scores(target, changes)

    plans = as_if_large(run_upsert)
    assert re.search("BroadcastHashJoin.*_word.*LeftOuter", plans)
    assert "ReadSchema: struct<response_id:bigint>" in plans
