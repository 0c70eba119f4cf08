"""Tests for building the warehouse and resuming interrupted builds."""

import pytest

from hoopmart.errors import DataError
from hoopmart.models.lineage import MODELS, Mart
from hoopmart.plans import build
from hoopmart.storage.warehouse import Warehouse
from tests.compare import assert_rows, get_file_mtimes
from tests.rows import make_df, make_stat_line, make_league_with_quality_issues

TABLES_BUILT_BEFORE_FACTS = (
    "games_union",
    "dim_players",
    "dim_teams",
    "int_player_game_stats",
)


class FailingWarehouse(Warehouse):
    """Warehouse that simulates a partial write by failing after one row of the fact table."""

    def replace(self, name, df, partition_by=()):
        if name != "fct_player_games":
            return super().replace(name, df, partition_by)
        df.limit(1).write.parquet(self.location(name))
        raise InterruptedError


def test_fail_on_checks_raises_without_rolling_back(spark, warehouse):
    sources = {
        name: df.toDF(*map(str.upper, df.columns))
        for name, df in make_league_with_quality_issues(spark).items()
    }
    with pytest.raises(DataError, match="checks failed"):
        build.build_warehouse(
            sources, warehouse, sources["lookup_files"], fail_on_checks=True
        )

    assert warehouse["quality_report"].filter("NOT passed").count() == 5
    assert_rows(warehouse["tiers"], [("high", 20)])
    assert_rows(
        build.compute_control_totals(warehouse),
        [
            ("games_union", 8, 184.0),
            ("int_player_game_stats", 10, 161.0),
            ("dim_players", 4, 4.0),
            ("dim_teams", 3, 3.0),
            ("fct_player_games", 10, 161.0),
            ("fct_player_season", 7, 10.0),
            ("rpt_player_season_stats", 5, 7.0),
            ("rpt_team_season_stats", 3, 6.0),
        ],
    )


def test_resumed_build_skips_completed_models(spark, warehouse):
    sources = make_league_with_quality_issues(spark)
    with pytest.raises(InterruptedError):
        failing_warehouse = FailingWarehouse(
            spark, warehouse.folder, warehouse.database
        )
        build.build_models(sources, failing_warehouse, "monday")
    assert warehouse.table_names() == sorted(TABLES_BUILT_BEFORE_FACTS)
    mtimes_before = {
        name: get_file_mtimes(warehouse.location(name))
        for name in TABLES_BUILT_BEFORE_FACTS
    }

    # Use a different database to simulate a new process with an empty catalog.
    restarted_warehouse = Warehouse(
        spark, warehouse.folder, f"{warehouse.database}_restarted"
    )
    expected_runs = {
        name: 1 if name in TABLES_BUILT_BEFORE_FACTS else 2 for name in MODELS
    }
    assert build.build_models(sources, restarted_warehouse, "monday") == expected_runs
    assert build.build_models(sources, restarted_warehouse, "monday") == expected_runs
    assert {
        name: get_file_mtimes(warehouse.location(name)) for name in mtimes_before
    } == mtimes_before
    for name in MODELS:
        assert_rows(restarted_warehouse[name], Mart(sources)[name])


def test_rebuilds_tables_overwritten_by_another_build(spark, warehouse):
    sources = make_league_with_quality_issues(spark)
    results = [
        build.build_models(sources, warehouse, build_id)
        for build_id in ("monday", None, "monday")
    ]
    assert [set(run_by_model.values()) for run_by_model in results] == [{1}, {1}, {2}]


def test_malformed_clock_fails_model_and_skips_downstream_models(spark, warehouse):
    sources = make_league_with_quality_issues(spark)
    build.build_models(sources, warehouse, strict=True)
    malformed_df = make_df(
        spark, "players_fact", [make_stat_line("1", 10, 1, clock="17:")]
    )
    updated_sources = sources | {
        "players_fact": malformed_df,
        "teams": sources["teams"].filter("id = 10"),
    }
    with pytest.raises(DataError, match="int_player_game_stats failed.*17:"):
        build.build_warehouse(
            updated_sources, warehouse, build_id="second", strict=True
        )

    skipped = ("fct_player_games", "fct_player_season", "rpt_player_season_stats")
    outcomes = dict.fromkeys(skipped, "skipped") | {"int_player_game_stats": "failed"}
    assert (
        build.read_build_outcomes(warehouse, "second")
        == dict.fromkeys(MODELS, "built") | outcomes
    )
    for name in MODELS:
        assert_rows(
            warehouse[name],
            Mart(sources if name in outcomes else updated_sources)[name],
        )
    assert "quality_report" not in warehouse


def test_season_labels_fall_back_to_seed_file_when_table_is_missing(spark, warehouse):
    sources = make_league_with_quality_issues(spark)
    del sources["seasons"]
    with pytest.raises(DataError, match="missing: seasons"):
        build.build_warehouse(sources, warehouse)

    seed = (
        "season_id,season_label,start_year,end_year,is_active\n2023,2023-2024,2023,,\n"
    )
    files = [
        ("seasons.csv", seed),
        ("seasons_stats_tab.csv", "a"),
        ("games_quarantine.csv", "a"),
    ]
    build.build_warehouse(sources, warehouse, make_df(spark, "lookup_files", files))
    for report in ("rpt_player_season_stats", "rpt_team_season_stats"):
        assert_rows(warehouse[report].select("season"), [("2023-2024",)] * 2)
    for reserved_name in ("seasons_stats_tab", "games_quarantine"):
        assert reserved_name not in warehouse and f"{reserved_name}_" in warehouse
