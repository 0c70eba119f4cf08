"""Tests for the command-line interface."""

import json

import pytest

from hoopmart import cli
from hoopmart.models.lineage import SOURCES
from tests.compare import assert_rows
from tests.rows import (
    make_box_score_response,
    make_df,
    make_stat_line,
    make_league_with_quality_issues,
)


@pytest.fixture
def run(warehouse, monkeypatch):
    monkeypatch.setattr(cli, "get_session", lambda: warehouse.spark)
    output_args = ["--output", warehouse.folder, "--database", warehouse.database]
    return lambda input_dir, *args: cli.main(
        [*args, "--input", str(input_dir), *output_args]
    )


def test_master_lists_are_loaded_unchanged(run, tmp_path, warehouse):
    players = [{"id": 1, "full_name": ' "Zoë" ', "first_name": ""}, {"id": 1}, {}]
    (tmp_path / "players.json").write_text(json.dumps(players, indent=2))
    (tmp_path / "teams.json").write_text("[]")

    assert run(tmp_path, "ingest-master-lists", "--multi-line") == 0
    expected = [(1, ' "Zoë" ', ""), (1, None, None), (None, None, None)]
    assert_rows(warehouse["players"].select("id", "full_name", "first_name"), expected)
    assert_rows(warehouse["teams"], [])


def test_strict_command_reports_error_and_exits_nonzero(run, data_dir, capsys):
    assert (
        run(data_dir, "ingest-season-totals", "--first-year", "1990", "--strict") == 1
    )
    assert "Season pages are unusable" in capsys.readouterr().err


def test_query_result_is_saved_under_query_name(run, data_dir, warehouse):
    assert run(data_dir, "query", "first_game_ids") == 0
    assert_rows(warehouse["first_game_ids"].select("place"), [(1,), (2,), (3,)])


def test_malformed_clock_fails_strict_build_and_is_corrected_by_update(
    run, spark, tmp_path, warehouse
):
    sources = make_league_with_quality_issues(spark) | {
        "players_fact": make_df(
            spark, "players_fact", [make_stat_line("1", 10, 1, clock="17:")]
        ),
        "box_score_responses": make_df(
            spark,
            "box_score_responses",
            [make_box_score_response(1, 1, "001", [(10, 2, 33)])],
        ),
    }
    for name in (*SOURCES, "box_score_responses"):
        sources[name].write.parquet(f"{tmp_path}/landing/{name}.parquet")

    assert run(tmp_path / "landing", "build", "--strict") == 1
    assert run(tmp_path / "landing", "build") == 0
    assert run(tmp_path / "landing", "update") == 0
    assert_rows(
        warehouse["rpt_player_season_stats"].select("player_id", "total_points"),
        [(2, 33)],
    )
