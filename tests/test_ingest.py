"""Tests for the ingestion jobs, backfill and full refresh."""

from pathlib import Path

import pytest

from hoopmart.errors import DataError
from hoopmart.models.lineage import MODELS
from hoopmart.plans import backfill, ingest
from hoopmart.plans.refresh import refresh_from_landing
from tests.compare import assert_rows, get_file_mtimes
from tests.rows import (
    both_sides,
    make_box_score_response,
    make_game_log_response,
    inputs,
    make_payload,
    make_season,
)

SEASON_LOG = [
    *both_sides("0010"),
    *both_sides("0010"),
    *both_sides("009"),
    ("0011", 1, "H vs. A", 70),
    ("0012", 1, "H vs A", 80),
    ("0012", 2, "A @ H", 81),
    ("TBD", 1, "H vs. A", None),
]


@pytest.fixture(scope="module")
def landing(spark):
    return inputs(
        spark,
        game_log_responses=[
            make_game_log_response(1, 1, SEASON_LOG),
            make_game_log_response(2, 2, None),
        ],
        box_score_responses=[
            make_box_score_response(1, 1, "0010", [(1, 7, 1)]),
            make_box_score_response(
                2, 2, "0010", [(1, 7, 30), (1, 7, 30), (2, 8, None)]
            ),
            make_box_score_response(3, 3, "0010", ""),
            make_box_score_response(4, 1, "009", [(1, 7, 6)]),
            make_box_score_response(5, 1, "0011", "<html>"),
            make_box_score_response(6, 1, "0012", [(1, 7, 99)]),
        ],
        players=[{"id": 7, "full_name": "Player 7"}],
        teams=[{"id": 1, "full_name": "Team 1"}],
        seasons=[make_season(2022)],
    )


def test_ingest_games_is_idempotent_and_quarantines_invalid_rows(landing, warehouse):
    for _ in range(2):
        games_df = ingest.ingest_games(landing, warehouse)
    expected = [("10", 100, 90), ("9", 100, 90), ("11", 70, None)]
    assert_rows(games_df.select("game_id", "pts_hg", "pts_ag"), expected)
    rejected = [("12", "side_repeated"), ("12", "side_repeated"), (None, "bad_game_id")]
    assert_rows(warehouse["games_quarantine"].select("game_id", "reason"), rejected)

    with pytest.raises(DataError, match="side_repeated"):
        ingest.ingest_games(landing, warehouse, strict=True)
    assert warehouse["games"].count() == 3


def test_loads_box_scores_for_ingested_games_and_reports_missing(landing, warehouse):
    lines_df = ingest.ingest_box_scores(landing, warehouse)
    expected = [("10", 7, 30.0), ("10", 7, 30.0), ("10", 8, None), ("9", 7, 6.0)]
    assert_rows(lines_df.select("game_id", "player_id", "pts"), expected)
    assert_rows(warehouse["games_without_box_score"], [("11", "0011")])
    assert_rows(
        warehouse["box_score_responses_quarantine"].select("response_id"), [(3,), (5,)]
    )


def test_max_games_selects_smallest_game_ids(landing, warehouse):
    lines_df = ingest.ingest_box_scores(landing, warehouse, max_games=1)
    assert_rows(lines_df.select("game_id"), [("9",)])


def test_refresh_builds_warehouse_and_leaves_no_checkpoints(spark, landing, warehouse):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.iterdir())
    report_df = refresh_from_landing(landing, warehouse)
    assert set(checkpoint_dir.iterdir()) == checkpoints_before
    totals_df = report_df.select("player_name", "total_points", "games_played")
    assert_rows(totals_df, [("Player 7", 66.0, 2)])
    expected_tables = {
        "games",
        "players_fact",
        "teams",
        "players",
        "seasons_stats_tab",
        "quality_report",
    }
    assert expected_tables | set(MODELS) <= set(warehouse.table_names())


def test_ingest_failure_aborts_build(landing, warehouse):
    with pytest.raises(DataError):
        refresh_from_landing(landing, warehouse, strict=True)
    assert not set(MODELS) & set(warehouse.table_names())


def test_strict_refresh_fails_on_malformed_clock(spark, warehouse):
    box_score = make_payload(
        ["GAME_ID", "TEAM_ID", "PTS", "MIN"], [["001", 1, 5, "17:"]]
    )
    sources = inputs(
        spark,
        game_log_responses=[make_game_log_response(1, 1, both_sides("001"))],
        box_score_responses=[make_box_score_response(1, 1, "001", box_score)],
    )
    with pytest.raises(DataError, match="Clocks are malformed"):
        refresh_from_landing(sources, warehouse, strict=True)


def test_backfill_loads_only_incomplete_or_changed_partitions(
    spark, warehouse, monkeypatch
):
    def run_backfill(responses):
        sources = inputs(spark, game_log_responses=responses)
        games_df = backfill.backfill_games(sources, warehouse, parts_per_step=2)
        return games_df.select("season", "season_type", "game_id")

    def load_and_fail_on_second_batch(*args, original_load=backfill._load):
        if backfill.GAMES_TABLE in warehouse:
            original_load(*args)
            raise InterruptedError
        original_load(*args)

    partitions = [
        ("2021", "Playoffs"),
        ("2021", "playoffs"),
        ("2022/23", ""),
        ("2022/23", "Pre Season"),
    ]
    responses = [
        make_game_log_response(i, 1, both_sides("001"), "L", *p)
        for i, p in enumerate(partitions)
    ]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(backfill, "_load", load_and_fail_on_second_batch)
        run_backfill(responses)
    first_season_path = f"{warehouse.location(backfill.GAMES_TABLE)}/season=2021"
    mtimes_before = get_file_mtimes(first_season_path)
    assert_rows(run_backfill(responses), [(*p, "1") for p in partitions])

    empty_responses = [
        make_game_log_response(10 + i, 2, [], "L", *p)
        for i, p in enumerate(partitions[2:])
    ]
    assert_rows(
        run_backfill(responses + empty_responses), [(*p, "1") for p in partitions[:2]]
    )
    assert get_file_mtimes(first_season_path) == mtimes_before
