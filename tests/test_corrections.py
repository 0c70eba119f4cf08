"""Tests that upserts and reloads are idempotent and modify only the affected rows."""

from hoopmart.models import star
from hoopmart.plans import corrections
from hoopmart.storage.partitions import PartitionedTable
from tests.compare import assert_rows, get_file_mtimes
from tests.rows import (
    NAN,
    make_box_score_response,
    make_delivery,
    make_df,
    make_game,
    make_stat_line,
    make_mart,
)


def test_upserts_only_games_with_home_and_away_rows(spark, tmp_path):
    existing = [
        make_game("1", 1, 2, 11),
        make_game("1", 1, 2, 12),
        make_game("2", 1, 2, 13),
        make_game(None, 1, 2, 14),
    ]
    sides = [
        ("001", 1, "H vs. A", None),
        ("001", 2, "A @ H", 90),
        ("002", 1, "H vs. A", 50),
    ]
    sides += [("003", 1, "H vs. A", 60), ("003", 2, "A @ H", 70)]
    game_log_df = make_df(
        spark, "game_log", [make_delivery(i, 1, *side) for i, side in enumerate(sides)]
    )
    for _ in range(2):
        target = corrections.open_games_table(
            str(tmp_path), make_df(spark, "games", existing)
        )
        assert_rows(
            corrections.upsert_games(target, game_log_df).select(
                "game_id", "pts_hg", "origin"
            ),
            [
                ("1", None, "feed"),
                ("2", 13, "stored"),
                ("3", 60, "feed"),
                (None, 14, "stored"),
            ],
        )


def test_non_empty_box_score_replaces_existing_game_rows(spark, tmp_path, warehouse):
    existing = [
        make_stat_line("1", 1, 1),
        make_stat_line("001", 1, 2),
        make_stat_line("2", 1, 3, NAN),
        make_stat_line("TBD", 1, 4),
    ]
    responses = [
        make_box_score_response(1, 1, "001", [(1, 5, 1)]),
        make_box_score_response(2, 2, "01", [(1, 6, 2), (1, 6, 2)]),
        make_box_score_response(3, 1, "002", [(1, 7, 3)]),
        make_box_score_response(4, 2, "002", []),
        make_box_score_response(5, 1, "TBD", [(1, 8, 4)]),
    ]
    mart = make_mart(spark, players_fact=existing, box_score_responses=responses)
    changes = corrections.compute_box_score_changes(
        mart["box_score_responses"], warehouse
    )
    for _ in range(2):
        target = corrections.open_player_lines_table(
            str(tmp_path / "lines"), mart["players_fact"]
        )
        merged_df = corrections.upsert_box_scores(target, changes)
        assert_rows(
            merged_df.select("game_id", "player_id", "pts", "response_id"),
            [
                ("1", 6, 2.0, 2),
                ("1", 6, 2.0, 2),
                ("2", 3, NAN, None),
                ("TBD", 4, 10.0, None),
            ],
        )


def test_refresh_rewrites_only_affected_player_seasons(spark, tmp_path, warehouse):
    changed_lines = [make_stat_line("1", 1, player) for player in (1, 2, None)]
    unchanged_lines = [
        make_stat_line("2", 1, 1),
        make_stat_line("2", 1, 3),
        make_stat_line("2", 1, None),
        make_stat_line("3", 1, 1),
    ]
    mart = make_mart(
        spark,
        games=[
            make_game("1", 1, 2),
            make_game("2", 1, 2),
            make_game("3", 1, 2, season=22023),
        ],
        players_fact=changed_lines + unchanged_lines,
        box_score_responses=[
            make_box_score_response(1, 1, "001", [(1, 1, 30), (2, 4, 8)])
        ],
    )
    target = corrections.open_player_seasons_table(
        str(tmp_path / "seasons"), mart["fct_player_season"]
    )
    changes = corrections.compute_box_score_changes(
        mart["box_score_responses"], warehouse
    )
    for _ in range(2):
        refreshed_df = corrections.refresh_player_season(
            target, mart["players_fact"], changes, mart["games_union"]
        )

    columns = ["season_id", "player_id", "games_played", "avg_points"]
    rewritten = [(2022, 1, 2, 20.0), (2022, 4, 1, 8.0), (2022, None, 1, 10.0)]
    assert_rows(target.merged_at(1).select(*columns), rewritten)
    assert_rows(
        refreshed_df.select(*columns),
        [*rewritten, (2022, 3, 1, 10.0), (2023, 1, 1, 10.0)],
    )


def test_reload_overwrites_only_target_partition_even_with_no_rows(spark, warehouse):
    existing = [
        make_game("1", 1, 2),
        make_game("2", 1, 2, season=22023),
        make_game("3", 1, 2, season=None),
    ]
    df = star.games_union(make_df(spark, "games", existing))
    target = PartitionedTable(warehouse, "games_union", df.schema, ["season_id"])
    target.replace(df)
    other_partition = f"{warehouse.location('games_union')}/season_id=2023"
    mtimes_before = get_file_mtimes(other_partition)

    other_season_game = make_game("5", 1, 2, season=22023)
    for incoming, expected_ids in (
        ([make_game("4", 1, 2), other_season_game], "234"),
        ([other_season_game], "23"),
    ):
        reloaded_df = corrections.reload_season(
            target, make_df(spark, "games", incoming), 2022
        )
        assert_rows(reloaded_df.select("game_id"), zip(expected_ids * 2))
    assert get_file_mtimes(other_partition) == mtimes_before
