"""Test that an incremental warehouse update matches a full rebuild from the merged sources."""

import pytest

from hoopmart.models.lineage import MODELS, Mart
from hoopmart.plans import build, corrections
from hoopmart.plans.update import update_warehouse
from hoopmart.sources.game_log import get_complete_games
from hoopmart.storage.warehouse import Warehouse
from tests.compare import assert_rows, get_file_mtimes
from tests.rows import (
    make_box_score_response,
    make_delivery,
    make_df,
    make_game,
    make_stat_line,
    make_league_with_quality_issues,
)


def make_game_deliveries(game_id, home, away, season):
    return [
        make_delivery(
            n,
            1,
            game_id,
            team,
            matchup,
            points,
            season_id=season,
            team_name=f"Team {team}",
        )
        for n, (team, matchup, points) in enumerate(
            [(home, "vs.", 100), (away, "@", 90)]
        )
    ]


# Game 3 is corrected to a season missing from the seasons table, and game 5 is new.
GAME_LOG = [
    *make_game_deliveries("003", 30, 20, 22021),
    *make_game_deliveries("005", 10, 20, 22022),
]
BOX_SCORES = [
    make_box_score_response(1, 1, "002", [(10, 2, 33)]),
    make_box_score_response(2, 1, "005", [(20, 3, 7)]),
]


class FailingWarehouse(Warehouse):
    """Warehouse that raises ``InterruptedError`` before merging the table named by ``stops_at``."""

    stops_at = None

    def merge(self, name, df, touched):
        if name == self.stops_at:
            raise InterruptedError
        return super().merge(name, df, touched)


@pytest.fixture(scope="module")
def sources(spark):
    return make_league_with_quality_issues(spark)


@pytest.fixture(scope="module")
def rebuilt(spark, sources):
    games_df = make_df(
        spark, "games", [make_game("3", 30, 20, season=22021), make_game("5", 10, 20)]
    )
    new_lines = [
        make_stat_line("2", 10, 2, 33, None, None, None),
        make_stat_line("5", 20, 3, 7, None, None, None),
    ]
    unchanged_lines_df = sources["players_fact"].filter("game_id != '2'")
    merged_sources = {
        "games": sources["games"].filter("game_id != '3'").union(games_df),
        "players_fact": unchanged_lines_df.union(
            make_df(spark, "players_fact", new_lines)
        ),
    }
    return Mart(sources | merged_sources)


def test_update_handles_late_arriving_games_and_resumes_after_failure(
    spark, warehouse, sources, rebuilt
):
    build.build_models(sources, warehouse, partition_facts=True)
    unaffected_partition = f"{warehouse.location('fct_player_games')}/season_id=2023"
    mtimes_before = get_file_mtimes(unaffected_partition)
    update_warehouse(
        sources, warehouse, None, make_df(spark, "box_score_responses", BOX_SCORES)
    )

    failing_warehouse = FailingWarehouse(spark, warehouse.folder, warehouse.database)
    for name in ("rpt_player_season_stats", "fct_player_games"):
        failing_warehouse.stops_at = name
        with pytest.raises(InterruptedError):
            update_warehouse(
                sources, failing_warehouse, make_df(spark, "game_log", GAME_LOG)
            )
    restarted = Warehouse(spark, warehouse.folder, f"{warehouse.database}_restarted")
    report_df = update_warehouse(
        sources, restarted, make_df(spark, "game_log", GAME_LOG)
    )

    for name in MODELS:
        assert_rows(restarted[name].select(rebuilt[name].columns), rebuilt[name])
    assert report_df.count() == 32
    assert get_file_mtimes(unaffected_partition) == mtimes_before


def test_team_report_refresh_writes_only_affected_rows(spark, tmp_path, sources):
    target = corrections.open_team_report_table(
        str(tmp_path), Mart(sources)["rpt_team_season_stats"]
    )
    changes_df = get_complete_games(make_df(spark, "game_log", GAME_LOG[:2]))
    for _ in range(2):
        report_df = corrections.refresh_team_report(
            target, sources["games"], changes_df, sources["seasons"]
        )
    assert_rows(
        report_df.select("team_id", "avg_points", "games_played"),
        [(10, 30, 2), (20, 30, 2)],
    )
    assert_rows(target.merged_at(1).select("team_id"), [(20,)])
