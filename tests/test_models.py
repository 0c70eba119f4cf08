"""Test the star schema, reports and curated tables against hand-computed results."""

import pytest

from hoopmart.errors import DataError
from hoopmart.models import curated, star
from hoopmart.models.lineage import Mart
from tests.compare import assert_rows
from tests.rows import (
    NAN,
    date_at_offset,
    make_game,
    make_stat_line,
    make_mart,
    make_season,
    make_league_with_quality_issues,
)


@pytest.fixture(scope="module")
def league(spark):
    return Mart(make_league_with_quality_issues(spark))


def test_traded_player_has_one_season_row(league):
    assert_rows(
        league["fct_player_season"],
        [
            (2022, 1, 3, 27.0, 7.0, 4.0, 2),
            (2022, 2, 1, 10.0, 3.0, 2.0, 0),
            (2022, 3, 2, 24.5, 6.0, 2.0, 0),
            (2022, 4, 1, 0.0, 0.0, 0.0, 0),
            (2022, 99, 1, 4.0, 1.0, 1.0, 0),
            (2023, 1, 1, 8.0, 1.0, 0.0, 0),
            (2023, 2, 1, 9.0, 2.0, 1.0, 0),
        ],
    )


def test_player_report_groups_by_team_and_drops_unmatched_dimension_keys(league):
    assert_rows(
        league["rpt_player_season_stats"].drop("player_name", "team_name"),
        [
            ("2022/23", 1, 10, 50.0, 12.0, 10.0, 25.0, 6.0, 5.0, 2),
            ("2022/23", 1, 30, 31.0, 9.0, 2.0, 31.0, 9.0, 2.0, 1),
            ("2022/23", 2, 10, 10.0, 3.0, 2.0, 10.0, 3.0, 2.0, 1),
            ("2022/23", 3, 20, 49.0, 12.0, 4.0, 24.5, 6.0, 2.0, 2),
            ("2022/23", 4, 20, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1),
        ],
    )


def test_team_report_averages_per_game_ratios_ignoring_nan(league):
    report = league["rpt_team_season_stats"]
    assert_rows(
        report.select("team_id", "avg_points", "avg_fg_pct", "games_played"),
        [(10, 30.0, 0.5, 2), (20, 24.0, 0.5, 3), (30, 35.0, None, 1)],
    )


def test_games_union_emits_row_for_missing_side(spark):
    df = make_mart(spark, games=[{"game_id": "1", "pts_hg": 9}])["games_union"]
    expected = [("1", "AWAY", None), ("1", "HOME", 9)]
    assert_rows(df.select("game_id", "home_away", "points"), expected)


def test_stat_lines_require_points_and_exact_join_key_match(spark):
    lines = [
        make_stat_line("1", 1, None, 0, "34", NAN),
        make_stat_line("1", 1, 2, NAN),
        make_stat_line("001", 1, 3),
    ]
    lines += [
        make_stat_line("1", 9, 4),
        make_stat_line(None, 1, 5),
        make_stat_line("2", None, 6),
    ]
    games = [
        make_game("1", 1, 2),
        make_game("1", 1, 2),
        make_game(None, 1, 2),
        make_game("2", None, 2),
    ]
    facts = make_mart(spark, games=games, players_fact=lines)["fct_player_games"]
    assert_rows(
        facts.select("player_id", "pts", "min", "reb"), [(None, 0.0, None, None)] * 2
    )


def test_strict_mode_raises_only_for_malformed_minutes_in_retained_rows(spark):
    def build_strict_stats(*lines):
        tables = make_mart(spark, games=[make_game("1", 1, 2)], players_fact=lines)
        team_games = tables["games_union"]
        return star.int_player_game_stats(
            tables["players_fact"], team_games, strict=True
        )

    assert (
        build_strict_stats(
            make_stat_line("1", 1, 1, clock=None), make_stat_line("9", 1, 2, clock="34")
        ).count()
        == 1
    )
    with pytest.raises(DataError, match="17:"):
        build_strict_stats(make_stat_line("1", 1, 1, clock="17:"))


def test_player_report_fans_out_on_conflicting_seasons_and_duplicate_dimension_rows(
    spark,
):
    report = make_mart(
        spark,
        games=[make_game("1", 1, 2, season_id_ag=22021)],
        players_fact=[make_stat_line("1", 1, 7, 10)],
        players=[{"id": 7, "full_name": name} for name in ("A", "A", None)],
        teams=[{"id": 1}],
        seasons=[make_season(2021), make_season(2022), make_season(2022)],
    )["rpt_player_season_stats"]
    assert_rows(
        report.select(
            "season", "player_name", "total_points", "avg_points", "games_played"
        ),
        [
            ("2021", None, 10.0, 10.0, 1),
            ("2021", "A", 20.0, 10.0, 1),
            ("2022", None, 20.0, 10.0, 1),
            ("2022", "A", 40.0, 10.0, 1),
        ],
    )


def test_game_results_quarantine_invalid_and_conflicting_rows(spark):
    games = [
        make_game("1", 1, 2, 80, 90),
        make_game("1", 1, 2, 80, 90, wl_hg="W"),
        make_game("1", 1, 2, 80, 80),
    ]
    games += [
        make_game("2", 1, 2, 99),
        make_game("2", 1, 2, 98),
        make_game("3", 1, 1),
        make_game("4", 1, 2, season=2),
    ]
    results = curated.game_results(make_mart(spark, games=games)["games"])
    assert_rows(results.accepted, [("1", 2022, date_at_offset(0), 1, 2, 80, 90, 2)])
    assert_rows(
        results.rejected.select("game_id", "reason"),
        [
            ("1", "level_score"),
            ("2", "conflicting_rows"),
            ("2", "conflicting_rows"),
            ("3", "same_team"),
            ("4", "null_season_id"),
        ],
    )


def test_each_distinct_fact_is_published_or_quarantined(spark):
    lines = [
        make_stat_line("1", 1, 1, 100, None),
        make_stat_line("1", 1, 1, 100, None),
        make_stat_line("1", 1, 1, 101),
    ]
    lines += [
        make_stat_line("1", 1, 2),
        make_stat_line("1", 2, 2),
        make_stat_line("1", 2, None),
        make_stat_line("1", 2, 3, ast=-1),
    ]
    facts = make_mart(spark, games=[make_game("1", 1, 2)], players_fact=lines)[
        "fct_player_games"
    ]
    published, quarantined = curated.clean_player_games(facts)
    assert_rows(published.select("player_id", "home_away", "pts"), [(1, "HOME", 100.0)])
    assert_rows(published.unionByName(quarantined.drop("reason")), facts.distinct())
    reasons = [
        "pts_out_of_range",
        "null_player_id",
        "ast_out_of_range",
        *["conflicting_rows"] * 2,
    ]
    assert_rows(quarantined.select("reason"), zip(reasons))
