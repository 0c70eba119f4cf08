"""Test analytics queries and data quality checks on small datasets with hand-computed results."""

import pytest

from hoopmart.analytics import queries
from hoopmart.analytics.players import SHOT_COLUMNS
from hoopmart.quality import feeds
from hoopmart.quality import queries as checks
from tests.compare import assert_rows
from tests.rows import (
    NAN,
    date_at_offset,
    make_delivery,
    make_df,
    make_game,
    make_stat_line,
)


@pytest.fixture
def folder(spark, tmp_path):
    def write_tables(**rows_by_table):
        for name, rows in rows_by_table.items():
            make_df(spark, name, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_tables


# In 2022, team 1 wins twice, then loses. The last two games share a date, so they are ordered
# by game_id, and "10" sorts before "9" as a string.
GAME_RESULTS = [
    make_game("8", 1, 2, 100, 90, on=0),
    make_game("10", 3, 1, 80, 85, on=3),
    make_game("9", 1, 3, 70, 90, on=3),
    make_game("11", 3, 2, 60, 50, on=20),
    make_game("12", 2, 1, 99, 98, on=370, season=22023),
]


def test_standings_rank_equal_win_percentages_as_ties(spark, folder):
    teams = [
        {"team_id": team_id, "conference": conference}
        for team_id in (1, 2, 3)
        for conference in ("West", "East")
    ]
    result_df = queries.conference_standings(
        spark, folder(games=GAME_RESULTS[:4], teams_dictionary=teams)
    )
    assert_rows(
        result_df,
        [
            (2022, 1, "East", 2, 1, 2 / 3, -5, 1, 0.0),
            (2022, 3, "East", 2, 1, 2 / 3, 25, 1, 0.0),
            (2022, 2, "East", 0, 2, 0.0, -20, 3, 1.5),
        ],
    )


def test_head_to_head_aggregates_across_seasons_and_venues(spark, folder):
    assert_rows(
        queries.head_to_head(spark, folder(games=GAME_RESULTS)),
        [
            (1, 2, 2, 1, 1, 4.5, date_at_offset(370), 2),
            (1, 3, 2, 1, 1, -7.5, date_at_offset(3), 3),
            (2, 3, 1, 0, 1, -10.0, date_at_offset(20), 3),
        ],
    )


def test_streaks_order_same_day_games_by_id_and_reset_each_season(spark, folder):
    assert_rows(
        queries.team_streaks(spark, folder(games=GAME_RESULTS)),
        [
            (2022, 1, 3, 2, 1, -1),
            (2022, 2, 2, 0, 2, -2),
            (2022, 3, 3, 2, 1, 2),
            (2023, 1, 1, 0, 1, -1),
            (2023, 2, 1, 1, 0, 1),
        ],
    )


def test_rest_days_are_zero_for_same_day_games_and_capped_at_three(spark, folder):
    assert_rows(
        queries.rest_day_splits(spark, folder(games=GAME_RESULTS[:4])),
        [
            (2022, "HOME", None, 2, 1, 90.0, 2.5),
            (2022, "AWAY", None, 1, 0, 90.0, -10.0),
            (2022, "AWAY", 2, 1, 1, 85.0, 5.0),
            (2022, "HOME", 0, 1, 0, 70.0, -20.0),
            (2022, "AWAY", 0, 1, 1, 90.0, 20.0),
            (2022, "HOME", 3, 1, 1, 60.0, 10.0),
            (2022, "AWAY", 3, 1, 0, 50.0, -10.0),
        ],
    )


def test_efficiency_rating_is_null_for_zero_possessions(spark, folder):
    home_stats = {"fga_hg": 80, "oreb_hg": 10, "tov_hg": 19, "fta_hg": 25}
    zero_away_stats = {"fga_ag": 0, "oreb_ag": 0, "tov_ag": 0, "fta_ag": 0}
    games = [
        make_game("1", 1, 2, 110, 0, **home_stats, **zero_away_stats),
        make_game("2", 1, 2, **home_stats),
    ]
    expected = [(2022, 1, 1, 100.0, 110.0, None), (2022, 2, 1, 0.0, None, 110.0)]
    assert_rows(queries.team_efficiency(spark, folder(games=games)), expected)


def test_shooting_is_weighted_by_attempts_and_excludes_incomplete_stat_lines(
    spark, folder
):
    def make_shooting_line(game_id, player_id, pts, *shot_stats):
        return make_stat_line(
            game_id,
            1,
            player_id,
            pts,
            **dict(zip(SHOT_COLUMNS, shot_stats, strict=True)),
        )

    stat_lines = [
        make_shooting_line("8", 7, 3, 1, 1, 1, 1, 0, 0),
        make_shooting_line("9", 7, 22, 1, 8, 0, 3, 20, 25),
    ]
    stat_lines += [
        make_shooting_line("10", 7, 50, 25, 25, 0, 0, NAN, 0),
        make_shooting_line("8", 8, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert_rows(
        queries.player_shooting(
            spark, folder(games=GAME_RESULTS, players_fact=stat_lines)
        ),
        [(2022, 7, 9.0, 2 / 9, 0.25, 0.8, 2.5 / 9, 0.625), (2022, 8, 0.0, *[None] * 5)],
    )


def test_rolling_form_uses_five_game_and_fourteen_calendar_day_windows(spark, folder):
    day_offsets = [0, 1, 13, 14, 14, 15, 40]
    games = [make_game(str(n), 1, 2, on=offset) for n, offset in enumerate(day_offsets)]
    stat_lines = [make_stat_line(str(n), 1, 7, 2**n) for n in range(7)] + [
        make_stat_line("12", 1, 7, 5)
    ]
    form_df = queries.player_rolling_form(
        spark, folder(games=games + GAME_RESULTS[4:], players_fact=stat_lines)
    )
    assert_rows(
        form_df.select(
            "game_id", "game_no", "season_points", "avg_last_5", "avg_last_14_days"
        ),
        [
            ("0", 1, 1.0, 1.0, 1.0),
            ("1", 2, 3.0, 1.5, 1.5),
            ("2", 3, 7.0, 7 / 3, 7 / 3),
            ("3", 4, 15.0, 3.75, 7.5),
            ("4", 5, 31.0, 6.2, 7.5),
            ("5", 6, 63.0, 12.4, 15.0),
            ("6", 7, 127.0, 24.8, 64.0),
            ("12", 1, 5.0, 5.0, 5.0),
        ],
    )


def test_season_gap_yields_null_change_and_preserves_career_totals(spark, folder):
    games = [make_game(str(n), 1, 2, season=22020 + n) for n in range(4)]
    stat_lines = [
        make_stat_line("0", 1, 7, 10),
        make_stat_line("1", 1, 7, 14),
        make_stat_line("3", 1, 7, 20),
    ]
    stat_lines += [make_stat_line("0", 1, 8, 10), make_stat_line("0", 1, 9, 4)]
    assert_rows(
        queries.player_career_progress(
            spark, folder(games=games, players_fact=stat_lines)
        ),
        [
            (7, 2020, 1, 10.0, None, 1, 10.0, 1 / 3),
            (7, 2021, 1, 14.0, 4.0, 2, 24.0, 0.0),
            (7, 2023, 1, 20.0, None, 3, 44.0, 0.0),
            (8, 2020, 1, 10.0, None, 1, 10.0, 1 / 3),
            (9, 2020, 1, 4.0, None, 1, 4.0, 0.0),
        ],
    )


def test_rejoining_team_starts_new_stint_but_date_gap_does_not(spark, folder):
    stat_lines = [
        make_stat_line("8", 1, 7, 1),
        make_stat_line("10", 3, 7, 2),
        make_stat_line("9", 1, 7, 4),
        make_stat_line("12", 1, 7, 8),
    ]
    assert_rows(
        queries.player_team_stints(
            spark, folder(games=GAME_RESULTS, players_fact=stat_lines)
        ),
        [
            (7, 1, 1, None, date_at_offset(0), date_at_offset(0), 1, 1.0),
            (7, 2, 3, 1, date_at_offset(3), date_at_offset(3), 1, 2.0),
            (7, 3, 1, 3, date_at_offset(3), date_at_offset(370), 2, 12.0),
        ],
    )


def test_teammate_pairs_require_same_team_and_do_not_count_ties_as_wins(spark, folder):
    games = [*GAME_RESULTS, make_game("13", 1, 2, 80, 80)]
    stat_lines = [
        make_stat_line(game_id, 1, player_id, player_id)
        for game_id in ("8", "9", "13")
        for player_id in (7, 5)
    ]
    stat_lines += [make_stat_line("8", 1, 6, 20), make_stat_line("8", 2, 9)]
    assert_rows(
        queries.teammate_pairs(spark, folder(games=games, players_fact=stat_lines)),
        [
            (2022, 1, 5, 7, 3, 1, 12.0),
            (2022, 1, 5, 6, 1, 1, 25.0),
            (2022, 1, 6, 7, 1, 1, 27.0),
        ],
    )


def test_cube_distinguishes_null_season_from_all_seasons_total(spark, folder):
    games = [make_game("1", 1, 2), make_game("2", 1, 2, season=None)]
    stat_lines = [
        make_stat_line("1", 1, 7, 30),
        make_stat_line("1", 1, 7, 30),
        make_stat_line("2", 1, 7, 6),
        make_stat_line("2", 1, None, 2),
    ]
    cube_df = queries.dashboard_cube(
        spark, folder(games=games, players_fact=stat_lines)
    )
    cells = [(0, 1, "HOME"), (1, 1, None), (2, None, "HOME"), (3, None, None)]
    assert_rows(
        cube_df,
        [(grain, 2022, *cell, 2, 1, 1, 60.0, 30.0, 2) for grain, *cell in cells]
        + [(grain, None, *cell, 2, 1, 1, 8.0, 4.0, 0) for grain, *cell in cells]
        + [(grain + 4, None, *cell, 4, 2, 1, 68.0, 17.0, 2) for grain, *cell in cells],
    )


def test_position_group_uses_first_lookup_record_per_code(spark, folder):
    positions_csv = "position_code,position_group\nG,Backcourt\nG,Wing\nC,\n"
    codes = [" g ", "G", "C", "X", "", None]
    stat_lines = [
        make_stat_line("8", 1, n, 2**n, start_position=code)
        for n, code in enumerate(codes)
    ]
    stat_lines.append(make_stat_line("8", 2, 9, 3, None, None, NAN))
    tables = {
        "players_fact": stat_lines,
        "lookup_files": [("player_positions.csv", positions_csv)],
    }
    assert_rows(
        queries.position_production(spark, folder(games=GAME_RESULTS, **tables)),
        [
            (2022, 1, "Backcourt", 2, 40.0, 3.0, 2.0, 2.0),
            (2022, 1, "Other", 2, 40.0, 12.0, 2.0, 2.0),
            (2022, 1, "Bench", 2, 40.0, 48.0, 2.0, 2.0),
            (2022, 2, "Bench", 1, 0.0, 3.0, 0.0, 0.0),
        ],
    )


def test_approx_distinct_players_returns_grand_total_row_for_empty_input(spark, folder):
    result_df = queries.approx_distinct_players(
        spark, folder(games=[], players_fact=[])
    )
    assert_rows(result_df, [("all", None, None, 0, 0, 0)])


def test_accepted_values_check_is_case_and_whitespace_sensitive_and_ignores_nulls(
    spark, folder
):
    games = [make_game("1", 1, 2, wl_ag="w", wl_hg="L ")] * 2 + [
        make_game("2", 1, 2, wl_ag="W")
    ]
    stat_lines = [
        make_stat_line("1", 1, 7, start_position=code)
        for code in ("G", "", None, "g", "G-F")
    ]
    assert_rows(
        checks.check_accepted_values(
            spark, folder(games=games, players_fact=stat_lines)
        ),
        [
            ("games", "wl_ag", "w", 2),
            ("games", "wl_hg", "L ", 2),
            ("players_fact", "start_position", "g", 1),
            ("players_fact", "start_position", "G-F", 1),
        ],
    )


def test_detects_fact_key_collision_between_distinct_player_games(spark, folder):
    games = [make_game("1", 1, 2), make_game("1-", 1, 2)]
    stat_lines = [make_stat_line("1", 1, -2), make_stat_line("1-", 1, 2)]
    data_dir = folder(games=games, players_fact=stat_lines)
    assert_rows(checks.check_unique_fact_key(spark, data_dir), [("1--2", 2)])
    assert_rows(checks.check_unique_player_game(spark, data_dir), [])


def test_counts_clock_values_by_format(spark, folder):
    clocks = ["36:30", "5:07", "24.000000:45", "17:", "", None]
    stat_lines = [make_stat_line("1", 1, 7, clock=clock) for clock in clocks]
    assert_rows(
        checks.clock_formats(spark, folder(players_fact=stat_lines)),
        [
            ("9:9", True, 2, "36:30"),
            ("9.9:9", True, 1, "24.000000:45"),
            ("9:", False, 1, "17:"),
            ("", False, 1, ""),
        ],
    )


def test_corrections_report_stored_nans_and_avoid_scientific_notation(spark):
    stored_game = make_game(
        "1", 1, 2, 100, 90, fg_pct_hg=NAN, ft_pct_hg=NAN, plus_minus_ag=1e7
    )
    merged_game = make_game("1", 1, 2, 101, 90, ft_pct_hg=0.0005)
    game_dfs = [
        make_df(spark, "games", rows)
        for rows in ([stored_game] * 2, [merged_game, make_game("2", 1, 2)])
    ]
    assert_rows(
        feeds.find_game_corrections(*game_dfs),
        [
            ("1", "HOME", "pts", "100", "101"),
            ("1", "HOME", "fg_pct", "NaN", None),
            ("1", "HOME", "ft_pct", "NaN", "0.0005"),
            ("1", "AWAY", "plus_minus", "10000000.0", None),
        ],
    )


def test_duplicate_delivery_is_not_a_correction_and_two_day_delay_is_not_late(
    spark, folder
):
    deliveries = [make_delivery(1, 71, "001", 1, None)] * 2
    deliveries += [
        make_delivery(2, 72, "001", 2, None, season_id=22021),
        make_delivery(3, 240, "1", 2, None),
    ]
    assert_rows(
        checks.delivery_delays(spark, folder(game_log=deliveries)),
        [(2022, 2, 1, 1, 2.5, 10)],
    )
