"""Test that each data quality check passes on valid rows and detects its target violation."""

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopmart.models.lineage import SOURCES, Mart
from hoopmart.quality import audits, consistency, queries
from hoopmart.quality.rules import TableRules, report
from hoopmart.quality.suite import REQUIRED_COLUMNS, CheckSuite
from tests.compare import assert_rows
from tests.rows import (
    NAN,
    make_df,
    make_game,
    make_stat_line,
    make_mart,
    make_season,
    make_league_with_quality_issues,
)


def test_league_with_quality_issues_fails_exactly_five_checks(spark):
    results = report(
        CheckSuite(Mart(make_league_with_quality_issues(spark))).standard_checks()
    ).collect()
    assert len({row[:3] for row in results}) == len(results) == 32
    assert {
        (row.rule, row.column_name, row.failures) for row in results if not row.passed
    } == {
        ("relationship", "player_id", 1),
        ("range", "min", 1),
        ("both_sides", "*", 1),
        ("minutes", "*", 2),
        ("points_reconcile", "*", 1),
    }


def test_checks_return_violations_and_accept_custom_thresholds(spark):
    suite = CheckSuite(Mart(make_league_with_quality_issues(spark)))
    assert_rows(suite.points_reconcile().violations(), [("2", 20, 6.0)])
    assert_rows(
        suite.points_reconcile(tolerance=4).violations(),
        [("1", 20, 5.0), ("2", 20, 6.0)],
    )
    assert_rows(suite.minutes(limit=53).violations().select("min"), [(61.0,)])


def test_every_check_can_fail(spark):
    base_mart = Mart(make_league_with_quality_issues(spark))
    corrupted_tables = {"games_union": base_mart["games_union"]}
    for name in (*REQUIRED_COLUMNS, "fct_player_season", "rpt_player_season_stats"):
        rows = [row.asDict() for row in base_mart[name].collect()]
        if name == "fct_player_games":
            rows.append(
                {"team_id": 404, "home_away": "home", "pts": 101, "reb": -1, "ast": 31}
            )
        corrupted_tables[name] = make_df(
            spark, base_mart[name].schema.toNullable(), [*rows, *rows, {}]
        )
    assert_rows(
        report(CheckSuite(corrupted_tables).standard_checks()).filter("passed"), []
    )


def test_duplicate_null_player_ids_fail_player_game_check_but_not_fact_key_check(spark):
    suite = CheckSuite(
        make_mart(
            spark,
            games=[make_game("1", 1, 2)],
            players_fact=[make_stat_line("1", 1, None)] * 2,
        )
    )
    assert_rows(suite.unique_fact_key().violations(), [])
    assert_rows(suite.unique_player_game().violations(), [("1", None, 2)])


def test_dropped_lines_audit_assigns_first_matching_outcome(spark):
    lines_by_outcome = {
        "did_not_play": [
            make_stat_line("9", 9, 9, None),
            make_stat_line("1", 1, 1, NAN),
        ],
        "no_game": [make_stat_line("9", 9, 9), make_stat_line(None, 1, 1)],
        "no_team_row": [make_stat_line("1", 9, 9), make_stat_line("2", None, 1)],
        "unknown_player": [make_stat_line("1", 2, 9), make_stat_line("1", 1, None)],
        "unknown_team": [make_stat_line("1", 2, 1)] * 2,
        "unknown_season": [make_stat_line("2", 1, 1)] * 2,
        "reported": [make_stat_line("1", 1, 1), make_stat_line("3", 1, 1)],
    }
    games = [
        make_game("1", 1, 2),
        make_game("1", 1, 2),
        make_game(None, 1, 2),
        make_game("2", 1, None, season=None),
    ]
    tables = make_mart(
        spark,
        players_fact=sum(lines_by_outcome.values(), []),
        games=[*games, make_game("3", 1, 2, season_id_hg=21999)],
        players=[{"id": 1}, {"id": 1}, {}],
        teams=[{"id": 1}, {}],
        seasons=[make_season(2022), make_season(2022), {}],
    )
    input_names = ("players_fact", "games_union", "dim_players", "dim_teams", "seasons")
    expected = [
        (name, 2, 0.0 if name == "did_not_play" else 20.0) for name in lines_by_outcome
    ]
    assert_rows(
        audits.audit_dropped_lines(*[tables[name] for name in input_names]), expected
    )


def test_csv_range_rules_apply_to_double_columns_only(spark):
    csv_text = "metric,min_value,max_value\npts,0,9\npts,0,9\npts,,n/a\nstl,0,1\nmin,0,48\nPTS,0,1\n"
    rules = audits.read_range_rules(
        make_df(spark, "lookup_files", [("stat_ranges.csv", csv_text)])
    )
    lines = make_df(
        spark, "players_fact", [{"pts": pts} for pts in (-1, 0, 9, 10, 10, NAN, None)]
    )
    expected = [("pts", 0.0, 9.0, 5, 1, 2), ("pts", None, None, 5, 0, 0)]
    assert_rows(
        audits.build_range_report(lines, rules), [*expected, ("stl", 0.0, 1.0, 0, 0, 0)]
    )
    assert_rows(audits.build_range_report(lines, rules.filter(F.lit(False))), [])


def test_consistency_checks_label_violations_and_ignore_missing_values(spark):
    shots = {"fgm": 4, "fga": 3, "fg3m": 1, "ftm": 1}
    lines = [
        make_stat_line("1", 1, 1, 10, **shots),
        make_stat_line("1", 1, 2, 11, **shots | {"fga": NAN}),
    ]
    actual = consistency.find_line_inconsistencies(
        make_df(spark, "players_fact", [*lines, {}])
    )
    expected = [(1, "more_field_goals_than_tried"), (2, "points_differ_from_shots")]
    assert_rows(actual.select("player_id", "fault"), expected)

    games = [
        make_game("1", 1, 2, wl_hg="W", plus_minus_ag=NAN),
        make_game("2", 1, 1, wl_ag="W"),
        {},
    ]
    expected = [("2", "same_team"), ("2", "result_differs_from_points")]
    assert_rows(
        consistency.find_game_inconsistencies(make_df(spark, "games", games)), expected
    )


def test_profile_counts_nan_as_null_and_empty_string_as_value(spark):
    df = make_df(spark, "a string, b double", [("", NAN), ("x", None), (None, NAN)])
    assert_rows(
        audits.profile_columns(df, "t"), [("t", "a", 3, 1, 2), ("t", "b", 3, 3, 0)]
    )


def test_sample_profile_matches_exact_counts_within_tolerance(spark, data_dir):
    tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in SOURCES}
    profiles = queries.profile_source_columns(spark, data_dir).collect()
    assert len(profiles) == sum(table.num_columns for table in tables.values())
    for profile in profiles:
        column = tables[profile.table_name][profile.column_name]
        non_null_values = column.filter(pc.invert(column.is_null(nan_is_null=True)))
        assert (profile.row_count, profile.null_count) == (
            len(column),
            len(column) - len(non_null_values),
        )
        exact_distinct_count = len(set(non_null_values.to_pylist()))
        assert profile.distinct_values == pytest.approx(
            exact_distinct_count, rel=0.03, abs=1
        )


def test_computed_key_must_be_unique_unless_null(spark):
    rules = TableRules(
        {"t": spark.range(5).selectExpr("if(id < 3, id % 2, NULL) AS n")}, "t"
    )
    assert_rows(rules.unique_expression("key", F.col("n") + 1).violations(), [(1, 2)])
