"""Analyses that SQL cannot state, against brute force; and edge cases of the others."""

import itertools
import random
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pytest

from hoopmart.analytics import dashboards, players, queries, ratings, teams
from hoopmart.expected import expected_sql
from hoopmart.operators import sizing
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.rows import date_at_offset, make_df, make_game, make_stat_line, make_mart
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings


def sample(name, data_dir):
    return run_sql(expected_sql(name), data_dir).to_pandas()


@pytest.fixture(scope="module")
def league(spark):
    """Two short made-up seasons, in which team 0 plays a third of the games and many a day."""
    draw = random.Random(5)
    games = [
        make_game(
            str(n),
            *draw.sample(range(8), 2, counts=[4, 1, 1, 1, 1, 1, 1, 1]),
            *draw.choices(range(80, 120), k=2),
            on=draw.choice([0, 6, 7, 8, 30]),
            season=draw.choice([22022, 42022, 22023]),
        )
        for n in range(70)
    ]
    return make_mart(spark, games=[*games, games[0], make_game(None, 1, 2)])


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Runs a test as at a small and as at a large number of teams."""
    shuffled = request.param == "shuffled"
    if shuffled:
        monkeypatch.setattr(sizing, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, NO_BROADCASTS if shuffled else {}):
        yield


def test_strength_ratings_solve_their_equations(league, either_join):
    results = league["team_results"].collect()
    index = {
        key: n
        for n, key in enumerate({(row.season_id, row.team_id) for row in results})
    }
    meetings = np.zeros((len(index), len(index)))
    margins = np.zeros(len(index))
    for row in results:
        meetings[
            index[row.season_id, row.team_id], index[row.season_id, row.opponent_id]
        ] += 1
        margins[index[row.season_id, row.team_id]] += row.margin
    games = meetings.sum(axis=1)
    solution = np.linalg.solve(np.diag(games + 5) - meetings, 500 + margins)
    schedule = meetings @ solution / games
    expected = [
        (*key, int(games[n]), solution[n], schedule[n]) for key, n in index.items()
    ]
    assert_rows(ratings.team_strength(league["team_results"]), expected)


def test_elo_ratings_follow_the_weeks(league, either_join):
    weeks = defaultdict(list)
    for row in league["team_results"].collect():
        weeks[row.season_id, row.game_date - timedelta(row.game_date.weekday())].append(
            row
        )
    current = defaultdict(lambda: 1500.0)
    expected = []
    for (season, monday), rows in sorted(weeks.items()):
        surprises = defaultdict(list)
        for row in rows:
            gap = current[season, row.opponent_id] - current[season, row.team_id]
            surprises[row.team_id].append(row.won - 1 / (1 + 10 ** (gap / 400)))
        for team, values in surprises.items():
            current[season, team] += 20 * np.mean(values)
            expected.append((season, team, monday, len(values), current[season, team]))
    assert_rows(ratings.weekly_elo(league["team_results"]), expected)


def test_impact_ratings_are_close_to_the_least_loss(spark, data_dir):
    lines = sample("clean_player_games", data_dir).dropna(subset="min")
    lines = lines.merge(sample("game_results", data_dir), on="game_id")
    lines = lines[lines.groupby("game_id").home_away.transform("nunique") == 2].copy()
    lines["weight"] = np.where(lines.home_away == "HOME", 1, -1) * lines["min"] / 48
    weights = lines.pivot(index="game_id", columns="player_id", values="weight").fillna(
        0
    )
    margins = (
        (lines.home_points - lines.away_points)
        .groupby(lines.game_id)
        .first()
        .to_numpy()
    )
    design = np.column_stack([np.ones(len(weights)), weights])
    penalty = np.diag([0.0] + [10.0] * weights.shape[1])

    def loss(solution):
        return (
            np.sum((design @ solution - margins) ** 2) + solution @ penalty @ solution
        )

    found = (
        queries.player_impact_ratings(spark, data_dir).toPandas().set_index("player_id")
    )
    assert found.games.to_dict() == lines.groupby("player_id").size().to_dict()
    (home_edge,) = found.home_edge.unique()
    least = loss(np.linalg.solve(design.T @ design + penalty, design.T @ margins))
    assert loss(np.append(home_edge, found.impact[weights.columns])) <= 1.0005 * least


def test_ratings_of_no_games_are_empty(spark):
    empty = make_mart(spark)
    assert_rows(ratings.team_strength(empty["team_results"]), [])
    assert_rows(ratings.weekly_elo(empty["team_results"]), [])
    assert_rows(
        ratings.player_impact(empty["clean_player_games"], empty["game_results"]), []
    )


def test_pools_equal_a_search_over_all_teammates(spark, data_dir):
    lines = sample("clean_player_games", data_dir)
    linked = defaultdict(set)
    for _, line_up in lines.groupby(["game_id", "team_id"]).player_id:
        for player, other in itertools.product(line_up.tolist(), repeat=2):
            linked[player].add(other)
    expected, unseen = [], set(linked)
    while unseen:
        pool, frontier = set(), {min(unseen)}
        while frontier:
            pool |= frontier
            frontier = set().union(*[linked[player] for player in frontier]) - pool
        expected += [
            (player, min(pool), len(pool), len(linked[player]) - 1) for player in pool
        ]
        unseen -= pool
    assert_rows(queries.teammate_components(spark, data_dir), expected)


def test_distinct_estimates_are_close(spark, data_dir):
    facts = sample("fct_player_games", data_dir).dropna(subset="season_id")
    groups = {("all", None, None): facts}
    groups |= {("season", key, None): rows for key, rows in facts.groupby("season_id")}
    groups |= {("team", None, key): rows for key, rows in facts.groupby("team_id")}
    found = {
        row[:3]: row
        for row in queries.approx_distinct_players(spark, data_dir).collect()
    }
    assert found.keys() == groups.keys()
    for key, rows in groups.items():
        assert found[key].line_count == len(rows)
        assert found[key].players == pytest.approx(
            rows.player_id.nunique(), rel=0.03, abs=1
        )
        assert found[key].games == pytest.approx(
            rows.game_id.nunique(), rel=0.03, abs=1
        )


def test_quantile_estimates_have_nearly_the_right_rank(spark, data_dir):
    figures = sample("fct_player_games", data_dir).melt(
        "season_id", ["pts", "reb", "ast", "min"]
    )
    groups = dict(iter(figures.dropna().groupby(["season_id", "variable"]).value))
    found = {
        row[:2]: row for row in queries.approx_stat_quantiles(spark, data_dir).collect()
    }
    assert found.keys() == groups.keys()
    for key, values in groups.items():
        assert found[key].n == len(values)
        for name, share in dashboards.QUANTILES.items():
            assert (values < found[key][name]).sum() <= (share + 0.001) * len(
                values
            ) + 1
            assert (values <= found[key][name]).sum() >= (share - 0.001) * len(
                values
            ) - 1


@pytest.mark.parametrize(
    "name", ["team_streaks", "player_rolling_form", "player_team_stints"]
)
def test_sequences_do_not_depend_on_partition_borders(spark, data_root, name):
    data_dir = f"{data_root}/sf0.001"
    with settings(spark, MANY_PARTITIONS):
        assert_matches_sql(
            getattr(queries, name)(spark, data_dir), expected_sql(name), data_dir
        )


def test_a_returning_name_starts_a_new_run(spark):
    names = [(0, "A"), (1, "b"), (1, "B"), (2, None), (3, "A"), (4, "A")]
    games = [make_game("1", 1, None, on=on, team_name_hg=name) for on, name in names]
    assert_rows(
        teams.name_history(make_mart(spark, games=games)["games_union"]),
        [
            (1, 1, "A", date_at_offset(0), date_at_offset(1), False),
            (1, 2, "B", date_at_offset(1), date_at_offset(3), False),
            (1, 3, "A", date_at_offset(3), None, True),
        ],
    )


def test_tied_leaders_share_the_last_place(spark):
    lines = [
        make_stat_line("1", 1, n, pts, reb=None, ast=None)
        for n, pts in enumerate([9, 7, 7, 5])
    ]
    tables = make_mart(spark, games=[make_game("1", 1, 2)], players_fact=lines)
    leaders = players.season_leaders(
        tables["fct_player_season"], tables["dim_players"], places=2, min_games=1
    )
    assert_rows(leaders.select("player_id", "place"), [(0, 1), (1, 2), (2, 2)])


@pytest.mark.parametrize("copies", [1, 100])
def test_a_line_counts_once_in_each_tier_that_holds_it(spark, copies):
    bands = [
        ("low", 0, 10),
        ("low", 5, 10),
        ("mid", 10, 20),
        ("open", 0, None),
        (None, 0, 99),
    ]
    tiers = make_df(spark, "scoring_tiers", [(*band, None) for band in bands] * copies)
    lines = [
        make_stat_line("1", 1, player, pts)
        for player, pts in [(1, 7), (None, 10), (2, 20.5), (2, 50)]
    ]
    facts = make_mart(spark, games=[make_game("1", 1, 2)], players_fact=lines)[
        "fct_player_games"
    ]
    counts = dashboards.scoring_tier_counts(facts, tiers).drop("season_id", "team_id")
    assert_rows(
        counts, [("low", 2, 1, 0.5), ("mid", 1, 0, 0.25), ("untiered", 2, 1, 0.5)]
    )
    untiered = dashboards.scoring_tier_counts(facts, tiers.limit(0))
    assert_rows(untiered, [(2022, 1, "untiered", 4, 2, 1.0)])
