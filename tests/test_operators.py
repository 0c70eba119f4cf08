"""Test generic operators against brute-force results, covering hot keys and partition boundaries."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopmart.operators import components, least_squares, neighbours, sequences
from hoopmart.operators.components import connected_components
from hoopmart.operators.joins import flag_matches, join_null_safe
from hoopmart.operators.neighbours import nearest_neighbours
from hoopmart.operators.pairs import generate_member_pairs
from hoopmart.operators.reshape import union_batches, pivot_sides, unpivot_sides
from hoopmart.operators.versions import latest_per_key, validate_and_deduplicate
from tests.compare import assert_rows
from tests.rows import make_df
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings

TEAM_GAME_SCHEMA = "game_id string, matchup string, pts bigint"


def test_null_keys_match_in_null_safe_join_but_not_in_flag_matches(spark):
    left_df = make_df(spark, "id bigint", [(1,), (2,), (None,)])
    right_df = make_df(
        spark, "id bigint, note string", [(1, "a"), (1, "b"), (None, "c")]
    )
    assert_rows(
        join_null_safe(left_df, right_df, ["id"]), [(1, "a"), (1, "b"), (None, "c")]
    )
    assert_rows(
        flag_matches(left_df, right_df, ["id"], "known"),
        [(1, True), (2, False), (None, False)],
    )


def test_latest_per_key_returns_entire_row_including_nulls(spark):
    rows = [(1, 5, 1, "old"), (1, 5, 2, None), (1, 4, 9, "late"), (None, 1, 3, "x")]
    versions = make_df(
        spark, "id bigint, hour bigint, serial bigint, note string", rows * 2
    )
    assert_rows(
        latest_per_key(versions, ["id"], ["hour", "serial"]), [rows[1], rows[3]]
    )


def test_validate_and_deduplicate_accepts_or_rejects_every_distinct_row(spark):
    rows = [(1, 5, None), (1, 5, None), (2, 5, None), (2, None, 5)]
    rows += [(3, 7, 1), (3, -1, 1), (3, -1, 1), (4, 5, 5), (4, 5, None)]
    rejection_reason = F.when(F.col("a") < 0, "negative")
    result = validate_and_deduplicate(
        make_df(spark, "id bigint, a bigint, b bigint", rows), ["id"], rejection_reason
    )
    assert_rows(result.accepted, [(1, 5, None), (3, 7, 1)])
    conflicts = [(*row, "conflicting_rows") for row in rows if row[0] in (2, 4)]
    assert_rows(result.rejected, [(3, -1, 1, "negative"), *conflicts])


def test_pivot_pairs_sides_and_rejects_whole_games(spark):
    valid_rows = [
        ("1", "H vs. A", 9),
        ("1", "A @ H", 8),
        ("1", "A @ H", 8),
        ("2", "H vs. A", None),
    ]
    invalid_by_reason = {
        "side_repeated": [("3", "H vs A", 1), ("3", "A @ H", 2)],
        "null_matchup": [("4", None, 1), ("4", "H vs. A", 2)],
        "bad_game_id": [(None, "H vs. A", 1)],
    }
    games = pivot_sides(
        make_df(
            spark,
            TEAM_GAME_SCHEMA,
            valid_rows + sum(invalid_by_reason.values(), []) * 2,
        )
    )
    assert games.accepted.columns == [
        "game_id",
        "matchup_ag",
        "matchup_hg",
        "pts_ag",
        "pts_hg",
    ]
    expected = [("1", "A @ H", "H vs. A", 8, 9), ("2", None, "H vs. A", None, None)]
    assert_rows(games.accepted, expected)
    assert_rows(
        games.rejected,
        [(*row, reason) for reason, rows in invalid_by_reason.items() for row in rows],
    )


def test_unpivot_reverses_pivot(spark):
    rows = [
        (str(n), matchup, n + len(matchup))
        for n in range(9)
        for matchup in ("A vs. B", "B @ A")
    ]
    games = pivot_sides(make_df(spark, TEAM_GAME_SCHEMA, rows)).accepted
    assert_rows(unpivot_sides(games, ["matchup", "pts"]).drop("home_away"), rows)


def test_batches_union_by_name_in_any_order(spark):
    batches = [
        make_df(spark, "a long", [(1,), (1,)]),
        make_df(spark, "b string, a long", [("x", 2)]),
    ]
    for ordered in (batches, batches[::-1]):
        assert_rows(
            union_batches(ordered).select("a", "b"), [(1, None), (1, None), (2, "x")]
        )


@pytest.mark.parametrize("size", [0, 40, 600])
def test_running_aggregates_span_partition_boundaries(spark, size):
    rng = random.Random(size)
    keys = [1, 1, 1, 1, None, 2, 3]
    rows = [(rng.choice(keys), n, rng.choice([1, 1, 1, 2])) for n in range(size)]
    expected, values_by_key = [], defaultdict(list)
    for key, n, value in rows:
        values = values_by_key[key] = [*values_by_key[key], value]
        num_runs = len(list(itertools.groupby(values)))
        expected.append((key, n, value, sum(values), tuple(values[-5:]), num_runs))

    value = F.col("value")
    with settings(spark, MANY_PARTITIONS):
        actual = sequences.with_running_aggregates(
            make_df(
                spark, "key bigint, n bigint, value bigint", rng.sample(rows, size)
            ),
            ["key"],
            ["n"],
            total=sequences.running_sum(value),
            last=sequences.last_values(value, 5),
            run=sequences.run_number(value),
        )
        assert_rows(actual, expected)


def test_preceding_row_count_equals_rank_minus_one(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aab"), rng.randrange(40)) for _ in range(300)]
    expected = [
        (*row, sum(key == row[0] and n > row[1] for key, n in rows)) for row in rows
    ]
    scores = make_df(spark, "key string, value bigint", rows)
    with settings(spark, MANY_PARTITIONS):
        actual = sequences.with_preceding_row_count(
            scores, ["key"], "value", "ahead", descending=True
        )
        assert_rows(actual, expected)


def test_each_pair_appears_once_when_groups_and_events_are_split(spark):
    games = {"large": range(30), "small": range(28, 31), "alone": [7]}
    rows = [(1, name, member) for name, members in games.items() for member in members]
    lines = make_df(spark, "team bigint, game string, id bigint", rows)
    actual = generate_member_pairs(
        lines, ["team"], ["game"], "id", task_rows=5, block_rows=4
    )
    expected = [
        (name, *pair)
        for name in games
        for pair in itertools.combinations(games[name], 2)
    ]
    assert_rows(actual.select("game", "a.id", "b.id"), expected)


def test_connected_components_of_chain_star_and_pair(spark, monkeypatch):
    monkeypatch.setattr(components, "_HUB_ROWS", 20)
    chain = random.Random(2).sample(range(1000), 150)
    edges = [*itertools.pairwise(chain), *[(2000, leaf) for leaf in range(2001, 2200)]]
    edges += [(-1, -2), (-2, -1), (5000, 5000)]
    nodes_by_component = defaultdict(set)
    with settings(spark, MANY_PARTITIONS):
        labels = connected_components(make_df(spark, "a bigint, b bigint", edges))
    for node, component in labels.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        {-1, -2},
        set(chain),
        set(range(2000, 2200)),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


@pytest.mark.parametrize("ends", [("a", "b"), ("b", "a")])
def test_hub_edges_are_distributed_across_partitions(spark, monkeypatch, ends):
    monkeypatch.setattr(components, "_HUB_ROWS", 100)
    edges = spark.range(1, 9001).selectExpr("IF(id % 3 = 0, 0, -id) AS a", "id AS b")
    leaders = spark.range(9001).selectExpr("id AS node", "7L AS leader")
    with settings(spark, MANY_PARTITIONS | NO_BROADCASTS):
        merged = components._replace_with_leaders(edges, ends, leaders)
        assert_rows(merged, [(-n if n % 3 else 7, 7) for n in range(1, 9001)])
        partition_ids = merged.selectExpr("spark_partition_id()").collect()
    assert max(Counter(partition_ids).values()) < 1500


def test_graph_with_only_self_loops_returns_no_components(spark):
    assert_rows(
        connected_components(make_df(spark, "a bigint, b bigint", [(1, 1)])), []
    )


@pytest.mark.parametrize("size", [0, 4, 500])
def test_nearest_neighbours_are_exact_with_duplicates_and_outliers(
    spark, monkeypatch, size
):
    monkeypatch.setattr(neighbours, "_CELL_POINTS", 20)
    coords = np.random.default_rng(3).standard_t(2, (size, 3))
    coords[: size // 3] = 0.25
    owners = np.arange(size) // (2 if size < 10 else 7)
    rows = [(int(owners[n]), n, *coords[n].tolist()) for n in range(size)]
    points = make_df(
        spark, "owner bigint, n bigint, x double, y double, z double", rows
    )
    with settings(spark, MANY_PARTITIONS):
        actual = nearest_neighbours(
            points, ["owner", "n"], ["x", "y", "z"], 5, "owner"
        ).collect()

    for n in range(size):
        distances = np.linalg.norm(coords - coords[n], axis=1)
        nearest = sorted(
            (row for row in actual if row.n == n), key=lambda row: row.place
        )
        assert [row.place for row in nearest] == list(range(1, len(nearest) + 1))
        assert len(
            {row.other_n for row in nearest if row.other_owner != row.owner}
        ) == len(nearest)
        expected_distances = pytest.approx(sorted(distances[owners != owners[n]])[:5])
        assert [row.distance for row in nearest] == expected_distances
        assert [distances[row.other_n] for row in nearest] == expected_distances


def test_solver_raises_only_when_convergence_stalls(spark, monkeypatch):
    def solve(target):
        rows = [(n, target, 1.0, 4.0**n) for n in range(5)]
        unknowns = make_df(
            spark, "n int, target double, diagonal double, own_weight double", rows
        )
        return least_squares.solve_normal_equations(
            unknowns,
            ["n"],
            lambda vector: vector.selectExpr("n", "0D AS product"),
            lambda residual, _: residual < 1e-16,
        )

    monkeypatch.setattr(least_squares, "_IDLE_STEPS", 2)
    assert_rows(solve(1.0).select("n", "solution"), [(n, 4.0**-n) for n in range(5)])
    with pytest.raises(ArithmeticError, match="progress"):
        solve(float("nan"))
