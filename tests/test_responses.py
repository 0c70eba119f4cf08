"""Tests for decoding raw API responses. The malformed payloads are synthetic."""

import json
from datetime import date

import pytest

from hoopmart.errors import DataError
from hoopmart.quality.feeds import find_box_score_corrections, detect_schema_drift
from hoopmart.sources import box_scores, game_log, queries, responses
from hoopmart.sources.responses import BOX_SCORE_FEED, GAME_LOG_FEED
from tests.compare import assert_rows
from tests.rows import (
    NAN,
    timestamp_at_hour,
    both_sides,
    make_box_score_response,
    date_at_offset,
    make_delivery,
    make_df,
    make_game_log_response,
    make_payload,
)

RESULT_SET = {"headers": ["PTS"], "rowSet": [[7]]}
VALID_PAYLOAD = json.dumps({"resultSets": [RESULT_SET]})


def make_responses_df(spark, payloads):
    rows = [
        (n, timestamp_at_hour(24 * n), "001", payload)
        for n, payload in enumerate(payloads)
    ]
    return make_df(spark, "box_score_responses", rows)


def test_only_valid_json_with_first_result_set_is_readable(spark):
    readable = [
        VALID_PAYLOAD,
        json.dumps({"resultSets": [RESULT_SET]}, indent=2) + "\n",
        json.dumps({"resultSets": [RESULT_SET, 7, {"headers": {"a": 1}}]}),
        make_payload([], []),
    ]
    unreadable = {
        "empty_payload": [None, "", "  "],
        "broken_json": [
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD[:30],
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + " x",
            VALID_PAYLOAD * 2,
            "<html>",
        ],
        "no_result_set": [
            '{"message": "Too many requests"}',
            '{"resultSets": []}',
            f"[{VALID_PAYLOAD}]",
            json.dumps({"resultSets": RESULT_SET}),
            json.dumps({"resultSets": [None, RESULT_SET]}),
            json.dumps({"resultSets": [{"headers": ["PTS"]}]}),
            json.dumps({"resultSets": [{"headers": "PTS", "rowSet": []}]}),
        ],
    }
    unreadable["broken_json"].append(VALID_PAYLOAD.replace('"', "'"))
    suffixes = [',"error":"timeout"', f",{VALID_PAYLOAD}", '],"more":[1', ",1", "]}"]
    unreadable["broken_json"] += [VALID_PAYLOAD + suffix for suffix in suffixes]
    unreadable["broken_json"] += [
        VALID_PAYLOAD.replace("7", bad) for bad in ("01.5", "1.", "{1.5: 2}")
    ]
    unreadable["no_result_set"].append(json.dumps(VALID_PAYLOAD))
    parsed_df = responses.parse(
        make_responses_df(spark, sum(unreadable.values(), readable))
    )
    unreadable_df = responses.filter_unreadable(parsed_df, BOX_SCORE_FEED)
    expected = [
        (payload, reason)
        for reason, payloads in unreadable.items()
        for payload in payloads
    ]
    assert_rows(unreadable_df.select("payload", "reason"), expected)


def test_decode_maps_values_by_header_and_nulls_invalid_values(spark):
    headers = ["EXTRA", "TO", "COMMENT", None, "TEAM_ID", "GAME_ID", "TO", "pts"]
    rows = [
        [0, "2", ' Out, "late"\n', 0, "10", "0077", 9, 9],
        [0, "NaN", "", 0, 1.5, "TBD"],
        [0, 3],
        [0, 3],
        None,
        5,
    ]
    parsed_df = responses.parse(
        make_responses_df(spark, [make_payload(headers, rows), VALID_PAYLOAD[:-1]])
    )
    decoded_df = responses.decode(parsed_df, BOX_SCORE_FEED)
    assert decoded_df.schema == BOX_SCORE_FEED.schema
    assert_rows(
        decoded_df.select("tov", "remark", "team_id", "game_id", "pts"),
        [
            (2.0, ' Out, "late"\n', 10, "77", None),
            (None, "", None, None, None),
            *[(3.0, None, None, None, None)] * 2,
            *[(None,) * 5] * 2,
        ],
    )


def test_unquoted_numbers_are_cast_from_raw_json_text(spark):
    rows_json = r"""[7000000001.0, 1.50, 1e999], [9007199254740993.00, -0, "1e999"],
        [7.000000001e9, "a 1.50 \" 2.0", 2.50], [1.25e1, 1E2, -Infinity], [-3, 0.00010, -0.5]"""
    payload = make_payload(["TEAM_ID", "COMMENT", "PTS"], ["rows"]).replace(
        '"rows"', rows_json
    )
    decoded_df = responses.decode(
        responses.parse(make_responses_df(spark, [payload])), BOX_SCORE_FEED
    )
    assert_rows(
        decoded_df.select("team_id", "remark", "pts"),
        [
            (7000000001, "1.50", None),
            (9007199254740993, "-0", None),
            (7000000001, 'a 1.50 " 2.0', 2.5),
            (None, "1E2", None),
            (-3, "0.00010", -0.5),
        ],
    )


def test_team_leagues_includes_every_league_in_latest_game_logs(spark, warehouse):
    response_rows = [
        make_game_log_response(1, 1, both_sides("001", 8, 9)),
        make_game_log_response(
            2, 2, both_sides("001", 1, None) * 2 + both_sides("TBD", 1, 2)
        ),
        make_game_log_response(3, 1, both_sides("002", 1, None), kind="Playoffs"),
        make_game_log_response(4, 1, both_sides("003", 1, None), league="L2"),
    ]
    result_df = game_log.team_leagues(
        make_df(spark, "game_log_responses", response_rows), warehouse
    )
    dates = (date_at_offset(0), date_at_offset(0))
    assert_rows(
        result_df,
        [(1, "L1", 2, *dates, 2), (1, "L2", 1, *dates, 2), (2, "L1", 0, *dates, 1)],
    )


def test_strict_pivot_raises_on_rejected_game_but_not_invalid_id(spark, tmp_path):
    def run_pivot(name, rows):
        make_df(spark, "game_log", rows).write.parquet(
            f"{tmp_path}/{name}/game_log.parquet"
        )
        return queries.pivot_game_sides(spark, f"{tmp_path}/{name}", strict=True)

    base_rows = [
        make_delivery(1, 1, "001", 1, "H vs. A"),
        make_delivery(2, 1, "TBD", 1, None),
    ]
    assert_rows(run_pivot("sound", base_rows).select("game_id"), [("1",)])
    with pytest.raises(DataError, match="side_repeated"):
        run_pivot("faulty", [*base_rows, make_delivery(3, 1, "001", 2, "A vs. H")])


def test_reads_latest_readable_response_per_league(spark, warehouse):
    response_rows = [
        make_game_log_response(9, 1, both_sides("001")),
        make_game_log_response(2, 5, both_sides("002")),
        make_game_log_response(3, 5, both_sides("003")),
        make_game_log_response(4, 6, "<html>"),
        make_game_log_response(5, 1, both_sides("004"), league="L2"),
        make_game_log_response(6, 9, both_sides("005"), kind="Playoffs"),
        make_game_log_response(7, 1, both_sides("006"), league="L3"),
        make_game_log_response(8, 2, [], league="L3"),
    ]
    game_log_df = game_log.read_game_log(
        make_df(spark, "game_log_responses", response_rows), warehouse
    )
    assert_rows(
        game_log_df.select("game_id", "game_date"),
        [("3", date_at_offset(0)), ("4", date_at_offset(0))] * 2,
    )
    assert_rows(
        warehouse["game_log_responses_quarantine"].select("response_id"), [(4,)]
    )


def test_deliveries_are_paired_after_applying_corrections(spark):
    deliveries = [
        make_delivery(1, 1, "001", 1, "H vs. A", 50),
        make_delivery(2, 3, "1", 1, "H vs. A", 100, fg_pct=NAN),
        make_delivery(3, 2, "001", 2, None),
        make_delivery(4, 2, "001", 2, "A @ H", 90),
        make_delivery(5, 1, "002", 1, "H vs. A"),
        make_delivery(6, 1, "002", None, "H vs. A"),
        make_delivery(7, 1, "TBD", 1, "H vs. A"),
    ]
    games = game_log.pair_delivered_games(make_df(spark, "game_log", deliveries * 2))
    accepted_df = games.accepted.select(
        "game_id", "pts_hg", "pts_ag", "fg_pct_hg", "game_date_hg"
    )
    assert_rows(accepted_df, [("1", 100, 90, None, date_at_offset(0))])
    expected_rejects = [
        ("2", "side_repeated"),
        ("2", "side_repeated"),
        ("TBD", "bad_game_id"),
    ]
    assert_rows(games.rejected.select("game_id", "reason"), expected_rejects)


def test_first_game_ids_sorts_numerically(spark):
    ids = ["100", "9", "009", "10", "1" + "0" * 30, "TBD", None]
    games_df = make_df(spark, "game_id string", [(game_id,) for game_id in ids])
    expected = [(1, "9", "009"), (2, "10", "0010"), (3, "100", "00100")]
    assert_rows(box_scores.first_game_ids(games_df), expected)


def test_fetch_list_contains_games_without_stat_lines(spark):
    games_df = make_df(
        spark, "game_id string", [("1",), ("01",), ("2",), ("3",), ("TBD",), (None,)]
    )
    stat_lines_df = make_df(spark, "game_id string", [("003",), (None,)])
    fetch_list_df = box_scores.build_fetch_list(
        games_df, stat_lines_df, make_responses_df(spark, [None, VALID_PAYLOAD])
    )
    assert_rows(
        fetch_list_df, [("1", "001", 2, date_at_offset(1)), ("2", "002", 0, None)]
    )


def test_schema_drift_counts_each_response_once_per_header(spark):
    expected_headers = list(GAME_LOG_FEED.headers.values())
    drifted = make_payload([*expected_headers[1:], "game_id", "game_id", None], [])
    responses_df = make_responses_df(
        spark,
        [make_payload(expected_headers[::-1], []), drifted, drifted[:-1], drifted],
    )
    drift_stats = (2, date(2022, 10, 18), date(2022, 10, 20))
    expected = [
        ("game_log", "GAME_ID", "missing", *drift_stats),
        ("game_log", "game_id", "extra", *drift_stats),
    ]
    assert_rows(detect_schema_drift(responses_df, GAME_LOG_FEED), expected)


def test_corrections_compare_first_stat_lines_of_consecutive_readable_responses(spark):
    response_rows = [
        make_box_score_response(
            5, 1, "001", [(1, 1, 10), (1, 2, None), (1, 3, 5), (1, None, 1)]
        ),
        make_box_score_response(4, 2, "001", "<html>"),
        make_box_score_response(
            3, 3, "001", [(1, 2, None), (1, 1, 12), (1, 1, 10), (1, 4, None)]
        ),
        make_box_score_response(2, 4, "001", []),
        make_box_score_response(1, 1, "002", [(1, 1, 10)]),
    ]
    corrections_df = find_box_score_corrections(
        make_df(spark, "box_score_responses", response_rows)
    )
    assert_rows(
        corrections_df.select(
            "response_id", "player_id", "change_type", "old_pts", "new_pts"
        ),
        [
            (3, 1, "changed", 10.0, 12.0),
            (3, 3, "removed", 5.0, None),
            (3, 4, "added", None, None),
            (2, 1, "removed", 12.0, None),
            (2, 2, "removed", None, None),
            (2, 4, "removed", None, None),
        ],
    )
