"""Test that streaming results are independent of arrival order and mid-batch failures."""

import pytest
from pyspark.errors import StreamingQueryException

from hoopmart.storage import commits
from hoopmart.streaming.facts import PlayerFacts
from hoopmart.streaming.game_log import PairedGames, TeamSeasonReport
from hoopmart.streaming.history import GameLogHistory
from hoopmart.streaming.job import read_landing_stream
from hoopmart.streaming.responses import (
    BoxScoreLines,
    FetchHealth,
    PointsAlerts,
    union_feeds,
)
from tests.compare import assert_rows
from tests.rows import (
    NAN,
    timestamp_at_hour,
    both_sides,
    make_box_score_response,
    date_at_offset,
    make_delivery,
    make_df,
    make_game,
    make_game_log_response,
    make_stat_line,
    make_season,
)

HOME, AWAY = "H vs. A", "A @ H"


class LandingZone:
    """Streaming source directories. Each ``land`` call writes one file, read as one micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder

    def land(self, table_name, rows):
        path = str(self.folder / table_name)
        make_df(self.spark, table_name, rows).coalesce(1).write.mode("append").parquet(
            path
        )

    def stream(self, table_name):
        (self.folder / table_name).mkdir(parents=True, exist_ok=True)
        return read_landing_stream(
            self.spark, table_name, str(self.folder / table_name), 1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return LandingZone(spark, tmp_path / "inbox")


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def stop_after_commit(job, stream_df, table_name, version):
    """Run the job and fail it after a table commits a batch but before Spark checkpoints it."""
    write_note = commits.write_note

    def commit_then_fail(spark, path, text):
        write_note(spark, path, text)
        if f"/{table_name}/commits/{version:010d}" in path:
            raise InterruptedError

    with pytest.MonkeyPatch.context() as patched:
        patched.setattr(commits, "write_note", commit_then_fail)
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            job.catch_up(stream_df)


@pytest.fixture(params=["at once", "in order", "reversed with a stop"])
def deliver(request, inbox):
    def run(job, table_name, batches, fail_after_table):
        scenarios = {"at once": [sum(batches, [])], "in order": batches}
        for rows in scenarios.get(request.param, batches[::-1]):
            inbox.land(table_name, rows)
        if request.param not in scenarios:
            stop_after_commit(job, inbox.stream(table_name), fail_after_table, 1)
        return job.catch_up(inbox.stream(table_name))

    return run


def test_games_are_paired_corrected_and_retracted(spark, folder, deliver):
    first = [
        make_delivery(1, 1, "001", 1, HOME, 50),
        make_delivery(2, 1, "TBD", 1, HOME),
    ]
    first += [make_delivery(3, 1, "002", 1, HOME), make_delivery(4, 1, "002", 3, AWAY)]
    first += [make_delivery(5, 1, "003", 1, HOME), make_delivery(6, 1, "003", 2, AWAY)]
    second = [
        make_delivery(7, 2, "1", None, AWAY, 90),
        make_delivery(8, 2, "002", 2, AWAY),
        first[0],
    ]
    third = [
        make_delivery(9, 900, "001", 1, HOME, 99),
        make_delivery(10, 1, "003", 2, None),
    ]
    third += [
        make_delivery(11, 1, "004", 1, HOME),
        make_delivery(12, 1, "001", None, HOME),
    ]
    games_df = deliver(
        PairedGames(spark, folder), "game_log", [first, second, third], "games"
    )
    assert_rows(
        games_df, [("1", date_at_offset(0), 1, None, 99, 90, timestamp_at_hour(900))]
    )


def test_correction_reassigns_game_between_team_report_groups(spark, folder, deliver):
    batches = [
        [
            make_delivery(1, 1, "001", 1, None, 10, team_name="Old"),
            make_delivery(2, 1, "001", 2, None),
        ],
        [make_delivery(3, 1, "002", 1, None, 80, team_name="New", fg_pct=NAN)],
        [
            make_delivery(4, 2, "1", 1, None, 100, team_name="New", fg_pct=0.5),
            make_delivery(5, 2, "001", 2, None, season_id=21999),
            make_delivery(6, 2, "001", None, None),
        ],
    ]
    job = TeamSeasonReport(
        spark, folder, make_df(spark, "seasons", [make_season(2022)])
    )
    report_df = deliver(job, "game_log", batches, "team_games")
    assert_rows(report_df, [("2022", 1, "New", 90.0, None, None, 0.5, None, 2)])


def test_latest_readable_box_score_replaces_all_stat_lines(spark, folder, deliver):
    batches = [
        [make_box_score_response(n, 1, f"00{n}", [(1, n, 5)]) for n in (1, 2)],
        [
            make_box_score_response(3, 2, "001", [(1, 3, 7)] * 2),
            make_box_score_response(4, 9, "001", None),
        ],
        [make_box_score_response(5, 2, "002", [])],
    ]
    job = BoxScoreLines(spark, folder)
    stat_lines_df = deliver(job, "box_score_responses", batches, "box_score_quarantine")
    assert_rows(
        stat_lines_df.select("response_id", "game_id", "player_id"), [(3, "1", 3)] * 2
    )
    assert_rows(job.lines.quarantine.read().select("response_id"), [(4,)])


def test_stat_lines_are_routed_to_facts_or_unmatched(spark, folder, deliver):
    batches = [
        [make_stat_line("1", 1, 1, 30), make_stat_line("1", 1, 2, NAN)],
        [make_stat_line("1", 1, 1, 30), make_stat_line("1", 9, 3)],
        [
            make_stat_line("1", 2, 4, 5, "1:30"),
            make_stat_line(None, 1, 5),
            make_stat_line("9", 1, 6, None),
        ],
    ]
    job = PlayerFacts(
        spark,
        folder,
        make_df(spark, "games", [make_game("1", 1, 2), make_game(None, 1, 2)]),
    )
    facts_df = deliver(job, "players_fact", batches, "facts")
    expected = [(1, "HOME", 20.0, 1), (1, "HOME", 20.0, 1), (4, "AWAY", 1.5, 0)]
    assert_rows(
        facts_df.select("player_id", "home_away", "min", "is_30_plus"), expected
    )
    assert_rows(job.unmatched.read().select("player_id"), [(3,), (5,)])


def test_late_responses_are_counted_by_fetch_date(spark, folder, deliver):
    batches = [
        [make_box_score_response(1, 23, "001", [(1, 1, 5)] * 3)],
        [
            make_box_score_response(2, 24 * 90, "001", None),
            make_box_score_response(3, 0, "001", []),
        ],
        [
            make_box_score_response(4, 1, "002", "{}"),
            make_box_score_response(5, 2, "002", [(1, 1, 5)]),
        ],
    ]
    daily_stats_df = deliver(
        FetchHealth(spark, folder), "box_score_responses", batches, "days"
    )
    assert_rows(
        daily_stats_df,
        [(date_at_offset(0), 4, 1, 4, 0.25), (date_at_offset(90), 1, 1, 0, 1.0)],
    )


def test_alerts_update_when_either_feed_changes(spark, folder, inbox):
    def read_feeds():
        return union_feeds(
            inbox.stream("game_log_responses"), inbox.stream("box_score_responses")
        )

    job = PointsAlerts(spark, folder)
    box_scores = [
        make_box_score_response(1, 1, "001", [(1, 1, 40), (1, 1, 40), (2, 2, 85)]),
        make_box_score_response(2, 1, "002", [(1, 1, 50), (2, 2, None)]),
    ]
    inbox.land("box_score_responses", box_scores)
    assert_rows(job.catch_up(read_feeds()), [])

    both_games = both_sides("001") + both_sides("002")
    inbox.land("game_log_responses", [make_game_log_response(1, 1, both_games)])
    assert_rows(
        job.catch_up(read_feeds()),
        [("1", 1, 100.0, 80.0, 20.0), ("2", 1, 100.0, 50.0, 50.0)],
    )

    inbox.land(
        "game_log_responses",
        [make_game_log_response(2, 2, both_sides("001", away_points=70))],
    )
    inbox.land(
        "box_score_responses",
        [make_box_score_response(3, 2, "001", [(1, 1, 99), (2, 2, 85)])],
    )
    stop_after_commit(job, read_feeds(), "game_log_rows", 2)
    assert_rows(
        PointsAlerts(spark, folder).catch_up(read_feeds()), [("1", 2, 70.0, 85.0, 15.0)]
    )


def test_late_delivery_splits_validity_interval(spark, folder, deliver):
    batches = [
        [
            make_delivery(1, 1, "001", None, HOME, 50),
            make_delivery(2, 5, "1", None, HOME, 50, fg_pct=NAN),
        ],
        [
            make_delivery(3, 3, "001", None, HOME, 55),
            make_delivery(5, 1, "TBD", None, HOME),
        ],
        [
            make_delivery(4, 3, "001", None, HOME, 60),
            make_delivery(6, 9, "001", None, HOME, 50),
        ],
    ]
    job = GameLogHistory(spark, folder)
    history_df = deliver(job, "game_log", batches, "deliveries")
    expected = [
        (1, timestamp_at_hour(1), timestamp_at_hour(3), 50),
        (2, timestamp_at_hour(3), timestamp_at_hour(5), 60),
        (3, timestamp_at_hour(5), None, 50),
    ]
    assert_rows(history_df.select("version", "valid_from", "valid_to", "pts"), expected)
    assert_rows(job.as_of(timestamp_at_hour(3)).select("game_id", "pts"), [("1", 60)])


def test_single_game_batch_scans_only_matching_bucket(
    spark, folder, inbox, monkeypatch
):
    def scan_spy(table, paths, schema, scan=commits.KeyedTable._scan):
        scanned_paths.update(paths)
        return scan(table, paths, schema)

    job = BoxScoreLines(spark, folder)
    scanned_paths = set()
    initial_responses = [
        make_box_score_response(n, 1, f"00{n}", [(1, n, 5)]) for n in range(200)
    ]
    inbox.land("box_score_responses", initial_responses)
    assert len(job.catch_up(inbox.stream("box_score_responses")).inputFiles()) == 16

    inbox.land(
        "box_score_responses", [make_box_score_response(999, 2, "007", [(1, 7, 9)])]
    )
    with monkeypatch.context() as patched:
        patched.setattr(commits.KeyedTable, "_scan", scan_spy)
        job.start(
            inbox.stream("box_score_responses"), availableNow=True
        ).awaitTermination()
    assert len(scanned_paths) == 1 and "bucket=" in scanned_paths.pop()
    assert_rows(job.result().filter("player_id = 7").select("pts"), [(9.0,)])
