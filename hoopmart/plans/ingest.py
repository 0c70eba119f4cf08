"""Ingest landed responses, pages and files into the warehouse's source tables.

Each job overwrites its tables, so it is idempotent. A strict run fails before overwriting
anything other than a quarantine table or a problem report.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.errors import require_no_rows
from hoopmart.operators.joins import flag_matches, join_null_safe
from hoopmart.operators.reshape import pivot_sides, require_all_paired
from hoopmart.schemas import PLAYERS, TEAMS
from hoopmart.sources import responses, season_pages
from hoopmart.sources.box_scores import first_game_ids, build_game_requests
from hoopmart.sources.files import read_json_records
from hoopmart.sources.game_log import DEFAULT_SEASON, DEFAULT_SEASON_TYPE, read_game_log
from hoopmart.sources.responses import BOX_SCORE_FEED, FEEDS
from hoopmart.sources.tables import Tables
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse, quarantine_table_name

SEASON_TOTALS_TABLE = "seasons_stats_tab"
MISSING_BOX_SCORES_TABLE = "games_without_box_score"

# All tables written by the ingest jobs other than the warehouse's source tables.
SIDE_TABLES = (
    SEASON_TOTALS_TABLE,
    f"{SEASON_TOTALS_TABLE}_problems",
    MISSING_BOX_SCORES_TABLE,
    quarantine_table_name("games"),
    *[quarantine_table_name(feed.landing_table) for feed in FEEDS],
)


@temporary_stages()
def ingest_games(
    landing: Tables,
    warehouse: Warehouse,
    season: str = DEFAULT_SEASON,
    season_type: str = DEFAULT_SEASON_TYPE,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load one season's game-log responses into ``games`` and return the table.

    Unreadable responses and rows that cannot be paired are quarantined with a reason. If
    ``strict``, a game that cannot be paired raises a ``DataError`` instead.
    """
    game_log = read_game_log(
        landing["game_log_responses"], warehouse, season, season_type
    )
    games = pivot_sides(game_log)
    if strict:
        require_all_paired(games)
    return warehouse.publish("games", *games)


@temporary_stages()
def ingest_box_scores(
    landing: Tables,
    warehouse: Warehouse,
    season: str = DEFAULT_SEASON,
    season_type: str = DEFAULT_SEASON_TYPE,
    *,
    max_games: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a season's games, load their box scores into ``players_fact`` and return that table.

    Games without a readable box score are listed in ``games_without_box_score``. For a trial
    load, ``max_games`` limits the box scores to the games with the smallest ids.
    """
    games = ingest_games(landing, warehouse, season, season_type, strict=strict)
    game_requests = (
        build_game_requests(games)
        if max_games is None
        else first_game_ids(games, max_games)
    )
    parsed = stage(
        responses.parse(
            _select_requested_responses(game_requests, landing["box_score_responses"])
        )
    )
    latest_readable = responses.latest_fetches(
        parsed.filter("readable"), ["request_id"]
    )
    # A game's latest fetch is used if it is readable. Only fallbacks to older fetches need a join.
    fallback_responses = responses.filter_by_response_id(
        parsed.filter("readable AND NOT is_last"), latest_readable
    )
    lines = responses.decode(
        parsed.filter("is_last").unionByName(fallback_responses), BOX_SCORE_FEED
    )
    missing_box_scores = game_requests.join(
        latest_readable, "request_id", "left_anti"
    ).select("game_id", "request_id")
    unreadable_responses = responses.filter_unreadable(parsed, BOX_SCORE_FEED)
    warehouse.replace_all(
        {
            "players_fact": lines,
            MISSING_BOX_SCORES_TABLE: missing_box_scores,
            quarantine_table_name(BOX_SCORE_FEED.landing_table): unreadable_responses,
        }
    )
    return warehouse["players_fact"]


def _select_requested_responses(
    game_requests: DataFrame, raw_responses: DataFrame
) -> DataFrame:
    """Return the responses to ``game_requests``, flagging each request's latest as ``is_last``.

    Payloads are shuffled only once, by response id. A season is concentrated in a few landing
    files, so the shuffle also distributes the expensive parsing across all tasks.
    """
    fetches = raw_responses.select(
        F.col("game_id").alias("request_id"), *responses.FETCH_ORDER
    )
    fetches = join_null_safe(fetches, game_requests, ["request_id"], "left_semi")
    latest_fetches = responses.latest_fetches(fetches, ["request_id"])
    flagged_fetches = flag_matches(
        fetches.drop("fetched_at"), latest_fetches, ["response_id"], "is_last"
    )
    return raw_responses.join(flagged_fetches, "response_id").repartition("response_id")


def ingest_master_lists(
    teams_path: str,
    players_path: str,
    warehouse: Warehouse,
    *,
    multi_line: bool = False,
) -> None:
    """Load the JSON records at the two paths, unfiltered, into ``teams`` and ``players``."""
    table_specs = {"teams": (teams_path, TEAMS), "players": (players_path, PLAYERS)}
    warehouse.replace_all(
        {
            name: read_json_records(
                warehouse.spark, path, schema, multi_line=multi_line
            )
            for name, (path, schema) in table_specs.items()
        }
    )


@temporary_stages()
def ingest_season_totals(
    landing: Tables,
    warehouse: Warehouse,
    first_year: int = season_pages.FIRST_YEAR,
    last_year: int = season_pages.LAST_YEAR,
    table_name: str = SEASON_TOTALS_TABLE,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load team totals from the latest page per league and year in range, and return the table.

    Pages that are missing, have no successful fetch or lack the totals table are listed in
    ``<table_name>_problems``. If ``strict``, any such page raises a ``DataError``.
    """
    page_tables = stage(
        season_pages.season_tables(landing["season_pages"], first_year, last_year)
    )
    problems = season_pages.audit_pages(page_tables).filter(F.col("outcome") != "ok")
    problems = warehouse.replace(f"{table_name}_problems", problems)
    if strict:
        require_no_rows(problems, "Season pages are unusable")
    return warehouse.replace(table_name, season_pages.season_totals(page_tables))
