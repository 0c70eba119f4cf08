"""Incremental updates to stored tables. Each job writes only what has changed."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.ids import normalize_game_id
from hoopmart.models import reports, star
from hoopmart.operators.joins import join_null_safe
from hoopmart.sources.game_log import get_complete_games
from hoopmart.sources.responses import (
    BOX_SCORE_FEED,
    decode,
    latest_readable,
    parse_and_quarantine,
)
from hoopmart.storage.commits import KeyedTable
from hoopmart.storage.partitions import PartitionedTable
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse

# Stored lines keep their raw game id and use the normalized id as the merge key.
GAME_KEY = "game_key"


def open_games_table(folder: str, initial_df: DataFrame) -> KeyedTable:
    """Open the keyed games table in ``folder``, seeding it from ``initial_df`` if new."""
    return _open_keyed_table(
        folder, initial_df.withColumn("origin", F.lit("stored")), ["game_id"]
    )


def open_player_lines_table(folder: str, initial_df: DataFrame) -> KeyedTable:
    """Open the keyed player lines table in ``folder``, seeding it from ``initial_df`` if new."""
    lines = _with_game_key(
        initial_df.withColumn("response_id", F.lit(None).cast("bigint"))
    )
    return _open_keyed_table(folder, lines, [GAME_KEY])


def open_player_seasons_table(folder: str, initial_df: DataFrame) -> KeyedTable:
    """Open the keyed player season table in ``folder``, seeding it from ``initial_df`` if new."""
    return _open_keyed_table(folder, initial_df, star.PLAYER_SEASON_KEY)


def open_team_report_table(folder: str, initial_df: DataFrame) -> KeyedTable:
    """Open the keyed team season report in ``folder``, seeding it from ``initial_df`` if new."""
    return _open_keyed_table(folder, initial_df, reports.TEAM_REPORT_KEY)


def upsert_games(target: KeyedTable, game_log: DataFrame) -> DataFrame:
    """Upsert incoming games that have both home and away rows into ``target``; return the table.

    Each upserted game replaces all existing rows with its id and has ``origin`` set to ``feed``.
    """
    target.merge(get_complete_games(game_log).withColumn("origin", F.lit("feed")))
    return target.read()


def compute_box_score_changes(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the lines of each game's latest readable box score, keyed by the requested game id.

    Unreadable responses are quarantined in ``warehouse``.
    """
    parsed = parse_and_quarantine(responses, BOX_SCORE_FEED, warehouse)
    latest_responses = latest_readable(
        _with_game_key(parsed).dropna(subset=[GAME_KEY]), [GAME_KEY]
    )
    lines = decode(latest_responses, BOX_SCORE_FEED, keep=["response_id", GAME_KEY])
    return lines.withColumn("game_id", F.col(GAME_KEY))


def upsert_box_scores(target: KeyedTable, changes: DataFrame) -> DataFrame:
    """Replace all lines of each game in ``changes`` and return the table.

    ``changes`` is the output of ``compute_box_score_changes``.
    """
    target.merge(changes)
    return target.read().drop(GAME_KEY)


@temporary_stages()
def refresh_player_season(
    target: KeyedTable, lines: DataFrame, changes: DataFrame, team_games: DataFrame
) -> DataFrame:
    """Recompute only the player seasons affected by ``changes`` and return the table.

    ``lines`` are the box-score lines that ``target`` was computed from, and ``changes`` is the
    output of ``compute_box_score_changes``. A player season is affected if it has an old or new
    line in a changed game, and is deleted if it has no lines left.
    """
    changes = stage(changes.select(GAME_KEY, *star.LINE_COLUMNS))
    lines = _with_game_key(lines).select(*changes.columns)
    changed_games = changes.select(GAME_KEY).distinct()
    replaced_lines = join_null_safe(lines, changed_games, [GAME_KEY], "left_semi")
    affected_keys = stage(
        star.int_player_game_stats(replaced_lines.unionByName(changes), team_games)
        .select(*star.PLAYER_SEASON_KEY)
        .distinct()
    )

    # Filter both inputs first to keep unaffected players and seasons out of the large join.
    unchanged_lines = join_null_safe(
        semi_join(lines, affected_keys, "player_id"),
        changed_games,
        [GAME_KEY],
        "left_anti",
    )
    season_team_games = semi_join(team_games, affected_keys, "season_id")
    stats = star.int_player_game_stats(
        unchanged_lines.unionByName(changes), season_team_games
    )
    player_seasons = star.fct_player_season(star.fct_player_games(stats))
    target.merge(semi_join(player_seasons, affected_keys), affected_keys)
    return target.read()


@temporary_stages()
def refresh_team_report(
    target: KeyedTable, games: DataFrame, changes: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Recompute only the report rows affected by changed games and return the table.

    ``target`` was computed from ``games``, and ``changes`` replaces the games with matching ids.
    Both the old and new version of a game determine which report rows are affected.
    """
    team_games = star.games_union(games)
    new_team_games = stage(star.games_union(changes))
    revision = build_revision(
        team_games, new_team_games, new_team_games.select("game_id").distinct()
    )
    target.merge(*compute_team_report_changes(revision, seasons))
    return target.read()


class Revision(NamedTuple):
    """The result of replacing some games in a table.

    ``after`` is the full updated table. ``involved`` holds the old and new rows of those games.
    """

    after: DataFrame
    involved: DataFrame


def build_revision(
    existing_df: DataFrame, new_df: DataFrame, game_ids: DataFrame
) -> Revision:
    """Build a revision replacing the given games' rows with ``new_df``. Nothing is written."""
    unchanged_df, old_df = (
        join_null_safe(existing_df, game_ids, ["game_id"], how)
        for how in ("anti", "semi")
    )
    return Revision(unchanged_df.unionByName(new_df), old_df.unionByName(new_df))


def compute_team_report_changes(
    team_games_revision: Revision, seasons: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the recomputed team report rows and the report keys affected by a revision."""
    labelled_games = reports.with_season_label(team_games_revision.involved, seasons)
    affected_keys = stage(labelled_games.select(*reports.TEAM_REPORT_KEY).distinct())
    team_games = semi_join(
        team_games_revision.after, affected_keys, "team_id", "team_name"
    )
    report = reports.rpt_team_season_stats(
        team_games, filter_seasons_by_keys(seasons, affected_keys)
    )
    return semi_join(report, affected_keys), affected_keys


def filter_seasons_by_keys(seasons: DataFrame, report_keys: DataFrame) -> DataFrame:
    """Return the seasons whose label appears in ``report_keys``."""
    return semi_join(seasons, report_keys.select(F.col("season").alias("season_label")))


def semi_join(left_df: DataFrame, right_df: DataFrame, *join_keys: str) -> DataFrame:
    """Apply a null-safe left semi join on ``join_keys``, by default all ``right_df`` columns."""
    join_keys = join_keys or tuple(right_df.columns)
    return join_null_safe(
        left_df, right_df.select(*join_keys).distinct(), join_keys, "left_semi"
    )


def reload_season(
    target: PartitionedTable, games: DataFrame, season_id: int
) -> DataFrame:
    """Overwrite one season's partition with its team-game rows from ``games``, even if empty."""
    team_games = star.games_union(games).filter(F.col("season_id") == season_id)
    target.replace(team_games, [{"season_id": season_id}])
    return target.read()


def _open_keyed_table(
    folder: str, initial_df: DataFrame, keys: list[str]
) -> KeyedTable:
    target = KeyedTable(initial_df.sparkSession, folder, initial_df.schema, keys)
    target.create(initial_df)
    return target


def _with_game_key(df: DataFrame) -> DataFrame:
    return df.withColumn(GAME_KEY, normalize_game_id(F.col("game_id")))
