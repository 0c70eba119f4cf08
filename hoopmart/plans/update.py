"""Incrementally apply new feed data to an existing warehouse without a full rebuild."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.ids import normalize_game_id
from hoopmart.models import reports, star
from hoopmart.models.lineage import MODELS
from hoopmart.operators.reshape import union_batches
from hoopmart.plans import corrections
from hoopmart.plans.build import check_warehouse, conform_sources
from hoopmart.plans.corrections import GAME_KEY, Revision, semi_join, build_revision
from hoopmart.session import run_concurrently
from hoopmart.sources.game_log import get_complete_games
from hoopmart.sources.tables import Tables
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse


@temporary_stages()
def update_warehouse(
    sources: Tables,
    warehouse: Warehouse,
    game_log: DataFrame | None = None,
    box_score_responses: DataFrame | None = None,
    *,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Upsert new data from either feed, update the models and return the new quality report.

    ``sources`` are the tables that the warehouse was built from. The first update copies their
    games and lines to keyed tables under ``<warehouse>/merged``, which later updates merge into.
    Updates are idempotent, and rerunning an interrupted update completes it.
    """
    tables = conform_sources(sources)
    games_table = corrections.open_games_table(
        f"{warehouse.folder}/merged/games", tables["games"]
    )
    lines_table = corrections.open_player_lines_table(
        f"{warehouse.folder}/merged/lines", tables["players_fact"]
    )
    changed_key_dfs = []
    if game_log is not None:
        incoming_games = stage(
            get_complete_games(game_log).withColumn("origin", F.lit("feed"))
        )
        games_table.merge(incoming_games)
        changed_key_dfs.append(incoming_games.select(F.col("game_id").alias(GAME_KEY)))
    if box_score_responses is not None:
        incoming_lines = stage(
            corrections.compute_box_score_changes(box_score_responses, warehouse)
        )
        lines_table.merge(incoming_lines)
        changed_key_dfs.append(incoming_lines.select(GAME_KEY))

    tables |= {"games": games_table.read(), "players_fact": lines_table.read()}
    for name in MODELS:
        warehouse.reopen(name)
    if changed_key_dfs:
        game_key_lookup = tables["games"].select(
            "game_id", normalize_game_id(F.col("game_id")).alias(GAME_KEY)
        )
        game_ids = (
            semi_join(game_key_lookup, union_batches(changed_key_dfs))
            .select("game_id")
            .distinct()
        )
        _update_models(tables, warehouse, stage(game_ids))
    return check_warehouse(tables, warehouse, fail_on_checks=fail_on_checks)


def _update_models(sources: Tables, warehouse: Warehouse, game_ids: DataFrame) -> None:
    """Recompute the given games and the season aggregates affected by their old or new rows.

    The season tables are written first. The games' old rows stay in place until all those writes
    finish, so a retry after an interruption finds the same season rows to correct.
    """
    new_team_games = stage(star.games_union(semi_join(sources["games"], game_ids)))
    new_lines = semi_join(sources["players_fact"], game_ids)
    new_stats = stage(star.int_player_game_stats(new_lines, new_team_games))
    new_facts = star.fct_player_games(new_stats)
    team_games_revision = build_revision(
        warehouse["games_union"], new_team_games, game_ids
    )
    facts_revision = build_revision(warehouse["fct_player_games"], new_facts, game_ids)
    seasons = sources["seasons"]

    # Incoming data often duplicates existing rows. Player season rows are affected only by changed
    # facts, and by all facts of a game whose team-game rows now have different season ids.
    reassigned_games = _find_changed_rows(
        warehouse["games_union"],
        new_team_games.select("game_id", "season_id"),
        game_ids,
    )
    changed_facts = _find_changed_rows(
        warehouse["fct_player_games"], new_facts, game_ids
    ).unionByName(
        semi_join(facts_revision.involved, stage(reassigned_games), "game_id")
    )
    facts_revision = Revision(
        facts_revision.after,
        stage(changed_facts.select(*star.TEAM_GAME_KEY, *star.PLAYER_SEASON_KEY)),
    )

    run_concurrently(
        warehouse.spark,
        lambda: warehouse.merge(
            "fct_player_season", *_compute_player_season_changes(facts_revision)
        ),
        lambda: warehouse.merge(
            "rpt_player_season_stats",
            *_compute_player_report_changes(
                facts_revision, team_games_revision, warehouse, seasons
            ),
        ),
        lambda: warehouse.merge(
            "rpt_team_season_stats",
            *corrections.compute_team_report_changes(team_games_revision, seasons),
        ),
    )
    run_concurrently(
        warehouse.spark,
        partial(warehouse.merge, "games_union", new_team_games, game_ids),
        partial(warehouse.merge, "int_player_game_stats", new_stats, game_ids),
        partial(warehouse.merge, "fct_player_games", new_facts, game_ids),
    )


def _find_changed_rows(
    existing_df: DataFrame, new_df: DataFrame, game_ids: DataFrame
) -> DataFrame:
    """Return the given games' distinct rows whose occurrence count differs between the inputs."""
    old_df = semi_join(existing_df.select(*new_df.columns), game_ids)
    signed_df = old_df.withColumn("sign", F.lit(-1)).unionByName(
        new_df.withColumn("sign", F.lit(1))
    )
    count_deltas = (
        signed_df.repartition("game_id")
        .groupBy(*new_df.columns)
        .agg(F.sum("sign").alias("sign"))
    )
    return count_deltas.filter("sign != 0").drop("sign")


def _compute_player_season_changes(
    facts_revision: Revision,
) -> tuple[DataFrame, DataFrame]:
    affected_keys = stage(
        facts_revision.involved.select(*star.PLAYER_SEASON_KEY).distinct()
    )
    return (
        star.fct_player_season(semi_join(facts_revision.after, affected_keys)),
        affected_keys,
    )


def _compute_player_report_changes(
    facts_revision: Revision,
    team_games_revision: Revision,
    dimensions: Tables,
    seasons: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    season_labels = reports.with_season_label(
        team_games_revision.involved, seasons
    ).select("game_id", "season")
    labelled_facts = facts_revision.involved.join(season_labels.distinct(), "game_id")
    affected_keys = stage(
        labelled_facts.select("season", "player_id", "team_id").distinct()
    )
    report = reports.rpt_player_season_stats(
        semi_join(facts_revision.after, affected_keys, "player_id", "team_id"),
        team_games_revision.after,
        dimensions["dim_players"],
        dimensions["dim_teams"],
        corrections.filter_seasons_by_keys(seasons, affected_keys),
    )
    return semi_join(report, affected_keys), affected_keys
