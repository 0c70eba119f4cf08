"""Full refresh: ingest landed responses and pages, then build and validate the warehouse."""

from pyspark.sql import DataFrame

from hoopmart.plans.build import build_warehouse
from hoopmart.plans.ingest import ingest_box_scores, ingest_season_totals
from hoopmart.session import run_concurrently
from hoopmart.sources.game_log import DEFAULT_SEASON, DEFAULT_SEASON_TYPE
from hoopmart.sources.season_pages import FIRST_YEAR, LAST_YEAR
from hoopmart.sources.tables import Tables
from hoopmart.storage.warehouse import Warehouse

_COPIED_TABLES = ("teams", "players", "seasons")


def refresh_from_landing(
    landing: Tables,
    warehouse: Warehouse,
    season: str = DEFAULT_SEASON,
    season_type: str = DEFAULT_SEASON_TYPE,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
    *,
    strict: bool = False,
    partition_facts: bool = False,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Ingest games, box scores, season totals and master lists; build and validate the models.

    The ingest jobs run concurrently, and the build starts only if all of them succeed. ``strict``
    applies to both phases. If ``landing`` has no ``seasons``, the lookup file ``seasons.csv`` is
    required. Returns the stored player report.
    """
    reference_tables = {
        name: landing[name] for name in _COPIED_TABLES if name in landing
    }
    run_concurrently(
        warehouse.spark,
        lambda: ingest_box_scores(
            landing, warehouse, season, season_type, strict=strict
        ),
        lambda: ingest_season_totals(
            landing, warehouse, first_year, last_year, strict=strict
        ),
        lambda: warehouse.replace_all(reference_tables),
    )
    build_warehouse(
        {
            name: warehouse[name]
            for name in ("games", "players_fact", *reference_tables)
        },
        warehouse,
        landing["lookup_files"],
        strict=strict,
        partition_facts=partition_facts,
        fail_on_checks=fail_on_checks,
    )
    return warehouse["rpt_player_season_stats"]
