"""Resumable build and validation of the star schema."""

import uuid
from collections.abc import Sequence
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.errors import DataError, require_no_rows
from hoopmart.functions.numbers import sum_or_zero
from hoopmart.models.lineage import LAYERS, MODELS, SOURCES
from hoopmart.operators.reshape import union_batches
from hoopmart.plans import backfill, ingest
from hoopmart.quality.suite import CheckSuite
from hoopmart.schemas import INPUT_TABLES
from hoopmart.session import run_concurrently
from hoopmart.sources.lookups import load_lookup_files
from hoopmart.sources.tables import Tables, conform_to_schema
from hoopmart.storage.folders import exists, list_folder, write_marker
from hoopmart.storage.scratch import temporary_stages
from hoopmart.storage.warehouse import Warehouse

REPORT_TABLE = "quality_report"

# Possible outcomes for a model in a build run.
BUILT = "built"
FAILED = "failed"
SKIPPED = "skipped"

# Models at player-game grain: one row per box-score line with playing time.
_FACT_SIZED_MODELS = ("int_player_game_stats", "fct_player_games")

# Tables owned by other jobs, which lookup files must not overwrite.
_RESERVED_TABLE_NAMES = (
    *SOURCES,
    *MODELS,
    REPORT_TABLE,
    *ingest.SIDE_TABLES,
    *backfill.TABLES,
)

# One cheap aggregate per model, used to reconcile two builds.
_CONTROL_TOTALS = {
    "games_union": (sum_or_zero, "points"),
    "int_player_game_stats": (sum_or_zero, "pts"),
    "dim_players": (F.count_distinct, "player_id"),
    "dim_teams": (F.count_distinct, "team_id"),
    "fct_player_games": (sum_or_zero, "pts"),
    "fct_player_season": (sum_or_zero, "games_played"),
    "rpt_player_season_stats": (sum_or_zero, "games_played"),
    "rpt_team_season_stats": (sum_or_zero, "games_played"),
}


def build_warehouse(
    sources: Tables,
    warehouse: Warehouse,
    lookup_files: DataFrame | None = None,
    *,
    build_id: str | None = None,
    strict: bool = False,
    partition_facts: bool = False,
    fail_on_checks: bool = False,
) -> DataFrame:
    """Load any lookups, build the eight models, run the 32 checks and return the quality report.

    If ``sources`` has no ``seasons``, the lookup file ``seasons.csv`` is loaded as that table and
    used instead. The checks run only after every model is built. See ``build_models`` and
    ``check_warehouse`` for the options.
    """
    source_tables = {name: sources[name] for name in SOURCES if name in sources}
    if lookup_files is not None:
        reserved_names = [
            name
            for name in _RESERVED_TABLE_NAMES
            if name != "seasons" or name in source_tables
        ]
        with temporary_stages():
            load_lookup_files(lookup_files, warehouse, reserved_names)
    if "seasons" not in source_tables and "seasons" in warehouse:
        source_tables["seasons"] = warehouse["seasons"]
    tables = conform_sources(source_tables)
    build_models(
        tables, warehouse, build_id, strict=strict, partition_facts=partition_facts
    )
    return check_warehouse(tables, warehouse, fail_on_checks=fail_on_checks)


def conform_sources(sources: Tables) -> dict[str, DataFrame]:
    """Conform the five source tables to their schemas, matching columns case-insensitively."""
    if missing := [name for name in SOURCES if name not in sources]:
        raise DataError(f"Source tables are missing: {', '.join(missing)}")
    return {
        name: conform_to_schema(sources[name], INPUT_TABLES[name]) for name in SOURCES
    }


def build_models(
    sources: Tables,
    warehouse: Warehouse,
    build_id: str | None = None,
    *,
    strict: bool = False,
    partition_facts: bool = False,
) -> dict[str, int]:
    """Build each model from its materialized upstream tables and overwrite its table.

    Reusing a ``build_id``, such as the load date, resumes that build in a new run: completed
    models are left untouched and the rest are built. Without an id, everything is rebuilt.
    Returns the 1-based number of the run that built each model.

    If ``strict``, a malformed clock fails its model and downstream models are skipped. Failed and
    skipped models keep their previous tables, the rest are built, and then a ``DataError`` is
    raised. ``partition_facts`` partitions the two player-game tables by season, which enables
    partition pruning for reads and updates.
    """
    run = _BuildRun(warehouse, build_id or uuid.uuid4().hex, strict)
    tables = {name: sources[name] for name in SOURCES}
    partition_columns = dict.fromkeys(
        _FACT_SIZED_MODELS if partition_facts else (), ("season_id",)
    )
    for layer in LAYERS:
        tasks = [
            partial(run.attempt, name, tables, partition_columns.get(name, ()))
            for name in layer
        ]
        run_concurrently(warehouse.spark, *tasks)
        tables |= {name: warehouse[name] for name in layer if name in run.built_in}
    if run.errors:
        raise DataError(
            "; ".join(f"{name} failed: {error}" for name, error in run.errors.items())
        )
    return run.built_in


def read_build_outcomes(warehouse: Warehouse, build_id: str) -> dict[str, str]:
    """Return each model's outcome in a build's latest run: ``built``, ``failed`` or ``skipped``."""
    runs_path = _runs_folder(warehouse, build_id)
    latest_run_path = f"{runs_path}/run-{len(list_folder(warehouse.spark, runs_path))}"
    return dict(
        entry.name.split("=")
        for entry in list_folder(warehouse.spark, f"{latest_run_path}/models")
    )


def check_warehouse(
    sources: Tables, warehouse: Warehouse, *, fail_on_checks: bool = False
) -> DataFrame:
    """Run the 32 checks on the sources and stored models, then write and return the report.

    Failed checks do not trigger a rollback. With ``fail_on_checks``, they raise a ``DataError``
    after the report is written.
    """
    tables = {name: sources[name] for name in SOURCES} | {
        name: warehouse[name] for name in MODELS
    }
    results = warehouse.replace(REPORT_TABLE, CheckSuite.run(tables))
    if fail_on_checks:
        require_no_rows(results.filter(~F.col("passed")), "Data checks failed")
    return results


def compute_control_totals(models: Tables) -> DataFrame:
    """Return each model's ``row_count`` and ``control_total`` (points, games or distinct ids)."""
    return union_batches(
        models[name].agg(
            F.lit(name).alias("model"),
            F.count("*").alias("row_count"),
            aggregate(column).cast("double").alias("control_total"),
        )
        for name, (aggregate, column) in _CONTROL_TOTALS.items()
    )


class _BuildRun:
    """A single run of a resumable build.

    Each completed model gets a success marker in its table directory. The marker is written last
    and is removed when the table is overwritten, so it can never refer to different data.
    """

    def __init__(self, warehouse: Warehouse, build_id: str, strict: bool):
        self.warehouse = warehouse
        self.build_id = build_id
        self.strict = strict
        self.built_in: dict[str, int] = {}
        self.errors: dict[str, DataError] = {}
        runs_path = _runs_folder(warehouse, build_id)
        self.number = len(list_folder(warehouse.spark, runs_path)) + 1
        self.folder = f"{runs_path}/run-{self.number}"
        write_marker(warehouse.spark, f"{self.folder}/started")

    def attempt(self, name: str, tables: Tables, partition_by: Sequence[str]) -> None:
        """Build a model if ``tables`` has all its inputs, and record the outcome."""
        outcome = SKIPPED
        if all(source in tables for source in MODELS[name].inputs):
            try:
                self.built_in[name], outcome = (
                    self._ensure(name, tables, partition_by),
                    BUILT,
                )
            except DataError as error:
                self.errors[name], outcome = error, FAILED
        write_marker(self.warehouse.spark, f"{self.folder}/models/{name}={outcome}")

    def _ensure(self, name: str, tables: Tables, partition_by: Sequence[str]) -> int:
        """Build a model unless a previous run did. Return the number of the run that built it."""
        for previous_run in range(1, self.number):
            if exists(self.warehouse.spark, self._marker(name, previous_run)):
                self.warehouse.reopen(name)
                return previous_run
        self.warehouse.replace(
            name, MODELS[name].over(tables, strict=self.strict), partition_by
        )
        write_marker(self.warehouse.spark, self._marker(name, self.number))
        return self.number

    def _marker(self, name: str, run_number: int) -> str:
        encoded_build_id = quote(self.build_id, safe="")
        return f"{self.warehouse.location(name)}/_built-{encoded_build_id}-run-{run_number}"


def _runs_folder(warehouse: Warehouse, build_id: str) -> str:
    return f"{warehouse.folder}/builds/build-{quote(build_id, safe='')}"
