"""Command-line interface that runs one batch job per invocation, for use with a scheduler."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from hoopmart.analytics import queries as analytics
from hoopmart.errors import DataError
from hoopmart.learning import queries as learning
from hoopmart.models import queries as models
from hoopmart.models.lineage import SOURCES
from hoopmart.plans import backfill, build, ingest, refresh, update
from hoopmart.plans import queries as plans
from hoopmart.quality import queries as quality
from hoopmart.session import get_session
from hoopmart.sources import queries as sources
from hoopmart.sources.external import register_external_tables
from hoopmart.sources.lookups import load_lookup_files, read_lookup_folder
from hoopmart.sources.tables import InputFolder
from hoopmart.storage.warehouse import Warehouse

QUERIES = {
    name: function
    for module in (sources, models, quality, plans, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "name": {"choices": QUERIES, "metavar": "name", "help": "one of: %(choices)s"},
    "--season": {"help": "the season as requests name it, such as 2022-23"},
    "--season-type": {"help": "such as 'Regular Season' or 'Playoffs'"},
    "--max-games": {
        "type": int,
        "help": "load box scores of only this many games, as a trial",
    },
    "--first-year": {"type": int, "help": "the first year of the season pages"},
    "--last-year": {"type": int, "help": "the last year of the season pages"},
    "--table-name": {"help": "the table to replace"},
    "--build-id": {"help": "repeat an id to resume that build"},
    "--strict": {"action": "store_true", "help": "fail on a bad game, page or clock"},
    "--partition-facts": {
        "action": "store_true",
        "help": "store the fact tables by season",
    },
    "--fail-on-checks": {
        "action": "store_true",
        "help": "fail if any data check fails",
    },
    "--multi-line": {
        "action": "store_true",
        "help": "each JSON file is one array in any layout",
    },
}
_SEASON_OPTIONS = ("--season", "--season-type")
_YEAR_OPTIONS = ("--first-year", "--last-year")
_BUILD_OPTIONS = ("--strict", "--partition-facts", "--fail-on-checks")


def _ingest_master_lists(
    inputs: InputFolder, warehouse: Warehouse, **options: bool
) -> None:
    """Store teams.json and players.json as the tables teams and players."""
    paths = [f"{inputs.folder}/{name}.json" for name in ("teams", "players")]
    ingest.ingest_master_lists(*paths, warehouse, **options)


def _build(inputs: InputFolder, warehouse: Warehouse, **options: str | bool) -> None:
    """Build the models from the source tables and run data quality checks."""
    lookup_files = inputs["lookup_files"] if "lookup_files" in inputs else None
    build.build_warehouse(
        inputs.as_written(*SOURCES), warehouse, lookup_files, **options
    )


def _update(inputs: InputFolder, warehouse: Warehouse, **options: bool) -> None:
    """Incrementally update an existing warehouse with incoming games and box scores."""
    feeds = {
        name: inputs[name]
        for name in ("game_log", "box_score_responses")
        if name in inputs
    }
    stored_sources = InputFolder(inputs.spark, warehouse.folder).as_written(*SOURCES)
    update.update_warehouse(
        inputs.as_written(*SOURCES) | stored_sources, warehouse, **feeds, **options
    )


def _load_lookups(inputs: InputFolder, warehouse: Warehouse) -> None:
    """Load each CSV file in the input folder into a typed table."""
    load_lookup_files(read_lookup_folder(inputs.spark, inputs.folder), warehouse)


def _register(inputs: InputFolder, warehouse: Warehouse) -> None:
    """Register every Parquet dataset under the input folder as a table."""
    register_external_tables(warehouse, inputs.folder)


def _query(inputs: InputFolder, warehouse: Warehouse, name: str) -> None:
    """Run a query with its defaults and write the result to a table of the same name."""
    warehouse.replace(name, QUERIES[name](inputs.spark, inputs.folder))


_COMMANDS: dict[str, tuple[Callable, Sequence[str]]] = {
    "refresh": (
        refresh.refresh_from_landing,
        [*_SEASON_OPTIONS, *_YEAR_OPTIONS, *_BUILD_OPTIONS],
    ),
    "ingest-games": (ingest.ingest_games, [*_SEASON_OPTIONS, "--strict"]),
    "ingest-box-scores": (
        ingest.ingest_box_scores,
        [*_SEASON_OPTIONS, "--max-games", "--strict"],
    ),
    "ingest-season-totals": (
        ingest.ingest_season_totals,
        [*_YEAR_OPTIONS, "--table-name", "--strict"],
    ),
    "ingest-master-lists": (_ingest_master_lists, ["--multi-line"]),
    "load-lookups": (_load_lookups, []),
    "backfill": (backfill.backfill_games, []),
    "build": (_build, ["--build-id", *_BUILD_OPTIONS]),
    "update": (_update, ["--fail-on-checks"]),
    "register": (_register, []),
    "query": (_query, ["name"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code: 1 if an enforced data check fails, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    job, _ = _COMMANDS[options.pop("command")]
    spark = get_session()
    inputs = InputFolder(spark, options.pop("input"))
    warehouse = Warehouse(spark, options.pop("output"), options.pop("database"))
    try:
        job(inputs, warehouse, **options)
    except DataError as error:
        print(error, file=sys.stderr)
        return 1
    print(f"Tables in {warehouse.database}: {', '.join(warehouse.table_names())}")
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="hoopmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (job, flags) in _COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        subparser = subparsers.add_parser(
            name, help=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for the stored tables"
        )
        subparser.add_argument(
            "--database", default="hoopmart", help="where to register them"
        )
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    return parser
