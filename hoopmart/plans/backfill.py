"""Restartable backfill of every landed season and season type."""

import operator
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from hoopmart.operators.reshape import pivot_sides
from hoopmart.schemas import BIGINT, GAMES, STRING, columns_of, table
from hoopmart.session import run_concurrently
from hoopmart.sources.responses import (
    GAME_LOG_FEED,
    decode,
    latest_readable,
    parse,
    filter_unreadable,
)
from hoopmart.sources.tables import Tables
from hoopmart.storage.commits import KeyedTable
from hoopmart.storage.partitions import PartitionedTable
from hoopmart.storage.scratch import stage, temporary_stages
from hoopmart.storage.warehouse import Warehouse, quarantine_table_name

GAMES_TABLE = "season_games"
UNREADABLE_TABLE = "season_games_unreadable"
TABLES = (GAMES_TABLE, UNREADABLE_TABLE, quarantine_table_name(GAMES_TABLE))

_PARTITION_COLUMNS = ["season", "season_type"]
_GAMES_SCHEMA = table(season=STRING, season_type=STRING, **columns_of(GAMES))
_LEDGER_SCHEMA = table(
    season=STRING, season_type=STRING, responses=BIGINT, checksum=BIGINT
)


def backfill_games(
    landing: Tables, warehouse: Warehouse, *, parts_per_step: int = 6
) -> DataFrame:
    """Load the games of every season and season type into ``season_games`` and return the table.

    The table is partitioned by season and season type. Each batch loads up to ``parts_per_step``
    partitions in one pass, then records them in a ledger with a checksum of their response ids.
    Later runs load only partitions that are missing from the ledger or have new responses.
    """
    responses = landing["game_log_responses"]
    ledger = KeyedTable(
        warehouse.spark,
        f"{warehouse.folder}/{GAMES_TABLE}_ledger",
        _LEDGER_SCHEMA,
        _PARTITION_COLUMNS,
    )
    partition_checksums = responses.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("responses"),
        F.bit_xor(F.xxhash64("response_id")).alias("checksum"),
    )
    # Safe to collect: one row per target partition, and only a few partitions per year.
    pending_partitions = sorted(partition_checksums.subtract(ledger.read()).collect())
    for start in range(0, len(pending_partitions), parts_per_step):
        parts = pending_partitions[start : start + parts_per_step]
        batch_filter = reduce(
            operator.or_,
            [
                (F.col("season") == part[0]) & (F.col("season_type") == part[1])
                for part in parts
            ],
        )
        _load(responses.filter(batch_filter), parts, warehouse)
        ledger.merge(partition_checksums.filter(batch_filter))
    return (
        PartitionedTable(warehouse, GAMES_TABLE, _GAMES_SCHEMA, _PARTITION_COLUMNS)
        .read()
        .fillna("", _PARTITION_COLUMNS)
    )


@temporary_stages()
def _load(responses: DataFrame, parts: Sequence[Row], warehouse: Warehouse) -> None:
    def overwrite_partitions(table_name: str, df: DataFrame) -> None:
        target = PartitionedTable(warehouse, table_name, df.schema, _PARTITION_COLUMNS)
        target.replace(
            df,
            [{column: part[column] for column in _PARTITION_COLUMNS} for part in parts],
        )

    parsed = stage(parse(responses))
    latest_responses = latest_readable(parsed, GAME_LOG_FEED.request_keys)
    games = pivot_sides(
        decode(latest_responses, GAME_LOG_FEED, keep=_PARTITION_COLUMNS),
        [*_PARTITION_COLUMNS, "game_id"],
    )
    run_concurrently(
        warehouse.spark,
        partial(
            overwrite_partitions,
            UNREADABLE_TABLE,
            filter_unreadable(parsed, GAME_LOG_FEED),
        ),
        partial(overwrite_partitions, GAMES_TABLE, games.accepted),
        partial(
            overwrite_partitions, quarantine_table_name(GAMES_TABLE), games.rejected
        ),
    )
