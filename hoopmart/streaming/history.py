"""SCD Type 2 history of team-game rows, with a validity interval for each version."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.models.star import TEAM_GAME_KEY
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.sequences import run_number, with_running_aggregates
from hoopmart.operators.versions import latest_per_key
from hoopmart.schemas import BIGINT, STRING, TEAM_GAMES, TIMESTAMP, columns_of, table
from hoopmart.sources.game_log import DELIVERY_ORDER, normalize_deliveries
from hoopmart.storage.commits import KeyedTable
from hoopmart.storage.scratch import stage
from hoopmart.streaming.job import NUM_BUCKETS, StreamJob

_VALUE_COLUMNS = {
    name: dtype
    for name, dtype in columns_of(TEAM_GAMES).items()
    if name not in TEAM_GAME_KEY
}
_DELIVERIES_SCHEMA = table(
    **columns_of(TEAM_GAMES), received_at=TIMESTAMP, delivery_id=BIGINT
)
_HISTORY_SCHEMA = table(
    game_id=STRING,
    team_id=BIGINT,
    version=BIGINT,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
    **_VALUE_COLUMNS,
)


class GameLogHistory(StreamJob):
    """Maintains the version history of each game and team, so past reports can be reproduced.

    A late delivery can split an existing version, so all deliveries are retained as well. Each
    batch rebuilds the history of its keys with ``build_version_history``.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        keys = [*TEAM_GAME_KEY, *DELIVERY_ORDER]
        self.deliveries = KeyedTable(
            spark, f"{folder}/deliveries", _DELIVERIES_SCHEMA, keys, "game_id", buckets
        )
        self.history = KeyedTable(
            spark, f"{folder}/history", _HISTORY_SCHEMA, TEAM_GAME_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return normalize_deliveries(stream)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.deliveries.merge(batch, version=batch_id)
        deliveries = self.deliveries.read(
            matching=batch.select(*TEAM_GAME_KEY).distinct()
        )
        self.history.merge(build_version_history(deliveries), version=batch_id)

    def result(self) -> DataFrame:
        return self.history.read()

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a point-in-time snapshot of the team-game rows at ``timestamp``."""
        is_expired = (F.col("valid_to") <= timestamp).eqNullSafe(True)
        snapshot = self.result().filter(
            (F.col("valid_from") <= timestamp) & ~is_expired
        )
        return snapshot.select(*TEAM_GAMES.names)


def build_version_history(deliveries: DataFrame) -> DataFrame:
    """Collapse consecutive identical normalized deliveries into versions per game and team.

    Versions are numbered from 1, and each is valid until the next begins. Deliveries with the same
    ``received_at`` are deduplicated by keeping the highest ``delivery_id``.
    """
    deduped = latest_per_key(
        deliveries, [*TEAM_GAME_KEY, "received_at"], ["delivery_id"]
    )
    df = stage(
        deduped.select(
            *TEAM_GAME_KEY, "received_at", F.struct(*_VALUE_COLUMNS).alias("figures")
        )
    )
    starts = stage(
        with_running_aggregates(
            df, TEAM_GAME_KEY, ["received_at"], version=run_number(F.col("figures"))
        )
        .groupBy(*TEAM_GAME_KEY, "version", "figures")
        .agg(F.min("received_at").alias("valid_from"))
    )
    ends = starts.selectExpr(
        *TEAM_GAME_KEY, "version - 1 AS version", "valid_from AS valid_to"
    )
    history = join_null_safe(starts, ends, [*TEAM_GAME_KEY, "version"], "left")
    return history.select(
        *TEAM_GAME_KEY, "version", "valid_from", "valid_to", "figures.*"
    )
