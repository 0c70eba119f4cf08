"""Streaming jobs for landed responses, where a newer response replaces all rows of an older one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.dates import utc_date
from hoopmart.functions.numbers import sum_or_zero
from hoopmart.models.star import TEAM_GAME_KEY
from hoopmart.operators.reshape import union_batches
from hoopmart.quality.suite import POINTS_TOLERANCE
from hoopmart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    INPUT_TABLES,
    STRING,
    TIMESTAMP,
    columns_of,
    table,
)
from hoopmart.session import run_concurrently
from hoopmart.sources import responses
from hoopmart.sources.responses import BOX_SCORE_FEED, FETCH_ORDER, GAME_LOG_FEED, Feed
from hoopmart.storage.commits import AppendTable, KeyedTable
from hoopmart.storage.scratch import stage
from hoopmart.streaming.job import NUM_BUCKETS, StreamJob

_ALERTS_SCHEMA = table(
    game_id=STRING,
    team_id=BIGINT,
    team_points=DOUBLE,
    player_points=DOUBLE,
    diff=DOUBLE,
)
_POINTS_SCHEMA = table(
    request=STRING,
    game_id=STRING,
    team_id=BIGINT,
    team_points=DOUBLE,
    player_points=DOUBLE,
)
_DAILY_FETCHES_SCHEMA = table(
    fetch_date=DATE,
    responses=BIGINT,
    unreadable=BIGINT,
    line_count=BIGINT,
    failure_rate=DOUBLE,
)


class CurrentRows:
    """Stores the decoded rows of the latest readable response to each request in a feed.

    Each row records its source fetch, and an empty response is stored as a placeholder row. The
    table therefore identifies the current response, and no payload is kept in Spark's state store.
    """

    def __init__(self, spark: SparkSession, folder: str, feed: Feed, buckets: int):
        self.feed = feed
        feed_columns = columns_of(feed.schema)
        row_schema = table(
            request=STRING,
            fetched_at=TIMESTAMP,
            response_id=BIGINT,
            row_no=BIGINT,
            **feed_columns,
        )
        quarantine_schema = table(
            **columns_of(INPUT_TABLES[feed.landing_table]), reason=STRING
        )
        self.stored = KeyedTable(
            spark,
            f"{folder}/{feed.name}_rows",
            row_schema,
            ["request"],
            "request",
            buckets,
        )
        self.quarantine = AppendTable(
            spark, f"{folder}/{feed.name}_quarantine", quarantine_schema
        )

    def absorb(self, batch: DataFrame, batch_id: int) -> None:
        """Quarantine unreadable responses and upsert readable ones newer than those stored."""
        request_key = F.to_json(F.array(*self.feed.request_keys))
        parsed = stage(responses.parse(batch).withColumn("request", request_key))
        self.quarantine.append(responses.filter_unreadable(parsed, self.feed), batch_id)
        incoming = parsed.filter("readable").select("request", *FETCH_ORDER)
        existing = self.stored.read(
            before=batch_id, matching=incoming.select("request").distinct()
        )
        existing_fetches = existing.filter(responses.is_first_row()).select(
            *incoming.columns
        )
        latest = responses.latest_fetches(incoming.union(existing_fetches), ["request"])
        new_responses = responses.filter_by_response_id(parsed, latest)
        updates = responses.decode_numbered(
            new_responses, self.feed, keep=incoming.columns
        )
        self.stored.merge(updates, version=batch_id)

    def read(self) -> DataFrame:
        """Return the current rows, with ``response_id`` as the first column."""
        return self._decoded(self.stored.read(), "response_id")

    def changed_by(self, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Return a batch's added and replaced rows, each with ``request`` as the first column."""
        added = self.stored.merged_at(batch_id)
        requests = added.filter(responses.is_first_row()).select("request")
        replaced = self.stored.read(before=batch_id, matching=requests)
        return self._decoded(added, "request"), self._decoded(replaced, "request")

    def _decoded(self, df: DataFrame, id_column: str) -> DataFrame:
        return df.dropna(subset=["row_no"]).select(id_column, *self.feed.schema.names)


class BoxScoreLines(StreamJob):
    """Maintains the player lines from each game's latest readable box score."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS):
        super().__init__(spark, folder)
        self.lines = CurrentRows(spark, folder, BOX_SCORE_FEED, buckets)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.lines.absorb(batch, batch_id)

    def result(self) -> DataFrame:
        return self.lines.read()


def union_feeds(game_logs: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Union both response streams for ``PointsAlerts``, tagging each row with its ``feed``."""
    streams = {GAME_LOG_FEED.name: game_logs, BOX_SCORE_FEED.name: box_scores}
    return union_batches(
        df.withColumn("feed", F.lit(name)) for name, df in streams.items()
    )


class PointsAlerts(StreamJob):
    """Alerts on team games whose team and summed player points differ by more than ``tolerance``.

    The feeds may arrive in either order. Each batch rechecks only the team games whose rows it
    added or replaced, raising new alerts and clearing those resolved by a correction. To support
    this, the current points from both feeds are also stored in a table bucketed by game.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tolerance: float = POINTS_TOLERANCE,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.feeds = {
            metric: CurrentRows(
                spark, folder, feed.only(*TEAM_GAME_KEY, "pts"), buckets
            )
            for metric, feed in (
                ("team_points", GAME_LOG_FEED),
                ("player_points", BOX_SCORE_FEED),
            )
        }
        self.points = KeyedTable(
            spark,
            f"{folder}/points",
            _POINTS_SCHEMA,
            ["request", *TEAM_GAME_KEY],
            "game_id",
            buckets,
        )
        self.alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERTS_SCHEMA, TEAM_GAME_KEY
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        def ingest(metric: str, feed_table: CurrentRows) -> DataFrame:
            feed_table.absorb(
                batch.filter(F.col("feed") == feed_table.feed.name), batch_id
            )
            added, replaced = feed_table.changed_by(batch_id)
            new_columns = {
                metric: F.col("pts").cast("double"),
                "is_current": F.lit(True),
            }
            return union_batches([added.withColumns(new_columns), replaced]).drop("pts")

        feed_changes = run_concurrently(
            self.spark, *[partial(ingest, *feed) for feed in self.feeds.items()]
        )
        changes = stage(union_batches(feed_changes).dropna(subset=TEAM_GAME_KEY))
        changed_keys = changes.select(*self.points.keys).distinct()
        self.points.merge(changes.filter("is_current"), changed_keys, batch_id)
        affected_team_games = changes.select(*TEAM_GAME_KEY).distinct()
        self.alerts.merge(
            self._alerts_among(affected_team_games), affected_team_games, batch_id
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _alerts_among(self, team_games: DataFrame) -> DataFrame:
        return (
            self.points.read(matching=team_games)
            .groupBy(*TEAM_GAME_KEY)
            .agg(
                F.avg("team_points").alias("team_points"),
                F.sum("player_points").alias("player_points"),
            )
            .withColumn("diff", F.abs(F.col("team_points") - F.col("player_points")))
            .filter(F.col("diff") > self.tolerance)
        )


class FetchHealth(StreamJob):
    """Maintains counts of box-score fetches, failures and delivered lines per UTC date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = KeyedTable(
            spark, f"{folder}/days", _DAILY_FETCHES_SCHEMA, ["fetch_date"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_readable = F.col("readable")
        return (
            responses.with_result_set(stream)
            .groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"))
            .agg(
                F.count("*").alias("responses"),
                F.count_if(~is_readable).alias("unreadable"),
                sum_or_zero(F.when(is_readable, F.size("row_texts"))).alias(
                    "line_count"
                ),
            )
            .withColumn("failure_rate", F.col("unreadable") / F.col("responses"))
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.days.merge(batch, version=batch_id)

    def result(self) -> DataFrame:
        return self.days.read()
