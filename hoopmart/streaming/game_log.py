"""Streaming jobs for the game log feed, whose team-game rows may be late, duplicated or revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.ids import season_from_code
from hoopmart.models.reports import rpt_team_season_stats
from hoopmart.models.star import TEAM_GAME_KEY
from hoopmart.operators.reshape import tag_side
from hoopmart.operators.versions import latest_per_key
from hoopmart.schemas import BIGINT, DATE, DOUBLE, HOME, STRING, TIMESTAMP, table
from hoopmart.sources.game_log import DELIVERY_ORDER, normalize_deliveries
from hoopmart.storage.commits import KeyedTable
from hoopmart.streaming.job import NUM_BUCKETS, StreamJob

_PAIRED_GAMES_SCHEMA = table(
    game_id=STRING,
    game_date=DATE,
    home_team_id=BIGINT,
    away_team_id=BIGINT,
    home_points=BIGINT,
    away_points=BIGINT,
    updated_at=TIMESTAMP,
)

_TEAM_GAMES_SCHEMA = table(
    game_id=STRING,
    team_id=BIGINT,
    season_id=BIGINT,
    team_name=STRING,
    points=BIGINT,
    rebounds=BIGINT,
    assists=BIGINT,
    fg_pct=DOUBLE,
    plus_minus=DOUBLE,
)

# Minimum theta sketch size. It is exact up to 2**4 distinct values and never retains many more.
_TEAM_SKETCH_BITS = 4


class PairedGames(StreamJob):
    """Maintains one row per game whose teams' latest deliveries are one home and one away row.

    A game that no longer qualifies is deleted. Per-game state holds the latest rows for the lowest
    and highest team ids and the distinct team count; a third team disqualifies it permanently.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.games = KeyedTable(
            spark, f"{folder}/games", _PAIRED_GAMES_SCHEMA, ["game_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        team_id = F.col("team_id")
        side = tag_side(F.col("matchup")).alias("side")
        delivery = F.struct(team_id, side, "pts", "game_date", "received_at")
        high_team_order = F.struct(team_id, *DELIVERY_ORDER)
        low_team_order = F.struct(
            team_id.isNull(), F.bitwise_not(team_id), *DELIVERY_ORDER
        )
        team_key = F.coalesce(team_id.cast("string"), F.lit("null"))
        team_count = F.theta_sketch_estimate(
            F.theta_sketch_agg(team_key, _TEAM_SKETCH_BITS)
        )
        return (
            normalize_deliveries(stream)
            .groupBy("game_id")
            .agg(
                F.max_by(delivery, low_team_order).alias("low"),
                F.max_by(delivery, high_team_order).alias("high"),
                team_count.alias("teams"),
            )
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        low, high = F.col("low"), F.col("high")
        home = F.when(low["side"] == HOME, low).otherwise(high)
        away = F.when(low["side"] == HOME, high).otherwise(low)
        paired = batch.filter(
            (F.col("teams") == 2) & (low["side"] != high["side"])
        ).select(
            "game_id",
            home["game_date"].alias("game_date"),
            home["team_id"].alias("home_team_id"),
            away["team_id"].alias("away_team_id"),
            home["pts"].alias("home_points"),
            away["pts"].alias("away_points"),
            F.greatest(low["received_at"], high["received_at"]).alias("updated_at"),
        )
        self.games.merge(paired, touched=batch, version=batch_id)

    def result(self) -> DataFrame:
        return self.games.read()


class TeamSeasonReport(StreamJob):
    """Maintains the team season report from the latest delivery for each game and team.

    Each batch recomputes the report rows of the affected teams. Recomputing instead of subtracting
    superseded values avoids accumulating floating-point error.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        seasons: DataFrame,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.seasons = seasons
        self.team_games = KeyedTable(
            spark,
            f"{folder}/team_games",
            _TEAM_GAMES_SCHEMA,
            TEAM_GAME_KEY,
            "team_id",
            buckets,
        )
        report_schema = rpt_team_season_stats(self.team_games.read(), seasons).schema
        self.report = KeyedTable(spark, f"{folder}/report", report_schema, ["team_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        df = (
            normalize_deliveries(stream.filter(F.col("team_id").isNotNull()))
            .withColumn("season_id", season_from_code(F.col("season_id")))
            .withColumnsRenamed({"pts": "points", "reb": "rebounds", "ast": "assists"})
        )
        return latest_per_key(
            df.select(*_TEAM_GAMES_SCHEMA.names, *DELIVERY_ORDER),
            TEAM_GAME_KEY,
            DELIVERY_ORDER,
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.team_games.merge(batch, version=batch_id)
        team_ids = batch.select("team_id").distinct()
        team_games = self.team_games.read(matching=team_ids)
        self.report.merge(
            rpt_team_season_stats(team_games, self.seasons), team_ids, batch_id
        )

    def result(self) -> DataFrame:
        return self.report.read()
