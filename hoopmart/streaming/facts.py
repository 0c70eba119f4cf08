"""Incremental load of the fact table from streaming box-score lines."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models import star
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.sizing import shuffle_hash_if_large
from hoopmart.schemas import PLAYERS_FACT
from hoopmart.session import run_concurrently
from hoopmart.storage.commits import AppendTable, KeyedTable
from hoopmart.storage.scratch import new_folder, stage
from hoopmart.streaming.job import NUM_BUCKETS, StreamJob


class PlayerFacts(StreamJob):
    """Appends incoming lines to the fact table, enriched with season, date and side from ``games``.

    Lines for players who played but have no matching team row are written unchanged to
    ``unmatched``, to be reprocessed once their game is available. The games are split into
    ``buckets`` once, so each batch reads only the buckets that contain its games.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        games: DataFrame,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, folder)
        self.games = games
        self.buckets = buckets
        self.unmatched = AppendTable(spark, f"{folder}/unmatched", PLAYERS_FACT)
        fact_schema = _facts(self.unmatched.read(), star.games_union(games)).schema
        self.facts = AppendTable(spark, f"{folder}/facts", fact_schema)

    @cached_property
    def team_games(self) -> KeyedTable:
        """A scratch lookup table of team-game rows, bucketed by ``game_id``."""
        df = star.games_union(self.games)
        folder = new_folder(self.spark, "team-games")
        lookup = KeyedTable(
            self.spark, folder, df.schema, ["game_id"], "game_id", self.buckets
        )
        lookup.create(df)
        return lookup

    def store(self, batch: DataFrame, batch_id: int) -> None:
        team_games = self.team_games.read(matching=batch.select("game_id").distinct())
        run_concurrently(
            self.spark,
            lambda: self.facts.append(_facts(batch, team_games), batch_id),
            lambda: self.unmatched.append(
                _find_unmatched_lines(batch, team_games), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return self.facts.read()


def _facts(lines: DataFrame, team_games: DataFrame) -> DataFrame:
    return star.fct_player_games(star.int_player_game_stats(lines, team_games))


def _find_unmatched_lines(lines: DataFrame, team_games: DataFrame) -> DataFrame:
    """Return lines for players who played but have no matching team row.

    The few unmatched keys are computed first to avoid shuffling full rows.
    """
    played = lines.filter(star.has_played())
    keys = played.select(*star.TEAM_GAME_KEY).distinct()
    unmatched = stage(
        keys.join(shuffle_hash_if_large(team_games), star.TEAM_GAME_KEY, "left_anti")
    )
    return join_null_safe(played, unmatched, star.TEAM_GAME_KEY, "left_semi")
