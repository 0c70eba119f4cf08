"""Model lineage: the upstream tables that each model depends on."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hoopmart.models import curated, reports, star
from hoopmart.sources.tables import InputFolder, Tables


class Model(NamedTuple):
    """A transformation, its input table names, and whether it supports ``strict`` validation."""

    define: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    validates: bool = False

    def over(self, tables: Tables, *, strict: bool = False) -> DataFrame:
        """Build the model's DataFrame, resolving its inputs from ``tables``."""
        options = {"strict": strict} if self.validates else {}
        return self.define(*[tables[name] for name in self.inputs], **options)


SOURCES = ("games", "players_fact", "players", "teams", "seasons")

MODELS = {
    "games_union": Model(star.games_union, ("games",)),
    "dim_players": Model(star.dim_players, ("players",)),
    "dim_teams": Model(star.dim_teams, ("teams",)),
    "int_player_game_stats": Model(
        star.int_player_game_stats, ("players_fact", "games_union"), validates=True
    ),
    "fct_player_games": Model(star.fct_player_games, ("int_player_game_stats",)),
    "fct_player_season": Model(star.fct_player_season, ("fct_player_games",)),
    "rpt_player_season_stats": Model(
        reports.rpt_player_season_stats,
        ("fct_player_games", "games_union", "dim_players", "dim_teams", "seasons"),
    ),
    "rpt_team_season_stats": Model(
        reports.rpt_team_season_stats, ("games_union", "seasons")
    ),
}

# Models in each layer depend only on sources and earlier layers.
LAYERS = (
    ("games_union", "dim_players", "dim_teams"),
    ("int_player_game_stats",),
    ("fct_player_games",),
    ("fct_player_season", "rpt_player_season_stats", "rpt_team_season_stats"),
)

CURATED = {
    "game_results": Model(
        lambda games: curated.game_results(games).accepted, ("games",)
    ),
    "team_results": Model(curated.team_results, ("game_results",)),
    "clean_player_games": Model(
        lambda facts: curated.clean_player_games(facts).accepted, ("fct_player_games",)
    ),
}


class Mart(dict[str, DataFrame]):
    """A mapping of input table and model names to DataFrames, built lazily on first access.

    Nothing is materialised. Assign a materialised table to a name for downstream models to read.
    """

    def __init__(self, inputs: Tables):
        super().__init__()
        self._inputs = inputs

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Mart":
        """Create a mart from the Parquet tables in ``folder``."""
        return cls(InputFolder(spark, folder))

    def __contains__(self, name: object) -> bool:
        return (
            super().__contains__(name)
            or name in MODELS | CURATED
            or name in self._inputs
        )

    def __missing__(self, name: str) -> DataFrame:
        model = MODELS.get(name) or CURATED.get(name)
        self[name] = model.over(self) if model else self._inputs[name]
        return self[name]
