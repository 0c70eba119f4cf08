"""Data quality checks for the source tables and the star schema."""

from functools import cache, cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.ids import composite_key
from hoopmart.models.star import (
    PLAYER_GAME_KEY,
    PLAYER_SEASON_KEY,
    REGULATION_MINUTES,
    STAT_RANGES,
    TEAM_GAME_KEY,
)
from hoopmart.operators.reshape import union_batches
from hoopmart.operators.sizing import shuffle_hash_if_large
from hoopmart.quality.rules import (
    WHOLE_ROW,
    Check,
    SummaryCheck,
    TableRules,
    run_checks,
)
from hoopmart.session import run_concurrently
from hoopmart.sources.tables import Tables
from hoopmart.storage.scratch import stage, temporary_stages

# The columns of each table that must never be null.
REQUIRED_COLUMNS = {
    "games": ["game_id"],
    "players_fact": ["game_id", "player_id", "team_id"],
    "teams": ["id"],
    "players": ["id"],
    "seasons": ["season_id"],
    "dim_teams": ["team_id", "team_name", "abbreviation"],
    "dim_players": ["player_id", "full_name"],
    "fct_player_games": ["game_id", "player_id", "team_id", "pts"],
}

# Accepted values for categorical columns. Bench players have an empty position.
SIDE_CODES = ["HOME", "AWAY"]
RESULT_CODES = ["W", "L"]
POSITION_CODES = ["G", "F", "C", ""]

# Maximum allowed difference between total player points and the team score.
POINTS_TOLERANCE = 5


class CheckSuite:
    """Defines the warehouse's checks over ``tables``. Tables are loaded lazily, on first use."""

    def __init__(self, tables: Tables):
        self._rules = cache(partial(TableRules, tables))

    @property
    def _facts(self) -> TableRules:
        return self._rules("fct_player_games")

    @cached_property
    def _sides(self) -> DataFrame:
        """Fact rows aggregated by game, team and side. Five checks share this aggregate."""
        return self._facts.rows.groupBy(*TEAM_GAME_KEY, "home_away").agg(
            F.count("*").alias("row_count"),
            F.sum("pts").alias("player_points"),
            F.count_if(F.col("min") > REGULATION_MINUTES).alias("long_lines"),
        )

    @cached_property
    def _repeats(self) -> DataFrame:
        """The (game, player) pairs that could violate a uniqueness check.

        Distinct pairs can only collide on the ``<game>-<player>`` key if an id has a minus sign.
        """
        counts = self._facts.rows.groupBy(*PLAYER_GAME_KEY).agg(
            F.count("*").alias("row_count")
        )
        return counts.filter("row_count > 1 OR player_id < 0 OR endswith(game_id, '-')")

    @cached_property
    def _fact_keys(self) -> DataFrame:
        """Counts of rows and duplicate (game, player) pairs for each potentially duplicate key."""
        key = composite_key(F.col("game_id"), F.col("player_id")).alias("fact_key")
        return self._repeats.groupBy(key).agg(
            F.sum("row_count").alias("row_count"),
            F.count_if(F.col("row_count") > 1).alias("repeated_pairs"),
        )

    @cached_property
    def _team_games(self) -> DataFrame:
        """Fact totals per team game, joined to its team row count and average team points."""
        totals = [F.sum(name).alias(name) for name in ("player_points", "long_lines")]
        team_stats = (
            self._rules("games_union")
            .rows.groupBy(*TEAM_GAME_KEY)
            .agg(F.count("*").alias("team_rows"), F.avg("points").alias("team_points"))
        )
        return (
            self._sides.groupBy(*TEAM_GAME_KEY)
            .agg(*totals)
            .join(team_stats, TEAM_GAME_KEY)
        )

    @classmethod
    def run(cls, tables: Tables) -> DataFrame:
        """Report on the standard checks using four scans and one full shuffle of the fact table."""
        suite = cls(tables)

        def run_on_staged_sides() -> DataFrame:
            suite._sides = stage(suite._sides)
            return run_checks(suite._checks_on_sides())

        with temporary_stages():
            reports = run_concurrently(
                suite._facts.rows.sparkSession,
                run_on_staged_sides,
                lambda: run_checks(suite._other_checks()),
            )
        return union_batches(reports).coalesce(1)

    def standard_checks(self) -> list[Check]:
        """Return the 32 checks that run after every build."""
        return [*self._other_checks(), *self._checks_on_sides()]

    def _checks_on_sides(self) -> list[Check]:
        return [
            self._listed("team_id", "dim_teams", self._sides),
            self.side_codes(),
            self.both_sides(),
            self.minutes(),
            self.points_reconcile(),
        ]

    def _other_checks(self) -> list[Check]:
        return [
            *self.season_grain(),
            self.unique_fact_key(),
            self.unique_player_game(),
            self._listed("player_id", "dim_players"),
            *self.not_null(),
            *self.stat_ranges(),
            *self.unique_dimension_keys(),
        ]

    def not_null(self) -> list[Check]:
        """Check that required columns contain no nulls."""
        return [
            self._rules(table).not_null(column)
            for table, columns in REQUIRED_COLUMNS.items()
            for column in columns
        ]

    def unique_dimension_keys(self) -> list[Check]:
        """Check that the player and team dimension keys are unique."""
        players = self._rules("dim_players")
        teams = self._rules("dim_teams")
        return [players.unique("player_id"), teams.unique("team_id")]

    def relationships(self) -> list[Check]:
        """Check referential integrity from the fact table to the player and team dimensions."""
        return [
            self._listed("player_id", "dim_players"),
            self._listed("team_id", "dim_teams"),
        ]

    def stat_ranges(self) -> list[Check]:
        """Check that points, minutes, rebounds and assists are within plausible ranges."""
        return [
            self._facts.in_range(column, *bounds)
            for column, bounds in STAT_RANGES.items()
        ]

    def side_codes(self) -> Check:
        """Check that the fact table's ``home_away`` column contains only accepted values."""
        return self._facts.accepted_values("home_away", SIDE_CODES, self._sides)

    def source_codes(self) -> list[Check]:
        """Check that result and starting position codes are valid. Not in the standard checks."""
        return [
            self._rules("games").accepted_values("wl_ag", RESULT_CODES),
            self._rules("games").accepted_values("wl_hg", RESULT_CODES),
            self._rules("players_fact").accepted_values(
                "start_position", POSITION_CODES
            ),
        ]

    def unique_fact_key(self) -> Check:
        """Check that the composite ``<game>-<player>`` key is unique in the fact table."""
        is_duplicate = F.col("fact_key").isNotNull() & (F.col("row_count") > 1)
        keys = self._fact_keys.filter(is_duplicate).select("fact_key", "row_count")
        return self._counted(
            "unique_fact_key", self._fact_keys, is_duplicate.cast("int"), keys
        )

    def unique_player_game(self) -> Check:
        """Check that (game, player) pairs are unique. Null player ids are treated as equal."""
        pairs = self._repeats.filter(F.col("row_count") > 1)
        return self._counted(
            "unique_player_game", self._fact_keys, F.col("repeated_pairs"), pairs
        )

    def both_sides(self) -> Check:
        """Check that every game in the fact table has rows for both sides."""
        side_count = F.count_distinct("home_away").alias("sides")
        games = self._sides.groupBy("game_id").agg(side_count)
        return self._facts.custom("both_sides", games, F.col("sides") != 2)

    def minutes(self, limit: float = REGULATION_MINUTES) -> Check:
        """Check that minutes are at most ``limit``. A fact row fails once per matching team row."""
        facts = self._facts.rows
        team_games = shuffle_hash_if_large(
            self._rules("games_union").rows.select(*TEAM_GAME_KEY)
        )
        over_limit = F.col("min") > limit
        violations = (
            facts.filter(over_limit)
            .join(team_games, TEAM_GAME_KEY)
            .select(*facts.columns)
        )
        if limit != REGULATION_MINUTES:
            return self._facts.custom("minutes", violations, over_limit)
        failures = F.col("long_lines") * F.col("team_rows")
        return self._counted("minutes", self._team_games, failures, violations)

    def points_reconcile(self, tolerance: float = POINTS_TOLERANCE) -> Check:
        """Check that total player points are within ``tolerance`` of the team score.

        Player lines count once per matching team row, so a duplicated game also fails.
        """
        diff = F.abs(F.col("player_points") * F.col("team_rows") - F.col("team_points"))
        violations = self._team_games.filter(diff > tolerance).select(
            *TEAM_GAME_KEY, diff.alias("diff")
        )
        failures = (diff > tolerance).cast("int")
        return self._counted("points_reconcile", self._team_games, failures, violations)

    def season_grain(self) -> list[Check]:
        """Check the grain of the player season table and the player report, in that order."""
        report_key = ["season", "player_id", "team_id"]
        return [
            self._rules("fct_player_season").one_row_per("grain", PLAYER_SEASON_KEY),
            self._rules("rpt_player_season_stats").one_row_per("grain", report_key),
        ]

    def _listed(
        self, column: str, dimension: str, counts_df: DataFrame | None = None
    ) -> Check:
        return self._facts.relationship(column, self._rules(dimension).rows, counts_df)

    def _counted(
        self, rule: str, df: DataFrame, failures: Column, violations: DataFrame
    ) -> Check:
        """Build a fact check that counts ``violations`` by summing ``failures`` over ``df``."""
        table = self._facts.name
        return SummaryCheck(
            table, rule, WHOLE_ROW, df, failures > 0, failures, violations
        )
