"""Between one row per game and one row per game and side; and appending unlike batches."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.errors import require_no_rows
from hoopmart.operators.joins import join_null_safe
from hoopmart.operators.versions import ValidationResult
from hoopmart.schemas import AWAY, HOME
from hoopmart.storage.scratch import stage

# A matchup reads "AAA vs. BBB" in the home team's row and "AAA @ BBB" in the away team's.
HOME_MATCHUP_MARKER = "vs."

BAD_GAME_ID = "bad_game_id"


def tag_side(matchup: Column) -> Column:
    """The column suffix of the side that a matchup describes; null for a null matchup."""
    return F.when(matchup.contains(HOME_MATCHUP_MARKER), HOME).when(
        matchup.isNotNull(), AWAY
    )


def pivot_sides(
    team_rows: DataFrame, keys: Sequence[str] = ("game_id",)
) -> ValidationResult:
    """Pair each game's rows into one, with every other column as ``<name>_ag`` and ``<name>_hg``.

    Equal rows count once, and a side without a row is all null. Rows without a ``game_id`` are
    rejected, and so are all rows of a game that has a null matchup or two different rows for one
    side. The rows and the games are staged, so that both results share one aggregation.
    """
    team_rows = stage(team_rows)
    games = stage(_aggregate_by_game(team_rows, keys))
    faulty_games = games.filter(F.col("reason").isNotNull()).select(*keys, "reason")
    return ValidationResult(
        _filter_valid_games(games),
        join_null_safe(team_rows, faulty_games, keys).distinct(),
    )


def get_paired_games(team_rows: DataFrame) -> DataFrame:
    """The games that ``pivot_sides`` accepts, for callers that have no use for the rest."""
    return _filter_valid_games(_aggregate_by_game(team_rows, ["game_id"]))


def _aggregate_by_game(team_rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """A side's least and greatest row tell whether it has several, so no rows are gathered."""
    names = [name for name in team_rows.columns if name not in keys]
    side = tag_side(F.col("matchup"))
    values = F.struct(*names)
    away = F.when(side == AWAY, values)
    home = F.when(side == HOME, values)
    reason = (
        F.when(F.col("game_id").isNull(), BAD_GAME_ID)
        .when(F.bool_or(side.isNull()), "null_matchup")
        .when(
            (F.min(away) != F.max(away)) | (F.min(home) != F.max(home)), "side_repeated"
        )
    )
    wide = [
        f"{suffix}.`{name}` AS `{name}_{suffix}`"
        for name in names
        for suffix in (AWAY, HOME)
    ]
    return (
        team_rows.groupBy(*keys)
        .agg(F.max(away).alias(AWAY), F.max(home).alias(HOME), reason.alias("reason"))
        .selectExpr(*keys, *wide, "reason")
    )


def _filter_valid_games(games: DataFrame) -> DataFrame:
    return games.filter(F.col("reason").isNull()).drop("reason")


def require_all_paired(games: ValidationResult) -> None:
    """Raise a ``DataError`` if ``pivot_sides`` rejected a game. Rows without an id are no game."""
    rejected = games.rejected.filter(F.col("reason") != BAD_GAME_ID)
    require_no_rows(rejected.select("game_id", "reason"), "Games cannot be paired")


def unpivot_sides(
    games: DataFrame, names: Sequence[str], opposing: Sequence[str] = ()
) -> DataFrame:
    """Two rows per wide game row: ``game_id``, ``home_away`` and that side's columns in ``names``.

    The other side's columns in ``opposing`` follow as ``opposing_<name>``. The games are scanned
    once, and only for the columns that are used later on.
    """

    def pick(name: str, if_home: str, if_away: str) -> str:
        return f"if(at_home, {name}_{if_home}, {name}_{if_away})"

    return games.selectExpr("*", "explode(array(false, true)) AS at_home").selectExpr(
        "game_id",
        "if(at_home, 'HOME', 'AWAY') AS home_away",
        *[f"{pick(name, HOME, AWAY)} AS {name}" for name in names],
        *[f"{pick(name, AWAY, HOME)} AS opposing_{name}" for name in opposing],
    )


def explode_variants(
    rows: DataFrame, *variants: dict[str, Column], keep: Sequence[str] = ()
) -> DataFrame:
    """One row per input row and variant, after the columns in ``keep``.

    All variants name the same columns. Unlike with an array of structs, unused ones are pruned.
    """
    numbered = rows.withColumn(
        "_variant", F.expr(f"explode(sequence(0, {len(variants) - 1}))")
    )
    is_variant = [F.expr(f"_variant = {number}") for number in range(len(variants))]

    def chosen(name: str) -> Column:
        value = F.when(is_variant[0], variants[0][name])
        for applies, variant in zip(is_variant[1:], variants[1:], strict=True):
            value = value.when(applies, variant[name])
        return value.alias(name)

    return numbered.select(*keep, *map(chosen, variants[0]))


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """All rows of all batches, matched by column name. Columns that a batch lacks are null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )
