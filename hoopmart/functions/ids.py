"""Game ids, season codes and composite keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopmart.functions.numbers import is_full_match

# The stats API expects this prefix before a normalized game id.
REQUEST_PREFIX = "00"


def normalize_game_id(game_id: Column) -> Column:
    """Strip leading zeros from a game id for storage. Return null unless it is all ASCII digits.

    Ids are never cast to a numeric type, so they can be of any length.
    """
    stripped = F.ltrim(game_id, F.lit("0"))
    normalized = F.when(stripped == "", "0").otherwise(stripped)
    return F.when(is_full_match(game_id, "[0-9]++"), normalized)


def request_id(game_id: Column) -> Column:
    """Convert a normalized game id to the id used in box score requests."""
    return F.concat(F.lit(REQUEST_PREFIX), game_id)


def season_from_code(code: Column) -> Column:
    """Extract the season by dropping the leading game type digit, e.g. 22022 becomes 2022."""
    return F.substr(code.cast("string"), F.lit(2)).try_cast("bigint")


def composite_key(first: Column, *others: Column, separator: str = "-") -> Column:
    """Concatenate columns into a string key, returning null if any of them is null."""
    suffixes = [F.concat(F.lit(separator), part.cast("string")) for part in others]
    return F.concat(first.cast("string"), *suffixes)
