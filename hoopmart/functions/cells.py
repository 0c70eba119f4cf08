"""Type inference and parsing for string cells from JSON responses, HTML tables and CSV files."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopmart.functions.dates import parse_game_date
from hoopmart.functions.numbers import (
    INTEGER,
    NUMBER,
    is_full_match,
    parse_bigint,
    parse_double,
)

_PARSERS = {
    "bigint": parse_bigint,
    "double": parse_double,
    "date": parse_game_date,
    "boolean": lambda text: text.try_cast("boolean"),
    "string": lambda text: text,
}


def parse_cell(text: Column, type_name: str) -> Column:
    """Parse a cell as the given SQL type, returning null if it is invalid for that type."""
    return _PARSERS[type_name](text)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def infer_narrowest_type(
    text: Column, candidates: Sequence[str], double_pattern: str = NUMBER
) -> Column:
    """Aggregate to the first candidate type that matches all non-null cells, or ``string``.

    ``double_pattern`` is the regex that a cell must match to count as a double.
    """
    type_checks = {
        "bigint": is_full_match(text, INTEGER) & text.try_cast("bigint").isNotNull(),
        "double": is_full_match(text, double_pattern),
        "boolean": is_full_match(text, "(?i)true|false"),
    }
    matching_types = [
        F.when(F.bool_and(F.when(text.isNotNull(), type_checks[name])), name)
        for name in candidates
    ]
    return F.coalesce(*matching_types, F.lit("string"))
