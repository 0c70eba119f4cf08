"""Date and game clock expressions. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from hoopmart.functions.numbers import DECIMAL

_MILLIS_PER_DAY = 86_400_000
_CLOCK_PATTERN = rf"\A *{DECIMAL} *: *{DECIMAL} *(?::|\z)"


def date_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return F.date_from_unix_date(F.floor(millis / _MILLIS_PER_DAY).try_cast("int"))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_millis(F.unix_millis(instant))


def parse_game_date(text: Column) -> Column:
    """Parse a leading ``YYYY-MM-DD`` date, returning null if it is missing or invalid."""
    starts_with_date = text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(starts_with_date, F.substring(text, 1, 10).try_cast("date"))


def week_start(date: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def clock_to_minutes(clock: Column) -> Column:
    """Convert ``MM:SS`` to minutes, e.g. ``36:30`` to 36.5. Malformed values become null.

    Both fields may be decimals, as in ``24.000000:45``. Additional fields are ignored.
    """
    minutes = F.substring_index(clock, ":", 1)
    seconds = F.substring_index(F.substring_index(clock, ":", 2), ":", -1)
    return F.when(
        clock.rlike(_CLOCK_PATTERN),
        minutes.try_cast("double") + seconds.try_cast("double") / 60,
    )
