"""Numeric parsing and arithmetic that return null instead of raising errors."""

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER = r"[+-]?[0-9]++"
DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
NUMBER = rf"{DECIMAL}(?:[eE]{INTEGER})?"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``, including any trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null, since Spark treats NaN as greater than any other number."""
    return F.nanvl(number, F.lit(None))


def parse_bigint(text: Column) -> Column:
    """Parse an integer such as ``12``, ``12.0`` or ``1.2e1``; null if invalid or over 64 bits."""
    is_plain = is_full_match(text, rf"\s*+{INTEGER}(?:\.0*+)?\s*+")
    is_scientific = is_full_match(text, rf"\s*+{DECIMAL}[eE]{INTEGER}\s*+")
    return F.when(is_plain, F.substring_index(text, ".", 1).try_cast("bigint")).when(
        is_scientific, _parse_scientific_integer(text)
    )


def _parse_scientific_integer(text: Column) -> Column:
    """Parse scientific notation via a decimal, which holds all 19 digits of a bigint exactly."""
    significant_digits = F.btrim(
        F.regexp_replace(text, "[eE].*|[^0-9]", ""), F.lit("0")
    )
    in_range = (F.length(significant_digits) <= 19) & F.abs(
        text.try_cast("double")
    ).between(0.5, 1e19)
    decimal_value = F.when(in_range, text.try_cast("decimal(38, 19)"))
    return F.when(significant_digits == "", 0).when(
        decimal_value % 1 == 0, decimal_value.try_cast("bigint")
    )


def parse_double(text: Column) -> Column:
    """Parse a finite number such as ``-3``, ``.475`` or ``1e3``; return null for anything else."""
    number = text.try_cast("double")
    is_plain = is_full_match(text, r"-?[0-9]{1,20}+(?:\.[0-9]++)?")
    is_finite = is_full_match(text, rf"\s*+{NUMBER}\s*+") & (
        F.abs(number) < float("inf")
    )
    return F.when(is_plain | is_finite, number)


def to_plain_string(number: Column) -> Column:
    """Format a double without scientific notation, e.g. ``0.0005`` instead of ``5.0E-4``."""
    text = number.cast("string")
    fixed_point = F.call_function("format_number", number, F.lit("0.0" + "#" * 339))
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def sum_or_zero(values: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def threshold_flag(value: Column, threshold: float) -> Column:
    """Return 1 if the value is at or above the threshold, and 0 if it is below it or null."""
    return F.when(value >= threshold, 1).otherwise(0).cast("bigint")
