"""Data validation errors raised in strict mode."""

from pyspark.sql import DataFrame

_MAX_SAMPLE_ROWS = 3


class DataError(Exception):
    """Raised when the input violates a validation rule that the caller chose to enforce."""


def require_no_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise a ``DataError`` with sample rows if ``invalid_df`` is not empty."""
    sample_rows = [row.asDict() for row in invalid_df.take(_MAX_SAMPLE_ROWS)]
    if sample_rows:
        raise DataError(f"{message}, for example: {sample_rows}")
