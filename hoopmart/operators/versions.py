"""Deduplicate rows that share a key.

Both strategies are aggregations with fixed-size state, so hot keys are partially aggregated in
each task before the shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import join_null_safe


class ValidationResult(NamedTuple):
    """Accepted rows ready to publish, and distinct rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key by ``order``. Also supports streaming DataFrames."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("latest")
    return (
        rows.groupBy(*keys).agg(latest).select(*keys, "latest.*").select(*rows.columns)
    )


def validate_and_deduplicate(
    rows: DataFrame, keys: Sequence[str], reject_reason: Column
) -> ValidationResult:
    """Accept one row for each key whose valid rows are all identical.

    ``reject_reason`` is a row-level validation error, or null for a valid row. If a key has
    differing valid rows, all of them are rejected as ``conflicting_rows``. This is fastest when no
    non-key column is a string, as Spark then avoids a sort-based aggregation.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    null_bits = [
        f"if(`{name}` IS NULL, {2**bit}, 0)" for bit, name in enumerate(value_cols)
    ]
    compare_exprs = [" + ".join(null_bits), *[f"`{name}`" for name in value_cols]]
    all_equal = F.expr(
        " AND ".join(f"min({expr}) <=> max({expr})" for expr in compare_exprs)
    )
    # Group invalid rows separately: a filter would be pushed down and recompute the input columns.
    # Their groups have a null ``agreed``, so they are neither accepted nor flagged as conflicts.
    is_consistent = F.when(F.bool_and("faultless"), all_equal).alias("agreed")
    aggregated = (
        rows.withColumn("faultless", reject_reason.isNull())
        .groupBy(*keys, "faultless")
        .agg(is_consistent, *[F.max(name).alias(name) for name in value_cols])
    )
    accepted = aggregated.filter("agreed").select(*rows.columns)

    conflicts = aggregated.filter("NOT agreed").select(
        *keys, F.lit("conflicting_rows").alias("reason")
    )
    rejected = (
        join_null_safe(rows, conflicts, keys, "left")
        .withColumn("reason", F.coalesce(reject_reason, "reason"))
        .filter(F.col("reason").isNotNull())
        .distinct()
    )
    return ValidationResult(accepted, rejected)
