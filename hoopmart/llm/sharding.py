"""Deterministic shuffling into equal-sized shards, with a computable position for every row.

Rows are numbered in a fixed order. A Feistel network permutes the integers below the next power of
two, and cycle walking (reapplying it until the value is in range) restricts that to the row numbers
(Black and Rogaway, "Ciphers with arbitrary finite domains", 2002). Uses only Spark built-ins.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.frames import stage, unique_column_name, write_table

_FEISTEL_ROUNDS = 8

# Each step lands in range with probability above 1/2, so this limit is never reached in practice.
_MAX_CYCLE_WALK_STEPS = 128

# monotonically_increasing_id stores the row index in this many low bits and the partition id above.
_ROW_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add each row's ``row_number`` in the given order, its ``shard`` and its ``slot`` within it.

    Shard sizes differ by at most one row, and slots are consecutive from 0. The result depends only
    on the rows, ``num_shards`` and ``seed``, not on the partitioning.

    Nulls sort first. Ties, including duplicate rows, are ordered arbitrarily, so ``order_by``
    should have enough columns to distinguish different rows. Other columns pass through unchanged,
    and existing columns with the three output names are replaced. Empty input produces empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    numbered, total = _add_row_numbers(df, order_by)
    position = F.col("slot")
    return numbered.withColumn(
        "slot", permute(F.col("row_number"), total, seed)
    ).withColumns(
        {
            "shard": (position % num_shards).cast("int"),
            "slot": F.call_function("div", position, F.lit(num_shards)),
        }
    )


def row_number_at(
    shard: Column, slot: Column, num_shards: int, total: int, seed: int = 0
) -> Column:
    """Return the row number ``assign_shards`` maps to a shard and slot, without reading data."""
    return permute(slot * num_shards + shard, total, seed, inverse=True)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new directory per shard. Reading its files in name order gives rows in slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_table(sorted_df, path, partition_by=["shard"])


def permute(index: Column, total: int, seed: int = 0, inverse: bool = False) -> Column:
    """Apply a seeded permutation of the integers in ``[0, total)`` to ``index``."""
    bits = max(2, (total - 1).bit_length())
    low_mask = 2 ** (bits // 2) - 1
    half_masks = F.lit([low_mask, 2**bits - 1 - low_mask]).cast("array<bigint>")
    rounds = sorted(range(_FEISTEL_ROUNDS), reverse=inverse)

    def apply_feistel_round(value: Column, round_idx: Column) -> Column:
        round_hash = F.xxhash64(
            F.lit(seed), round_idx, value.bitwiseAND(half_masks[round_idx % 2])
        )
        return value.bitwiseXOR(round_hash.bitwiseAND(half_masks[1 - round_idx % 2]))

    def cycle_walk(value: Column, step: Column) -> Column:
        should_permute = (step == 0) | (value >= total)
        return F.when(
            should_permute, F.aggregate(F.lit(rounds), value, apply_feistel_round)
        ).otherwise(value)

    def check_in_range(value: Column) -> Column:
        return F.when(value < total, value).otherwise(
            F.raise_error("A cycle walk did not end")
        )

    steps = F.sequence(F.lit(0), F.lit(_MAX_CYCLE_WALK_STEPS))
    return F.aggregate(steps, index.cast("bigint"), cycle_walk, check_in_range)


def _add_row_numbers(df: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``row_number``, and the total row count.

    Collects one count per partition to the driver.
    """
    temp_col = unique_column_name("local", df)
    # Break ties by input partition id so that a skewed key is still split across partitions.
    range_partitioned = stage(
        df.withColumn(temp_col, F.spark_partition_id())
        .repartitionByRange(*order_by, temp_col)
        .sortWithinPartitions(*order_by)
        .withColumn(temp_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(temp_col, _ROW_BITS).cast("int")
    partition_sizes = dict(range_partitioned.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0) + 1):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    partition_offset = F.from_json(F.lit(str(offsets)), "array<bigint>")[partition_id]
    row_number = partition_offset + F.col(temp_col).bitwiseAND(2**_ROW_BITS - 1)
    return (
        range_partitioned.withColumn("row_number", row_number).drop(temp_col),
        offsets[-1],
    )
