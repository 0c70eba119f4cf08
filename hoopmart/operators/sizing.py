"""Size estimates for choosing broadcast joins and partition counts."""

from collections.abc import Sequence
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.storage.folders import size_in_bytes

# With a few numeric columns, this many rows produce a hash table of tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Compressed files of this size hold a few hundred thousand rows.
MAX_BROADCAST_FILE_BYTES = 4 << 20

# Rows sorted or hashed in memory take roughly 30 times their size in Parquet.
TASK_FILE_BYTES = 8 << 20

# A join hashes only the lookup side and streams the other, so each task can take more input.
JOIN_FILE_BYTES = 32 << 20

# With a few numeric columns, this many rows take tens of megabytes to sort in memory.
TASK_ROWS = 500_000

_MAX_SAMPLED_FILES = 64


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow numeric table of ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if the table fits. For checkpoints, whose size Spark cannot estimate."""
    return F.broadcast(rows) if fits_broadcast(row_count) else rows


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the input files of ``rows`` without running a Spark job."""
    files = sorted(rows.inputFiles())
    sampled_files = files[:: len(files) // _MAX_SAMPLED_FILES + 1]
    sampled_bytes = sum(
        size_in_bytes(rows.sparkSession, unquote(path)) for path in sampled_files
    )
    return sampled_bytes * len(files) // max(len(sampled_files), 1)


def has_large_input(rows: DataFrame) -> bool:
    """Return whether the input files of ``rows`` exceed the broadcast size threshold."""
    return estimate_input_bytes(rows) > MAX_BROADCAST_FILE_BYTES


def shuffle_hash_if_large(lookup: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a large ``lookup``, so each task hashes only its partition.

    Spark underestimates the size of a few columns from a wide, compressed table, and would
    broadcast millions of rows. Skewed partitions on the other side of the join are still split.
    """
    return lookup.hint("shuffle_hash") if has_large_input(lookup) else lookup


def estimate_num_partitions(
    rows: DataFrame, row_count: int | None = None
) -> int | None:
    """Estimate the partition count for ``rows``, or ``None`` if default parallelism is enough.

    A checkpoint has no input files to measure, so pass ``row_count`` for narrow checkpointed rows.
    """
    num_partitions = ceil(
        estimate_input_bytes(rows) / TASK_FILE_BYTES
        if row_count is None
        else row_count / TASK_ROWS
    )
    return (
        num_partitions
        if num_partitions > rows.sparkSession.sparkContext.defaultParallelism
        else None
    )


def estimate_join_partitions(rows: DataFrame, lookup: DataFrame) -> int | None:
    """Estimate the partition count to join a large ``lookup``, or ``None`` to leave it to Spark."""
    if rows.isStreaming or not has_large_input(lookup):
        return None
    num_partitions = ceil(
        (estimate_input_bytes(rows) + estimate_input_bytes(lookup)) / JOIN_FILE_BYTES
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return num_partitions if num_partitions > shuffle_partitions else None


def repartition_by_size(
    rows: DataFrame, keys: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` for an aggregation or window, scaling partitions with input size."""
    num_partitions = estimate_num_partitions(rows, row_count)
    return rows.repartition(num_partitions, *keys) if num_partitions else rows
