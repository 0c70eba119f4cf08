"""Shared DataFrame utilities for the operators: staging, row keys and skew handling."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.sizing import fits_broadcast
from hoopmart.storage.scratch import new_stage_folder, temporary_stages

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A join key is salted when it exceeds both this row count and this fraction of all rows.
# The fraction allows at most 100,000 skewed keys, so they can always be broadcast.
_SALT_ROWS = 128
_SALT_SHARE = 1e-5

# Replication factor for a table of skewed keys that is too large to broadcast.
_LANES = 256


def stage(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` to shared storage, so that the result survives executor loss."""
    return stage_result(rows.sparkSession, lambda: rows)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete any intermediate data it staged."""
    path = new_stage_folder(spark)
    with temporary_stages():
        rows = compute()
        write_table(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> None:
    """Write a new Parquet table with shuffle file cleanup enabled.

    Shuffle files are as large as the corpus, and otherwise remain until the next garbage collection.
    """
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, partitionBy=partition_by, compression="zstd")


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def document_key() -> Column:
    """Build a join key from the id and text hash, which works even with duplicate or null ids."""
    text_hash = F.xxhash64(text_or_empty())
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_hash.alias("text_hash")
    )


def unique_column_name(name: str, *tables: DataFrame) -> str:
    """Prefix ``name`` with underscores until it collides with no column in ``tables``."""
    existing_names = {column.lower() for table in tables for column in table.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


class SkewedKeys:
    """The values of column ``key`` that have more than ``max_rows`` rows and need salting.

    ``max_rows`` defaults to the skew threshold for joins.
    """

    def __init__(self, rows: DataFrame, key: str, max_rows: int | None = None):
        self._key = key
        max_rows = max_rows or max(_SALT_ROWS, rows.count() * _SALT_SHARE)
        key_counts = rows.groupBy(F.xxhash64(key).alias("hash")).count()
        bucket_counts = key_counts.select(
            "hash", F.ceil(F.col("count") / max_rows).alias("parts")
        )
        self._parts = stage(bucket_counts.filter(F.col("parts") > 1))
        self.count = self._parts.count()

    def with_parts(self, rows: DataFrame, name: str) -> DataFrame:
        """Add column ``name`` with the salt bucket count for each row's key (1 if not skewed)."""
        if not self.count:
            return rows.withColumn(name, F.lit(1).cast("bigint"))
        hash_col = unique_column_name("hash", rows)
        salt_col = unique_column_name("lane", rows)
        bucket_counts = self._parts.toDF(hash_col, name)
        join_condition = F.xxhash64(self._key) == F.col(hash_col)
        if fits_broadcast(self.count):
            bucket_counts = F.broadcast(bucket_counts)
        else:
            bucket_counts = bucket_counts.withColumn(
                salt_col, F.explode(F.sequence(F.lit(0), F.lit(_LANES - 1)))
            )
            join_condition &= F.pmod(F.xxhash64(*rows.columns), F.lit(_LANES)) == F.col(
                salt_col
            )
        return (
            rows.join(bucket_counts, join_condition, "left")
            .drop(hash_col, salt_col)
            .fillna({name: 1})
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        salt_by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Join on the key, salting skewed ``rows`` by ``salt_by`` and replicating ``lookup``."""
        salt_col = unique_column_name("salt", rows, lookup)
        row_salt = F.pmod(F.xxhash64(salt_by), F.col(salt_col))
        all_salts = F.explode(F.sequence(F.lit(0), F.col(salt_col) - 1))
        salted = self.with_parts(rows, salt_col).withColumn(salt_col, row_salt)
        replicated = self.with_parts(lookup, salt_col).withColumn(salt_col, all_salts)
        return salted.join(replicated, [self._key, salt_col], how).drop(salt_col)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Join on ``key``, salting skewed values. Stage ``rows`` first, as it is read three times."""
    return SkewedKeys(rows, key).join(rows, lookup, salt_by, how)
