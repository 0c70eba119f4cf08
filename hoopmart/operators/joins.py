"""Skew-resistant joins that keep partitions balanced when a join key is hot."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.operators.sizing import (
    fits_broadcast,
    has_large_input,
    estimate_join_partitions,
    shuffle_hash_if_large,
    estimate_num_partitions,
)
from hoopmart.session import FORCE_SKEW_SPLIT
from hoopmart.storage.scratch import stage

# Size of the key bitmap, in 64-bit words. It is broadcast with one row per word.
_BITMAP_WORDS = 1 << 19

# Enough hash buckets per join task that only a hot key makes a bucket oversized.
_BUCKETS_PER_TASK = 64


def join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality.

    Use this before or after an aggregation on the same keys. A plain join would share that
    aggregation's partitioning, and adaptive query execution (AQE) only splits skewed partitions
    when a join's shuffles are not shared. A null-safe join is partitioned differently, so it always
    gets its own shuffles.
    """
    renamed = {key: f"_other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(other_key)) for key, other_key in renamed.items()
    ]
    return rows.join(other.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def join_before_grouping(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join, sharing partitioning with a following aggregation if skew splitting is forced."""
    if rows.sparkSession.conf.get(FORCE_SKEW_SPLIT).lower() == "true":
        return rows.join(other, list(keys))
    return join_null_safe(rows, other.dropna(subset=list(keys)), keys)


def join_with_bounded_partitions(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    bucket_rows: int = 1_000_000,
) -> DataFrame:
    """Inner join with a partition count that scales with input size, as hash tables cannot spill.

    Spark only splits skewed partitions in shuffles that it sizes itself. So when the configured
    partition count is too low, ``rows`` is first counted per key hash bucket, and buckets larger
    than ``bucket_rows`` are left for Spark to partition. Both inputs are then read more than once.
    """
    num_partitions = estimate_join_partitions(rows, lookup)
    if not num_partitions:
        return rows.join(shuffle_hash_if_large(lookup), list(keys))
    bucket = F.pmod(
        F.xxhash64(*[F.col(key).try_cast(rows.schema[key].dataType) for key in keys]),
        F.lit(num_partitions * _BUCKETS_PER_TASK),
    )
    counts = rows.groupBy(bucket.alias("_bucket")).count()
    hot_buckets = F.broadcast(
        counts.filter(F.col("count") > bucket_rows).select("_bucket")
    )
    is_hot = bucket == F.col("_bucket")
    hot_rows, hot_lookup = (
        df.join(hot_buckets, is_hot, "left_semi") for df in (rows, lookup)
    )
    unskewed_rows, unskewed_lookup = (
        df.join(hot_buckets, is_hot, "left_anti").repartition(num_partitions, *keys)
        for df in (rows, lookup)
    )
    hot_joined = hot_rows.join(hot_lookup.hint("shuffle_hash"), list(keys))
    return unskewed_rows.join(unskewed_lookup.hint("shuffle_hash"), list(keys)).union(
        hot_joined
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean ``flag`` marking rows whose keys exist in ``other``. Null keys never match."""
    other_keys = other.select(*keys).dropna().distinct().withColumn(flag, F.lit(True))
    return join_null_safe(rows, other_keys, keys, "left").withColumn(
        flag, F.col(flag).isNotNull()
    )


def anti_join_null_safe(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose ``keys`` are not in ``other``, using null-safe equality.

    A large ``other`` is first hashed into a fixed-size bitmap. Rows whose bit is unset skip the
    shuffle, and only possible matches go through the anti join. Both inputs are then read twice.
    """
    if not has_large_input(other):
        return join_null_safe(rows, other, keys, "left_anti")
    key_hash = F.xxhash64(*[F.col(key).cast(rows.schema[key].dataType) for key in keys])
    word = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    joined = rows.join(F.broadcast(bitmap), word == F.col("_word"), "left")
    is_unset = F.zeroifnull("_bits").bitwiseAND(bit) == 0
    unmatched, candidates = (
        joined.filter(cond).select(*rows.columns) for cond in (is_unset, ~is_unset)
    )
    return unmatched.unionByName(join_null_safe(candidates, other, keys, "left_anti"))


class HotKeys:
    """Salt counts for the keys in ``rows`` that have more than ``max_rows`` rows."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], max_rows: int):
        self.keys = keys
        salt_counts = rows.groupBy(*keys).agg(
            F.ceil(F.count("*") / max_rows).alias("pieces")
        )
        self._hot = stage(salt_counts.filter(F.col("pieces") > 1))

    def with_pieces(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a ``name`` column with the salt count for each row's key: 1 unless the key is hot."""
        salt_counts = self._hot.withColumnRenamed("pieces", name)
        return join_null_safe(rows, salt_counts, self.keys, "left").fillna({name: 1})


@contextmanager
def repeated_join(
    rows: DataFrame, keys: Sequence[str], key_count: int, task_rows: int = 1_000_000
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins ``rows`` to successive vectors without reshuffling ``rows``.

    A vector has one row for each of ``key_count`` non-null keys. If that is too many to broadcast,
    ``rows`` is partitioned once, with hot keys salted, and only the vectors are shuffled. Spark
    recomputes a lost executor's partitions from ``rows``, so stage or checkpoint it first.
    """
    if fits_broadcast(key_count):
        yield lambda vector: rows.join(F.broadcast(vector), list(keys))
        return

    hot_keys = HotKeys(rows, keys, task_rows)
    salted_keys = [*keys, "salt"]
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salt") - 1))
    partitioned = (
        hot_keys.with_pieces(rows, "salt")
        .withColumn("salt", F.pmod(F.xxhash64(*rows.columns), "salt"))
        .repartition(
            int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            *salted_keys,
        )
        .sortWithinPartitions(*salted_keys)
        .persist()
    )

    def join_vector(vector: DataFrame) -> DataFrame:
        salted_vector = hot_keys.with_pieces(vector, "salt").withColumn(
            "salt", all_salts
        )
        return partitioned.join(salted_vector.hint("merge"), salted_keys).drop("salt")

    try:
        yield join_vector
    finally:
        partitioned.unpersist()


@contextmanager
def repeated_block_joins(
    rows: DataFrame,
    block: str,
    key_counts: Mapping[tuple[str, ...], int],
    block_rows: int = 50_000,
) -> Iterator[list[Callable[[DataFrame], DataFrame]]]:
    """Yield a ``repeated_join`` function per key set, all sharing one partitioning of ``rows``.

    A vector has its keys and a ``value``. If any is too large to broadcast, rows with the same
    non-null ``block``, such as a team, are co-located and receive their values as one array. Sums
    over the joined rows then shuffle only one row per block and key. Blocks with more than
    ``block_rows`` rows are salted by the first key set.
    """
    with ExitStack() as stack:
        if all(map(fits_broadcast, key_counts.values())):
            yield [
                stack.enter_context(repeated_join(rows, *args))
                for args in key_counts.items()
            ]
            return

        salted_keys = [block, "piece"]
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_partitions = estimate_num_partitions(rows) or shuffle_partitions
        index_cols = {keys: f"slot_{i}" for i, keys in enumerate(key_counts)}
        window = Window.partitionBy(*salted_keys)
        partitioned = (
            HotKeys(rows, [block], block_rows)
            .with_pieces(rows, "piece")
            .withColumn("piece", F.pmod(F.xxhash64(*next(iter(key_counts))), "piece"))
            .repartition(num_partitions, *salted_keys)
            .withColumns(
                {
                    index_cols[cols]: F.dense_rank().over(window.orderBy(*cols))
                    for cols in index_cols
                }
            )
            .persist()
        )
        stack.callback(partitioned.unpersist)

        def join_vector(
            route: Callable[..., DataFrame], index_col: str, vector: DataFrame
        ) -> DataFrame:
            ordered_values = F.sort_array(F.collect_list(F.struct(index_col, "value")))[
                "value"
            ]
            routed = route(vector).repartition(num_partitions, *salted_keys)
            values = (
                routed.groupBy(*salted_keys)
                .agg(ordered_values.alias("values"))
                .hint("merge")
            )
            value = F.element_at("values", F.col(index_col)).alias("value")
            return partitioned.join(values, salted_keys).select(*rows.columns, value)

        joins = []
        for keys, index_col in index_cols.items():
            required_keys = partitioned.select(
                *salted_keys, index_col, *keys
            ).distinct()
            route = stack.enter_context(
                repeated_join(required_keys, keys, key_counts[keys])
            )
            joins.append(partial(join_vector, route, index_col))
        yield joins
