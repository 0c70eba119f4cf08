"""Generate pairs of co-occurring members for pairwise aggregations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.operators.joins import HotKeys
from hoopmart.operators.sizing import estimate_num_partitions


def generate_member_pairs(
    rows: DataFrame,
    group_keys: Sequence[str],
    event_keys: Sequence[str],
    member_col: str,
    *,
    task_rows: int = 100_000,
    block_rows: int = 256,
) -> DataFrame:
    """Return one row per pair of members in the same group and event, such as a team in a game.

    Their other columns are in the structs ``a`` (the lower ``member_col``) and ``b``. Aggregate the
    result immediately: a group's events share a partition, so recurring pairs are aggregated
    map-side and little more than the final rows is shuffled.

    There is no size limit. Groups larger than ``task_rows`` are salted by event. Events larger than
    ``block_rows`` are hashed into blocks, and each pair of blocks is processed as a separate tile.
    ``rows`` must have one row per event and member, and is read three times.
    """
    keys = [*group_keys, *event_keys]
    with_counts = HotKeys(rows, group_keys, task_rows).with_pieces(rows, "salts")
    with_counts = HotKeys(rows, keys, block_rows).with_pieces(with_counts, "blocks")
    tiled = with_counts.withColumns(
        {
            "salt": F.pmod(F.xxhash64(*event_keys), "salts"),
            "block": F.pmod(F.xxhash64(member_col), "blocks"),
            "met": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    ).withColumns({"low": F.least("block", "met"), "high": F.greatest("block", "met")})

    tile_keys = ["salt", "low", "high"]
    member_struct = F.struct(
        *[name for name in rows.columns if name not in keys], "block"
    )
    belongs_to_tile = (F.col("low") == F.col("high")) | (
        F.col("a.block") != F.col("b.block")
    )
    num_partitions = estimate_num_partitions(rows)
    partition_cols = [*group_keys, *tile_keys]
    partitioned = (
        tiled.repartition(num_partitions, *partition_cols)
        if num_partitions
        else tiled.repartition(*partition_cols)
    )
    return (
        partitioned.groupBy(*keys, *tile_keys)
        .agg(F.collect_list(member_struct).alias("members"))
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .filter(belongs_to_tile & (F.col("a")[member_col] < F.col("b")[member_col]))
        .select(*keys, "a", "b")
    )
