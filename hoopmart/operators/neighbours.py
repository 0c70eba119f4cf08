"""Exact nearest-neighbour search in low dimensions, without an all-pairs comparison.

Each point first gets a search radius guaranteed to contain enough neighbours, based on adjacent
points on a Z-order curve. It is then joined to the grid cells within that radius, using a cell size
matched to the radius. This keeps the candidate set small in both dense and sparse regions.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.operators.joins import HotKeys
from hoopmart.storage.scratch import checkpoint

# Grid cells are 2**level wide. The coarsest level covers any standardised point.
_FINEST_LEVEL = -30
_COARSEST_LEVEL = 60

# Cells with more points are salted. The coarse cells used for outliers can hold most of the data.
_CELL_POINTS = 10_000

# Approximate number of rows sorted per task in the cell join, regardless of input size.
_TASK_ROWS = 1_000_000


def nearest_neighbours(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], k: int, group_key: str
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours among points with a different ``group_key``.

    Returns the keys, a 1-based rank as ``place``, the neighbour's keys as ``other_<key>`` and the
    Euclidean ``distance``. Use at most five axes, all standardised. ``points`` is read twice.
    """
    points = points.select(*keys, *axes)
    level = F.greatest(F.ceil(F.log2("radius")), F.lit(_FINEST_LEVEL))
    queries = checkpoint(
        _with_search_radius(points, axes, k, group_key).withColumn("level", level)
    )
    counts_by_level = dict(queries.groupBy("level").count().collect())
    levels = list(counts_by_level)
    candidates = (
        checkpoint(_limit_duplicate_points(points, keys, axes, k, group_key))
        .toDF(*[f"other_{name}" for name in points.columns])
        .withColumn("level", F.explode(F.lit(levels).cast("array<bigint>")))
    )

    width = F.pow(2.0, "level")
    radius = F.col("radius") * (1 + 1e-9)
    for axis in axes:
        first, last = (
            F.floor((F.col(axis) + offset) / width) for offset in (-radius, radius)
        )
        queries = queries.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
        candidates = candidates.withColumn(
            f"cell_{axis}", F.floor(F.col(f"other_{axis}") / width)
        )

    cell_keys = ["level", *[f"cell_{axis}" for axis in axes]]
    other_keys = [f"other_{key}" for key in keys]
    hot_cells = HotKeys(candidates, cell_keys, _CELL_POINTS)
    salt = F.pmod(F.xxhash64(*other_keys), "salt")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salt") - 1))
    candidates = hot_cells.with_pieces(candidates, "salt").withColumn("salt", salt)
    queries = hot_cells.with_pieces(queries, "salt").withColumn("salt", all_salts)

    # Each point is a candidate once per level, and queries up to three cells along each axis.
    num_partitions = (
        sum(counts_by_level.values()) * (len(levels) + 3 ** len(axes)) // _TASK_ROWS
    )
    if num_partitions > points.sparkSession.sparkContext.defaultParallelism:
        queries, candidates = (
            df.repartition(num_partitions, *cell_keys, "salt")
            for df in (queries, candidates)
        )

    deltas = [F.col(axis) - F.col(f"other_{axis}") for axis in axes]
    distance_window = Window.partitionBy(*keys).orderBy("distance", *other_keys)
    return (
        queries.join(candidates, [*cell_keys, "salt"])
        .filter(F.col(group_key) != F.col(f"other_{group_key}"))
        .withColumn("distance", F.sqrt(sum(delta * delta for delta in deltas)))
        .filter(F.col("distance") <= radius)
        .withColumn("place", F.row_number().over(distance_window))
        .filter(F.col("place") <= k)
        .select(*keys, F.col("place").cast("bigint"), *other_keys, "distance")
    )


def _with_search_radius(
    points: DataFrame, axes: Sequence[str], k: int, group_key: str
) -> DataFrame:
    """Add ``radius``, the distance to the ``k``-th nearest of a point's Z-order neighbours."""
    offsets = range(1, 6 * k + 1)
    max_radius = 2.0**_COARSEST_LEVEL

    def add_radius(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        overlap = []
        for batch in batches:
            combined = pa.concat_batches([*overlap, batch])
            overlap = [combined[-len(offsets) :]]
            coords = np.column_stack([combined[axis].to_numpy() for axis in axes])
            groups = combined[group_key].to_numpy(zero_copy_only=False)
            distances = np.full((len(coords), 2 * len(offsets)), max_radius)
            for offset in offsets:
                pair_distances = np.linalg.norm(
                    coords[offset:] - coords[:-offset], axis=1
                )
                pair_distances[groups[offset:] == groups[:-offset]] = max_radius
                distances[offset:, offset - 1] = distances[:-offset, -offset] = (
                    pair_distances
                )
            radii = np.sort(distances[-len(batch) :])[:, k - 1]
            yield batch.append_column("radius", pa.array(radii))

    sort_cols = [_z_order([F.col(axis) for axis in axes]), *axes, group_key]
    return (
        points.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(add_radius, f"{points.schema.toNullable().toDDL()}, radius double")
    )


def _z_order(coordinates: Sequence[Column]) -> Column:
    """Interleave the coordinates' bits. Parsing binary digits in base 2**n spaces them n apart."""
    dimensions = len(coordinates)
    max_cell = 2 ** (60 // dimensions) - 1
    cells = [
        F.floor((F.atan(value) / F.pi() + 0.5) * max_cell) for value in coordinates
    ]
    spread_bits = [
        F.conv(F.bin(cell), 2**dimensions, 10).cast("bigint") for cell in cells
    ]
    return sum(F.shiftleft(bits, shift) for shift, bits in enumerate(spread_bits))


def _limit_duplicate_points(
    points: DataFrame, keys: Sequence[str], axes: Sequence[str], k: int, group_key: str
) -> DataFrame:
    """Cap points with identical coordinates, keeping enough for any query to find ``k`` of them."""
    for partition_cols, limit in (([*axes, group_key], k), (axes, 2 * k)):
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*keys)
        )
        points = (
            points.withColumn("copy", row_number)
            .filter(F.col("copy") <= limit)
            .drop("copy")
        )
    return points
