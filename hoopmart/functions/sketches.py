"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def sketch_input(value: Column) -> Column:
    """Hash non-null values of any type, since sketches support few types and skip empty strings."""
    return F.when(value.isNotNull(), F.xxhash64(value))


def distinct_sketch(hashes: Column | str) -> Column:
    """Aggregate a ``sketch_input`` column into a HyperLogLog sketch.

    Select the input beforehand, since Spark does not compile expressions inside this aggregate.
    """
    return F.hll_sketch_agg(hashes, _HLL_LG_CONFIG_K)
