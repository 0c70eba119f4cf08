"""Exact top-k search by integer inner product, using a bit-sliced index per block of vectors."""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hoopmart.llm.bit_slices import BitSlicedIndex, to_bitmaps
from hoopmart.llm.frames import stage

# Target number of vector components per task, for indexed vectors and queries respectively.
_BLOCK_VALUES = 2**19
_QUERY_BLOCK_VALUES = 2**18

# Minimum vector width used for block sizing, which also limits the number of rows per block.
_MIN_WIDTH = 32

_QUERY_BATCH_SIZE = 16

_BIGINT = np.iinfo(np.int64)


def top_k_search(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``embedding``. A component x is quantised to
    ``floor(scale * x)``, the score is the inner product, and ties go to the smaller id. A query
    never matches its own id. Every query block is searched against every vector block, and only the
    top ``k`` matches per query from each pair of blocks are shuffled.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are
    deduplicated by id, keeping the greatest vector. Shorter vectors are zero-padded. Components and
    scores are clamped to the bigint range. Other columns are ignored. If either input is empty, the
    result is empty.
    """
    quantised_vectors = stage(_quantise_vectors(vectors, scale))
    quantised_queries = stage(_quantise_vectors(queries, scale))
    (num_vectors, width), (num_queries, query_width) = map(
        _count_and_width, (quantised_vectors, quantised_queries)
    )
    width = max(width or 0, query_width or 0, 1)
    num_blocks = ceil(num_vectors * max(width, _MIN_WIDTH) / _BLOCK_VALUES) or 1
    num_query_blocks = (
        ceil(num_queries * max(width, _MIN_WIDTH) / _QUERY_BLOCK_VALUES) or 1
    )

    def search(block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(block, query_block, width, k)

    vector_tiles = quantised_vectors.withColumns(
        {
            "block": _assign_block_id(num_blocks),
            "query_block": _explode_block_ids(num_query_blocks),
        }
    )
    query_tiles = quantised_queries.withColumns(
        {
            "block": _explode_block_ids(num_blocks),
            "query_block": _assign_block_id(num_query_blocks),
        }
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        vector_tiles.groupBy("block", "query_block")
        .cogroup(query_tiles.groupBy("block", "query_block"))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _quantise_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    components = F.col("embedding").cast("array<double>")
    is_finite = F.forall(components, lambda x: F.abs(x) < float("inf"))
    return (
        vectors.filter(F.isnotnull("vec_id") & is_finite)
        .groupBy(F.col("vec_id").cast("bigint").alias("id"))
        .agg(
            F.max(F.transform(components, lambda x: F.floor(x * scale))).alias("values")
        )
    )


def _count_and_width(vectors: DataFrame) -> tuple[int, int | None]:
    return vectors.select(F.count("*"), F.max(F.size("values"))).first()


def _assign_block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))


def _search_block(
    block: pa.Table, query_block: pa.Table, width: int, k: int
) -> pa.Table:
    ids, vectors = _as_matrix(block.sort_by("id"), width)
    query_ids, query_vectors = _as_matrix(query_block, width)
    results = [np.zeros((3, 0), np.int64)]
    if len(ids):
        index = BitSlicedIndex(vectors)
        for offset in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            batch = slice(offset, offset + _QUERY_BATCH_SIZE)
            candidates = to_bitmaps(ids != query_ids[batch, None])
            query_idx, row_idx = index.top_rows(query_vectors[batch], candidates, k)
            scores = _exact_scores(query_vectors[batch][query_idx], vectors[row_idx])
            results.append(
                np.array([query_ids[batch][query_idx], ids[row_idx], scores])
            )
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def _as_matrix(vectors: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    values = vectors["values"].combine_chunks()
    matrix = np.zeros((len(values), width), np.int64)
    matrix[np.arange(width) < values.value_lengths().to_numpy()[:, None]] = (
        values.flatten()
    )
    return vectors["id"].to_numpy(), matrix


def _exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute row-wise inner products, using arbitrary precision if int64 could overflow."""
    if np.abs(a * b.astype(float)).sum(axis=1).max(initial=0) < 2**62:
        return (a * b).sum(axis=1)
    scores = (a.astype(object) * b.astype(object)).sum(axis=1)
    return scores.clip(_BIGINT.min, _BIGINT.max).astype(np.int64)
