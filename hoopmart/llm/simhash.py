"""Near-duplicate detection using SimHash fingerprints and an anchor-point join on a covering code.

The anchor-point join (Afrati et al., ICDE 2012) replicates a string to every codeword within the
covering radius plus the threshold, so it is compared with each neighbour at that neighbour's
nearest codeword. No 64-bit code has both many codewords and few of them near each string. However,
fingerprints within Hamming distance ``d`` have a half within ``d // 2``, so each half is covered
separately by the perfect Hamming code of length 31 plus one free bit. This gives 2**27 anchors per
half, a covering radius of 1, and at most 34 replicas of a fingerprint for a distance of 3.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    text_udf,
    rebatch_by_key,
)
from hoopmart.llm.frames import (
    SkewedKeys,
    document_key,
    salted_join,
    stage,
    text_or_empty,
    unique_column_name,
)
from hoopmart.operators.components import connected_components

_SHINGLE_SEED = 42
_HALF_BITS = 32
_COVERING_RADIUS = 1

# Fingerprints per anchor before it is split into tiles, and pairs a task compares per batch.
_TILE_ROWS = 1024
_PAIR_BATCH_SIZE = 2**20


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id``, ``key`` and ``is_first`` per document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and a group
    is a connected component. ``component_id`` is the group's smallest id, and ``is_first`` flags
    that document.

    Null, empty and whitespace-only texts have fingerprint 0, so they form one group. Duplicate rows
    are preserved. Null ids sort last, so ``component_id`` is null only if every id in the group is
    null. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = stage(
        documents.select(
            document_key().alias("key"),
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
    )
    edges = link_fingerprints(
        stage(fingerprints.select("fingerprint").distinct()), max_distance
    )
    components = connected_components(edges).toDF("fingerprint", "group")
    grouped = stage(
        salted_join(fingerprints, components, "fingerprint", "key", "left").withColumn(
            "group", F.coalesce("group", "fingerprint")
        )
    )
    nulls_last = F.struct(F.isnull("key.doc_id"), "key")
    representatives = grouped.groupBy("group").agg(
        F.min_by("key", nulls_last).alias("first")
    )
    return salted_join(grouped, representatives, "group", "key").select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "key",
        (F.col("key") == F.col("first")).alias("is_first"),
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row with the smallest id from each group, preserving all columns."""
    key_col = unique_column_name("key", documents)
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    key_counts = groups.groupBy(F.col("key").alias(key_col), "is_first").count()
    duplicate_keys = stage(key_counts.filter("NOT is_first OR count > 1"))
    join_condition = document_key() == F.col(key_col)
    unique_docs = documents.join(
        duplicate_keys.select(key_col), join_condition, "left_anti"
    )
    duplicate_representatives = duplicate_keys.filter("is_first").select(key_col)
    if duplicate_representatives.isEmpty():
        return unique_docs
    exact_duplicates = documents.join(
        duplicate_representatives, join_condition, "left_semi"
    )
    return unique_docs.unionByName(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text as a bigint.

    A bit is set if it is set in more than half of the word shingles' XXH64 hashes. Words are split
    on ASCII whitespace and A-Z are lowercased. A text shorter than a shingle counts as one shingle.
    """

    def kernel(texts: pa.Array) -> pa.Array:
        fingerprints = b"".join(
            _simhash(text, shingle_words) for text in texts.to_pylist()
        )
        return pa.array(np.frombuffer(fingerprints, np.int64))

    return text_udf(kernel, "bigint")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [words[offset:] for offset in range(min(shingle_words, len(words)))]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def link_fingerprints(distinct_fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same components as all pairs within ``max_distance``.

    Each task emits a spanning forest of the pairs it finds, which keeps the edge count linear. Each
    tree is rooted at its smallest fingerprint, so a task retried after executor loss emits the same
    forest. Mixing partial output from two different forests could leave a component disconnected.
    """
    replicas = replicate_to_anchors(distinct_fingerprints, max_distance)
    own_part = F.pmod(F.xxhash64("fingerprint"), "parts")
    other_part = F.col("other")
    tile = F.xxhash64(
        "anchor", F.least(own_part, other_part), F.greatest(own_part, other_part)
    )
    return (
        SkewedKeys(replicas, "anchor", _TILE_ROWS)
        .with_parts(replicas, "parts")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(tile.alias("tile"), "fingerprint", "is_home")
        .repartition("tile")
        .sortWithinPartitions("tile", "fingerprint")
        .mapInArrow(
            partial(_spanning_links, max_distance=max_distance), "a bigint, b bigint"
        )
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``anchor`` within the search radius.

    ``is_home`` flags the nearest anchor for each half of the fingerprint.
    """
    halves = F.array(
        F.col("fingerprint").bitwiseAND(2**_HALF_BITS - 1),
        F.shiftrightunsigned("fingerprint", _HALF_BITS).bitwiseOR(2**_HALF_BITS),
    )
    syndrome_table = F.lit(_build_syndrome_table(_COVERING_RADIUS + max_distance // 2))
    return (
        fingerprints.select("fingerprint", F.explode(halves).alias("half"))
        .select(
            "*",
            F.posexplode(syndrome_table[_syndrome(F.col("half"))]).alias(
                "place", "flips"
            ),
        )
        .select(
            F.col("half").bitwiseXOR(F.col("flips")).alias("anchor"),
            "fingerprint",
            (F.col("place") == 0).alias("is_home"),
        )
    )


def _syndrome(half: Column) -> Column:
    """Compute the Hamming syndrome: the XOR of the set bit positions, which is 0 for codewords."""
    parities = []
    for parity_bit in (1, 2, 4, 8, 16):
        parity_mask = sum(1 << bit for bit in range(_HALF_BITS) if bit & parity_bit)
        parities.append(F.bit_count(half.bitwiseAND(parity_mask)) % 2 * parity_bit)
    return sum(parities)


def _build_syndrome_table(radius: int) -> list[list[int]]:
    """Map each syndrome to its correction masks of up to ``radius`` bits, lowest weight first."""
    table = [[] for _ in range(_HALF_BITS)]
    for weight in range(radius + 1):
        for bits in combinations(range(_HALF_BITS), weight):
            table[reduce(xor, bits, 0)].append(sum(1 << bit for bit in bits))
    return table


def _spanning_links(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each ``is_home`` fingerprint with all in its tile, and yield a spanning forest."""
    for batch in rebatch_by_key(batches, "tile", 16 * _TILE_ROWS):
        fingerprints = batch["fingerprint"].to_numpy()
        bounds = run_offsets(batch["tile"].to_numpy())
        home_idx = np.flatnonzero(batch["is_home"].to_numpy(zero_copy_only=False))
        tile_idx = offsets_to_segment_ids(bounds)[home_idx]
        sizes = np.diff(bounds)[tile_idx]
        roots = np.arange(len(fingerprints))
        for chunk in slice_by_weight(sizes, _PAIR_BATCH_SIZE):
            a = np.repeat(home_idx[chunk], sizes[chunk])
            b = concat_ranges(bounds[tile_idx[chunk]], sizes[chunk])
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )
            roots = _union_roots(roots, a[is_match], b[is_match])
        child_idx = np.flatnonzero(fingerprints != fingerprints[roots])
        yield pa.record_batch(
            {"a": fingerprints[child_idx], "b": fingerprints[roots[child_idx]]}
        )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the union-find trees of each pair in ``a`` and ``b``, and return every node's root."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
