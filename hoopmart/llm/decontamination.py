"""Detect benchmark contamination in training documents by winnowing (Schleimer et al., SIGMOD 2003).

The minimum k-gram hash in each window of words is selected as a fingerprint. Identical windows
select the same one, so joining documents to benchmark items on fingerprint finds every shared
window. Each candidate match is then verified word by word and extended to the matching windows.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    GOLDEN_GAMMA,
    WordBuffer,
    binary_array,
    sliding_argmin,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    text_udf,
)
from hoopmart.llm.frames import document_key, salted_join, stage, unique_column_name

# The bitmap filter has about 2**_BITMAP_EXTRA_BITS bits per benchmark fingerprint, up to 16 MB.
_BITMAP_EXTRA_BITS = 10
_BITMAP_MAX_BITS = 27

# Each entry in `marks` holds a fingerprint and its `context`: the words of all windows containing
# the k-gram. `lead` is the number of context words before the k-gram, and `first_word` is the word
# index at which the context starts in its text.
_SCAN_SCHEMA = (
    "n_words bigint, "
    "marks array<struct<fingerprint: bigint, first_word: bigint, lead: bigint, context: binary>>"
)


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Return one row per document, listing the words covered by a matching benchmark window.

    ``benchmark`` has ``item_id`` and ``text``. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. The result has ``doc_id``, ``key``, ``n_words``,
    ``hit_words`` (positions), ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated``, which
    is true when at least one word and at least ``min_percent`` percent of the words match.

    Null and empty texts have no words. Duplicate items count once; an item with a null id can match
    but is omitted from ``item_ids``. Duplicate documents and null ids are preserved. Other columns
    are ignored. An empty benchmark matches nothing, and empty ``documents`` gives an empty result.
    """
    item_fingerprints = stage(_fingerprint_benchmark(benchmark, window_words))
    sizes = [
        row.window for row in item_fingerprints.select("window").distinct().collect()
    ]
    kernel = partial(
        _scan,
        window_words=window_words,
        sizes=sizes,
        sieve=_build_bitmap_filter(item_fingerprints),
    )
    scan = text_udf(kernel, _SCAN_SCHEMA)(F.col("text")).alias("scan")
    scanned = stage(
        documents.select(document_key().alias("key"), scan).select("key", "scan.*")
    )

    doc_fingerprints = scanned.select("key", F.inline("marks"))
    candidates = salted_join(
        doc_fingerprints,
        item_fingerprints,
        "fingerprint",
        F.struct("key", "first_word"),
    )
    word_positions = F.transform(
        F.collect_set("run"), lambda run: F.sequence(run["first"], run["last"])
    )
    hits = (
        _extend_matches(candidates)
        .groupBy("key")
        .agg(
            F.sort_array(F.array_distinct(F.flatten(word_positions))).alias(
                "hit_words"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    hit_words = F.coalesce("hit_words", F.array())
    n_hit = F.size(hit_words).cast("bigint")
    return scanned.join(hits, "key", "left").select(
        "key.doc_id",
        "key",
        "n_words",
        hit_words.alias("hit_words"),
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Filter out contaminated documents, preserving all columns."""
    key_col = unique_column_name("key", documents)
    metrics = measure_contamination(documents, benchmark, window_words, min_percent)
    contaminated = stage(
        metrics.filter("contaminated").select(F.col("key").alias(key_col))
    )
    return documents.join(contaminated, document_key() == F.col(key_col), "left_anti")


def _fingerprint_benchmark(benchmark: DataFrame, window_words: int) -> DataFrame:
    scan_udf = text_udf(partial(_scan_items, window_words=window_words), _SCAN_SCHEMA)
    window_size = (
        F.least("scan.n_words", F.lit(window_words)).cast("int").alias("window")
    )
    return (
        benchmark.select(
            F.col("item_id").cast("string"), scan_udf(F.col("text")).alias("scan")
        )
        .select("item_id", window_size, F.inline("scan.marks"))
        .drop("first_word")
        .withColumnsRenamed({"lead": "item_lead", "context": "item_context"})
        .distinct()
    )


def _build_bitmap_filter(item_fingerprints: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap indexed by the leading bits of the benchmark fingerprints.

    It has no false negatives, and drops nearly all non-matching fingerprints before the join.
    """
    bits = min(
        item_fingerprints.count().bit_length() + _BITMAP_EXTRA_BITS, _BITMAP_MAX_BITS
    )
    blocks = (
        item_fingerprints.select(
            F.shiftrightunsigned("fingerprint", 64 - bits).alias("slot")
        )
        .groupBy(F.shiftright("slot", 6).alias("cell"))
        .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("flags"))
        .toArrow()
    )
    bitmap = np.zeros(2**bits // 64, np.int64)
    bitmap[blocks["cell"].to_numpy()] = blocks["flags"].to_numpy()
    return item_fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _might_contain(sieve: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    bits = (64 * len(sieve) - 1).bit_length()
    slots = (fingerprints >> (64 - bits)).view(np.int64)
    return (sieve[slots >> 6] >> (slots & 63)) & 1 == 1


def _extend_matches(candidates: DataFrame) -> DataFrame:
    """Verify each candidate and extend it to the ``run`` of document words in matching windows."""

    def split_words(context_col: str) -> Column:
        return F.split(F.col(context_col).cast("string"), " +")

    doc_words, item_words, size, shift = map(F.col, ("own", "item", "window", "shift"))
    valid_starts = F.filter(
        F.sequence(F.lit(0), F.size(item_words) - size), lambda pos: pos + shift >= 0
    )
    matching_starts = F.filter(
        valid_starts,
        lambda pos: F.slice(item_words, pos + 1, size)
        == F.slice(doc_words, pos + shift + 1, size),
    )
    doc_offset = F.col("first_word") + shift
    first = doc_offset + F.array_min("starts")
    last = doc_offset + F.array_max("starts") + size - 1
    return (
        candidates.withColumns(
            {
                "own": split_words("context"),
                "item": split_words("item_context"),
                "shift": (F.col("lead") - F.col("item_lead")).cast("int"),
            }
        )
        .withColumn("starts", matching_starts)
        .filter(F.size("starts") > 0)
        .select(
            "key",
            "item_id",
            F.struct(first.alias("first"), last.alias("last")).alias("run"),
        )
    )


def _scan_items(texts: pa.Array, window_words: int) -> pa.Array:
    """Fingerprint each benchmark item at its own window size."""
    words = WordBuffer(texts)
    window_sizes = np.minimum(np.diff(words.offsets), window_words)
    batches = []
    for size, k, positions, fingerprints in winnow(
        words, np.unique(window_sizes[window_sizes > 0]), window_words
    ):
        mask = window_sizes[_word_to_text_index(words, positions)] == size
        batches.append(
            _build_fingerprint_batch(
                words, size, k, positions[mask], fingerprints[mask]
            )
        )
    return _group_fingerprints_by_text(words, batches)


def _scan(
    texts: pa.Array, window_words: int, sizes: Sequence[int], sieve: Broadcast
) -> pa.Array:
    """Fingerprint each document at every benchmark window size and apply the bitmap filter."""
    words = WordBuffer(texts)
    batches = []
    for size, k, positions, fingerprints in winnow(words, sizes, window_words):
        mask = _might_contain(sieve.value, fingerprints)
        batches.append(
            _build_fingerprint_batch(
                words, size, k, positions[mask], fingerprints[mask]
            )
        )
    return _group_fingerprints_by_text(words, batches)


def winnow(
    words: WordBuffer, sizes: Sequence[int], window_words: int
) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Yield ``(size, k, start positions, hashes)`` of the k-grams selected at each window size.

    A full window selects one k-gram of half its length. A shorter window is treated as a single
    k-gram, because half of it would match common phrases.
    """
    word_hashes = words.hashes()
    for size in map(int, sizes):
        k = (size + 1) // 2 if size == window_words else size
        kgram_hashes = word_hashes
        for offset in range(1, k):
            kgram_hashes = kgram_hashes[:-1] * GOLDEN_GAMMA + word_hashes[offset:]
        kgram_hashes = mix64(kgram_hashes)
        window_starts = concat_ranges(
            words.offsets[:-1], np.maximum(np.diff(words.offsets) - size + 1, 0)
        )
        positions = sliding_argmin(kgram_hashes, size - k + 1)[window_starts]
        positions = positions[run_offsets(positions)[:-1]]
        yield size, k, positions, kgram_hashes[positions]


def _word_to_text_index(words: WordBuffer, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(words.offsets, positions, side="right") - 1


def _build_fingerprint_batch(
    words: WordBuffer,
    size: int,
    k: int,
    positions: np.ndarray,
    fingerprints: np.ndarray,
) -> pa.RecordBatch:
    text_indices = _word_to_text_index(words, positions)
    first = np.maximum(positions + k - size, words.offsets[text_indices])
    last = np.minimum(positions + size, words.offsets[text_indices + 1]) - 1
    lengths = words.ends[last] - words.starts[first]
    context = words.data[concat_ranges(words.starts[first], lengths)]
    return pa.record_batch(
        {
            "text": text_indices,
            "fingerprint": fingerprints.view(np.int64),
            "first_word": first - words.offsets[text_indices],
            "lead": positions - first,
            "context": binary_array(context, lengths_to_offsets(lengths)),
        }
    )


def _group_fingerprints_by_text(
    words: WordBuffer, batches: list[pa.RecordBatch]
) -> pa.Array:
    empty = np.zeros(0, np.int64)
    sorted_batch = pa.concat_batches(
        batches or [_build_fingerprint_batch(words, 1, 1, empty, empty)]
    ).sort_by("text")
    offsets = np.searchsorted(
        sorted_batch["text"].to_numpy(), np.arange(len(words.offsets))
    )
    fingerprints_by_text = pa.ListArray.from_arrays(
        offsets, sorted_batch.drop_columns("text").to_struct_array()
    )
    return pa.StructArray.from_arrays(
        [np.diff(words.offsets), fingerprints_by_text], ["n_words", "marks"]
    )
