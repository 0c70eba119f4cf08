"""Exact substring deduplication of a corpus using a distributed suffix array.

A window is the first ``min_bytes`` of a suffix. It is a duplicate if and only if it equals an
adjacent entry in the suffix array. That array does not fit on one machine, so suffixes are bucketed
by their window's anchor (minimizer): the substring with the smallest hash among those about a third
of the window's length. Equal windows share a bucket. Runs of a few dozen consecutive windows also
share one, and each run is shuffled as a single substring, called a piece.

1. Count the anchors. A run whose anchor occurs once is unique, so its text is not shuffled.
2. Extract the other runs as pieces, deduplicate the pieces, and split oversized buckets.
3. Sort each bucket with deep-shallow suffix sorting to find the remaining unique windows.
4. Remove the bytes covered by duplicate windows.

Hashes are only used for bucketing. Every removal is confirmed by a byte comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    GOLDEN_GAMMA,
    SLICE_BYTES,
    TextBuffer,
    binary_array,
    sliding_uint64,
    sliding_argmin,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    concat_ranges,
    run_offsets,
    slice_texts_by_size,
    rebatch_by_key,
)
from hoopmart.llm.frames import (
    SkewedKeys,
    document_key,
    stage,
    stage_result,
    text_or_empty,
)
from hoopmart.llm.suffix_sort import sort_suffixes

# A run of window offsets is packed into a bigint: start in the high half, end in the low half.
_HALF_BITS = 32
_LOW_HALF_MASK = 2**_HALF_BITS - 1

# Buckets with more distinct pieces than this are split into ever narrower bands of anchor offsets.
_BUCKET_PIECES = 1024
_BAND_WIDTHS = (32, 4, 1)

_HASH_BATCH_SIZE = 2**15

_WINDOW_RUN_SCHEMA = "doc_id bigint, text_hash bigint, stretch bigint"
_PIECE_SCHEMA = "doc_id bigint, text_hash bigint, start bigint, bucket bigint, lead int, content binary"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept binary"


def remove_repeats(documents: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes per document.

    A byte is removed if it is part of a ``min_bytes`` window of UTF-8 that also occurs at another
    position, in the same text or a different one. All occurrences are removed, including the first,
    and a span boundary may fall inside a character. Spans are maximal.

    Null and empty texts have no bytes, and texts shorter than a window are unchanged. Duplicate
    rows count as repeats of each other. Neither they nor rows with null ids are dropped. Other
    columns are ignored, and empty input produces empty output.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be 8 or more")
    texts = documents.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("text")
    )
    unique_runs = stage_result(
        documents.sparkSession, lambda: _find_unique_windows(texts, min_bytes)
    )
    return texts.join(unique_runs, "key", "left").mapInArrow(
        partial(_remove_repeated_spans, length=min_bytes), _RESULT_SCHEMA
    )


def _find_unique_windows(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of ``unique`` windows for each ``key`` that has any."""
    unique_anchor_runs = stage(
        _group_runs_by_document(_find_unique_anchor_runs(texts, length))
    )
    extract_pieces = partial(_extract_shared_pieces, length=length)
    pieces = texts.join(unique_anchor_runs, "key", "left").mapInArrow(
        extract_pieces, _PIECE_SCHEMA
    )
    remaining_unique_runs = (
        _split_large_buckets(pieces.withColumn("copies", F.lit(1)), length)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(partial(_find_unique_runs, length=length), _WINDOW_RUN_SCHEMA)
    )
    return (
        unique_anchor_runs.unionByName(_group_runs_by_document(remaining_unique_runs))
        .groupBy("key")
        .agg(F.flatten(F.collect_list("unique")).alias("unique"))
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    return (
        runs.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("stretch").alias("unique"))
        .select(F.struct("doc_id", "text_hash").alias("key"), "unique")
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs whose anchor occurs once. Each task shuffles one row per frequent anchor."""
    anchors = texts.mapInArrow(
        partial(_extract_anchors, length=length), f"{_WINDOW_RUN_SCHEMA}, bucket bigint"
    )
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "stretch")
    ]
    anchor_counts = anchors.groupBy("bucket").agg(
        F.count("*").alias("copies"), *location_aggs
    )
    return anchor_counts.filter(F.col("copies") == 1).drop("bucket", "copies")


def _split_large_buckets(pieces: DataFrame, length: int) -> DataFrame:
    """Deduplicate pieces and split oversized buckets. At band width 1, a piece is one window."""
    pieces = stage(_deduplicate_pieces(pieces))
    for width in _BAND_WIDTHS:
        skewed_buckets = SkewedKeys(pieces, "bucket", _BUCKET_PIECES)
        if not skewed_buckets.count:
            break
        with_parts = skewed_buckets.with_parts(pieces, "parts")
        banded = stage(
            _deduplicate_pieces(
                _split_into_bands(with_parts.filter(F.col("parts") > 1), width, length)
            )
        )
        pieces = (
            with_parts.filter(F.col("parts") == 1).drop("parts").unionByName(banded)
        )
    return pieces


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Merge identical pieces and sum their ``copies``.

    Only a piece with one copy can be unique, so the location kept for the others does not matter.
    """
    location_aggs = [
        F.max(name).alias(name) for name in ("doc_id", "text_hash", "start")
    ]
    return pieces.groupBy("bucket", "lead", "content").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _split_into_bands(pieces: DataFrame, width: int, length: int) -> DataFrame:
    """Split pieces by the anchor's offset in each window, and rebucket them on a longer substring.

    ``lead`` is the anchor offset in a piece's first window. The windows in a band share all but
    ``width - 1`` of their bytes, and the shared bytes are hashed into the new bucket key.
    """
    lead, band = F.col("lead"), F.col("band")
    last_lead = lead - (F.length("content") - length)
    bands = F.sequence(last_lead - last_lead % width, lead, F.lit(width))
    max_lead = F.least(band + width - 1, lead)
    min_lead = F.greatest(band, last_lead)
    shared_bytes = F.substring("content", lead - band + 1, length - width + 1)
    return pieces.withColumn("band", F.explode(bands)).select(
        "doc_id",
        "text_hash",
        (F.col("start") + lead - max_lead).alias("start"),
        F.xxhash64(band, shared_bytes).alias("bucket"),
        max_lead.alias("lead"),
        F.substring("content", lead - max_lead + 1, max_lead - min_lead + length).alias(
            "content"
        ),
        "copies",
    )


class _WindowRuns:
    """The windows of a batch of texts, grouped into consecutive runs that share an anchor."""

    def __init__(self, texts: TextBuffer, length: int):
        change_points, anchors, hashes = _anchor_changes(texts.data, length)
        text_starts = texts.offsets[:-1]
        window_limits = np.maximum(texts.offsets[1:] - length + 1, text_starts)
        bounds = np.unique(np.concatenate([change_points, text_starts, window_limits]))
        text_idx = np.searchsorted(text_starts, bounds[:-1], side="right") - 1
        is_valid = bounds[:-1] < window_limits[text_idx]
        self.text = text_idx[is_valid]
        self.first = bounds[:-1][is_valid]
        self.windows = np.diff(bounds)[is_valid]
        self.start = self.first - text_starts[self.text]
        change_idx = np.searchsorted(change_points, self.first, side="right") - 1
        self.lead = anchors[change_idx] - self.first
        self.bucket = hashes[change_idx]


def _anchor_changes(data: np.ndarray, length: int) -> np.ndarray:
    """Return a 3-row array of the window offset, anchor position and hash at each anchor change."""
    anchor_bytes = 2 ** (max(8, length // 3).bit_length() - 1)
    changes = [np.zeros((3, 0), np.int64)]
    prev_anchor = -1
    for offset in range(0, len(data) - length + 1, _HASH_BATCH_SIZE):
        block = data[offset : offset + _HASH_BATCH_SIZE + length - 1]
        hashes = mix64(sliding_uint64(block, "<")[:-7].copy())
        hashed_bytes = 8
        while hashed_bytes < anchor_bytes:
            hashes = (
                hashes[:-hashed_bytes] * (GOLDEN_GAMMA + np.uint64(hashed_bytes))
                + hashes[hashed_bytes:]
            )
            hashed_bytes *= 2
        anchors = sliding_argmin(hashes, length - anchor_bytes + 1)
        run_starts = run_offsets(anchors)[int(offset + anchors[0] == prev_anchor) : -1]
        changes.append(
            np.array(
                [
                    offset + run_starts,
                    offset + anchors[run_starts],
                    hashes[anchors[run_starts]].view(np.int64),
                ]
            )
        )
        prev_anchor = offset + anchors[-1]
    return np.concatenate(changes, axis=1)


def _slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    for batch in batches:
        for chunk in slice_texts_by_size(batch["text"]):
            yield batch[chunk], TextBuffer(batch["text"][chunk])


def _key_columns(rows: pa.RecordBatch, indices: np.ndarray) -> dict[str, pa.Array]:
    return {
        name: rows["key"].field(name).take(indices) for name in ("doc_id", "text_hash")
    }


def _unique_run_bounds(
    rows: pa.RecordBatch, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the rows' ``unique`` runs into start and end offsets in ``texts.data``."""
    packed_runs = rows["unique"].flatten().to_numpy()
    base = np.repeat(
        texts.offsets[:-1], rows["unique"].value_lengths().fill_null(0).to_numpy()
    )
    return base + (packed_runs >> _HALF_BITS), base + (packed_runs & _LOW_HALF_MASK)


def _extract_anchors(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _slices(batches):
        runs = _WindowRuns(texts, length)
        packed_runs = runs.start << _HALF_BITS | (runs.start + runs.windows)
        columns = _key_columns(rows, runs.text) | {
            "stretch": packed_runs,
            "bucket": runs.bucket,
        }
        yield pa.record_batch(columns)


def _extract_shared_pieces(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _slices(batches):
        runs = _WindowRuns(texts, length)
        shared_idx = np.flatnonzero(
            ~np.isin(runs.first, _unique_run_bounds(rows, texts)[0])
        )
        sizes = runs.windows + length - 1
        for chunk in slice_by_weight(sizes[shared_idx], SLICE_BYTES):
            run_idx = shared_idx[chunk]
            content = texts.data[concat_ranges(runs.first[run_idx], sizes[run_idx])]
            columns = _key_columns(rows, runs.text[run_idx]) | {
                "start": runs.start[run_idx],
                "bucket": runs.bucket[run_idx],
                "lead": runs.lead[run_idx].astype(np.int32),
                "content": binary_array(content, lengths_to_offsets(sizes[run_idx])),
            }
            yield pa.record_batch(columns)


def _find_unique_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of each complete bucket and yield the runs of unique windows."""
    for pieces in rebatch_by_key(batches, "bucket", _BUCKET_PIECES // 2):
        content = TextBuffer(pieces["content"])
        window_counts = np.diff(content.offsets) - length + 1
        piece_idx = offsets_to_segment_ids(lengths_to_offsets(window_counts))
        window_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
        bucket_idx = offsets_to_segment_ids(run_offsets(pieces["bucket"].to_numpy()))
        bucket_and_lead = (bucket_idx * length + pieces["lead"].to_numpy())[
            piece_idx
        ] - window_offsets
        suffix_starts = content.offsets[piece_idx] + window_offsets
        order, is_duplicate = sort_suffixes(
            content.data, suffix_starts, bucket_and_lead, length
        )

        is_unique = (pieces["copies"].to_numpy() == 1)[piece_idx]
        is_unique[order[is_duplicate]] = False
        bounds = run_offsets(2 * piece_idx + is_unique)
        is_unique_run = is_unique[bounds[:-1]]
        run_starts = bounds[:-1][is_unique_run]
        sizes = np.diff(bounds)[is_unique_run]
        unique_runs = pieces.select(["doc_id", "text_hash", "start"]).take(
            piece_idx[run_starts]
        )
        start = unique_runs["start"].to_numpy() + window_offsets[run_starts]
        yield unique_runs.set_column(
            2, "stretch", pa.array(start << _HALF_BITS | (start + sizes))
        )


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    for rows, texts in _slices(batches):
        text_idx, starts, ends = _repeated_spans(
            texts, *_unique_run_bounds(rows, texts), length
        )
        bounds = np.searchsorted(text_idx, np.arange(len(texts.offsets)))
        base = texts.offsets[text_idx]
        spans = pa.StructArray.from_arrays(
            [starts - base, ends - base], ["start", "end"]
        )
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(texts.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        kept_offsets = texts.offsets - lengths_to_offsets(ends - starts)[bounds]
        yield pa.record_batch(
            {
                "doc_id": rows["key"].field("doc_id"),
                "n_bytes": np.diff(texts.offsets),
                "spans": pa.ListArray.from_arrays(bounds, spans),
                "kept": binary_array(texts.data[keep_mask], kept_offsets),
            }
        )


def _repeated_spans(
    texts: TextBuffer, unique_starts: np.ndarray, unique_ends: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start and end of each maximal span covered by duplicate windows."""
    text_starts = texts.offsets[:-1]
    window_limits = np.maximum(texts.offsets[1:] - length + 1, text_starts)
    starts = np.sort(np.append(text_starts, unique_ends))
    run_ends = np.sort(np.append(unique_starts, window_limits))
    starts, ends = starts[starts < run_ends], run_ends[starts < run_ends] + length - 1
    text_idx = np.searchsorted(text_starts, starts, side="right") - 1
    is_new_span = np.ones(len(starts) + 1, bool)
    is_new_span[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    return text_idx[is_new_span[:-1]], starts[is_new_span[:-1]], ends[is_new_span[1:]]
