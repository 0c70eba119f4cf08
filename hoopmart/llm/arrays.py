"""NumPy views of Arrow batches and vectorized helpers shared by the text operators."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate bytes of text per kernel call, which keeps intermediate arrays small.
SLICE_BYTES = 2**19

# Minimum size counted per row, which also limits the number of rows in a slice.
_ROW_BYTES = 256

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)

# Preserves digits, a-z and non-ASCII bytes, lowercases A-Z and maps everything else to a space.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class TextBuffer:
    """Concatenated texts: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls become empty."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        self.data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]


class WordBuffer:
    """Texts split into words: runs of digits, lowercased ASCII letters and non-ASCII characters.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``offsets[t]:offsets[t + 1]``.
    """

    def __init__(self, values: pa.Array):
        texts = TextBuffer(values)
        delimited = np.insert(texts.data, texts.offsets, ord(" "))
        self.data = np.frombuffer(
            delimited.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8
        )
        boundaries = np.flatnonzero(np.diff(self.data != ord(" "))) + 1
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(
            self.starts, texts.offsets + np.arange(len(texts.offsets))
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes."""
        blocks = sliding_uint64(self.data, "<")
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        hashes = mix64(_keep_first_bytes(blocks[self.starts], lengths))
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_blocks = _keep_first_bytes(
            blocks[self.starts[word_ids] + byte_offsets],
            lengths[word_ids] - byte_offsets,
        )
        np.add.at(
            hashes,
            word_ids,
            mix64(tail_blocks + byte_offsets.astype(np.uint64) * GOLDEN_GAMMA),
        )
        return hashes


def _keep_first_bytes(blocks: np.ndarray, num_bytes: np.ndarray) -> np.ndarray:
    return blocks << (64 - 8 * np.minimum(num_bytes, 8)).astype(np.uint64)


def sliding_uint64(data: np.ndarray, byte_order: str) -> np.ndarray:
    """Read a uint64 at every byte offset, zero-padding past the end of the data."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function so that every input bit affects the high bits."""
    values = (values ^ (values >> 31)) * GOLDEN_GAMMA
    return (values ^ (values >> 29)) * _MIX_MULTIPLIER


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, comparing the high 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & 0xFFFFFFFF).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the offsets of contiguous segments."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into consecutive slices, each weighing under ``limit`` without its last item."""
    bounds = run_offsets(lengths_to_offsets(weights)[:-1] // limit).tolist()
    return map(slice, bounds, bounds[1:])


def slice_texts_by_size(texts: pa.Array) -> Iterator[slice]:
    """Split an Arrow array of texts into slices of about ``SLICE_BYTES`` each."""
    return slice_by_weight(
        np.maximum(np.diff(TextBuffer(texts).offsets), _ROW_BYTES), SLICE_BYTES
    )


def text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``kernel`` to a text column in small slices."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in slice_texts_by_size(texts)]
        )

    return F.arrow_udf(apply, return_type)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Resize batches sorted by ``key`` to about ``rows`` rows each, without splitting a group."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = run_offsets(batch[key].to_numpy())[:-1]
        for chunk in slice_by_weight(np.diff(group_starts), rows):
            yield batch[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [batch[group_starts[-1] :]]
    yield from pending
