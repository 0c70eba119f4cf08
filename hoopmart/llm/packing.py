"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's tokens are feature-hashed into a vector, which is projected to a few dimensions and
mapped to a Hilbert key. Documents are range-sorted by that key and concatenated into one token
stream, which is split into sequences. Only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    TextBuffer,
    binary_array,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_texts_by_size,
)
from hoopmart.llm.frames import document_key, stage, text_or_empty
from hoopmart.llm.hilbert import hilbert_keys
from hoopmart.llm.tokens import WordwiseTokenizer, read_tokenizer
from hoopmart.operators.sequences import running_sum, with_running_aggregates

# Pieces and sequences store token ids as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_FEATURE_BITS = 9
_KEY_BITS = 60

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, "
    "offset bigint, curve_key bigint, ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    dimensions: int = 4,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and position in a sequence.

    A document is encoded as its token ids followed by ``end_id``, ``doc_tokens`` in total. A piece
    holds ``length`` tokens from ``start``, and is placed at ``offset`` in sequence ``sequence_id``.

    A null or empty text encodes to just ``end_id``; a long one spans multiple sequences. Ties on
    ``curve_key`` are broken by id, nulls first. Duplicate rows are each packed. Other columns are
    ignored, and empty input gives an empty result. The result does not depend on the partitioning.
    """
    encoded = stage(
        _encode_documents(documents, tokenizer_path, end_id, dimensions).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # Sort only the token counts, then join the ids to their positions in one balanced shuffle.
    positions = with_running_aggregates(
        encoded.select("curve_key", "key", "row", "doc_tokens"),
        keys=[],
        order=["curve_key", "key", "row"],
        end=running_sum(F.col("doc_tokens")),
    )
    return (
        encoded.select("row", "key.doc_id", "curve_key", "doc_tokens", "ids")
        .join(positions.select("row", "end"), "row")
        .mapInArrow(
            partial(_split_at_sequence_boundaries, sequence_length=sequence_length),
            _PIECE_SCHEMA,
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with padded ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array(pad_id, ID_TYPE).tobytes())
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.rpad(concatenated_ids, sequence_length * ID_TYPE.itemsize, padding).alias(
                "ids"
            ),
        )
    )


def _encode_documents(
    documents: DataFrame, tokenizer_path: str, end_id: int, dimensions: int
) -> DataFrame:
    """Encode each document as ``key``, ``curve_key``, ``doc_tokens`` and ``ids``.

    Token ids are stored in the narrowest integer type that fits them.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    @F.arrow_udf("curve_key bigint, doc_tokens bigint, ids binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for texts in batches:
            tokenizer = tokenizer or WordwiseTokenizer(*vocabulary.value)
            chunks = tokenizer.encode(texts)
            yield pa.concat_arrays(
                [
                    _build_document_structs(*chunk, end_id, dimensions)
                    for chunk in chunks
                ]
            )

    encoded = encode(F.make_valid_utf8(text_or_empty())).alias("encoded")
    return documents.select(document_key().alias("key"), encoded).select(
        "key", "encoded.*"
    )


def _build_document_structs(
    ids: np.ndarray, offsets: np.ndarray, end_id: int, dimensions: int
) -> pa.Array:
    bits = _KEY_BITS // dimensions
    grid_points = (_project_token_counts(ids, offsets, dimensions) * 2**bits).astype(
        np.int64
    )
    lengths = np.diff(offsets) + 1
    terminated_ids = binary_array(
        np.insert(ids, offsets[1:], end_id), lengths_to_offsets(lengths) * ids.itemsize
    )
    return pa.StructArray.from_arrays(
        [hilbert_keys(grid_points, bits), lengths, terminated_ids],
        ["curve_key", "doc_tokens", "ids"],
    )


def _project_token_counts(
    ids: np.ndarray, offsets: np.ndarray, dimensions: int
) -> np.ndarray:
    """Map each document into the unit cube by a random projection of its hashed token counts.

    Square-root scaling keeps frequent tokens from dominating. The sums use integer arithmetic, so
    the result is deterministic across batches and machines.
    """
    feature_count = 2**_FEATURE_BITS
    doc_count = len(offsets) - 1
    token_to_feature = _pseudo_random_bits(int(ids.max(initial=0)) + 1, _FEATURE_BITS)
    flat_indices = (
        offsets_to_segment_ids(offsets) * feature_count + token_to_feature[ids]
    )
    counts = np.bincount(flat_indices, minlength=doc_count * feature_count).reshape(
        doc_count, feature_count
    )
    vectors = np.sqrt(256 * counts).astype(np.int64)
    signs = (
        2
        * _pseudo_random_bits(feature_count * dimensions, 1).reshape(
            feature_count, dimensions
        )
        - 1
    )
    projected = vectors @ signs / np.sqrt(1 + (vectors**2).sum(axis=1, keepdims=True))
    return (1 + projected / (1 + np.abs(projected))) / 2


def _pseudo_random_bits(count: int, bits: int) -> np.ndarray:
    """Return ``count`` deterministic pseudo-random integers of ``bits`` bits each."""
    return (mix64(np.arange(1, count + 1, dtype=np.uint64)) >> (64 - bits)).view(
        np.int64
    )


def _split_at_sequence_boundaries(
    batches: Iterator[pa.RecordBatch], sequence_length: int
) -> Iterator[pa.RecordBatch]:
    """Split each document into pieces wherever its token range crosses a sequence boundary."""
    for batch in batches:
        for row_slice in slice_texts_by_size(batch["ids"]):
            documents = batch[row_slice]
            doc_lengths = documents["doc_tokens"].to_numpy()
            doc_ends = documents["end"].to_numpy()
            doc_starts = doc_ends - doc_lengths
            piece_counts = (
                (doc_ends - 1) // sequence_length - doc_starts // sequence_length + 1
            )
            doc_indices = offsets_to_segment_ids(lengths_to_offsets(piece_counts))
            sequence_ids = concat_ranges(doc_starts // sequence_length, piece_counts)
            piece_starts = np.maximum(
                doc_starts[doc_indices], sequence_ids * sequence_length
            )
            piece_lengths = (
                np.minimum(doc_ends[doc_indices], (sequence_ids + 1) * sequence_length)
                - piece_starts
            )
            id_bytes = TextBuffer(documents["ids"]).data
            ids = id_bytes.view(f"<u{len(id_bytes) // doc_lengths.sum()}").astype(
                ID_TYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": documents["doc_id"].take(doc_indices),
                    "start": piece_starts - doc_starts[doc_indices],
                    "length": piece_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "sequence_id": sequence_ids,
                    "offset": piece_starts % sequence_length,
                    "curve_key": documents["curve_key"].take(doc_indices),
                    "ids": binary_array(
                        ids, lengths_to_offsets(piece_lengths) * ID_TYPE.itemsize
                    ),
                }
            )
