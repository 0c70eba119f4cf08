"""Test that sequence packing preserves every document's token IDs and keeps similar documents adjacent."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from hoopmart.llm import queries
from hoopmart.llm.corpus import default_tokenizer
from hoopmart.llm.hilbert import hilbert_keys
from hoopmart.llm.packing import ID_TYPE, assemble_sequences, pack_documents
from hoopmart.llm.tokens import WordwiseTokenizer, read_tokenizer
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text, sample_rows

EDGE_CASE_FRAGMENTS = [*" \n\t\r\u00a0\u0085\u2003\u3000\x1c\x00'sé1.Ж漢🙂"]
EDGE_CASE_FRAGMENTS += ["  ", " a", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def wordwise():
    return WordwiseTokenizer(*read_tokenizer(default_tokenizer()))


@settings(max_examples=300, deadline=None)
@example(texts=["\n\n", "'"])
@example(texts=["", "a\n\n", "", " ", "b"])
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=30
        ).map("".join),
        min_size=1,
    )
)
def test_wordwise_tokenizer_matches_reference(wordwise, plain_ids, texts):
    ((token_ids, offsets),) = wordwise.encode(pa.array(texts, pa.string()))
    assert [token_ids[start:end].tolist() for start, end in pairwise(offsets)] == list(
        map(plain_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(default_tokenizer().replace("byte_bpe_50k", "word_bpe_49k"))


@pytest.mark.parametrize(("dimensions", "bits"), [(2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_sample_corpus_tokens_are_packed_once_without_gaps(spark, data_dir, plain_ids):
    rows = sample_rows(spark, data_dir, "documents", "doc_id", "text")
    token_ids = {
        doc_id: np.array([*plain_ids(text), 0], ID_TYPE) for doc_id, text in rows
    }
    packed_counts, stream_offset = defaultdict(int), 0
    for piece in (
        queries.hilbert_packing(spark, data_dir).sort("sequence_id", "offset").collect()
    ):
        assert (piece.sequence_id, piece.offset) == divmod(stream_offset, 1024)
        assert 0 < piece.length <= 1024 - piece.offset
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        stream_offset += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in token_ids.items()}


def test_edge_case_documents_round_trip_through_sequences(spark, plain_ids):
    rows = [*EDGE_CASE_ROWS, (1, random_text(20_000, seed=1)), (2, "x" * 30_000)]
    packed_df = pack_documents(
        make_documents(spark, rows), default_tokenizer(), 100, end_id=50256
    )
    sequences = (
        assemble_sequences(packed_df, 100, pad_id=7).sort("sequence_id").collect()
    )
    token_stream = np.frombuffer(b"".join(row.ids for row in sequences), ID_TYPE)
    assert len(token_stream) == 100 * len(sequences)

    *unpacked, padding = np.split(
        token_stream, np.flatnonzero(token_stream == 50256) + 1
    )
    assert sorted(ids[:-1].tolist() for ids in unpacked) == sorted(
        plain_ids(text) for _, text in rows
    )
    assert padding.tolist() == [7] * (100 - sequences[-1].n_tokens)


def test_packing_clusters_by_topic_regardless_of_partitioning(spark):
    topics = [
        "red green blue pink",
        "one two three four",
        "cat dog cow hen",
        "up down left right",
    ]
    rng = np.random.default_rng(3)
    rows = [(n, " ".join(rng.choice(topics[n % 4].split(), 80))) for n in range(200)]
    docs_df = make_documents(spark, rows)
    packed_df = pack_documents(docs_df, default_tokenizer(), 64)
    ordered_docs = packed_df.filter("start = 0").sort("sequence_id", "offset").collect()
    assert sum(a.doc_id % 4 == b.doc_id % 4 for a, b in pairwise(ordered_docs)) > 170
    assert_rows(
        pack_documents(docs_df.repartition(3), default_tokenizer(), 64), packed_df
    )
