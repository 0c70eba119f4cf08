"""Test the suffix array against Python's sort, and repeat removal against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.llm import queries, repeats
from hoopmart.llm.suffix_sort import sort_suffixes
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text, sample_rows


def reference_remove_repeats(rows, length):
    """Yield each document's ID, size in bytes, removed spans and remaining bytes."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        t[i : i + length] for _, t in texts for i in range(len(t) - length + 1)
    )
    for doc_id, text in texts:
        removal_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removal_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def assert_removal_matches_reference(spark, rows, length):
    result_rows = repeats.remove_repeats(make_documents(spark, rows), length).collect()
    actual = [
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept))
        for r in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        reference_remove_repeats(rows, length), key=str
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.sampled_from([b"\0", b"\xff", b"ab" * 9, b"a" * 25]), max_size=40).map(
        b"".join
    ),
    st.integers(1, 50),
)
def test_sorts_suffixes_and_flags_duplicates(data, depth):
    starts = np.arange(len(data) + 1)
    data += b"z" * depth
    keys = [(start % 2, data[start : start + depth]) for start in starts]
    order, is_duplicate = sort_suffixes(
        np.frombuffer(data, np.uint8), starts, starts % 2, depth
    )
    assert [keys[i] for i in order] == sorted(keys)
    counts = Counter(keys)
    assert is_duplicate.tolist() == [counts[keys[i]] > 1 for i in order]


def test_sample_corpus_matches_reference(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = sample_rows(spark, data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_repeats(rows, 200)
    ]
    assert any(0 < removed < size for _, size, removed, _, _ in expected)
    assert_rows(queries.repeated_passages(spark, data_dir), expected)


def test_handles_edge_cases_overlaps_and_length_threshold(spark):
    at_threshold = random_text(60, 1)[:200]
    too_short = random_text(60, 2)[:199]
    duplicated = random_text(70, 3)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"A{at_threshold}B{too_short}C"),
        (2, f"{random_text(120_000, seed=4)}D{at_threshold}E{too_short}F"),
        (3, at_threshold[:100]),
        (4, at_threshold[100:]),
        (5, "é" * 101),
        (6, "ü" * 100),
        (7, duplicated),
        (7, duplicated),
        (None, at_threshold + duplicated),
    ]
    assert_removal_matches_reference(spark, rows, 200)


@pytest.mark.parametrize("length", [13, 100])
def test_oversized_buckets_are_split_without_missing_repeats(
    spark, monkeypatch, length
):
    monkeypatch.setattr(repeats, "_BUCKET_PIECES", 8)
    rng = random.Random(length)
    common = random_text(40, seed=5)[: length - 5]

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randrange(length)))

    assert_removal_matches_reference(
        spark, [(n, make_noise() + common + make_noise()) for n in range(150)], length
    )


def test_empty_input_returns_no_rows(spark):
    assert_removal_matches_reference(spark, [], 200)
