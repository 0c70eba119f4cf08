"""Test bit-sliced top-k search against brute-force pairwise scoring."""

import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hoopmart.expected import expected_sql
from hoopmart.llm import queries, top_k
from hoopmart.llm.bit_slices import BitSlicedIndex, to_bitmaps
from tests.compare import assert_rows
from tests.llm.samples import run_corpus_sql, with_conflicting_columns


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    )


def brute_force_top_k(rows, k):
    quantized = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    for query_id, query in quantized.items():
        scores = {
            n: sum(a * b for a, b in zip(query, quantized[n]))
            for n in quantized
            if n != query_id
        }
        for rank, n in enumerate(
            sorted(scores, key=lambda n: (-scores[n], n))[:k], start=1
        ):
            yield query_id, rank, n, scores[n]


@settings(max_examples=100, deadline=None)
@given(
    st.integers(0, 999),
    st.integers(1, 150),
    st.integers(1, 9),
    st.sampled_from([1, 9, 2**40]),
)
def test_index_selects_top_k_and_breaks_ties_by_row_order(seed, n_rows, n_dims, limit):
    rng = np.random.default_rng(seed)
    values, weights = (
        rng.integers(-limit, limit + 1, (n, n_dims)) for n in (n_rows, 3)
    )
    candidate_mask = rng.random((3, n_rows)) < 0.9
    query_indices, row_indices = BitSlicedIndex(values).top_rows(
        weights, to_bitmaps(candidate_mask), k=4
    )
    for query, scores in enumerate(weights.astype(object) @ values.astype(object).T):
        expected = sorted(
            (-scores[row], row) for row in np.flatnonzero(candidate_mask[query])
        )[:4]
        assert sorted(row_indices[query_indices == query]) == sorted(
            row for _, row in expected
        )


def test_sample_vectors_match_reference_sql(spark, data_dir):
    expected = run_corpus_sql(expected_sql("nearest_vectors"), data_dir)
    assert_rows(queries.nearest_vectors(spark, data_dir), expected)


def test_handles_ties_and_edge_case_vectors_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(top_k, "_BLOCK_VALUES", 600)
    monkeypatch.setattr(top_k, "_QUERY_BLOCK_VALUES", 1200)
    rng = random.Random(1)
    valid_rows = [
        (n, rng.choices([-0.5, -0.001, 0.0, 0.25], k=3)) for n in range(-5, 95)
    ]
    valid_rows += [(100, []), (101, [1.0]), (102, [2.0**30, 0.0, 0.0, 1.0])]
    invalid_rows = [
        (None, [9.0]),
        (200, None),
        (201, [9.0, None]),
        (202, [math.nan]),
        (203, [-math.inf]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *invalid_rows, *valid_rows[:9], (101, [0.5])]
    )
    assert_rows(
        top_k.top_k_search(vectors_df, vectors_df), brute_force_top_k(valid_rows, 5)
    )


def test_handles_fewer_than_k_vectors_score_overflow_and_empty_inputs(spark):
    overflow_df = make_vectors_df(spark, [(1, [1e30]), (2, [1e30])])
    empty_df = make_vectors_df(spark, [])
    assert_rows(
        top_k.top_k_search(overflow_df, overflow_df),
        [(1, 1, 2, 2**63 - 1), (2, 1, 1, 2**63 - 1)],
    )
    assert_rows(top_k.top_k_search(overflow_df, empty_df), [])
    assert_rows(top_k.top_k_search(empty_df, overflow_df), [])
