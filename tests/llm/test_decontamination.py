"""Test winnowing-based decontamination against a brute-force n-gram lookup."""

import hashlib
import re
from collections import defaultdict

from hoopmart.llm import decontamination, queries
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    sample_rows,
    with_conflicting_columns,
)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def reference_hits(rows, items):
    """Yield each document's ID, word count, matched word positions and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index[words[start : start + 13]] |= (
                set() if item_id is None else {str(item_id)}
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids))


def make_benchmark(spark, items):
    return with_conflicting_columns(
        spark.createDataFrame(items, "item_id bigint, text string")
    )


def assert_hits_match_reference(spark, rows, items):
    result_df = decontamination.measure_contamination(
        make_documents(spark, rows), make_benchmark(spark, items)
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "hit_words", "item_ids"),
        reference_hits(rows, items),
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    rows = sample_rows(spark, data_dir, "documents", "doc_id", "text")
    items = sample_rows(spark, data_dir, "benchmark", "item_id", "text")
    expected = []
    for doc_id, n_words, hits, item_ids in reference_hits(rows, items):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hits),
                len(item_ids),
                digest,
                0 < n_words <= 20 * len(hits),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows(queries.benchmark_overlap(spark, data_dir), expected)


def test_handles_ties_and_near_matches_in_two_word_vocabulary(spark):
    rows = [(n, random_text(n % 60, seed=n, vocabulary=2)) for n in range(300)]
    sizes = range(7, 40, 3)
    items = [
        (n, random_text(size, seed=n + 500, vocabulary=2))
        for n, size in enumerate(sizes)
    ]
    assert_hits_match_reference(spark, rows, [*items, (99, "wa " * 30)])


def test_handles_edge_case_documents_and_benchmark_items(spark):
    passage = random_text(13, seed=1) + " Donaudampfschifffahrtsgesellschaft Äpfel"
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{random_text(150_000, seed=2)} {passage.upper().replace(' ', ' -- ')}"),
        (2, " ".join(passage.split()[:12])),
        (3, " ".join(passage.split()[12:])),
        (None, passage),
    ]
    items = [(10, passage), (10, passage), (9, passage), (None, "comes twice")]
    assert_hits_match_reference(
        spark, rows, [*items, (3, None), (4, "?!"), (5, "漢字")]
    )


def test_empty_benchmark_produces_no_hits(spark):
    assert_hits_match_reference(spark, EDGE_CASE_ROWS, [])


def test_drops_documents_at_five_percent_contamination(spark):
    passage = random_text(13, seed=1)
    retained_rows = [*EDGE_CASE_ROWS, (1, f"{passage} {random_text(248, seed=2)}")]
    docs_df = make_documents(
        spark,
        [*retained_rows, (1, f"{passage} {random_text(247, seed=2)}"), (None, passage)],
    )
    result_df = decontamination.drop_contaminated(
        docs_df, make_benchmark(spark, [(1, passage)])
    )
    assert_rows(result_df, make_documents(spark, retained_rows))
