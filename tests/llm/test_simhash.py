"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import xxhash

from hoopmart.llm import queries, simhash
from hoopmart.operators.components import connected_components
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text, sample_rows


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle, seed=42):064b}" for shingle in shingles
    ]
    majority_bits = [
        "01"[2 * column.count("1") > len(hashes)]
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(majority_bits) or "0", 2)


def reference_groups(fingerprints, max_distance=3):
    groups = {value: frozenset([value]) for value in fingerprints}
    for a, b in combinations(list(groups), 2):
        if ((a ^ b) % 2**64).bit_count() <= max_distance and groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return groups


def reference_result(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = reference_groups([value for _, value in fingerprints])

    def get_component_id(value):
        return min(
            (i for i, v in fingerprints if v in groups[value] and i is not None),
            default=None,
        )

    return [(doc_id, value, get_component_id(value)) for doc_id, value in fingerprints]


def test_sample_corpus_groups_match_reference(spark, data_dir):
    expected = reference_result(
        sample_rows(spark, data_dir, "documents", "doc_id", "text")
    )
    assert any(doc_id != component_id for doc_id, _, component_id in expected)
    expected_hex = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected
    ]
    assert_rows(queries.simhash_groups(spark, data_dir), expected_hex)


def test_handles_edge_case_rows_and_long_texts(spark):
    long_text = random_text(60_000, seed=1)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, long_text.upper() + " end"),
        (3, "One"),
        (4, "É\u00a0é\x1c b"),
    ]
    result_rows = simhash.near_duplicate_groups(make_documents(spark, rows)).collect()
    unsigned_rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result_rows
    ]
    assert sorted(unsigned_rows, key=str) == sorted(reference_result(rows), key=str)


def test_anchor_tiling_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_TILE_ROWS", 16)
    rng = random.Random(2)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centres = [rng.getrandbits(64) for _ in range(400)]
    fingerprints = {
        *centres,
        *(flip_bits(centre, rng.randint(1, 6)) for centre in centres),
    }
    fingerprints |= {flip_bits(centres[0], rng.randint(3, 5)) for _ in range(500)}
    signed = [value - 2**64 * (value >> 63) for value in fingerprints]
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint bigint"
    )

    for max_distance in (3, 4):
        edges_df = simhash.link_fingerprints(fingerprints_df, max_distance)
        components = {}
        for node, component_id in connected_components(edges_df).collect():
            components.setdefault(component_id, set()).add(node)
        expected = reference_groups(signed, max_distance).values()
        assert set(map(frozenset, components.values())) == {
            group for group in expected if len(group) > 1
        }


def test_edges_are_independent_of_input_order(spark):
    fingerprints = [(2**40 + 2**41 + 2**bit,) for bit in range(30)]

    def build_edges(rows):
        return simhash.link_fingerprints(
            spark.createDataFrame(rows, "fingerprint bigint"), 3
        )

    assert_rows(build_edges(fingerprints), build_edges(fingerprints[::-1]))


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_documents(
        spark,
        [*EDGE_CASE_ROWS, (7, "This row comes  twice"), (7, "this row comes twice")],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df.union(docs_df))
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id"), [(None,), (7,), (9001,), (9005,), (9005,)]
    )
