"""Test PII detection against reference regular expressions. All addresses and numbers are synthetic."""

import hashlib
import random
import re

from hoopmart.llm import pii, queries
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, sample_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 13 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def spans_by_id(docs_df, **options):
    rows = pii.find_personal_data(docs_df, **options).collect()
    return sorted(((row.doc_id, list(map(tuple, row.spans))) for row in rows), key=str)


def test_sample_corpus_spans_match_reference(spark, data_dir):
    texts = dict(sample_rows(spark, data_dir, "documents", "doc_id", "text"))
    result_rows = queries.personal_data(spark, data_dir).collect()
    assert sorted(row.doc_id for row in result_rows) == sorted(texts)
    for row in result_rows:
        spans = reference_spans(texts[row.doc_id])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]


def test_edge_case_spans_match_reference(spark):
    fragments = [*"0129.@+-_ ()a🙂\n", "4111 1111 1111 1111", "x@y.z"]
    fragments += ["10.0.0255.1", "+49 30 1234567"]
    rng = random.Random(1)
    rows = [
        *EDGE_CASE_ROWS,
        *((n, "".join(rng.choices(fragments, k=30))) for n in range(500)),
    ]
    expected = sorted(
        ((doc_id, reference_spans(text)) for doc_id, text in rows), key=str
    )
    assert spans_by_id(make_documents(spark, rows), iterations=0) == expected


def test_handles_long_character_runs_and_many_spans(spark):
    rows = [(1, "7" * 300_000), (2, "a" * 300_000 + " @"), (3, "é a@b.c " * 10_000)]
    rows.append((4, "me@" + "a." * 100_000 + "org"))
    assert spans_by_id(make_documents(spark, rows), iterations=0) == [
        (1, []),
        (2, []),
        (3, [("email", 8 * n + 2, 8 * n + 7) for n in range(10_000)]),
        (4, [("email", 0, 200_006)]),
    ]


def test_pattern_bootstrapping_discovers_identifiers_iteratively(spark):
    handles = [f"user_{n}x" for n in range(12)]
    texts = [f"Contact: person{n}@mail.example" for n in range(200)]
    texts += [f"contact: {handle}" for handle in handles]
    texts += [f"signed by {handle}" for handle in [*handles, "ghost_77"]]
    texts += [
        "all about ghost_77.",
        "see a@b.example",
        *(f"see part-{n}00" for n in range(9)),
    ]
    docs_df = make_documents(spark, enumerate(texts))

    def find_identifiers(iterations):
        doc_spans = spans_by_id(docs_df, iterations=iterations)
        identifiers = [
            texts[n][start:end]
            for n, spans in doc_spans
            for kind, start, end in spans
            if kind == "identifier"
        ]
        return sorted(identifiers)

    assert find_identifiers(1) == sorted(handles * 2)
    assert find_identifiers(3) == sorted([*handles, "ghost_77"] * 2)


def test_redaction_masks_overlapping_spans_and_preserves_other_text(spark):
    rows = [
        (1, "🙂 a@b.example\ufeff or +49 30 1234567.", "🙂 <EMAIL>\ufeff or <PHONE>."),
        (2, "root@10.0.0.1", "<EMAIL>"),
        (2, "10.0.0.1@b.example, 10.0.0.1", "<EMAIL>, <IP>"),
        (None, "4111 1111 1111 1111@b.example", "<CARD><EMAIL>"),
        *((doc_id, text, text) for doc_id, text in EDGE_CASE_ROWS),
    ] * 2
    docs_df = make_documents(spark, [row[:2] for row in rows]).selectExpr(
        "*", "-1L AS n_chars"
    )
    redacted_df = pii.redact_documents(docs_df, iterations=1)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, after, -1 if before == after else len(after))
        for doc_id, before, after in rows
    ]
    assert_rows(redacted_df.select("doc_id", "text", "n_chars"), expected)
