"""Detect personal data (PII) using format rules and bootstrapped context patterns.

Well-formed email and IP addresses, card numbers and phone numbers are the seeds. Their surrounding
words form lexical patterns, and patterns and their values form a bipartite graph. A pattern's
confidence is the mean confidence of its values. Candidates in a trusted pattern become identifiers
and propagate confidence to further patterns (based on Agichtein and Gravano's Snowball, 2000).

Only built-in Spark functions, joins and aggregations are used, so no Python runs on the executors.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.frames import (
    SkewedKeys,
    document_key,
    salted_join,
    stage,
    text_or_empty,
    unique_column_name,
)
from hoopmart.llm.spans import find_spans, let, replace_spans


class SeedDetector(NamedTuple):
    """A regex ``pattern`` and its validator. Texts that do not match ``hint`` are safely skipped."""

    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda total, term: total + term)
    return F.length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


# The lookbehinds and possessive quantifiers do not affect the matches. They keep Java's regex
# engine linear and prevent stack overflows on very long runs of letters or digits.
SEED_DETECTORS = {
    "email": SeedDetector(
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
    ),
    "ip": SeedDetector(r"\.[0-9]", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip),
    "card": SeedDetector(
        r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++", _is_card
    ),
    "phone": SeedDetector(r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
}

# The kind assigned to values discovered by context patterns, and the output order of all kinds.
DISCOVERED_KIND = "identifier"
KINDS = [*SEED_DETECTORS, DISCOVERED_KIND]

# Candidate identifiers: six or more identifier characters, including a digit or an at sign.
_CANDIDATE_PATTERN = r"(?<![A-Za-z0-9._%+@-])(?=[A-Za-z._%+-]*+[0-9@])[A-Za-z0-9+@][A-Za-z0-9._%+@-]{4,}[A-Za-z0-9]"

# Context patterns are built from the words within this many characters of a value.
_CONTEXT_CHARS = 48


def find_personal_data(
    documents: DataFrame, min_confidence: float = 0.75, iterations: int = 3
) -> DataFrame:
    """Return each document's ``doc_id``, ``key`` and PII ``spans`` (``kind``, ``start``, ``end``).

    Spans are ordered by ``KINDS``, then start. Seed kinds are matched independently and may overlap.
    A discovered identifier is flagged wherever it occurs in the corpus. ``iterations`` is the
    maximum number of pattern hops from a seed, which limits semantic drift.

    A null or empty text has no spans. Duplicate rows and null ids are preserved, and duplicates add
    no evidence because patterns count distinct values. Other columns are ignored, and empty input
    gives an empty result.
    """
    scanned = stage(_scan(documents))
    identifiers = discover_identifiers(
        _build_pattern_graph(scanned), min_confidence, iterations
    )
    candidates = scanned.select("key", F.inline("candidates"))
    span = F.struct(F.lit(DISCOVERED_KIND).alias("kind"), "start", "end")
    discovered = (
        salted_join(candidates, identifiers, "value", "key", "left_semi")
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(span)).alias("discovered"))
    )
    seeds = F.transform("seeds", lambda seed: seed.dropFields("value", "patterns"))
    return scanned.join(discovered, "key", "left").select(
        "key.doc_id",
        "key",
        F.concat(seeds, F.coalesce("discovered", F.array())).alias("spans"),
    )


def redact_documents(
    documents: DataFrame, min_confidence: float = 0.75, iterations: int = 3
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    All rows and columns are preserved. Texts without spans, including nulls, are unchanged.
    ``n_chars`` is updated if present.
    """
    key_col = unique_column_name("key", documents)
    spans_col = unique_column_name("spans", documents)
    detections = find_personal_data(documents, min_confidence, iterations)
    detections = stage(
        detections.filter(F.size("spans") > 0).select("key", "spans").distinct()
    )
    redacted_text = replace_spans(
        F.col("text"),
        F.col(spans_col),
        lambda span: F.format_string("<%s>", F.upper(span["kind"])),
    )
    redacted = (
        documents.withColumn(key_col, document_key())
        .join(detections.toDF(key_col, spans_col), key_col, "left")
        .withColumn("text", redacted_text)
    )
    if "n_chars" in documents.columns:
        length = F.when(F.isnull(spans_col), F.col("n_chars")).otherwise(
            F.length("text")
        )
        redacted = redacted.withColumn("n_chars", length)
    return redacted.drop(key_col, spans_col)


def discover_identifiers(
    graph: DataFrame, min_confidence: float, iterations: int
) -> DataFrame:
    """Return each non-seed ``value`` in a trusted pattern, with its best ``pattern`` and ``confidence``.

    ``graph`` has one row per ``pattern`` and ``value``, with ``is_seed``. Confidence is smoothed by
    adding one unknown value per pattern, so that a few chance matches do not make it trusted.
    """
    graph = stage(graph)
    pattern_counts = graph.groupBy("pattern").agg(
        F.count_if("is_seed").alias("seeds"), (F.count("*") + 1).alias("trials")
    )
    eligible_patterns = pattern_counts.filter(1 - 1 / F.col("trials") >= min_confidence)
    non_seed_edges = graph.filter(~F.col("is_seed")).drop("is_seed")
    pattern_skew = SkewedKeys(non_seed_edges, "pattern")
    value_skew = SkewedKeys(non_seed_edges, "value")
    edges = stage(pattern_skew.join(non_seed_edges, eligible_patterns, "value"))

    weighted_edges = edges.withColumn("confidence", F.lit(0.0))
    identifiers = weighted_edges.select("value", "pattern", "confidence").filter(
        F.lit(False)
    )
    for _ in range(iterations):
        support = F.max("seeds") + F.zeroifnull(F.sum("confidence"))
        # Round so that floating-point summation order cannot flip a result at the threshold.
        confidence = F.round(support / F.max("trials"), 9).alias("confidence")
        trusted_patterns = weighted_edges.groupBy("pattern").agg(confidence)
        trusted_patterns = trusted_patterns.filter(
            F.col("confidence") >= min_confidence
        )
        identifiers = stage(
            pattern_skew.join(edges, trusted_patterns, "value")
            .groupBy("value")
            .agg(F.max(F.struct("confidence", "pattern")).alias("best"))
            .select("value", "best.pattern", "best.confidence")
        )
        weighted_edges = value_skew.join(
            edges, identifiers.drop("pattern"), "pattern", "left"
        )
    return identifiers


def _scan(documents: DataFrame) -> DataFrame:
    """Return each document's ``key``, its ``seeds``, and the ``candidates`` outside the seed spans."""
    text = F.col("text")
    seeds = F.concat(
        *[
            _find_seed_mentions(text, kind, detector)
            for kind, detector in SEED_DETECTORS.items()
        ]
    )
    masked = replace_spans(
        text,
        F.col("seeds"),
        lambda seed: F.repeat(F.lit("#"), seed["end"] - seed["start"]),
    )
    candidates = let(
        masked,
        lambda masked_text: find_spans(masked_text, _CANDIDATE_PATTERN, _CONTEXT_CHARS),
    )
    return (
        documents.select(document_key().alias("key"), text_or_empty().alias("text"))
        .withColumn("text", _prefilter_by_hint(text, "[0-9@]"))
        .withColumn("seeds", seeds)
        .select(
            "key",
            "seeds",
            _as_mentions(candidates, DISCOVERED_KIND).alias("candidates"),
        )
    )


def _prefilter_by_hint(text: Column, hint: str) -> Column:
    """Replace text that does not match ``hint`` with an empty string, so slower regexes skip it."""
    return F.when(text.rlike(hint), text).otherwise("")


def _find_seed_mentions(text: Column, kind: str, detector: SeedDetector) -> Column:
    matches = let(
        _prefilter_by_hint(text, detector.hint),
        lambda filtered: find_spans(filtered, detector.pattern, _CONTEXT_CHARS),
    )
    return _as_mentions(
        F.filter(matches, lambda match: detector.is_valid(match["value"])), kind
    )


def _as_mentions(matches: Column, kind: str) -> Column:
    def build_mention(match: Column) -> Column:
        fields = [match[name].alias(name) for name in ("start", "end", "value")]
        patterns = _context_patterns(match["before"], match["after"]).alias("patterns")
        return F.struct(F.lit(kind).alias("kind"), *fields, patterns)

    return F.transform(matches, build_mention)


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the word before a value, the two before it, and the two around it."""
    prev_word = F.regexp_extract(before, r"(?<!\S)(\S++)\s*+\z", 1)
    second_prev_word = F.regexp_extract(before, r"(?<!\S)(\S++)\s++\S++\s*+\z", 1)
    next_word = F.regexp_extract(after, r"(\S+)", 1)
    slot = F.lit("_")
    templates = F.array(
        F.array(prev_word, slot),
        F.array(second_prev_word, prev_word, slot),
        F.array(prev_word, slot, next_word),
    )
    complete_templates = F.filter(templates, lambda words: ~F.array_contains(words, ""))
    return F.transform(
        complete_templates, lambda words: F.lower(F.array_join(words, " "))
    )


def _build_pattern_graph(scanned: DataFrame) -> DataFrame:
    return (
        scanned.select(F.inline(F.concat("seeds", "candidates")))
        .select(F.explode("patterns").alias("pattern"), "value", "kind")
        .groupBy("pattern", "value")
        .agg(F.bool_or(F.col("kind") != DISCOVERED_KIND).alias("is_seed"))
    )
