"""Find and replace text spans using Spark built-in functions.

Offsets are zero-based code point positions, and ends are exclusive. All functions run in
near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# UTF-32 has fixed-width code points. Prepending a BOM preserves a substring's own leading U+FEFF.
_WIDE = "UTF-32"
_WIDE_BYTES = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``end``, ``value``, ``before`` and ``after``. The last two hold up to
    ``context_chars`` characters of surrounding text, stopping at the adjacent matches.
    """

    def build_spans(matches: Column) -> Column:
        values, gaps = matches["values"], matches["gaps"]
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(lengths, add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0).alias("values")
    return let(F.struct(values, F.split(text, pattern).alias("gaps")), build_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span (``kind``, ``start``, ``end``) in ``text`` with ``replacement(span)``.

    A span that overlaps earlier spans is trimmed, or dropped if they cover it completely.
    """

    def rebuild_text(inputs: Column) -> Column:
        utf32_text = inputs["wide"]
        disjoint_spans = inputs["parts"]

        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(
                utf32_text, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded), _WIDE)

        def get_previous_end(i: Column) -> Column:
            return F.coalesce(F.get(disjoint_spans, i - 1)["end"], F.lit(0))

        segments = F.transform(
            disjoint_spans,
            lambda span, i: F.concat(
                slice_text(get_previous_end(i), span["start"]), replacement(span)
            ),
        )
        tail = slice_text(get_previous_end(F.size(disjoint_spans)), F.length(text))
        return F.concat(F.array_join(segments, ""), tail)

    utf32_text = F.encode(F.make_valid_utf8(text), _WIDE).alias("wide")
    replaced = let(
        F.struct(utf32_text, _resolve_overlaps(spans).alias("parts")), rebuild_text
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)


def _resolve_overlaps(spans: Column) -> Column:
    """Sort spans by start, longest first on ties, and trim any overlap with earlier spans."""

    def trim_overlaps(sorted_spans: Column) -> Column:
        max_ends = F.array_prepend(_prefix_scan(sorted_spans["end"], F.greatest), 0)
        trimmed_spans = F.zip_with(
            sorted_spans,
            max_ends,
            lambda span, max_end: F.struct(
                span["kind"].alias("kind"),
                F.greatest(span["start"], max_end).alias("start"),
                span["end"].alias("end"),
            ),
        )
        return F.filter(trimmed_spans, lambda span: span["start"] < span["end"])

    def to_sort_key(span: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(start, -span["end"], end, span["kind"].alias("kind"))

    return let(F.sort_array(F.transform(spans, to_sort_key)), trim_overlaps)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of non-negative numbers, doubling the stride each pass."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    levels = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
    return F.aggregate(levels, values, scan_level)
