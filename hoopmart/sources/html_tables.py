"""Extract a single table from an HTML page.

Spark's built-in functions cannot handle cell spans or character entities, so this step runs as a
Python UDF over Arrow batches. It only processes the tags that define table structure, which is
several times faster than a full HTML parser.
"""

import html
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""

# Elements whose content is not parsed as markup: non-rendered code and plain-text fields.
_CODE_TAGS = ("script", "style", "iframe", "noembed", "noframes")
_TEXT_TAGS = ("textarea", "title", "xmp")

_TOKEN = re.compile(
    rf"""
    <(?: (?P<tag> (?P<raw>{"|".join(_CODE_TAGS + _TEXT_TAGS)}) (?=[\s/>]) | /?[a-z][^\s/>]*+ )
         (?P<attributes>{_ATTRIBUTES}) (?:>|\Z)
         (?(raw) (?P<inside>.*?) (?=</(?P=raw)[\s/>]|\Z) )
       | !-- (?: -?> | .*? (?:--!?>|\Z) )
       | [!?/] [^>]*+ (?:>|\Z)  # Declarations, instructions and nameless end tags are comments.
    )
    (?P<text> (?:[^<]++|<(?![a-z!?/]))*+ )
    (?: </t[dh]> (?=<t[dh][\s>]) )?  # An end tag right before the next cell says nothing.
    """,
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_SECTION_TAGS = {"thead", "tbody", "tfoot", "/thead", "/tbody", "/tfoot"}

# The HTML standard's upper limit on colspan.
_MAX_COLSPAN = 1000

# Cells use several times more memory as Python objects than in Arrow, so parse in small batches.
_PAGE_BATCH_SIZE = 32

# A cell's raw attribute string and its text fragments.
_Cell = tuple[str, list[str]]


def html_table(page: Column, table_id: str) -> Column:
    """Extract the first table with the given id as a 2D array of cell text, or null if absent."""

    @F.arrow_udf("array<array<string>>")
    def extract(pages: pa.Array) -> pa.Array:
        table_type = pa.list_(pa.list_(pa.string()))
        chunks = []
        for start in range(0, len(pages), _PAGE_BATCH_SIZE):
            batch = pages.slice(start, _PAGE_BATCH_SIZE).to_pylist()
            chunks.append(
                pa.array([read_table(doc or "", table_id) for doc in batch], table_type)
            )
        return pa.chunked_array(chunks, table_type).combine_chunks()

    return extract(page)


def read_table(page: str, table_id: str) -> list[list[str | None]] | None:
    """Return the rows of the first table with the given id, in document order.

    Tables inside comments and scripts are ignored. A spanned cell is repeated in every position it
    covers. Cell text has tags stripped, entities decoded and whitespace collapsed; empty cells
    become ``None``.
    """
    tokens = (token.groups("") for token in _TOKEN.finditer(page))
    for tag, _, attributes, _, _ in tokens:
        if tag.lower() == "table" and _get_attribute(attributes, "id") == table_id:
            return [
                row
                for section in _parse_sections(tokens)
                for row in _expand_spans(section)
            ]
    return None


def _parse_sections(tokens: Iterator[tuple[str, ...]]) -> list[list[list[_Cell]]]:
    """Group cells by section (head, body or foot) and row until the current table closes."""
    sections: list[list[list[_Cell]]] = [[]]
    row = content = None
    nesting_depth = 0
    for tag, _, attributes, raw_text, text in tokens:
        tag = tag.lower()
        if nesting_depth or tag == "table":
            nesting_depth += (tag == "table") - (tag == "/table")
        elif tag in ("td", "th"):
            if row is None:
                sections[-1].append(row := [])
            row.append((attributes, content := []))
        elif tag in ("/td", "/th"):
            content = None
        elif tag == "tr":
            row, content = [], None
            sections[-1].append(row)
        elif tag == "/tr":
            row = content = None
        elif tag in _SECTION_TAGS:
            row = content = None
            sections.append([])
        elif tag == "/table":
            break
        if content is not None:
            content.append(raw_text + text if raw_text and tag in _TEXT_TAGS else text)
    return sections


def _expand_spans(section: list[list[_Cell]]) -> list[list[str | None]]:
    """Expand a section's cells into a grid, skipping positions filled by earlier spans."""
    grid: list[dict[int, str | None]] = [{} for _ in section]
    for row_index, cells in enumerate(section):
        row, column = grid[row_index], 0
        for attributes, content in cells:
            while column in row:
                column += 1
            row[column] = text = (
                " ".join(html.unescape("".join(content)).split()) or None
            )
            if "span" in attributes.lower():
                colspan = min(_parse_span(attributes, "colspan") or 1, _MAX_COLSPAN)
                rowspan = _parse_span(attributes, "rowspan") or len(grid)
                for spanned_row in grid[row_index : row_index + rowspan]:
                    spanned_row.update(
                        dict.fromkeys(range(column, column + colspan), text)
                    )
    return [
        [row.get(column) for column in range(max(row, default=-1) + 1)] for row in grid
    ]


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return html.unescape("".join(value_groups))
    return None


def _parse_span(attributes: str, name: str) -> int:
    digits = re.match(r"\s*([0-9]{1,9})", _get_attribute(attributes, name) or "")
    return int(digits[1]) if digits else 1
