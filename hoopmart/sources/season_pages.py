"""Parse landed season pages and extract their team totals."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from hoopmart.functions.cells import lower_ascii, infer_narrowest_type, parse_cell
from hoopmart.functions.numbers import DECIMAL
from hoopmart.operators.grids import (
    explode_grid_cells,
    explode_grid_rows,
    split_header_row,
)
from hoopmart.schemas import BIGINT, DOUBLE, STRING, deduplicate_names, table
from hoopmart.sources.html_tables import html_table
from hoopmart.storage.scratch import stage

# The HTML id of the team totals table, and the default range of years to load.
TOTALS_TABLE_ID = "totals-team"
FIRST_YEAR = 2023
LAST_YEAR = 2025

# The headers of the totals table, in page order.
TOTALS_HEADERS = (
    "Rk Team G MP FG FGA FG% 3P 3PA 3P% 2P 2PA 2P% FT FTA FT% ORB DRB TRB AST STL BLK TOV PF PTS"
).split()

# Words that replace a header's leading digit in its column name.
LEADING_DIGITS = {"2": "Two", "3": "Three"}

OTHER_CELLS = "other_cells"

_HTTP_OK = 200
_ROW_KEY = ["fetch_id", "row_no"]
_SEASON_URL = r"(?s)\A(.*/([A-Za-z0-9]+)_)([0-9]{4})\.html\z"


def season_url(base_url: Column, year: Column) -> Column:
    """Build the URL of a league's page for the season ending in ``year``."""
    return F.concat(base_url, year.cast("string"), F.lit(".html"))


def clean_header(header: str) -> str:
    """Return a header's stored column name, e.g. ``3PA`` -> ``ThreePA``, ``2P%`` -> ``TwoP%``."""
    return LEADING_DIGITS.get(header[:1], header[:1]) + header[1:]


def plain_name(header: str) -> str:
    """Convert a header to a SQL identifier that needs no quoting, e.g. ``2P%`` -> ``twop_pct``."""
    return clean_header(header).lower().replace("%", "_pct")


def html_cells(pages: DataFrame, table_id: str = TOTALS_TABLE_ID) -> DataFrame:
    """Extract all data cells of the given table from each successful fetch, for any schema."""
    return explode_grid_cells(
        _extract_fetched_tables(pages, table_id), keep=["fetch_id"]
    )


def infer_schema(cells: DataFrame) -> DataFrame:
    """Infer a column name and the narrowest compatible type for each header in ``html_cells``."""
    column_stats = (
        cells.filter(F.col("header").isNotNull())
        .groupBy("header")
        .agg(
            _infer_column_type().alias("column_type"),
            F.count_distinct("fetch_id").alias("pages"),
            F.count_if(F.col("cell_text").isNull()).alias("null_cells"),
        )
    )
    column_name = _clean_header_cell(F.col("header")).alias("column_name")
    return column_stats.select(
        "header", column_name, "column_type", "pages", "null_cells"
    )


def html_rows(
    pages: DataFrame,
    table_id: str = TOTALS_TABLE_ID,
    headers: Sequence[str] | Mapping[str, DataType] = tuple(TOTALS_HEADERS),
) -> DataFrame:
    """Extract the rows of the given table from each successful fetch, retaining all cells.

    ``headers`` become columns with cleaned names. If no types are supplied, the narrowest types
    that fit all pages are inferred. ``other_cells`` maps each remaining header to its cells.
    """
    grids, types = _extract_fetched_tables(pages, table_id), headers
    if not isinstance(types, Mapping):
        grids = stage(grids)
        types = _infer_header_types(grids, list(headers))
    column_names = deduplicate_names(map(clean_header, types), [*_ROW_KEY, OTHER_CELLS])
    header_map = dict(zip(column_names, types, strict=True))
    schema = table(**{name: types[header] for name, header in header_map.items()})
    return explode_grid_rows(
        grids, schema, header_map, ["fetch_id"], _parse_page_cell, others=OTHER_CELLS
    )


def season_tables(
    pages: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row per league and year, with the totals table of its latest successful fetch.

    Every league with at least one fetch is expected to have a page for each year in the range.
    ``outcome`` is ``missing`` (never fetched), ``failed`` (no successful fetch), ``no_table`` or
    ``ok``. The latest fetch is selected without reading any HTML, and only that fetch is parsed.
    """
    success_order = F.when(
        F.col("status") == _HTTP_OK, F.struct("fetched_at", "fetch_id")
    )
    fetch_stats = pages.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.max(success_order)["fetch_id"].alias("fetch_id"),
    )
    expected = _build_expected_urls(pages, first_year, last_year).join(
        fetch_stats, "url", "left"
    )
    unavailable = expected.filter(F.col("fetch_id").isNull()).withColumn(
        "outcome", F.when(F.col("fetches").isNull(), "missing").otherwise("failed")
    )
    year = F.regexp_extract("url", _SEASON_URL, 3).try_cast("int")
    successful = pages.filter(
        (F.col("status") == _HTTP_OK) & year.between(first_year, last_year)
    )
    latest = successful.select("fetch_id", "html").join(expected, "fetch_id")
    parsed = _with_table(latest, TOTALS_TABLE_ID).withColumn(
        "outcome", F.when(F.col("rows").isNull(), "no_table").otherwise("ok")
    )
    return parsed.unionByName(unavailable, allowMissingColumns=True).fillna(
        {"fetches": 0}
    )


def audit_pages(tables: DataFrame) -> DataFrame:
    """Return the fetch count and outcome for each page in ``season_tables``."""
    return tables.select("url", "season_year", "fetches", "outcome")


def season_totals(tables: DataFrame) -> DataFrame:
    """Explode ``season_tables`` into typed rows with cleaned column names, including footers."""
    headers = {clean_header(header): header.lower() for header in TOTALS_HEADERS}
    grids = tables.withColumn("headers", F.transform("headers", lower_ascii))
    schema = table(**{name: _type_of(name) for name in headers})
    rows = explode_grid_rows(
        grids, schema, headers, ["league", "season_year"], _parse_page_cell
    )
    return rows.select("league", *headers, "season_year")


def with_plain_names(totals: DataFrame) -> DataFrame:
    """Rename every season totals column using ``plain_name``."""
    return totals.toDF(*map(plain_name, totals.columns))


def _build_expected_urls(
    pages: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    if first_year > last_year:
        raise ValueError(
            f"The first year, {first_year}, is after the last, {last_year}"
        )
    leagues = pages.select(
        F.regexp_extract("url", _SEASON_URL, 1).alias("base"),
        F.regexp_extract("url", _SEASON_URL, 2).alias("league"),
    )
    years = F.sequence(F.lit(first_year), F.lit(last_year)).cast("array<bigint>")
    return (
        leagues.filter(F.col("base") != "")
        .distinct()
        .withColumn("season_year", F.explode(years))
        .withColumn("url", season_url(F.col("base"), F.col("season_year")))
        .drop("base")
    )


def _extract_fetched_tables(pages: DataFrame, table_id: str) -> DataFrame:
    successful = pages.filter(F.col("status") == _HTTP_OK)
    return _with_table(successful.select("fetch_id", "html"), table_id)


def _with_table(pages: DataFrame, table_id: str) -> DataFrame:
    return pages.select(
        "*", split_header_row(html_table(F.col("html"), table_id))
    ).drop("html")


def _infer_column_type() -> Column:
    return infer_narrowest_type(
        _strip_commas(F.col("cell_text")), ["bigint", "double"], DECIMAL
    )


def _infer_header_types(grids: DataFrame, headers: list[str]) -> dict[str, DataType]:
    cells = explode_grid_cells(
        grids.withColumn("page_headers", F.col("headers")), keep=["page_headers"]
    )
    is_first_occurrence = F.col("col_no") == F.array_position(
        "page_headers", F.col("header")
    )
    selected_cells = cells.filter(F.col("header").isin(headers) & is_first_occurrence)
    inferred_types = dict(
        selected_cells.groupBy("header").agg(_infer_column_type()).collect()
    )
    return {
        header: DataType.fromDDL(inferred_types.get(header, "string"))
        for header in headers
    }


def _type_of(name: str) -> DataType:
    if name == "Team":
        return STRING
    return DOUBLE if name == "Rk" or name.endswith("%") else BIGINT


def _parse_page_cell(text: Column, type_name: str) -> Column:
    return text if type_name == "string" else parse_cell(_strip_commas(text), type_name)


def _strip_commas(text: Column) -> Column:
    return F.replace(text, F.lit(","))


def _clean_header_cell(header: Column) -> Column:
    for digit, word in LEADING_DIGITS.items():
        header = F.regexp_replace(header, rf"\A{digit}", word)
    return header
