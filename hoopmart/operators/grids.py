"""Flatten tables nested in a row as a ``headers`` array and a ``rows`` array of cell arrays."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.functions.cells import parse_cell


def explode_grid_rows(
    grids: DataFrame,
    schema: StructType,
    headers: Mapping[str, str],
    keep: Sequence[str] = (),
    parse: Callable[[Column, str], Column] = parse_cell,
    *,
    keep_empty: bool = False,
    others: str | None = None,
) -> DataFrame:
    """Explode grids into typed rows: the ``keep`` columns, a 1-based ``row_no``, then ``schema``.

    Each column reads the cell under the first header matching its entry in ``headers``, and is null
    if that header or cell is missing. With ``keep_empty``, an empty grid produces one row with a
    null ``row_no``. ``others`` names a trailing map column that groups all remaining cells by
    header, using an empty string for null headers.

    Header positions are resolved once per grid. Cells are parsed in one loop per type, because an
    expression per column would generate a method too large for the JVM to compile.
    """
    names_by_type: dict[str, list[str]] = {}
    select_exprs = []
    for field in schema:
        type_name = field.dataType.simpleString()
        same_type_names = names_by_type.setdefault(type_name, [])
        select_exprs.append(f"get({type_name}_values, {len(same_type_names)})")
        same_type_names.append(field.name)

    def find_indices(type_name: str) -> Column:
        target_headers = F.lit([headers[name] for name in names_by_type[type_name]])
        indices = F.transform(
            target_headers, lambda name: F.array_position("headers", name) - 1
        )
        return indices.cast("array<int>").alias(f"{type_name}_places")

    def parse_values(type_name: str) -> Column:
        cells = F.transform(f"{type_name}_places", lambda i: F.get("cells", i))
        return F.transform(cells, lambda cell: parse(cell, type_name)).alias(
            f"{type_name}_values"
        )

    index_cols = list(map(find_indices, names_by_type))
    value_cols = list(map(parse_values, names_by_type))
    extra_names = []
    if others:
        index_cols.append(
            _unselected_header_positions(list(headers.values())).alias("other_places")
        )
        value_cols.append(
            F.transform_values("other_places", _cells_at).alias("other_values")
        )
        select_exprs.append("other_values")
        extra_names.append(others)

    # Use an outer explode: Spark adds a non-empty filter before a plain one, recomputing the rows.
    return (
        grids.select(*keep, "rows", *index_cols)
        .select("*", F.posexplode_outer("rows").alias("row_index", "cells"))
        .filter(F.col("row_index").isNotNull() | keep_empty)
        .select(*keep, "row_index", *value_cols)
        .selectExpr(*keep, "row_index + 1L", *select_exprs)
        .toDF(*keep, "row_no", *schema.names, *extra_names)
    )


def _unselected_header_positions(selected: list[str]) -> Column:
    """Map each header to its positions, excluding the first position of ``selected`` headers."""

    def get_header(index: Column) -> Column:
        return F.coalesce(F.get("headers", index), F.lit(""))

    def group_by_header(places: Column) -> Column:
        names = F.array_distinct(F.transform(places, get_header))
        indices = F.transform(
            names, lambda name: F.filter(places, lambda i: get_header(i) == name)
        )
        return F.map_from_arrays(names, indices)

    excluded = F.transform(
        F.lit(selected), lambda name: F.array_position("headers", name) - 1
    )
    remaining = F.array_except(
        F.transform("headers", lambda _, i: i), excluded.cast("array<int>")
    )
    return F.transform(F.array(remaining), group_by_header)[0]


def _cells_at(_: Column, places: Column) -> Column:
    return F.transform(places, lambda i: F.get("cells", i))


def explode_grid_cells(grids: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return ``row_no``, ``col_no``, ``header`` and ``cell_text`` for each grid row and header.

    Both numbers are 1-based. Missing cells are null, and cells beyond the headers are ignored.
    """
    return (
        grids.select(*keep, "headers", F.posexplode("rows").alias("row_index", "cells"))
        .select("*", F.posexplode("headers").alias("col_index", "header"))
        .select(
            *keep,
            (F.col("row_index") + 1).cast("bigint").alias("row_no"),
            (F.col("col_index") + 1).cast("bigint").alias("col_no"),
            "header",
            F.get("cells", "col_index").alias("cell_text"),
        )
    )


def split_header_row(table: Column) -> Column:
    """Split an array of records into ``headers`` (the first record) and ``rows`` (the rest).

    Returns a generator expression that evaluates ``table`` once, however often its fields are used.
    """
    return F.inline(
        F.transform(
            F.array(table),
            lambda records: F.struct(
                F.get(records, 0).alias("headers"),
                F.slice(records, 2, F.array_size(records)).alias("rows"),
            ),
        )
    )
