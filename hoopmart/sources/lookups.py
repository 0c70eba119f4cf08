"""Parse manually maintained CSV lookup files from ``file_name`` and ``file_text`` rows."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from hoopmart.functions.cells import infer_narrowest_type, parse_cell
from hoopmart.operators.grids import (
    explode_grid_cells,
    explode_grid_rows,
    split_header_row,
)
from hoopmart.schemas import STRING, deduplicate_names, table
from hoopmart.storage.scratch import stage
from hoopmart.storage.warehouse import Warehouse, table_name_for

_CSV_SUFFIX = ".csv"
_COLUMN_TYPES = ("bigint", "double", "boolean")

_QUOTED_TEXT = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"(?:{_QUOTED_TEXT})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def read_lookup_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file in a folder as one row of ``file_name`` and ``file_text``."""
    files = spark.read.text(folder, wholetext=True)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return files.select(name.alias("file_name"), F.col("value").alias("file_text"))


def read_lookup_records(
    files: DataFrame, file_name: str, columns: Sequence[str]
) -> DataFrame:
    """Read the given columns of one file as strings, along with each record's ``row_no``."""
    grid = _parse_csv_grids(files.filter(F.col("file_name") == file_name))
    schema = table(**dict.fromkeys(columns, STRING))
    return explode_grid_rows(grid, schema, {name: name for name in columns})


def read_lookup_mapping(
    files: DataFrame, file_name: str, key: str, value: str
) -> DataFrame:
    """Read two columns of a file as a key-value mapping, keeping the first record per key."""
    records = read_lookup_records(files, file_name, [key, value]).dropna(subset=[key])
    return records.groupBy(key).agg(F.min_by(value, "row_no").alias(value))


def load_lookup_files(
    files: DataFrame, warehouse: Warehouse, reserved: Sequence[str] = ()
) -> DataFrame:
    """Write each CSV file to a typed table named after it, and return one row per cell.

    Each column is inferred as the first of bigint, double and boolean that fits all its values,
    falling back to string. Non-CSV files are skipped. A table name that collides with a
    ``reserved`` name gets a trailing underscore. Only column names and types are collected to the
    driver.
    """
    grids = stage(_parse_csv_grids(files))
    columns = _infer_column_types(grids)
    columns_by_file = defaultdict(list)
    for column in sorted(
        columns.collect(), key=lambda row: (row.table_name, row.col_no)
    ):
        columns_by_file[column.table_name].append(column)

    table_names = deduplicate_names(
        [table_name_for(stem) for stem in columns_by_file], reserved
    )
    tables = [
        _build_typed_table(grids, stem, cols) for stem, cols in columns_by_file.items()
    ]
    warehouse.replace_all(dict(zip(table_names, tables, strict=True)))

    cells = explode_grid_cells(grids, keep=["table_name"]).join(
        columns, ["table_name", "col_no"]
    )
    return cells.select(
        "table_name", "row_no", "column_name", "cell_text", "column_type"
    )


def _parse_csv_grids(files: DataFrame) -> DataFrame:
    """Parse CSV files into headers and rows, dropping byte-order marks and blank lines."""
    text = F.regexp_replace("file_text", r"\A\uFEFF", "")
    records = F.array_remove(F.regexp_extract_all(text, F.lit(_RECORD), 1), "")
    stem = F.left("file_name", F.length("file_name") - len(_CSV_SUFFIX))
    return files.filter(F.col("file_name").endswith(_CSV_SUFFIX)).select(
        stem.alias("table_name"), split_header_row(F.transform(records, _split_fields))
    )


def _split_fields(record: Column) -> Column:
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.transform(raw_fields, _unquote)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, rf"\A{_QUOTED_TEXT}", "$1")
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _infer_column_types(grids: DataFrame) -> DataFrame:
    # Append an empty record so that header-only files still produce their columns.
    padded = grids.withColumn(
        "rows", F.array_append("rows", F.array().cast("array<string>"))
    )
    column_name = F.coalesce("header", F.lit("")).alias("column_name")
    return (
        explode_grid_cells(padded, keep=["table_name"])
        .groupBy("table_name", "col_no", column_name)
        .agg(
            infer_narrowest_type(F.col("cell_text"), _COLUMN_TYPES).alias("column_type")
        )
    )


def _build_typed_table(
    grids: DataFrame, stem: str, columns: Sequence[Row]
) -> DataFrame:
    records = grids.filter(F.col("table_name") == stem).select(
        F.explode("rows").alias("cells")
    )
    typed_cols = [
        parse_cell(F.get("cells", col.col_no - 1), col.column_type) for col in columns
    ]
    return records.select(*typed_cols).toDF(
        *deduplicate_names([col.column_name for col in columns])
    )
