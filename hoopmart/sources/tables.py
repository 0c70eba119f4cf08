"""Read input tables using their declared schemas."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from hoopmart.errors import DataError
from hoopmart.functions.dates import date_from_millis
from hoopmart.functions.numbers import nan_to_null
from hoopmart.schemas import BIGINT, BOX_SCORE_HEADERS, DATE, INPUT_TABLES
from hoopmart.storage.folders import exists


class Tables(Protocol):
    """A source of tables looked up by name, such as a dictionary, warehouse or folder."""

    def __getitem__(self, name: str, /) -> DataFrame: ...

    def __contains__(self, name: str, /) -> bool: ...


class InputFolder:
    """A folder of ``<name>.parquet`` input tables, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUT_TABLES[name]).parquet(self._path(name))

    def __contains__(self, name: str) -> bool:
        return exists(self.spark, self._path(name))

    def as_written(self, *names: str) -> dict[str, DataFrame]:
        """Read the tables that exist with their file schemas, for ``conform_to_schema``."""
        return {
            name: self.spark.read.parquet(self._path(name))
            for name in names
            if name in self
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform an externally written table to the declared column names, order and types.

    Names are matched case-insensitively, and the feed's source headers are accepted as aliases.
    Numeric ids are cast to strings and epoch milliseconds to dates where the schema requires it.
    Extra columns are dropped, and missing columns raise a ``DataError``.
    """
    if df.schema == schema:
        return df
    fields = {field.name.lower(): field for field in df.schema}
    for name, header in BOX_SCORE_HEADERS.items():
        if header.lower() in fields:
            fields.setdefault(name, fields[header.lower()])
    missing = [name for name in schema.names if name not in fields]
    if missing:
        raise DataError(f"Declared columns are missing: {', '.join(missing)}")
    return df.select(
        *[
            _cast_to_declared_type(fields[field.name], field.dataType).alias(field.name)
            for field in schema
        ]
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all double columns."""
    double_columns = [name for name, type_name in df.dtypes if type_name == "double"]
    return df.withColumns({name: nan_to_null(df[name]) for name in double_columns})


def _cast_to_declared_type(
    source_field: StructField, declared_type: DataType
) -> Column:
    column = F.col(source_field.name)
    if source_field.dataType == declared_type:
        return column
    if (source_field.dataType, declared_type) == (BIGINT, DATE):
        return date_from_millis(column)
    return column.cast(declared_type)
