"""Register the Parquet datasets in a folder as external tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.operators.reshape import union_batches
from hoopmart.storage.folders import INCOMING, REPLACED, Entry, list_folder
from hoopmart.storage.warehouse import Warehouse, table_name_for

_SUFFIX = ".parquet"
_DESCRIPTION_SCHEMA = "table_name string, row_count bigint, column_count bigint"


def find_datasets(spark: SparkSession, folder: str) -> Iterator[Entry]:
    """Recursively yield every file or folder whose name ends in ``.parquet``.

    Files inside a dataset are never listed, so the cost does not grow with data volume.
    """
    for entry in list_folder(spark, folder):
        if entry.name.endswith(_SUFFIX):
            yield entry
        elif entry.is_folder and entry.name not in (INCOMING, REPLACED):
            yield from find_datasets(spark, entry.path)


def register_external_tables(warehouse: Warehouse, folder: str) -> list[str]:
    """Register each dataset under ``folder`` as a table named by its stem; return the new names.

    Schemas are inferred from the files and no data is copied. Existing tables are never modified,
    so if two datasets share a stem, only the first in path order is registered.
    """
    created_tables = []
    for dataset in sorted(
        find_datasets(warehouse.spark, folder), key=lambda entry: entry.path
    ):
        name = table_name_for(dataset.name.removesuffix(_SUFFIX))
        if name and warehouse.register(name, dataset.path):
            created_tables.append(name)
    return created_tables


def describe_tables(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` and ``column_count`` of every table, read through the catalog."""
    tables = {name: warehouse[name] for name in warehouse.table_names()}
    if not tables:
        return warehouse.spark.createDataFrame([], _DESCRIPTION_SCHEMA)
    return union_batches(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        )
        for name, df in tables.items()
    )
