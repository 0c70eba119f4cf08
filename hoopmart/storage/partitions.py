"""Partitioned warehouse tables, reloaded with dynamic partition overwrite."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.storage.folders import exists
from hoopmart.storage.warehouse import Warehouse

PartitionSpec = Mapping[str, str | int | None]


class PartitionedTable:
    """A partitioned table, created or registered from existing files if not in the catalog.

    As usual in Spark, an empty string in a partition column is stored as null.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ):
        self.spark = warehouse.spark
        self.schema = schema
        self._table = warehouse.qualified(name)
        if name not in warehouse:
            self.spark.sql(
                f"CREATE TABLE {self._table} ({schema.toNullable().toDDL()}) USING parquet "
                "OPTIONS (partitionOverwriteMode 'dynamic') "
                f"PARTITIONED BY ({', '.join(partition_by)}) LOCATION :location",
                args={"location": warehouse.location(name)},
            )
            if exists(self.spark, warehouse.location(name)):
                self.spark.catalog.recoverPartitions(self._table)

    def read(self) -> DataFrame:
        """Return all rows, with columns in schema order."""
        return self.spark.table(self._table).select(*self.schema.names)

    def replace(self, df: DataFrame, partitions: Sequence[PartitionSpec] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others in ``partitions``.

        Old files remain until the new ones are written. All other partitions are unchanged.
        """
        to_truncate = [
            spec
            for spec in partitions
            if _has_rows(self.read(), _normalize_partition(spec))
            and not _has_rows(df, spec)
        ]
        table_columns = self.spark.table(self._table).columns
        df.select(*table_columns).write.insertInto(self._table, overwrite=True)
        for spec in to_truncate:
            self._empty(_normalize_partition(spec))

    def _empty(self, partition: PartitionSpec) -> None:
        spec_sql = ", ".join(f"{column} = :{column}" for column in partition)
        nulls = ", ".join(
            "NULL" for column in self.schema.names if column not in partition
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self._table} PARTITION ({spec_sql}) SELECT {nulls} WHERE false",
            args=dict(partition),
        )


def _normalize_partition(partition: PartitionSpec) -> PartitionSpec:
    return {
        column: None if value == "" else value for column, value in partition.items()
    }


def _has_rows(df: DataFrame, partition: PartitionSpec) -> bool:
    for column, value in partition.items():
        df = df.filter(F.col(column).eqNullSafe(value))
    return not df.isEmpty()
