"""A catalog database of external Parquet tables."""

import json
import re
import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.operators.joins import join_null_safe
from hoopmart.session import run_concurrently
from hoopmart.storage.folders import (
    qualify_path,
    exists,
    recover_interrupted_replace,
    read_note,
    replacement,
    write_note,
)
from hoopmart.storage.scratch import new_folder

# Spark's placeholder for a null value in a partition folder name.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folder names do not encode partition column types, so a sidecar file stores the schema.
_LAYOUT_FILE = "_layout"


class Warehouse:
    """Stores each table as ``<folder>/<name>.parquet`` and registers it in ``database``."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.database = database
        # Use a separate database location so that dropping it cannot delete the tables' files.
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION :location",
            args={"location": f"{self.folder}/managed"},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(
            spark, new_folder(spark, "warehouse"), f"hoopmart_{uuid.uuid4().hex}"
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(name)}"

    def table_names(self) -> list[str]:
        """Return the sorted names of the registered tables."""
        tables = self.spark.sql(
            f"SHOW TABLES IN {_quote_identifier(self.database)}"
        ).collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def location(self, name: str) -> str:
        """Return the table's data path, which is always a direct child of the warehouse folder."""
        if not name or name != table_name_for(name):
            raise ValueError(
                f"A table name is lower-case letters, digits and _, not {name!r}"
            )
        return f"{self.folder}/{name}.parquet"

    def replace(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table.

        The data is written to a staging folder and swapped in once complete, so ``df`` may read
        from the table itself, and a failed load leaves the existing table registered and intact.
        """
        with replacement(self.spark, self.location(name)) as staging_path:
            df.write.partitionBy(*partition_by).parquet(staging_path)
            if partition_by:
                layout = json.dumps([df.schema.jsonValue(), list(partition_by)])
                write_note(self.spark, f"{staging_path}/{_LAYOUT_FILE}", layout)
        return self._declare(name, df.schema, partition_by)

    def merge(self, name: str, updates: DataFrame, touched: DataFrame) -> DataFrame:
        """Delete the rows that match the keys in ``touched`` and insert ``updates``.

        If the table is partitioned by one bigint column, only affected partitions are rewritten.
        The merge is idempotent and safe to retry after an interruption.
        """
        target = self[name]
        unchanged = join_null_safe(target, touched, touched.columns, "left_anti")
        columns = self.spark.catalog.listColumns(self.qualified(name))
        partition_by = [column.name for column in columns if column.isPartition]
        if [column.dataType for column in columns if column.isPartition] != ["bigint"]:
            return self.replace(name, unchanged.unionByName(updates), partition_by)

        (column,) = partition_by
        changed = join_null_safe(
            target, touched, touched.columns, "left_semi"
        ).unionByName(updates)
        partition_value = F.coalesce(
            F.col(column).cast("string"), F.lit(_NULL_PARTITION)
        )
        affected_values = [
            row[0] for row in changed.select(partition_value).distinct().collect()
        ]
        partition_folders = [f"{column}={value}" for value in affected_values]
        with replacement(
            self.spark, self.location(name), partition_folders
        ) as staging_path:
            merged = unchanged.filter(
                partition_value.isin(affected_values)
            ).unionByName(updates)
            merged.write.partitionBy(column).parquet(staging_path)
        return self._declare(name, target.schema, partition_by)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently. They must not read from one another."""
        run_concurrently(
            self.spark, *[partial(self.replace, *table) for table in tables.items()]
        )

    def publish(self, name: str, accepted: DataFrame, rejected: DataFrame) -> DataFrame:
        """Write accepted rows to table ``name``, quarantine rejected rows and return the table."""
        self.replace_all({name: accepted, quarantine_table_name(name): rejected})
        return self[name]

    def reopen(self, name: str) -> None:
        """Register a table written by an earlier process, unless it is already in the catalog."""
        recover_interrupted_replace(self.spark, self.location(name))
        layout_path = f"{self.location(name)}/{_LAYOUT_FILE}"
        if name in self or not exists(self.spark, layout_path):
            self.register(name, self.location(name))
        else:
            schema_json, partition_by = json.loads(read_note(self.spark, layout_path))
            self._declare(name, StructType.fromJson(schema_json), partition_by)

    def register(self, name: str, location: str) -> bool:
        """Register Parquet files as a new table. If it exists, do nothing and return False."""
        if name in self:
            return False
        self.spark.catalog.createTable(
            self.qualified(name), path=location, source="parquet"
        )
        try:
            # A partitioned table reads as empty until its partitions are registered in the catalog.
            self.spark.catalog.recoverPartitions(self.qualified(name))
        except AnalysisException as error:
            if error.getCondition() != "NOT_A_PARTITIONED_TABLE":
                raise
        return True

    def _declare(
        self, name: str, schema: StructType, partition_by: Sequence[str]
    ) -> DataFrame:
        """Recreate the table's catalog entry, since its schema or partitions may have changed."""
        table = self.qualified(name)
        partition_columns = ", ".join(map(_quote_identifier, partition_by))
        partition_clause = (
            f"PARTITIONED BY ({partition_columns})" if partition_columns else ""
        )
        definition = (
            f"{table} ({schema.toNullable().toDDL()}) USING parquet {partition_clause}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {definition} LOCATION :at", args={"at": self.location(name)}
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)
        return self[name]


def quarantine_table_name(name: str) -> str:
    """Return the name of the quarantine table for rows rejected from table ``name``."""
    return f"{name}_quarantine"


def table_name_for(stem: str) -> str:
    """Convert a file stem to a lowercase table name, replacing invalid characters with ``_``."""
    return re.sub(r"[^a-z0-9_]", "_", stem.lower())


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
