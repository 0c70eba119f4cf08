"""Export tables as JSON or CSV files and read them back losslessly."""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.operators.reshape import union_batches
from hoopmart.session import run_concurrently
from hoopmart.storage.folders import replacement

# Spark's default format would truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timeZone": "UTC",
}

# Escape quotes by doubling them, and preserve whitespace and line endings within values.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    **_TIMESTAMP_OPTIONS,
}

# Values may contain line breaks, so CSV files are not splittable and each is read by one task.
_CSV_FILE_ROWS = 100_000


def write_json_records(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``<folder>/<name>.json`` with files that each contain one array of records.

    Each task writes one file per Arrow batch. This avoids a shuffle and keeps each array, which
    is not splittable, small enough for a single reader. Returns the output path.
    """

    def to_json_arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {"value": ["[" + ",".join(batch["value"].to_pylist()) + "]"]}
            )

    path = f"{folder}/{name}.json"
    record = F.to_json(
        F.struct("*"), {"ignoreNullFields": "false", **_TIMESTAMP_OPTIONS}
    )
    arrays = df.select(record.alias("value")).mapInArrow(to_json_arrays, "value string")
    with replacement(df.sparkSession, path) as staging_path:
        arrays.write.option("maxRecordsPerFile", 1).text(staging_path)
    return path


def read_json_records(
    spark: SparkSession, path: str, schema: StructType, *, multi_line: bool = False
) -> DataFrame:
    """Read JSON files with one record or array of records per line, failing on malformed records.

    With ``multi_line``, each file contains one array or record, which may span multiple lines.
    """
    reader = spark.read.schema(schema).options(**_TIMESTAMP_OPTIONS)
    return reader.json(path, mode="FAILFAST", multiLine=multi_line)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Overwrite ``<folder>/<name>.csv`` with CSV files that have a header, and return the path.

    Nulls are written as empty fields and empty strings as ``""``. Rows per file are capped.
    """
    path = f"{folder}/{name}.csv"
    with replacement(df.sparkSession, path) as staging_path:
        df.write.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_FILE_ROWS).csv(
            staging_path
        )
    return path


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV files with a header. If ``schema`` is omitted, it is inferred in an extra pass.

    Fails on a malformed record or a header that does not match the schema.
    """
    # By default "" is also read as null. A random null sentinel preserves empty strings.
    reader = spark.read.options(
        **_CSV_DIALECT, nullValue=uuid.uuid4().hex, mode="FAILFAST"
    )
    return reader.csv(
        path, schema, inferSchema=schema is None, enforceSchema=False, multiLine=True
    )


def read_batches(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read Parquet batches, each with its own schema, and union them by column name.

    Batches with the same schema share one scan, so the plan stays small even with many batches.
    """
    paths_by_schema: dict[StructType, list[str]] = {}
    batches = run_concurrently(
        spark, *[partial(spark.read.parquet, path) for path in paths]
    )
    for path, batch in zip(paths, batches, strict=True):
        paths_by_schema.setdefault(batch.schema, []).append(path)
    return union_batches(
        spark.read.schema(schema).parquet(*group)
        for schema, group in paths_by_schema.items()
    )
