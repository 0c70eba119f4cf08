"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from hoopmart.storage.folders import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MAX_SIZE_ESTIMATE = 10**500

_scoped_folders: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("own_folders")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Where the setting is absent, a session on one machine gets a temporary folder that lasts as
    long as the process. A cluster does not, because its executors could not see it.
    """
    sc = spark.sparkContext
    configured_path = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_path and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_path or _temporary_folder())
    return configured_path or sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/hoopmart-{purpose}-{uuid.uuid4().hex}"


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` as Parquet so they can be reused without recomputation.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics.
    """
    path = new_stage_folder(rows.sparkSession)
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def new_stage_folder(spark: SparkSession) -> str:
    """Return a unique staging path, cleaned up by the innermost ``temporary_stages`` block."""
    path = new_folder(spark, "stage")
    _scoped_folders.get([]).append((spark, path))
    return path


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the data staged in a block or decorated function when it exits.

    Intended for jobs that write their output. DataFrames that read staged data must not be used
    outside the block.
    """
    folders: list[tuple[SparkSession, str]] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for spark, path in folders:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


@contextmanager
def staged_briefly(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Stage ``rows`` in a ``temporary_stages`` block and yield them, read back with ``spark``."""
    with temporary_stages():
        path = new_stage_folder(spark)
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` and truncate lineage. Faster than ``stage`` for narrow rows.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates. In a loop the
    estimate can grow to millions of digits and stall the planner, so above ``_MAX_SIZE_ESTIMATE``
    the rows are staged instead, which resets it.
    """
    if estimated_bytes(rows) > _MAX_SIZE_ESTIMATE:
        return stage(rows)
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` without triggering a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="hoopmart-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
