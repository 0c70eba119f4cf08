"""File system utilities for any Hadoop-compatible storage that Spark can access."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Staging folder for new data and backup folder for the data it replaces.
INCOMING, REPLACED = "_incoming", "_replaced"


class Entry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    path: str
    is_folder: bool


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_folder(spark: SparkSession, path: str) -> list[Entry]:
    """Return a folder's direct children sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    children = [
        (status.getPath(), status.isDirectory())
        for status in fs.listStatus(hadoop_path)
    ]
    return sorted(
        Entry(child.getName(), child.toString(), is_dir) for child, is_dir in children
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files under ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


@contextmanager
def replacement(
    spark: SparkSession, path: str, parts: Sequence[str] = ("",)
) -> Iterator[str]:
    """Yield a staging folder that replaces ``path`` if the block succeeds.

    On failure, ``path`` is unchanged. If ``parts`` is given, only those subfolders are swapped.
    Old data is moved to ``_replaced`` next to ``path``; deleting it is left to a retention policy.
    """
    parent, _, name = path.rpartition("/")
    version = f"{name}-{uuid.uuid4().hex}"
    staging_path = f"{parent}/{INCOMING}/{version}"
    backup_path = f"{parent}/{REPLACED}/{version}"
    fs, staging_hadoop_path = resolve_hadoop_path(spark, staging_path)
    try:
        yield staging_path
    except BaseException:
        fs.delete(staging_hadoop_path, True)
        raise
    with ExitStack() as rollback:
        for part in parts:
            for source, target in ((path, backup_path), (staging_path, path)):
                if exists(spark, f"{source}/{part}"):
                    _move(spark, f"{source}/{part}", f"{target}/{part}")
                    rollback.callback(
                        _move, spark, f"{target}/{part}", f"{source}/{part}"
                    )
        rollback.pop_all()
    fs.delete(staging_hadoop_path, True)


def recover_interrupted_replace(spark: SparkSession, path: str) -> None:
    """Complete a swap that crashed between moving the old folder out and the new one in."""
    parent, _, name = path.rpartition("/")
    for staged in list_folder(spark, f"{parent}/{INCOMING}"):
        backup_path = f"{parent}/{REPLACED}/{staged.name}"
        if staged.name.startswith(f"{name}-") and exists(spark, backup_path):
            for part in (
                "",
                *[entry.name for entry in list_folder(spark, backup_path)],
            ):
                if exists(spark, f"{staged.path}/{part}") and not exists(
                    spark, f"{path}/{part}"
                ):
                    _move(spark, f"{staged.path}/{part}", f"{path}/{part}")


def _move(spark: SparkSession, source: str, target: str) -> None:
    (fs, src), (_, dst) = resolve_hadoop_path(spark, source), resolve_hadoop_path(
        spark, target
    )
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"Cannot move {source} to {target}")


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a temporary file and rename it, so ``path`` is never partial."""
    temp_path = f"{path}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.writeUTF(text)
    _move(spark, temp_path, path)


def read_note(spark: SparkSession, path: str) -> str:
    """Read a string written by ``write_note``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readUTF()


def write_marker(spark: SparkSession, path: str) -> None:
    """Create a marker file. It is empty, so readers can never see a partial write."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
