"""Parquet tables with atomic commits, for merges and streaming sinks.

A commit is a regular Spark write to a new folder, followed by a numbered manifest (a "note") that
lists the few folders now making up the table. Readers use the latest manifest, so a failure at any
point leaves either the old or the new table state, and a batch's reads and listings do not grow
with the table's history. Data files are never renamed or deleted, which makes this safe on object
stores. Concurrent writers to a table are not supported.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hoopmart.operators.joins import join_null_safe, anti_join_null_safe
from hoopmart.schemas import BIGINT, BOOLEAN, columns_of, table
from hoopmart.storage.folders import (
    exists,
    list_folder,
    read_note,
    size_in_bytes,
    write_note,
)

# Commit kinds: a single batch, a compaction of earlier commits, or a full table snapshot.
_BATCH = "batch"
_FOLDED = "folded"
_SNAPSHOT = "snapshot"

_VERSION = "commit_version"
_REMOVED = "commit_removed"
_BUCKET = "commit_bucket"


class _Commit(NamedTuple):
    version: int
    kind: str
    buckets: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Commit":
        version, kind, buckets, _ = name.split("-")
        return cls(int(version), kind, int(buckets), name)


class _CommittedTable:
    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        max_batches: int = 16,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.max_batches = max_batches
        self._notes = 0

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return bool(self._live())

    def superseded_folders(self) -> list[str]:
        """List the folders the table no longer references, for a retention policy to remove."""
        live = self._live()
        return [
            entry.path
            for entry in list_folder(self.spark, f"{self.folder}/data")
            if live
            and (commit := _Commit.named(entry.name)) not in live
            and commit < live[-1]
        ]

    def _history(self) -> Iterator[list[_Commit]]:
        """Yield the commits listed in each manifest, newest manifest first."""
        step = 1
        while step:
            if exists(self.spark, self._note(self._notes + step - 1)):
                self._notes, step = self._notes + step, step * 2
            else:
                step //= 2
        for index in reversed(range(self._notes)):
            yield list(
                map(_Commit.named, read_note(self.spark, self._note(index)).split())
            )

    def _live(self, before: int | None = None) -> list[_Commit]:
        states = (
            live
            for live in self._history()
            if before is None or live[-1].version < before
        )
        return next(states, [])

    def _batch(self, version: int) -> list[_Commit]:
        for *_, last_commit in self._history():
            if last_commit.version <= version and last_commit.kind == _BATCH:
                return [last_commit] if last_commit.version == version else []
        return []

    def _unused_version(self, version: int | None) -> int | None:
        """Return the version to write (by default the next), or ``None`` if already committed."""
        latest_version = max((commit.version for commit in self._live()), default=-1)
        if version is None:
            return latest_version + 1
        return version if version > latest_version else None

    def _commit(
        self,
        rows: DataFrame,
        version: int,
        kind: str,
        kept: Sequence[_Commit],
        buckets: int = 1,
    ) -> list[_Commit]:
        """Commit ``rows`` on top of the ``kept`` commits and return the new live commits."""
        commit = _Commit.named(f"{version:010d}-{kind}-{buckets}-{uuid.uuid4().hex}")
        rows.write.parquet(
            self._path(commit), partitionBy=_BUCKET if buckets > 1 else None
        )
        live = [*kept, commit]
        write_note(
            self.spark, self._note(self._notes), "\n".join(entry.name for entry in live)
        )
        self._notes += 1
        return live

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _path(self, commit: _Commit) -> str:
        return f"{self.folder}/data/{commit.name}"

    def _note(self, index: int) -> str:
        return f"{self.folder}/commits/{index:010d}"


class AppendTable(_CommittedTable):
    """An append-only table.

    Once it exceeds ``max_batches`` commits, the most recent are compacted into one, leaving the
    leading commits that are each larger than all later ones combined. Each row is therefore
    rewritten a logarithmic number of times.
    """

    def append(self, rows: DataFrame, version: int | None = None) -> None:
        """Append rows. Pass a streaming batch id as ``version`` to make replays idempotent."""
        if (version := self._unused_version(version)) is None:
            return
        live = self._commit(
            rows.select(*self.schema.names), version, _BATCH, self._live()
        )
        if len(live) > self.max_batches:
            sizes = [size_in_bytes(self.spark, self._path(commit)) for commit in live]
            candidates = (
                i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
            )
            start = next(candidates, len(live) - 2)
            self._commit(self._rows(live[start:]), version, _FOLDED, live[:start])

    def read(self, version: int | None = None) -> DataFrame:
        """Read all rows, or only those appended by ``version``."""
        return self._rows(self._live() if version is None else self._batch(version))

    def _rows(self, commits: Sequence[_Commit]) -> DataFrame:
        return self._scan(list(map(self._path, commits)), self.schema)


class KeyedTable(_CommittedTable):
    """A merge-on-read table that supports upserts by key. A key may have any number of rows.

    A merge writes only a delta, which readers apply on top of the latest snapshot. After
    ``max_batches`` merges, the deltas are compacted into one commit, or into a new snapshot once
    they reach a quarter of the current snapshot's size.

    If ``bucket_by`` names one of the keys, files are hash-partitioned on it into ``buckets``, and
    lookups on it read only the matching buckets. The bucket count can be raised as the table grows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        bucket_by: str | None = None,
        buckets: int = 1,
        max_batches: int = 16,
    ):
        super().__init__(spark, folder, schema, max_batches)
        self.keys = list(keys)
        self.bucket_by = bucket_by
        self.buckets = buckets
        self._change_schema = table(
            **columns_of(schema), **{_VERSION: BIGINT, _REMOVED: BOOLEAN}
        )

    def create(self, rows: DataFrame) -> None:
        """Create the table from ``rows`` if it does not exist."""
        if not self.exists():
            self._store(rows.select(*self.schema.names), 0, _SNAPSHOT, [])

    def merge(
        self,
        rows: DataFrame,
        touched: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all existing rows for their keys.

        Keys in ``touched`` but not in ``rows`` are deleted. Pass a streaming batch id as
        ``version`` to make replays idempotent.
        """
        if (version := self._unused_version(version)) is None:
            return
        changes = rows.select(*self.schema.names, F.lit(False).alias(_REMOVED))
        if touched is not None:
            tombstones = touched.select(*self.keys, F.lit(True).alias(_REMOVED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn(_VERSION, F.lit(version).cast("bigint"))
        self._compact_if_due(
            *_split_snapshot_and_deltas(
                self._store(changes, version, _BATCH, self._live())
            )
        )

    def read(
        self, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table state prior to version ``before``.

        ``matching`` holds distinct values for a subset of columns and restricts the result to rows
        with those values. It is applied directly to the scans, so a small lookup shuffles little
        data even on a large table.
        """

        def filter_matching(rows: DataFrame) -> DataFrame:
            if matching is None or not set(matching.columns) <= set(rows.columns):
                return rows
            return join_null_safe(rows, matching, matching.columns, "left_semi")

        snapshot, deltas = _split_snapshot_and_deltas(self._live(before))
        snapshot_rows = filter_matching(
            self._scan(self._folders(snapshot, matching), self.schema)
        )
        if not deltas:
            return snapshot_rows
        changes = self._scan(self._folders(deltas, matching), self._change_schema)
        latest = self._latest_versions(
            filter_matching(changes.select(*self.keys, _VERSION))
        )
        upserts = filter_matching(changes.filter(~F.col(_REMOVED)))
        if len(deltas) > 1:
            upserts = join_null_safe(upserts, latest, latest.columns, "left_semi")
        upserts = upserts.select(*self.schema.names)
        if not snapshot:
            return upserts
        return anti_join_null_safe(snapshot_rows, latest, self.keys).unionByName(
            upserts
        )

    def merged_at(self, version: int) -> DataFrame:
        """Return the rows upserted by the merge at ``version``."""
        changes = self._scan(self._folders(self._batch(version)), self._change_schema)
        return changes.filter(~F.col(_REMOVED)).select(*self.schema.names)

    def compact(self) -> None:
        """Rewrite the current rows as a snapshot so that reads become a plain scan."""
        if deltas := _split_snapshot_and_deltas(self._live())[1]:
            self._store(self.read(), deltas[-1].version, _SNAPSHOT, [])

    def _store(
        self, rows: DataFrame, version: int, kind: str, kept: Sequence[_Commit]
    ) -> list[_Commit]:
        if self.buckets > 1:
            rows = rows.withColumn(_BUCKET, self._bucket(self.buckets)).hint(
                "rebalance", _BUCKET
            )
        return self._commit(rows, version, kind, kept, self.buckets)

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(F.col(self.bucket_by).cast("string")), F.lit(buckets))

    def _folders(
        self, commits: Sequence[_Commit], matching: DataFrame | None = None
    ) -> list[str]:
        """Return the folders to scan, pruning buckets that cannot contain ``matching`` rows."""
        if matching is None or self.bucket_by not in matching.columns:
            return list(map(self._path, commits))
        target_buckets = {
            (buckets, f"{_BUCKET}={bucket}")
            for buckets in {commit.buckets for commit in commits}
            for (bucket,) in matching.select(self._bucket(buckets)).distinct().collect()
        }
        return [self._path(commit) for commit in commits if commit.buckets == 1] + [
            entry.path
            for commit in commits
            for entry in list_folder(self.spark, self._path(commit))
            if (commit.buckets, entry.name) in target_buckets
        ]

    def _latest_versions(self, changes: DataFrame) -> DataFrame:
        return changes.groupBy(*self.keys).agg(F.max(_VERSION).alias(_VERSION))

    def _compact_if_due(self, snapshot: list[_Commit], deltas: list[_Commit]) -> None:
        if len(deltas) <= self.max_batches:
            return
        if 4 * self._size(deltas) >= self._size(snapshot):
            self.compact()
        else:
            changes = self._scan(self._folders(deltas), self._change_schema)
            latest = self._latest_versions(changes)
            compacted = join_null_safe(changes, latest, latest.columns, "left_semi")
            self._store(compacted, deltas[-1].version, _FOLDED, snapshot)

    def _size(self, commits: Sequence[_Commit]) -> int:
        return sum(size_in_bytes(self.spark, path) for path in self._folders(commits))


def _split_snapshot_and_deltas(
    live: list[_Commit],
) -> tuple[list[_Commit], list[_Commit]]:
    """Split the live commits into the snapshot, if any, and the deltas that follow it."""
    snapshot_count = sum(commit.kind == _SNAPSHOT for commit in live)
    return live[:snapshot_count], live[snapshot_count:]
