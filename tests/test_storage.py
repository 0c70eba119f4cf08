"""Tests for table overwrites, partitioning, merges and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoopmart.schemas import BIGINT, STRING, table
from hoopmart.storage import commits, folders, scratch
from hoopmart.storage.commits import AppendTable, KeyedTable
from hoopmart.storage.partitions import PartitionedTable
from hoopmart.storage.warehouse import Warehouse
from tests.compare import assert_rows, get_file_mtimes
from tests.rows import make_df

NOTES_SCHEMA = table(id=BIGINT, note=STRING)


def make_notes_df(spark, *rows):
    return make_df(spark, NOTES_SCHEMA, rows)


def test_replace_creates_external_table_with_only_new_rows(spark, warehouse):
    warehouse.replace("notes", make_df(spark, "other double", [(1.0,)]))
    assert_rows(warehouse.replace("notes", make_notes_df(spark, (2, "b"))), [(2, "b")])
    assert spark.catalog.getTable(warehouse.qualified("notes")).tableType == "EXTERNAL"
    assert_rows(spark.read.parquet(f"{warehouse.folder}/notes.parquet"), [(2, "b")])


def test_replace_can_overwrite_its_source_table(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a folder"), "own_input")
    stored_df = warehouse.replace("notes", make_notes_df(spark, (1, "a")))
    assert_rows(warehouse.replace("notes", stored_df.union(stored_df)), [(1, "a")] * 2)


def test_failed_write_preserves_table_and_leaves_no_orphan_files(spark, warehouse):
    warehouse.replace("notes", make_notes_df(spark, (1, "a")))
    mtimes_before = get_file_mtimes(warehouse.folder)
    failing_df = spark.range(9, numPartitions=1).selectExpr(
        "if(id < 8, id, raise_error('x')) AS n"
    )
    with pytest.raises(PySparkException):
        warehouse.replace("notes", failing_df)
    assert_rows(warehouse["notes"], [(1, "a")])
    assert get_file_mtimes(warehouse.folder) == mtimes_before


def test_failed_directory_swap_is_rolled_back(spark, warehouse, monkeypatch):
    def fail_on_incoming_move(spark, source, target, move=folders._move):
        if folders.INCOMING in source:
            raise OSError
        move(spark, source, target)

    warehouse.replace("notes", make_notes_df(spark, (1, "a")))
    monkeypatch.setattr(folders, "_move", fail_on_incoming_move)
    with pytest.raises(OSError):
        warehouse.replace("notes", make_notes_df(spark, (2, "b")))
    assert_rows(warehouse["notes"], [(1, "a")])


@pytest.mark.parametrize("partition_by", [[], ["id"]])
def test_crash_between_renames_loses_no_rows(spark, warehouse, partition_by):
    def fail_after_first_move(spark, source, target, move=folders._move):
        if folders.REPLACED not in target:
            raise InterruptedError
        move(spark, source, target)

    warehouse.replace("notes", make_notes_df(spark, (1, "a"), (1, "b")), partition_by)
    with pytest.MonkeyPatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(folders, "_move", fail_after_first_move)
        warehouse.merge(
            "notes", make_notes_df(spark, (1, "c")), make_notes_df(spark, (1, "a"))
        )
    restarted = Warehouse(spark, warehouse.folder, f"{warehouse.database}_restarted")
    restarted.reopen("notes")
    assert_rows(
        restarted["notes"].select("id", "note"),
        make_notes_df(spark, (1, "b"), (1, "c")),
    )


def test_merge_rewrites_only_changed_partitions(spark, warehouse):
    warehouse.replace(
        "notes", make_notes_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")), ["id"]
    )
    mtimes_before = get_file_mtimes(f"{warehouse.location('notes')}/id=2")
    affected_keys_df = make_df(spark, "note string", [("a",), ("d",)])
    for _ in range(2):
        merged_df = warehouse.merge(
            "notes", make_notes_df(spark, (3, "a")), affected_keys_df
        )
        assert_rows(merged_df.select("id", "note"), [(3, "a"), (1, "b"), (2, "c")])
    assert get_file_mtimes(f"{warehouse.location('notes')}/id=2") == mtimes_before


@pytest.mark.parametrize("name", ["", "../outside", "a/b", "Upper"])
def test_table_name_validation_prevents_path_traversal(spark, warehouse, name):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace(name, make_notes_df(spark))


def test_only_specified_partitions_are_overwritten_or_cleared(spark, warehouse):
    target = PartitionedTable(warehouse, "notes", NOTES_SCHEMA, ["id"])
    target.replace(make_notes_df(spark, (1, "a"), (2, "b"), (3, "c"), (None, "d")))
    mtimes_before = get_file_mtimes(f"{warehouse.location('notes')}/id=3")

    target.replace(make_notes_df(spark, (1, "new")), [{"id": 1}, {"id": 2}, {"id": 9}])
    assert_rows(target.read(), [(1, "new"), (3, "c"), (None, "d")])
    assert get_file_mtimes(f"{warehouse.location('notes')}/id=3") == mtimes_before

    other_warehouse = Warehouse(spark, warehouse.folder, f"{warehouse.database}_later")
    assert_rows(
        PartitionedTable(other_warehouse, "notes", NOTES_SCHEMA, ["id"]).read(),
        target.read(),
    )


def test_append_is_idempotent_per_version(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert_rows(log.read(), [])
    for version in (0, 0, 1):
        log.append(make_notes_df(spark, (version, "a")), version)
    assert_rows(log.read(), [(0, "a"), (1, "a")])
    assert_rows(log.read(1), [(1, "a")])


def test_append_compaction_limits_directories_scanned(spark, tmp_path):
    log = AppendTable(spark, str(tmp_path), NOTES_SCHEMA, max_batches=2)
    for version in range(7):
        log.append(make_notes_df(spark, (version, "a")), version)
    reopened = AppendTable(spark, str(tmp_path), NOTES_SCHEMA)
    assert_rows(reopened.read(), [(version, "a") for version in range(7)])
    assert len({Path(file).parent for file in reopened.read().inputFiles()}) <= 2
    assert_rows(reopened.read(4), [(4, "a")])


def test_lookup_prunes_buckets_after_bucket_count_increases(spark, tmp_path):
    def open_table(num_buckets):
        return KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], "id", num_buckets)

    open_table(4).create(spark.range(100).withColumn("note", F.lit("old")))
    open_table(8).merge(spark.range(50, 100).withColumn("note", F.lit("new")))
    assert len(open_table(8).read().inputFiles()) == 12
    for row in [(7, "old"), (70, "new")]:
        result_df = open_table(8).read(matching=make_notes_df(spark, row).select("id"))
        assert_rows(result_df, [row])
        assert len(result_df.inputFiles()) == 2


def test_merge_upserts_and_deletes_all_rows_per_key(spark, tmp_path):
    target = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    initial_rows = [(1, "a"), (1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")]
    target.create(make_notes_df(spark, *initial_rows))
    target.create(make_notes_df(spark, (9, "too late")))
    target.merge(
        make_notes_df(spark, (1, "x"), (4, "y"), (4, "y")),
        touched=make_notes_df(spark, (2, ""), (1, "")),
    )
    target.merge(make_notes_df(spark, (None, "z"), (1, "w")))
    target.merge(make_notes_df(spark, (1, "replayed")), version=2)

    assert_rows(
        target.read(), [(1, "w"), (3, "c"), (3, "c"), (4, "y"), (4, "y"), (None, "z")]
    )
    assert_rows(target.read(before=1), initial_rows)
    lookup_df = make_notes_df(spark, (1, "a"), (2, "x"), (None, "c"))
    assert_rows(target.read(matching=lookup_df.select("id")), [(1, "w"), (None, "z")])
    assert_rows(target.read(matching=lookup_df.select("note")), [(3, "c"), (3, "c")])
    assert_rows(target.merged_at(1), [(1, "x"), (4, "y"), (4, "y")])


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    target = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"])
    target.create(make_notes_df(spark, (1, "old"), (2, "old")))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(commits, "write_note", fail_commit)
        target.merge(make_notes_df(spark, (1, "lost"), (3, "lost")))
    assert_rows(target.read(), [(1, "old"), (2, "old")])

    target.merge(make_notes_df(spark, (1, "new")))
    assert_rows(target.read(), [(1, "new"), (2, "old")])


@pytest.mark.parametrize(("stored_rows", "rewrites_all"), [(5, True), (50_000, False)])
def test_compaction_preserves_rows_and_skips_large_snapshot(
    spark, tmp_path, stored_rows, rewrites_all
):
    target = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], max_batches=2)
    target.create(spark.range(stored_rows).withColumn("note", F.lit("old")))
    for step in range(4):
        target.merge(
            make_notes_df(spark, (0, f"step {step}")),
            touched=make_notes_df(spark, (step, "")),
        )

    assert_rows(target.read().filter("id < 5"), [(0, "step 3"), (4, "old")])
    superseded = target.superseded_folders()
    assert sum("batch" in Path(folder).name for folder in superseded) == 3
    assert any("snapshot" in Path(folder).name for folder in superseded) == rewrites_all


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    assert scratch.new_folder(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_temporary_staging_dir_is_deleted_on_exit(spark):
    with scratch.staged_briefly(spark, make_notes_df(spark, (1, "a"))) as staged_df:
        assert_rows(staged_df, [(1, "a")])
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert scratch.shared_folder(session) == scratch.shared_folder(session)
    assert Path(checkpoint_dirs[-1]).is_dir()


def test_cluster_session_never_falls_back_to_local_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_checkpoint_bounds_size_estimate_in_iterative_self_join(spark):
    df = spark.range(3)
    for _ in range(8):
        df = scratch.checkpoint(df.join(df, "id").join(df, "id"))
    assert scratch.estimated_bytes(df) <= 10**500
    assert_rows(df, [(0,), (1,), (2,)])
