"""Test that the Feistel shuffle is a deterministic, invertible permutation."""

import zlib
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hoopmart.llm import queries, sharding
from hoopmart.storage.scratch import shared_folder
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, sample_rows
from tests.settings import MANY_PARTITIONS, settings


def assert_balanced_and_contiguous(rows, n_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    sizes = [len(slots_by_shard[shard]) for shard in range(n_shards)]
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize("total", [1, 2, 5, 1024, 1025])
def test_permute_is_bijective_and_round_trips(spark, total):
    permuted_df = spark.range(total).select(
        "id", sharding.permute(F.col("id"), total, 7).alias("to")
    )
    rows = permuted_df.withColumn(
        "back", sharding.permute(F.col("to"), total, 7, inverse=True)
    ).collect()
    assert sorted(row.to for row in rows) == list(range(total))
    assert all(row.back == row.id for row in rows)


def test_sample_corpus_shards_are_balanced_and_complete(spark, data_dir):
    rows = queries.shuffled_shards(spark, data_dir).collect()
    assert_balanced_and_contiguous(rows, 24)
    texts = sample_rows(spark, data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, *[(n, f"text {n}") for n in range(60)]], []]
)
def test_query_writes_full_documents_to_reported_shards_and_slots(
    spark, tmp_path, rows
):
    docs_df = make_documents(spark, rows)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    shared_dir = Path(shared_folder(spark))
    existing_paths = set(shared_dir.iterdir())
    report_df = queries.shuffled_shards(spark, str(tmp_path))
    (output_dir,) = set(shared_dir.iterdir()) - existing_paths
    schema = f"{docs_df.schema.toDDL()}, shard int, slot bigint"
    stored_df = spark.read.schema(schema).parquet(str(output_dir))
    assert_rows(stored_df.select(docs_df.columns), docs_df)
    texts = [(row, (row.text or "").encode()) for row in stored_df.collect()]
    expected = [
        (row.doc_id, len(text) + 8, zlib.crc32(text), row.shard, row.slot)
        for row, text in texts
    ]
    assert_rows(report_df.drop("law", "grown_shard"), expected)


def test_shuffle_depends_on_seed_but_not_partitioning(spark):
    docs_df = spark.range(0, 6000, 3).toDF("doc_id")
    sharded_df = sharding.assign_shards(docs_df, 7, seed=1)
    with settings(spark, MANY_PARTITIONS):
        assert_rows(
            sharding.assign_shards(docs_df.repartition(5), 7, seed=1), sharded_df
        )
    assert sharded_df.intersect(sharding.assign_shards(docs_df, 7, seed=2)).count() < 10
    assert abs(sharded_df.corr("doc_id", "slot")) < 0.1
    row_number = sharding.row_number_at(
        F.col("shard"), F.col("slot"), 7, total=2000, seed=1
    )
    assert sharded_df.filter(3 * row_number == F.col("doc_id")).count() == 2000


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (1, "long " * 200_000), *[(2, "same")] * 50]
    )
    sharded_df = sharding.assign_shards(
        docs_df.withColumn("slot", F.lit("old")), 4, ["doc_id", "text"]
    )
    assert_balanced_and_contiguous(sharded_df.collect(), 4)
    assert_rows(sharded_df.select(docs_df.columns), docs_df)

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(15))


def test_empty_input_returns_no_rows(spark):
    assert_rows(sharding.assign_shards(make_documents(spark, []), 24), [])
