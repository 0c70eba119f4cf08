"""Test that salting spreads hot keys without changing join results and rebatching keeps groups intact."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hoopmart.llm import frames
from hoopmart.llm.arrays import rebatch_by_key
from tests.compare import assert_rows
from tests.settings import MANY_PARTITIONS, NO_BROADCASTS, settings


@pytest.mark.parametrize("may_broadcast", [True, False])
def test_salted_join_spreads_skewed_key_across_partitions(
    spark, monkeypatch, may_broadcast
):
    monkeypatch.setattr(frames, "fits_broadcast", lambda count: may_broadcast)
    skewed_df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, NULLIF(id, 1)) AS k", "id"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS k", "-id AS salt")
    with settings(spark, MANY_PARTITIONS | NO_BROADCASTS):
        joined_df = frames.salted_join(skewed_df, lookup_df, "k", "id", "left")
        assert_rows(joined_df, skewed_df.join(lookup_df, "k", "left"))
        partition_sizes_df = joined_df.groupBy(F.spark_partition_id()).count()
        assert partition_sizes_df.agg(F.max("count")).first()[0] < 3000


def test_rebatch_by_key_preserves_rows_and_keeps_groups_intact():
    keys = [[1, 1, 2], [2, 2], [2, 3, 4, 5, 5, 6], [7]]
    batches = [pa.record_batch({"k": batch_keys}) for batch_keys in keys]
    rebatched = [
        batch["k"].to_pylist() for batch in rebatch_by_key(batches, "k", rows=2)
    ]
    assert rebatched == [[1, 1], [2, 2, 2, 2], [3, 4], [5, 5], [6], [7]]
