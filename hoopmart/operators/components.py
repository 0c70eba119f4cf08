"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from collections.abc import Iterator, Sequence
from itertools import islice
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.storage.scratch import stage

# Arrow batches that a task processes at a time: half a million edges at the default batch size.
_MAX_BUFFERED_BATCHES = 50

# A hub has more than _HUB_ROWS rows and is among the top _MAX_HUB_NODES nodes by row count. Any
# other node has few rows, or under a thousandth of the total.
_HUB_ROWS = 100_000
_MAX_HUB_NODES = 1000


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has a neighbour with a representative node, as ``component``.

    ``input_edges`` has two bigint columns. Each iteration merges every node into the lowest-hash
    node reachable within one task's edges, so at least its direct neighbours are considered. The
    graph shrinks by a constant factor regardless of shape, so the iteration count is logarithmic
    even for a long chain. Joins salt high-degree nodes and the leaders of very large components.
    """
    edges = stage(_distinct_edges(input_edges.toDF("a", "b")))
    leader_mappings = []
    while not edges.isEmpty():
        leaders = stage(_find_leaders(edges, seed=len(leader_mappings)))
        leader_mappings.append(leaders)
        edges = stage(
            _distinct_edges(_replace_with_leaders(edges, ["a", "b"], leaders))
        )

    # Compose the mappings in reverse order to keep all but one of the joins small.
    labels = leader_mappings.pop() if leader_mappings else edges
    for leaders in reversed(leader_mappings):
        labels = _replace_with_leaders(leaders, ["leader"], labels)
    return labels.toDF("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    max_batches = _MAX_BUFFERED_BATCHES

    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, max_batches)):
            a, b, rank_a, rank_b = (
                col.to_numpy() for col in pa.concat_batches(chunk).columns
            )
            # Bigint hashes never collide, so the unique hashes index the nodes in rank order.
            all_ranks = np.append(rank_a, rank_b)
            _, first_idx, endpoints = np.unique(
                all_ranks, return_index=True, return_inverse=True
            )
            nodes = np.append(a, b)[first_idx]
            endpoints = endpoints.reshape(2, -1)
            roots = np.arange(len(nodes))
            while np.ptp(edge_roots := roots[endpoints], axis=0).any():
                np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
            yield pa.record_batch({"node": nodes, "offer": nodes[roots]})

    ranks = {name: F.xxhash64(F.lit(seed), name) for name in ("a", "b", "offer")}
    return (
        edges.select("a", "b", ranks["a"].alias("rank_a"), ranks["b"].alias("rank_b"))
        .mapInArrow(find_local_leaders, "node bigint, offer bigint")
        .groupBy("node")
        .agg(F.min_by("offer", ranks["offer"]).alias("leader"))
    )


def _replace_with_leaders(
    rows: DataFrame, columns: Sequence[str], leaders: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` with its leader, if it has one. ``rows`` is read twice."""
    hub_counts = _hub_row_counts(rows, columns)
    num_hub_salts = ceil(max(hub_counts.values(), default=1) / _HUB_ROWS)

    def get_salt_count(name: str) -> Column:
        return (
            F.when(F.col(name).isin(list(hub_counts)), num_hub_salts)
            .otherwise(1)
            .cast("bigint")
        )

    salted_leaders = leaders.toDF("follower", "followed").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), get_salt_count("follower") - 1))
    )
    rows = rows.withColumn("row_hash", F.xxhash64(*rows.columns))
    for column in columns:
        salt = F.pmod("row_hash", get_salt_count(column))
        join_condition = (F.col(column) == F.col("follower")) & (salt == F.col("salt"))
        rows = (
            rows.join(salted_leaders, join_condition, "left")
            .withColumn(column, F.coalesce("followed", column))
            .select(*rows.columns)
        )
    return rows.drop("row_hash")


def _hub_row_counts(rows: DataFrame, columns: Sequence[str]) -> dict[int, int]:
    """Return the row count of each hub node."""
    counts = (
        rows.select(F.explode(F.array(*columns)).alias("node")).groupBy("node").count()
    )
    return dict(
        counts.filter(F.col("count") > _HUB_ROWS)
        .orderBy(F.desc("count"))
        .take(_MAX_HUB_NODES)
    )
