"""URL filtering with allow and block rules on host and path, backed by a sorted digest index.

Spark hashes and sorts the rules into index files. Executors memory-map the files so that all their
tasks share one copy, and probe them with vectorised binary search. Each digest match is verified
against the full rule string to guard against hash collisions.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.functions.cells import lower_ascii
from hoopmart.llm.arrays import lengths_to_offsets, concat_ranges
from hoopmart.llm.frames import salted_join, stage, text_or_empty, unique_column_name
from hoopmart.storage.folders import list_folder
from hoopmart.storage.scratch import new_folder

ALLOW, BLOCK = "allow", "block"

# Target size of an index shard, and the per-entry overhead on top of the rule string.
_SHARD_BYTES = 2**25
_ENTRY_BYTES = 21

_URL_PATTERN = "://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    max_index_bytes: int = 2**30,
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all
    subdomains when its path is a prefix of the URL's path. The longest rule takes precedence; ties
    go to the longer host, then to block over allow. If no rule matches, ``rule`` is null and the
    verdict is ``default``. An index larger than ``max_index_bytes`` is not distributed to the
    executors; the URLs are joined to the rules instead.

    A null URL, or one without ``://``, has an empty host and path. A null rule path is treated as
    empty. Rules that can never match or have an unknown verdict are ignored. Rows are evaluated
    independently, including duplicates. Existing columns with the four output names are
    overwritten, and empty input produces empty output.
    """
    rules = stage(_prepare_rules(rules))
    index_bytes, shapes = rules.select(
        F.zeroifnull(F.sum(F.octet_length("rule") + _ENTRY_BYTES)),
        F.collect_set("shape"),
    ).first()
    url = text_or_empty("url")
    parsed = pages.withColumns(
        {
            "host": lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)),
            "path": F.regexp_extract(url, _URL_PATTERN, 2),
        }
    )
    candidates = _candidate_rules(F.col("host"), F.col("path"), sorted(shapes))
    best_col = unique_column_name("best", pages)
    if index_bytes <= max_index_bytes:
        index_files = _distribute_index(rules, shards=index_bytes // _SHARD_BYTES + 1)
        matched = parsed.withColumn(
            best_col, _best_rule_from_index(candidates, index_files)
        )
    else:
        matched = _join_best_rule(parsed, candidates, rules, best_col)
    verdict = F.coalesce(F.col(best_col)["verdict"], F.lit(default))
    return matched.withColumns(
        {"rule": F.col(best_col)["rule"], "verdict": verdict}
    ).drop(best_col)


def _prepare_rules(rules: DataFrame) -> DataFrame:
    """Deduplicate valid rules into ``rule``, ``verdict`` and ``shape``.

    A shape is the pair of host label count and path length.
    """
    host = lower_ascii(F.col("host"))
    path = text_or_empty("path")
    shape = F.array(F.size(F.split(host, r"\.")), F.length(path))
    is_valid = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    return (
        rules.filter(is_valid & F.col("verdict").isin(ALLOW, BLOCK))
        .groupBy(F.concat(host, path).alias("rule"), shape.alias("shape"))
        .agg(F.max("verdict").alias("verdict"))
    )


def _candidate_rules(host: Column, path: Column, shapes: list[list[int]]) -> Column:
    """Build the URL's distinct lookup keys: a host suffix plus path prefix for each rule shape."""

    def build_candidate(shape: Column) -> Column:
        domain = F.call_function("substring_index", host, F.lit("."), -shape[0])
        return F.concat(domain, F.left(path, shape[1]))

    shapes_array = F.from_json(F.lit(str(shapes)), "array<array<int>>")
    return F.array_distinct(F.transform(shapes_array, build_candidate))


def _rule_priority(rule: Column, verdict: Column) -> Column:
    """Build a sort key for a matching rule, where the largest value takes precedence."""
    return F.struct(
        F.length(rule).alias("length"),
        F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
        rule.alias("rule"),
        verdict.alias("verdict"),
    )


def _digest(rule: Column) -> Column:
    return F.xxhash64(rule)


def _distribute_index(rules: DataFrame, shards: int) -> list[str]:
    """Write the rules as Arrow files sharded by digest range, and distribute them to executors."""
    spark = rules.sparkSession
    folder = new_folder(spark, "url-index")
    (
        rules.select(_digest(F.col("rule")).alias("digest"), "rule", "verdict")
        .withColumn(
            "shard", F.width_bucket("digest", F.lit(-(2.0**63)), F.lit(2.0**63), shards)
        )
        .groupBy("shard")
        .applyInArrow(_serialise_index_shard, "content binary")
        # The text writer leaves the bytes unchanged, and Arrow ignores the trailing newline.
        .select(F.col("content").cast("string"))
        .write.options(maxRecordsPerFile=1, compression="none")
        .text(folder)
    )
    index_files = [
        entry for entry in list_folder(spark, folder) if entry.name.startswith("part-")
    ]
    for entry in index_files:
        spark.sparkContext.addFile(entry.path)
    return [entry.name for entry in index_files]


def _serialise_index_shard(rules: pa.Table) -> pa.Table:
    entries = rules.drop_columns("shard").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, entries.schema) as writer:
        writer.write_table(entries)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def _best_rule_from_index(candidates: Column, index_files: list[str]) -> Column:
    @F.arrow_udf("array<string>")
    def lookup_batch(keys: pa.Array, digests: pa.Array) -> pa.Array:
        verdicts = _lookup_verdicts(
            index_files, keys.flatten(), digests.flatten().to_numpy()
        )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keys.value_lengths().to_numpy()), verdicts
        )

    def priority_if_matched(rule: Column, verdict: Column) -> Column:
        return F.when(verdict.isNotNull(), _rule_priority(rule, verdict))

    verdicts = lookup_batch(candidates, F.transform(candidates, _digest))
    return F.array_max(F.zip_with(candidates, verdicts, priority_if_matched))


def _lookup_verdicts(
    index_files: list[str], keys: pa.Array, digests: np.ndarray
) -> pa.Array:
    """Return the verdict for each lookup key, or null if the index has no such rule."""
    verdicts = np.full(len(keys), None, object)
    for name in index_files:
        mapped_file = pa.memory_map(SparkFiles.get(name))
        if not mapped_file.size():
            continue
        entries = pa.ipc.open_stream(mapped_file).read_next_batch()
        shard_digests = entries["digest"].to_numpy(zero_copy_only=True)
        probes = np.flatnonzero(
            (digests >= shard_digests[0]) & (digests <= shard_digests[-1])
        )
        starts = np.searchsorted(shard_digests, digests[probes], side="left")
        counts = np.searchsorted(shard_digests, digests[probes], side="right") - starts
        probes = np.repeat(probes, counts)
        hits = entries.take(concat_ranges(starts, counts))
        is_match = pc.equal(keys.take(probes), hits["rule"]).to_numpy(
            zero_copy_only=False
        )
        verdicts[probes[is_match]] = hits["verdict"].to_numpy(zero_copy_only=False)[
            is_match
        ]
    return pa.array(verdicts, pa.string())


def _join_best_rule(
    pages: DataFrame, candidates: Column, rules: DataFrame, name: str
) -> DataFrame:
    url_key = unique_column_name("address", pages)
    pages = pages.withColumn(url_key, F.struct("host", "path"))
    url_candidates = stage(
        pages.select(url_key, F.explode(candidates).alias("rule")).distinct()
    )
    best_matches = (
        salted_join(url_candidates, rules, "rule", url_key)
        .groupBy(url_key)
        .agg(F.max(_rule_priority(F.col("rule"), F.col("verdict"))).alias(name))
    )
    return salted_join(
        pages, best_matches, url_key, F.spark_partition_id(), "left"
    ).drop(url_key)
