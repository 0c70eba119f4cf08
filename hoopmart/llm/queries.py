"""Run the corpus operators with production settings on a directory of Parquet tables.

Each query returns a report much smaller than its input, with texts, ids and spans as digests.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm import pii, warc
from hoopmart.llm.corpus import packing_report, read_table, severity_model
from hoopmart.llm.decontamination import measure_contamination
from hoopmart.llm.frames import text_or_empty, unique_column_name
from hoopmart.llm.repeats import remove_repeats
from hoopmart.llm.sharding import assign_shards, write_shards
from hoopmart.llm.simhash import near_duplicate_groups
from hoopmart.llm.top_k import top_k_search
from hoopmart.llm.toxicity import score_severity
from hoopmart.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from hoopmart.storage.scratch import new_folder, temporary_stages

SHARDS = 24

# Every vector whose id is a multiple of this is a search query.
QUERY_ID_STEP = 50

# URL filter rules for the crawl, as (verdict, host, path).
URL_RULES = [
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
]


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", hex_fingerprint.alias("fingerprint"), "component_id")


def hilbert_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and report each piece with a checksum of its ids."""
    return packing_report(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII count per seed kind, a digest of its seed spans, and all spans."""

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", *[span[f] for f in fields])
        )
        return F.array_join(entries, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return pii.find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.SEED_DETECTORS
        ],
        F.sha2(format_spans(filter_spans(*pii.SEED_DETECTORS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's overlap with 13-word benchmark windows and a digest of matched items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return measure_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 200-byte substrings; report each document's removed bytes and remainder digest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether ``URL_RULES`` allow or block each page. Pages matching no rule are allowed."""
    entries = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = spark.range(1).select(F.inline(entries)).toDF("verdict", "host", "path")
    verdicts = apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vectors by quantised inner product for each query vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to shuffled shards, then read them back and report on each.

    A document's size is its text bytes plus an eight-byte id. Shards are balanced by row count
    (``rows``). Adding a shard reassigns most rows, so ``grown_shard`` is null.
    """
    documents = read_table(spark, data_dir, "documents")
    output_dir = new_folder(spark, "shards")
    tiebreak_col = unique_column_name("row_hash", documents)
    keyed = documents.withColumn(tiebreak_col, F.xxhash64(F.struct("*").cast("string")))
    with temporary_stages():
        sharded = assign_shards(keyed, SHARDS, order_by=["doc_id", tiebreak_col]).drop(
            tiebreak_col
        )
        write_shards(sharded, output_dir)
    stored = spark.read.schema(sharded.schema).parquet(output_dir)
    text_bytes = text_or_empty().cast("binary")
    return stored.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 8).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, then read it back and report on each record."""
    output_dir = new_folder(spark, "archive")
    warc.write_archive(
        read_table(spark, data_dir, "pages"), output_dir, datetime.now(UTC)
    )
    record = F.col("record")
    return warc.read_archive(spark, output_dir).select(
        warc.parse_page_id(warc.header_field(record, "WARC-Record-ID")).alias(
            "page_id"
        ),
        F.length("payload").cast("bigint").alias("payload_bytes"),
        warc.payload_digest(F.col("payload")).alias("payload_digest"),
        warc.header_field(record, "WARC-Type").alias("record_type"),
        warc.parse_page_id(warc.header_field(record, "WARC-Refers-To")).alias(
            "refers_to"
        ),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and toxicity with a model fitted on labelled data."""
    documents = read_table(spark, data_dir, "documents")
    scored = score_severity(documents, severity_model(spark, data_dir))
    return scored.select("doc_id", "toxic", "severity", "grade", "toxic_chance")
