"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the corpus directory, which also
contains the labels and the benchmark. Every stage except the last preserves its input columns.
All stages accept null or empty text, null or duplicate ids and empty input; see each stage's
docstring for details.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hoopmart.llm.corpus import packed_pieces, read_table, severity_model
from hoopmart.llm.decontamination import drop_contaminated
from hoopmart.llm.frames import stage_result
from hoopmart.llm.pii import redact_documents
from hoopmart.llm.simhash import drop_near_duplicates
from hoopmart.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fit on the corpus labels. Null text is scored as empty."""
    return drop_toxic(docs, severity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one row per SimHash cluster.

    Exact duplicates share a cluster, as do all documents with no words.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in benchmark passages.

    Documents with no words are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks packed into 1024-token sequences.

    Null text becomes a single end token. Each chunk carries its token ``ids``, which
    ``packing.assemble_sequences`` concatenates and pads.
    """
    return packed_pieces(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", redact_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet.

    Only the final output is retained in the shared directory.
    """
    *cleaning_steps, final_step = (step for _, step in STAGES)

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for step in cleaning_steps:
            docs = stage_result(spark, partial(step, spark, docs, sf_dir))
        return final_step(spark, docs, sf_dir)

    return stage_result(spark, run_stages)
