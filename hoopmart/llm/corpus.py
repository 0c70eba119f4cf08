"""Corpus table readers and processing steps shared by the reports and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.packing import pack_documents
from hoopmart.llm.toxicity import SeverityModel, fit_severity

TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path to ``TOKENIZER_FILE`` under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack documents into 1024-token sequences and return chunks with token ids and checksums."""
    return pack_documents(documents, default_tokenizer()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "curve_key",
        "ids",
    )


def packing_report(documents: DataFrame) -> DataFrame:
    """Return the output of ``packed_pieces`` without the token ids, keeping their checksums."""
    return packed_pieces(documents).drop("ids")


def severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Fit a severity model on the ``documents`` table, using ``labels.toxic`` as the grade."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )
    return fit_severity(read_table(spark, data_dir, "documents"), labels)
