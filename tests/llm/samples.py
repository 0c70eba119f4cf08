"""Small synthetic text corpora for tests."""

import random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key salt hash parts count fingerprint group first row end start ids spans seeds value scan "
    "marks unique bucket copies local best address assessment terms size id text_hash"
).split()

# Null, empty and whitespace-only text, null ids, a duplicate row and a duplicate id.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "a text without an id"),
    (None, None),
    (9004, "this row comes twice"),
    (9004, "this row comes twice"),
    (9005, "one id with"),
    (9005, "two different texts, ÄÖ 漢字 🙂"),
]


def random_text(num_words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate a string of ``num_words`` random alphabetic words."""
    rng = random.Random(seed)
    to_letters = str.maketrans("0123456789", "aeioubcdfg")
    return " ".join(
        f"w{rng.randrange(vocabulary)}" for _ in range(num_words)
    ).translate(to_letters)


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs and add all ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    local_df = df.sparkSession.createDataFrame(df.toArrow(), df.schema)
    return local_df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def sample_rows(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> list[tuple]:
    """Collect the given columns of a sample table as tuples."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet").select(*columns)
    return [tuple(row) for row in df.collect()]


def run_corpus_sql(query: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query against the sample ``pages`` and ``embeddings`` tables."""
    with duckdb.connect() as conn:
        for name in ("pages", "embeddings"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.execute(query).fetchall()
