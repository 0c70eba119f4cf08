"""Shared streaming support: a fixed-schema file source, checkpointing and idempotent batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hoopmart.schemas import INPUT_TABLES
from hoopmart.storage.scratch import staged_briefly

# Default bucket count for tables used in per-batch lookups.
NUM_BUCKETS = 16


def read_landing_stream(
    spark: SparkSession,
    table_name: str,
    path: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the input table's schema."""
    reader = spark.readStream.schema(INPUT_TABLES[table_name]).option(
        "recursiveFileLookup", True
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and tables under ``folder``.

    Commits are versioned by batch id. When Spark replays the last batch after a restart, tables
    that already committed it skip it, giving exactly-once writes.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job, passing ``trigger`` to ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(self._process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        self.start(stream, availableNow=True).awaitTermination()
        return self.result()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. Each output micro-batch is passed to ``store``."""
        return stream

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output table as of its latest commit."""

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Staging evaluates the whole batch once, which stateful operators require even on replay.
        with staged_briefly(self.spark, batch) as staged_batch:
            self.store(staged_batch, batch_id)
