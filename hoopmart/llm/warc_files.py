"""Read and write standard gzipped WARC files, compatible with crawlers and replay tools.

I/O uses Spark's text data source, which streams each file, works on any file system, and
preserves bytes even when they are not valid UTF-8.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.llm.arrays import SLICE_BYTES
from hoopmart.llm.warc import BLOCK_END, LINE_END, strip_record_terminator

_BLOCK_END = BLOCK_END.encode()
_LINE_END = LINE_END.encode()
_CONTENT_LENGTH = re.compile(rb"(?is)WARC/.*?\r\nContent-Length:[ \t]*([0-9]+)")


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the binary ``record`` column to a new folder, as one gzipped file per partition."""
    text_df = records.select(
        strip_record_terminator(F.col("record")).cast("string").alias("text")
    ).dropna()
    text_df.write.text(folder, "gzip", lineSep=BLOCK_END)


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw bytes of each ``record`` from the ``*.gz`` files at ``path``.

    Records are split by Content-Length, so a payload may itself contain WARC-like data. A file that
    is not WARC, or is truncated inside a content block, fails the job with an error naming it.
    """
    return (
        spark.read.text(path, lineSep=BLOCK_END, pathGlobFilter="*.gz")
        .select("_metadata.file_path", F.col("value").cast("binary"))
        .mapInArrow(_parse_record_batches, "record binary")
    )


def _parse_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Parse batches of (file path, chunk) rows into batches of WARC records.

    Gzip files are not splittable, so one task receives all of a file's chunks in order.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    records, batch_bytes = [], 0
    for file_path, file_rows in groupby(rows, itemgetter(0)):
        for record in _parse_records(map(itemgetter(1), file_rows), file_path):
            if batch_bytes >= SLICE_BYTES:
                yield pa.record_batch({"record": records})
                records, batch_bytes = [], 0
            records.append(record)
            batch_bytes += len(record)
    if records:
        yield pa.record_batch({"record": records})


def _parse_records(chunks: Iterable[bytes], file_path: str) -> Iterator[bytes]:
    """Reassemble the chunks that the text reader split on blank lines, and yield WARC records."""
    buffer, record_size = bytearray(), 0
    for chunk in chunks:
        buffer += chunk + _BLOCK_END
        while buffer and len(buffer) >= record_size:
            if record_size:
                if not buffer.endswith(_BLOCK_END, 0, record_size):
                    raise ValueError(
                        f"{file_path} has a record that is not of its stated length"
                    )
                yield bytes(buffer[:record_size])
                del buffer[:record_size]
                record_size = 0
            elif buffer.startswith(_LINE_END):
                del buffer[: len(_LINE_END)]
            else:
                record_size = _parse_record_size(buffer, file_path)
    if buffer:
        raise ValueError(f"{file_path} ends inside a record")


def _parse_record_size(buffer: bytearray, file_path: str) -> int:
    """Return the next record's size in bytes. ``buffer`` must start with its complete header."""
    header_end = buffer.find(_BLOCK_END)
    length_match = _CONTENT_LENGTH.match(buffer[:header_end])
    if not length_match:
        raise ValueError(f"{file_path} has a record without a WARC header")
    return header_end + int(length_match[1]) + 2 * len(_BLOCK_END)
