"""A content-addressed archive of WARC 1.1 records.

An archive is a folder with two Parquet tables. ``payloads`` stores deduplicated payloads, addressed
by SHA-256. ``records`` stores each record's raw header bytes and the address of its payload.
Joining the two reconstructs every record byte for byte.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopmart.errors import require_no_rows
from hoopmart.llm.frames import salted_join, stage, text_or_empty, write_table

RESPONSE, REVISIT = "response", "revisit"

# Literals defined by the WARC specification (ISO 28500:2017).
_VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLOCK_END = "\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The base32 alphabets used by Spark's conv() and by RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_archive(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write a new archive with one WARC record per row of ``page_id``, ``url`` and ``html``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id becomes a response record and the others become revisit records that refer to it. Payloads
    are deduplicated by comparing their bytes, and a hash collision fails the write. ``records`` is
    written last, so its presence marks the archive as complete.

    Null ``html`` becomes an empty payload and a null URL becomes ``about:blank``. Spaces, tabs and
    line breaks in URLs are percent-encoded. Null ids sort first, and ties are broken by URL.
    Duplicate rows produce duplicate records. Other columns are ignored, and empty input produces
    an empty archive.
    """
    payload = text_or_empty("html").cast("binary")
    _store_payloads(pages, payload, folder)
    page_metadata = stage(
        pages.select(
            F.struct(F.col("page_id").cast("bigint").alias("id"), _target_uri()).alias(
                "page"
            ),
            _address(payload),
            payload_digest(payload).alias("digest"),
            F.length(payload).alias("size"),
        )
    )
    originals = page_metadata.groupBy("address").agg(F.max("page").alias("original"))
    is_revisit = (F.col("size") >= min_revisit_bytes) & (
        F.col("page") != F.col("original")
    )
    records = salted_join(page_metadata, originals, "address", "page").select(
        _build_record_headers(is_revisit, captured_at).cast("binary").alias("head"),
        "address",
        (~is_revisit).alias("holds_payload"),
    )
    write_table(records, f"{folder}/records")


def archive_records(records: DataFrame, folder: str) -> None:
    """Write a new archive from serialised WARC records of any type in the ``record`` column.

    The payload is the HTTP body, or the whole content block for non-HTTP records. Captures that
    differ only in their headers therefore share a payload, and a revisit's payload is empty.

    Null records and other columns are ignored, duplicates are kept, and empty input produces an
    empty archive. The write fails if a record is missing its terminator.
    """
    records = records.select("record").dropna()
    record = F.col("record")
    stripped = F.when(
        F.endswith(record, F.lit(BLOCK_END.encode())), strip_record_terminator(record)
    ).otherwise(F.raise_error("A WARC record must end in two line breaks"))
    is_http = F.lower(header_field(record, "Content-Type")).startswith(
        "application/http"
    )
    headers = F.call_function(
        "substring_index",
        record.cast("string"),
        F.lit(BLOCK_END),
        F.when(is_http, 2).otherwise(1),
    )
    header_size = F.octet_length(headers) + len(BLOCK_END)
    payload = F.substr(stripped, header_size + 1)
    _store_payloads(records, payload, folder)
    head = F.substring(stripped, 1, header_size).alias("head")
    record_metadata = records.select(
        head, _address(payload), F.lit(True).alias("holds_payload")
    )
    write_table(record_metadata, f"{folder}/records")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read the original bytes of each ``record`` and its ``payload``, including for revisits.

    Payload hashes are verified on read. A missing or corrupt payload fails the job.
    """
    records = spark.read.parquet(f"{folder}/records")
    payloads = spark.read.parquet(f"{folder}/payloads")
    rehashed_payloads = payloads.select(_address(F.col("payload")), "payload")
    error_message = F.concat(
        F.lit("The archive has no intact payload "), F.hex("address")
    )
    payload = F.coalesce("payload", F.raise_error(error_message))
    body = F.when(F.col("holds_payload"), payload).otherwise(F.lit(b""))
    return salted_join(records, rehashed_payloads, "address", "head", "left").select(
        F.concat("head", body, F.lit(BLOCK_END.encode())).alias("record"),
        payload.alias("payload"),
    )


def strip_record_terminator(record: Column) -> Column:
    """Remove the two trailing CRLFs that terminate a record."""
    return F.substring(record, 1, F.length(record) - len(BLOCK_END))


def header_field(record: Column, name: str) -> Column:
    """Return the value of a WARC header field by case-insensitive name, or null if absent."""
    header = F.substring_index(record.cast("string"), BLOCK_END, 1)
    return F.get(
        F.regexp_extract_all(header, F.lit(rf"(?i)\r\n{name}:[ \t]*([^\r]*)")), 0
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a WARC record id."""
    return F.regexp_extract(record_id, "^<urn:page:(-?[0-9]+):", 1).try_cast("bigint")


def payload_digest(payload: Column) -> Column:
    """Return the payload's base32-encoded SHA-1, the conventional digest in web archives.

    Each group of ten hex digits converts to eight base32 digits.
    """
    hex_groups = F.regexp_extract_all(F.sha1(payload), F.lit(".{10}"), 0)
    base32_groups = F.transform(
        hex_groups, lambda group: F.lpad(F.conv(group, 16, 32), 8, "0")
    )
    return F.translate(F.array_join(base32_groups, ""), _SPARK_DIGITS, _BASE32_DIGITS)


def _store_payloads(rows: DataFrame, payload: Column, folder: str) -> None:
    payloads = rows.select(payload.alias("payload")).distinct()
    write_table(
        payloads.select(_address(F.col("payload")), "payload"), f"{folder}/payloads"
    )
    address_counts = (
        rows.sparkSession.read.parquet(f"{folder}/payloads").groupBy("address").count()
    )
    require_no_rows(
        address_counts.filter(F.col("count") > 1), "Different payloads share an address"
    )


def _address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256)).alias("address")


def _target_uri() -> Column:
    uri = F.coalesce("url", F.lit("about:blank"))
    for character in " \t\r\n":
        uri = F.replace(uri, F.lit(character), F.lit(f"%{ord(character):02X}"))
    return uri.alias("uri")


def _record_id(page: Column) -> Column:
    page_id = F.coalesce(page["id"].cast("string"), F.lit("unknown"))
    capture_hash = F.hex(F.xxhash64(page["uri"], "address"))
    return F.concat(F.lit("<urn:page:"), page_id, F.lit(":"), capture_hash, F.lit(">"))


def _build_record_headers(is_revisit: Column, captured_at: datetime) -> Column:
    """Build the WARC and HTTP headers. A payload follows them in responses but not in revisits."""
    page = F.col("page")
    original = F.col("original")
    size = F.col("size")
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": size},
    )
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["uri"],
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original["uri"]),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": F.length(http_header) + F.when(is_revisit, 0).otherwise(size),
    }
    return F.concat(_format_header(_VERSION, fields), http_header)


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header, including its terminating blank line. Null-valued fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return F.concat(F.concat_ws(LINE_END, F.lit(start_line), *lines), F.lit(BLOCK_END))
