"""Test that archives return well-formed WARC records and detect corruption. All pages are synthetic."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hoopmart.errors import DataError
from hoopmart.llm import queries, warc
from hoopmart.llm.warc_files import write_warc_files
from tests.compare import assert_rows
from tests.llm.samples import with_conflicting_columns

NOON = datetime(2024, 5, 1, 12, tzinfo=UTC)
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nWARC-Refers-To: <urn:page:1:A>\r\n\r\n"
PAGES = [
    (1, "http://a.example/", WARC_LIKE_PAYLOAD),
    (12, "http://b.example/x y\r\nWARC-Type: revisit", WARC_LIKE_PAYLOAD),
    (-3, None, WARC_LIKE_PAYLOAD),
    (4, "http://c.example/", None),
    (5, "http://c.example/", ""),
    (5, "http://c.example/", ""),
    (None, "http://d.example/", ""),
    (None, "http://d.example/", "<p>long</p>" * 200_000),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string, html string")
    )


def sha1_base32(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def parse_records(data):
    """Parse WARC file bytes, yielding each record's header fields and content block."""
    while data:
        header, _, rest = data.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and rest[size : size + 4] == b"\r\n\r\n"
        yield fields, rest[:size]
        data = rest[size + 4 :]


def test_round_trip_report_handles_edge_cases_and_heavily_duplicated_payload(
    spark, tmp_path
):
    rows = [
        *PAGES,
        *((n, f"http://e.example/{n}", "not found") for n in range(100, 600)),
    ]
    make_pages_df(spark, rows).write.parquet(str(tmp_path / "pages.parquet"))
    expected = []
    for page_id, _, html in rows:
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = max(matching_ids, default=None)
        payload = (html or "").encode()
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        expected.append(
            (page_id, len(payload), sha1_base32(payload), *type_and_reference)
        )
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), expected)


def test_archive_deduplicates_payloads_and_exports_valid_warc(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_archive(
        make_pages_df(spark, PAGES), archive_dir, NOON, min_revisit_bytes=1
    )
    assert spark.read.parquet(f"{archive_dir}/payloads").count() == 3

    write_warc_files(warc.read_archive(spark, archive_dir), str(tmp_path / "files"))
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("files/*.gz")
    )
    records = list(parse_records(data))
    blocks = {fields["WARC-Record-ID"]: block for fields, block in records}
    payloads = []
    for fields, block in records:
        payloads.append(
            blocks.get(fields.get("WARC-Refers-To"), block).split(b"\r\n\r\n", 1)[1]
        )
        assert fields["WARC-Payload-Digest"] == f"sha1:{sha1_base32(payloads[-1])}"
        assert fields["WARC-Date"] == "2024-05-01T12:00:00Z"
    assert sorted(payloads) == sorted((html or "").encode() for _, _, html in PAGES)
    revisit_uris = [
        fields["WARC-Target-URI"] for fields, _ in records if "WARC-Profile" in fields
    ]
    assert sorted(revisit_uris) == ["about:blank", "http://a.example/"]


def test_read_fails_on_corrupt_payload(spark, tmp_path):
    valid_dir = str(tmp_path / "good")
    corrupt_dir = str(tmp_path / "bad")
    warc.write_archive(make_pages_df(spark, PAGES[:2]), valid_dir, NOON)
    spark.read.parquet(f"{valid_dir}/records").write.parquet(f"{corrupt_dir}/records")
    corrupt_df = spark.read.parquet(f"{valid_dir}/payloads").withColumn(
        "payload", F.lit(b"other")
    )
    corrupt_df.write.parquet(f"{corrupt_dir}/payloads")
    with pytest.raises(PySparkException, match="no intact payload"):
        warc.read_archive(spark, corrupt_dir).collect()


def test_write_fails_on_content_address_collision(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        warc, "_address", lambda payload: F.lit(b"same").alias("address")
    )
    with pytest.raises(DataError, match="share an address"):
        warc.write_archive(make_pages_df(spark, PAGES), str(tmp_path / "archive"), NOON)


def test_empty_input_writes_empty_archive(spark, tmp_path):
    warc.write_archive(make_pages_df(spark, []), str(tmp_path / "archive"), NOON)
    assert_rows(warc.read_archive(spark, str(tmp_path / "archive")), [])
