"""Test that crawler WARC records round-trip through an archive byte for byte. All records are synthetic."""

import gzip
import random

import pytest
from pyspark.errors import PySparkException

from hoopmart.llm import warc
from hoopmart.llm.warc_files import read_warc_files, write_warc_files
from tests.compare import assert_rows
from tests.llm.samples import with_conflicting_columns

IMAGE = random.Random(1).randbytes(700_000)


def make_warc_record(block, content_type=b"application/http; msgtype=response"):
    header = (
        b"WARC/1.0\r\ncontent-type:%b\r\nX-Note: \xe9\r\ncontent-length:  %d\r\n\r\n"
    )
    return header % (content_type, len(block)) + block + b"\r\n\r\n"


def make_response_record(payload, day=1):
    return make_warc_record(
        b"HTTP/1.1 200 OK\r\nDate: day %d\r\n\r\n%b" % (day, payload)
    )


def write_file(path, records):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(b"".join(map(gzip.compress, records)))


def test_round_trip_preserves_records_and_deduplicates_payloads(spark, tmp_path):
    rng = random.Random(2)
    newline_payloads = {
        b"".join(rng.choices([b"\r\n", b"\r", b"\xff"], k=n % 9)) for n in range(300)
    }
    payloads = [
        IMAGE,
        make_response_record(b"a record inside a record"),
        b"\r\n\r" * 100_000,
        *newline_payloads,
    ]
    records = [
        make_response_record(payload, day) for day in (1, 2) for payload in payloads
    ]
    records += [
        make_warc_record(b"a\r\n\r\nb", b"text/plain"),
        make_warc_record(b""),
        make_warc_record(b"HTTP/1.1 200"),
    ] * 2
    write_file(tmp_path / "crawl/first.warc.gz", records[::2])
    write_file(tmp_path / "crawl/second.warc.gz", records[1::2])

    crawl_dir, archive_dir, export_dir = (
        str(tmp_path / name) for name in ("crawl", "archive", "copy")
    )
    warc.archive_records(read_warc_files(spark, crawl_dir), archive_dir)
    stored_df = spark.read.parquet(f"{archive_dir}/payloads").select("payload")
    assert_rows(stored_df, zip([*payloads, b"a\r\n\r\nb"]))
    write_warc_files(warc.read_archive(spark, archive_dir), export_dir)
    assert_rows(read_warc_files(spark, export_dir), zip(records))


# These files are intentionally malformed.
@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (make_response_record(b"some payload")[:-9], "ends inside a record"),
        (
            make_response_record(b"payload").replace(b"payload", b"longer payload"),
            "not of its stated length",
        ),
        (b"<html>", "without a WARC header"),
    ],
    ids=["cut", "overlong", "foreign"],
)
def test_malformed_file_error_includes_filename(spark, tmp_path, content, problem):
    write_file(tmp_path / "bad.warc.gz", [make_response_record(b"good"), content])
    with pytest.raises(PySparkException, match=f"bad.warc.gz .*{problem}"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_skips_null_records_and_rejects_unterminated_records(spark, tmp_path):
    def make_records_df(*values):
        return with_conflicting_columns(
            spark.createDataFrame(list(zip(values)), "record binary")
        )

    warc.archive_records(make_records_df(None), str(tmp_path / "empty"))
    assert_rows(warc.read_archive(spark, str(tmp_path / "empty")), [])
    with pytest.raises(PySparkException, match="must end in two line breaks"):
        warc.archive_records(
            make_records_df(make_response_record(b"text")[:-1]),
            str(tmp_path / "unended"),
        )
