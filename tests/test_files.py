"""Tests for lookup files, JSON and CSV I/O, batch reads and external tables."""

import csv
import io
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from hoopmart.errors import DataError
from hoopmart.schemas import BIGINT, DATE, DOUBLE, STRING, TEAMS, TIMESTAMP, table
from hoopmart.sources import external, files, lookups
from hoopmart.sources.tables import conform_to_schema
from tests.compare import assert_rows
from tests.rows import NAN, make_df

SPECIAL_CHARS_SCHEMA = table(
    text=STRING, id=BIGINT, share=DOUBLE, seen=TIMESTAMP, last=STRING
)


def generate_special_char_texts(count):
    """Generate random strings containing characters with special meaning in file formats."""
    rng = random.Random(4)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "a",
        "é",
        "🏀",
        "NA",
        "null",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(count)]


@pytest.fixture
def awkward_rows(spark):
    timestamp = datetime(2023, 3, 26, 1, 30, 0, 123456, tzinfo=UTC)
    rows = [
        (text, 2**63 - 1, 0.1 + 0.2, timestamp, text)
        for text in generate_special_char_texts(1500)
    ]
    rows += [
        ("007", None, NAN, None, ""),
        (None,) * 5,
        (None,) * 5,
        ("x" * 99_999, 0, 0, None, ""),
    ]
    return make_df(spark, SPECIAL_CHARS_SCHEMA, rows)


def test_csv_round_trip_preserves_values(spark, tmp_path, awkward_rows):
    for _ in range(2):
        path = files.write_csv(awkward_rows, str(tmp_path), "rows")
    assert_rows(files.read_csv(spark, path, SPECIAL_CHARS_SCHEMA), awkward_rows)


def test_csv_schema_can_be_inferred(spark, tmp_path):
    path = files.write_csv(
        make_df(spark, "a double, b string", [(0.5, "x")]), str(tmp_path), "rows"
    )
    assert files.read_csv(spark, path).dtypes == [("a", "double"), ("b", "string")]


@pytest.mark.parametrize("multi_line", [False, True])
def test_json_round_trip_preserves_values(spark, tmp_path, awkward_rows, multi_line):
    path = files.write_json_records(awkward_rows, str(tmp_path), "rows")
    assert_rows(
        files.read_json_records(
            spark, path, SPECIAL_CHARS_SCHEMA, multi_line=multi_line
        ),
        awkward_rows,
    )


def test_large_partition_is_split_into_multiple_json_files(spark, tmp_path):
    df = spark.range(0, 25_000, numPartitions=1)
    path = files.write_json_records(df, str(tmp_path), "rows")
    assert len(list(tmp_path.glob("rows.json/part-*"))) == 3
    assert_rows(files.read_json_records(spark, path, df.schema, multi_line=True), df)


def test_read_fails_on_malformed_json_record(spark, tmp_path):
    (tmp_path / "teams.json").write_text('{"id": 1}\n{"id": ')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        files.read_json_records(spark, str(tmp_path / "teams.json"), TEAMS).collect()


def test_batches_are_read_with_their_own_schemas(spark, tmp_path):
    schemas = ["a long, b long", "b long, a long", "a long, c long", "a long, b long"]
    paths = [str(tmp_path / f"batch-{i}") for i in range(len(schemas))]
    for schema, path in zip(schemas, paths, strict=True):
        make_df(spark, schema, [(1, 2)]).write.parquet(path)
    expected = [(1, 2, None), (2, 1, None), (1, None, 2), (1, 2, None)]
    assert_rows(files.read_batches(spark, paths), expected)


def test_lookup_reader_parses_csv_writer_output(spark):
    texts = generate_special_char_texts(900)
    buffer = io.StringIO()
    records = [texts[start : start + 3] for start in range(0, len(texts), 3)]
    csv.writer(buffer).writerows([["a", "b", "c"], *records])
    lookup_df = make_df(spark, "lookup_files", [("notes.csv", buffer.getvalue())])
    expected = [
        (i, *[text or None for text in record]) for i, record in enumerate(records, 1)
    ]
    assert_rows(
        lookups.read_lookup_records(lookup_df, "notes.csv", ["a", "b", "c"]), expected
    )


def test_lookup_files_are_loaded_as_typed_tables(spark, tmp_path, warehouse):
    file_contents = {
        "My Codes.csv": '\ufeffn,share,ok,note\r\n\r\n007,1,TRUE, 5" ,surplus\n-2,.5\n\n',
        "games.csv": "a,A,\n",
        "notes.txt": "not,a,table\n",
    }
    (tmp_path / "lookups").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "lookups" / name).write_bytes(text.encode())
    lookup_df = lookups.read_lookup_folder(spark, str(tmp_path / "lookups"))
    cells_df = lookups.load_lookup_files(lookup_df, warehouse, reserved=["games"])

    assert warehouse.table_names() == ["games_", "my_codes"]
    assert_rows(warehouse["my_codes"], [(7, 1.0, True, ' 5" '), (-2, 0.5, None, None)])
    assert warehouse["games_"].columns == ["a", "A_", "_"]
    assert cells_df.count() == 8
    expected = [
        ("My Codes", 1, "n", "007", "bigint"),
        ("My Codes", 2, "n", "-2", "bigint"),
    ]
    assert_rows(cells_df.where(F.col("column_name") == "n"), expected)


def test_external_table_registration_is_idempotent_and_skips_existing(
    spark, tmp_path, warehouse
):
    lake = tmp_path / "lake"
    for path, row_count in {
        "a.parquet": 1,
        "old/a.parquet": 2,
        "deep/er/b.parquet": 3,
    }.items():
        spark.range(row_count).write.parquet(str(lake / path))
    spark.range(4).toPandas().to_parquet(lake / "c.parquet")
    spark.range(5).toPandas().to_parquet(lake / "kept.parquet")
    partitioned_df = spark.range(6).withColumn("low", F.col("id") < 3)
    partitioned_df.write.partitionBy("low").parquet(str(lake / "parts.parquet"))
    (lake / "d.csv").write_text("id\n1\n")
    assert_rows(external.describe_tables(warehouse), [])
    warehouse.replace("kept", spark.range(9))

    assert external.register_external_tables(warehouse, str(lake)) == [
        "a",
        "c",
        "b",
        "parts",
    ]
    assert external.register_external_tables(warehouse, str(lake)) == []
    expected = [("a", 1, 1), ("b", 3, 1), ("c", 4, 1), ("kept", 9, 1), ("parts", 6, 2)]
    assert_rows(external.describe_tables(warehouse), expected)
    assert all(str(lake) in path for path in warehouse["b"].inputFiles())


def test_third_party_tables_are_conformed_to_declared_schema(spark):
    target_schema = table(game_id=STRING, game_date=DATE, tov=DOUBLE)
    source_schema = "TO bigint, Other string, GAME_DATE bigint, Game_Id bigint"
    source_df = make_df(spark, source_schema, [(2, "x", 1680998400000, 22200001)])
    expected_df = make_df(spark, target_schema, [("22200001", date(2023, 4, 9), 2)])
    assert_rows(conform_to_schema(source_df, target_schema), expected_df)
    with pytest.raises(DataError, match="game_date"):
        conform_to_schema(source_df.drop("GAME_DATE"), target_schema)
