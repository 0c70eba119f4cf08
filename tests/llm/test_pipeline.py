"""Test the five-stage pipeline end to end. The documents, toxic word and email address are synthetic."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from hoopmart.llm.corpus import default_tokenizer
from hoopmart.llm.frames import stage
from hoopmart.llm.packing import ID_TYPE, assemble_sequences
from tests.compare import assert_rows
from tests.llm.samples import EDGE_CASE_ROWS, make_documents, random_text

NO_ID = -1
PASSAGE = random_text(20, seed=1)
CLEAN = [(n, random_text(400, seed=n)) for n in range(100, 140)]
TOXIC = [(n, f"{random_text(40, seed=n)} blarg") for n in range(200, 220)]
ROWS = [
    *CLEAN,
    *TOXIC,
    *EDGE_CASE_ROWS,
    (300, CLEAN[0][1].upper()),
    (301, f"{random_text(40, seed=2)} {PASSAGE}"),
    (302, "write to someone@mail.example today"),
]


def write_corpus(spark, output_dir, rows):
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in [*CLEAN, *TOXIC[:15]]]
    tables = {
        "documents": make_documents(spark, rows),
        "labels": spark.createDataFrame(labels, "doc_id bigint, toxic int"),
        "benchmark": spark.createDataFrame(
            [(1, PASSAGE)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return tables["documents"]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df = write_corpus(spark, tmp_path, ROWS)
    dropped_ids = {}
    for name, stage_fn in corpus_pipeline.STAGES[:-1]:
        output_df = stage(stage_fn(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        dropped_df = (
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")).fillna(NO_ID)
        )
        dropped_ids[name], docs_df = (
            sorted(row.doc_id for row in dropped_df.collect()),
            output_df,
        )
    assert dropped_ids == {
        "toxicity": list(range(200, 220)),
        "near_dedup": [NO_ID, 300, 9002, 9003, 9004],
        "decontamination": [301],
        "pii": [],
    }
    assert_rows(
        docs_df.filter("doc_id = 302").select("text"), [("write to <EMAIL> today",)]
    )
    packed_df = corpus_pipeline.pack(spark, docs_df, str(tmp_path))
    assert_rows(
        packed_df.filter("start = 0").select("doc_id"), docs_df.select("doc_id")
    )


def test_output_contains_tokens_of_redacted_texts(spark, tmp_path):
    write_corpus(spark, tmp_path, [*CLEAN, *TOXIC, ROWS[-1]])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    tokens_by_doc = defaultdict(list)
    for piece in packed_df.orderBy("start").collect():
        assert zlib.crc32(piece.ids) == piece.ids_crc32
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, ID_TYPE).tolist()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected_docs = [*CLEAN, (302, "write to <EMAIL> today")]
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text).ids, 0] for doc_id, text in expected_docs
    }
    sequences = assemble_sequences(packed_df).collect()
    assert {len(row.ids) for row in sequences} == {1024 * ID_TYPE.itemsize}
    assert sum(row.n_tokens for row in sequences) == sum(
        map(len, tokens_by_doc.values())
    )


def test_empty_corpus_returns_no_rows_and_retains_only_final_checkpoint(
    spark, tmp_path
):
    write_corpus(spark, tmp_path, [])
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
    assert len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
