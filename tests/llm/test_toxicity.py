"""Test that the ordinal toxicity model recovers known parameters and classifies unseen texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from hoopmart.llm import queries, toxicity
from hoopmart.llm.arrays import lengths_to_offsets
from hoopmart.llm.corpus import read_table
from hoopmart.llm.ordinal import Examples, fit_cumulative_link
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tests.settings import MANY_PARTITIONS, settings

# Synthetic toxic words for severity grades 0, 1, 2 and 5.
TOXIC_WORDS = {0: "", 1: "blarg", 2: "Ürkle", 5: "snorfblattingtonian"}

# Synthetic toxic text with a few thousand distinct non-toxic words.
LONG_TOXIC_TEXT = f"{random_text(3000, seed=7000, vocabulary=100_000)} {TOXIC_WORDS[2]}"


def make_labels_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, grade int")
    )


@pytest.fixture(scope="module")
def model(spark):
    grades = list(TOXIC_WORDS) * 60
    rows = [
        (n, f"{random_text(30, seed=n)} {TOXIC_WORDS[grade]}")
        for n, grade in enumerate(grades)
    ]
    edge_case_labels = [
        (None, 1),
        (9001, None),
        (9002, 0),
        (9004, 0),
        (9004, 0),
        (777, 9),
        (1, 0),
    ]
    labels_df = make_labels_df(spark, [*enumerate(grades), *edge_case_labels])
    return toxicity.fit_severity(
        make_documents(spark, [*rows, *EDGE_CASE_ROWS]), labels_df
    )


def test_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([2.0, 0.5, 0.0, 3.0])
    thresholds = np.array([-0.5, 1.0, 3.0])
    feature_matrix = rng.random((40_000, 4)) < 0.3
    grades = np.searchsorted(
        thresholds, feature_matrix @ weights + rng.logistic(size=len(feature_matrix))
    )
    features = np.nonzero(feature_matrix)[1]
    offsets = lengths_to_offsets(feature_matrix.sum(axis=1))
    fitted = fit_cumulative_link(
        Examples(features, offsets, grades, np.ones(len(grades))), 4, 0.1
    )
    assert np.concatenate(fitted) == pytest.approx(
        np.append(weights, thresholds), abs=0.08
    )


def test_grades_unseen_texts_regardless_of_toxic_word_position(spark, model):
    rows = [
        (n, f"{random_text(120_000, seed=900)} {word.upper()}!")
        for n, word in TOXIC_WORDS.items()
    ]
    scored_rows = toxicity.score_severity(make_documents(spark, rows), model).collect()
    assert model.grades.tolist() == list(TOXIC_WORDS) and len(scored_rows) == 4
    for row in scored_rows:
        assert (row.grade, row.toxic) == (row.doc_id, row.doc_id > 0)
        assert row.severity == pytest.approx(row.doc_id, abs=0.3)


def test_only_toxic_rows_are_dropped(spark, model):
    docs_df = make_documents(
        spark, [*EDGE_CASE_ROWS, (9004, "you blarg"), (None, "ürkle")]
    )
    assert_rows(
        toxicity.drop_toxic(docs_df, model), make_documents(spark, EDGE_CASE_ROWS)
    )


@pytest.mark.parametrize("graded", [[], [(9001, 1)], [(9001, 0), (9002, 0), (9004, 1)]])
def test_predicts_non_toxic_with_insufficient_training_data(spark, graded):
    docs_df = make_documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_severity(docs_df, make_labels_df(spark, graded))
    assert_rows(
        toxicity.score_severity(docs_df, model).select("toxic"),
        [(False,)] * len(EDGE_CASE_ROWS),
    )


def test_classifies_held_out_sample_documents(spark, data_root):
    docs_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    labels_df = labels_df.select("doc_id", F.col("toxic").alias("grade"))
    is_held_out = "doc_id % 4 = 0"
    model = toxicity.fit_severity(docs_df, labels_df.filter(f"NOT {is_held_out}"))
    held_out_df = docs_df.join(
        labels_df.filter(is_held_out).toDF("doc_id", "truth"), "doc_id"
    )
    rates_df = (
        toxicity.score_severity(held_out_df, model).groupBy("truth").agg(F.avg("grade"))
    )
    positive_rates = dict(rates_df.collect())
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def fit_with_long_texts(spark, long_texts, **options):
    """Fit a model on 200 non-toxic and 40 toxic short texts, plus `long_texts` labelled as toxic."""
    texts = [
        f"{random_text(30, seed=n)} {TOXIC_WORDS[n >= 200]}" for n in range(240)
    ] + long_texts
    labels_df = make_labels_df(spark, [(n, int(n >= 200)) for n in range(len(texts))])
    return toxicity.fit_severity(
        make_documents(spark, enumerate(texts)), labels_df, **options
    )


def assert_classifies_held_out_texts(spark, model):
    rows = [
        (n, f"{random_text(30, seed=n)} {TOXIC_WORDS[n % 2]}")
        for n in range(5000, 5040)
    ]
    scored_df = toxicity.score_severity(make_documents(spark, rows), model)
    assert_rows(scored_df.select("doc_id", "toxic"), [(n, n % 2 == 1) for n, _ in rows])


def test_long_toxic_texts_are_deduplicated_for_sampling_and_fitting(spark):
    model = fit_with_long_texts(spark, [LONG_TOXIC_TEXT] * 600, max_examples=241)
    assert_classifies_held_out_texts(spark, model)
    assert all(
        map(np.array_equal, model, fit_with_long_texts(spark, [LONG_TOXIC_TEXT]))
    )


def test_long_near_duplicates_do_not_displace_toxic_terms(spark):
    model = fit_with_long_texts(spark, [f"{LONG_TOXIC_TEXT} {n}" for n in range(80)])
    assert_classifies_held_out_texts(spark, model)
    assert len(model.terms) > len(set(LONG_TOXIC_TEXT.split()))


def test_distributed_fit_matches_driver_fit(spark, monkeypatch):
    grades = list(TOXIC_WORDS) * 40
    docs_df = make_documents(
        spark, [(n, f"{n} {TOXIC_WORDS[grade]}") for n, grade in enumerate(grades)]
    )
    labels_df = make_labels_df(spark, list(enumerate(grades)))
    driver_model = toxicity.fit_severity(docs_df, labels_df)
    monkeypatch.setattr(toxicity, "_COLLECTED_FEATURES", 0)
    with settings(spark, MANY_PARTITIONS):
        distributed_model = toxicity.fit_severity(docs_df, labels_df)
    assert len(distributed_model.terms) and np.array_equal(
        distributed_model.terms, driver_model.terms
    )
    assert distributed_model.weights == pytest.approx(driver_model.weights, abs=0.01)
    assert distributed_model.thresholds == pytest.approx(
        driver_model.thresholds, abs=0.01
    )


@pytest.mark.filterwarnings("error::RuntimeWarning")
def test_fit_handles_non_toxic_example_with_many_features():
    n_features = 100_000
    examples = Examples(
        np.arange(n_features + 1),
        lengths_to_offsets([n_features, 1]),
        np.arange(2),
        np.full(2, 50),
    )
    weights, (threshold,) = fit_cumulative_link(examples, n_features + 1, 0.1)
    assert weights[:n_features].sum() < threshold < weights[n_features]


def test_query_scores_every_document(spark, data_dir):
    rows = queries.toxicity_grades(spark, data_dir).collect()
    assert (
        len({row.doc_id for row in rows})
        == read_table(spark, data_dir, "documents").count()
    )
    assert 0.05 < np.mean([row.toxic for row in rows]) < 0.2
