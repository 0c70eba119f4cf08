"""Toxicity severity scoring using ordinal regression on binary word and stem features."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hoopmart.llm.arrays import (
    WordBuffer,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_by_weight,
    run_offsets,
    text_udf,
)
from hoopmart.llm.frames import stage, unique_column_name
from hoopmart.llm.ordinal import (
    Examples,
    fit_cumulative_link,
    fit_from_loss_sums,
    loss_sums,
    sigmoid,
)
from hoopmart.operators.sizing import broadcast_if_small

# Terms are words plus their stems (prefixes), so rare inflections share a learned weight.
_STEM_BYTES = 6

# Width of a term hash. The remaining bits of an int64 hold the row index within a slice.
_TERM_BITS = 48

# Maximum feature indices to collect to the driver, where the fit takes about 100 MB.
# Larger training sets stay on the executors.
_COLLECTED_FEATURES = 4_000_000

# Approximate number of feature indices an executor sums per chunk, to keep temporary arrays small.
_SUMMED_FEATURES = 500_000


class SeverityModel(NamedTuple):
    """Sorted ``terms`` with their ``weights``, and the ``thresholds`` between the ``grades``."""

    terms: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    min_z: float = 4.0,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit a model on documents with an integer ``grade`` in ``labels``; the lowest is non-toxic.

    Labelled texts are deduplicated, and the ``max_examples`` with the smallest hashes are sampled.
    A term is selected as a feature if its association with exceeding some grade has a z-score of
    at least ``min_z``. Small training sets are collected to the driver; otherwise the same model is
    fitted with gradients summed on the executors. Weights are non-negative, so padding a text
    cannot lower its toxicity score.

    Labels with a null id or grade, or no matching document, are ignored. An id or text with several
    labels takes the highest grade, and an id with several texts takes the text with the largest
    hash. With fewer than two distinct grades, the model scores every text as non-toxic.
    """
    examples = stage(_sample_examples(documents, labels, max_examples))
    sizes = dict(examples.groupBy("grade").count().collect())
    grades = np.array(sorted(sizes) or [0])
    if len(grades) < 2:
        return SeverityModel(np.zeros(0, np.int64), np.zeros(0), grades, np.zeros(0))

    terms = _select_significant_terms(examples, sizes, min_z)

    @F.arrow_udf("array<int>")
    def encode_features(term_lists: pa.Array) -> pa.Array:
        features, offsets = _terms_to_features(term_lists, terms)
        return pa.ListArray.from_arrays(offsets, features.astype(np.int32))

    encoded = examples.select("grade", encode_features("terms").alias("features"))
    grouped_examples = stage(encoded.groupBy("grade", "features").count())
    if (
        grouped_examples.agg(F.sum(F.size("features"))).first()[0]
        <= _COLLECTED_FEATURES
    ):
        table = (
            grouped_examples.coalesce(1)
            .sortWithinPartitions("grade", "features")
            .toArrow()
        )
        local_examples = _as_examples(pa.concat_batches(table.to_batches()), grades)
        weights, thresholds = fit_cumulative_link(local_examples, len(terms), penalty)
    else:
        grade_counts = np.array([sizes[grade] for grade in grades])
        loss_sums_fn = partial(_aggregate_loss_sums, grouped_examples, grades)
        weights, thresholds = fit_from_loss_sums(
            loss_sums_fn, grade_counts, len(terms), penalty
        )
    return SeverityModel(terms, weights, grades, thresholds)


def score_severity(
    documents: DataFrame, model: SeverityModel, min_chance: float = 0.5
) -> DataFrame:
    """Add ``severity`` (the expected grade), the median ``grade``, ``toxic_chance`` and ``toxic``.

    ``toxic_chance`` is the probability of any grade above the lowest; ``toxic`` is true when it is
    at least ``min_chance``. The full text is scored, and null text is treated as empty. Rows are
    scored independently, including duplicates and null ids. Existing columns with these four names
    are overwritten.
    """
    temp_name = unique_column_name("assessment", documents)
    prediction = F.col(temp_name)
    columns = {
        field: prediction[field] for field in ("severity", "grade", "toxic_chance")
    }
    return (
        documents.withColumn(temp_name, _predict_severity(model))
        .withColumns(columns | {"toxic": prediction["toxic_chance"] >= min_chance})
        .drop(temp_name)
    )


def drop_toxic(
    documents: DataFrame, model: SeverityModel, min_chance: float = 0.5
) -> DataFrame:
    """Filter out rows that ``score_severity`` would flag as toxic, keeping the input schema."""
    return documents.filter(_predict_severity(model)["toxic_chance"] < min_chance)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``grade`` and ``terms`` of each sampled text. Only sampled texts are shuffled."""
    doc_grades = (
        labels.groupBy("doc_id").agg(F.max("grade").cast("int").alias("grade")).dropna()
    )
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    deduplicated = (
        texts.groupBy("doc_id")
        .agg(F.max("text_hash").alias("text_hash"))
        .join(doc_grades, "doc_id")
        .groupBy("text_hash")
        .agg(F.min("doc_id").alias("doc_id"), F.max("grade").alias("grade"))
    )
    sample = stage(deduplicated.orderBy("text_hash").limit(max_examples))
    terms = text_udf(_distinct_terms, "array<bigint>")(F.make_valid_utf8("text"))
    return (
        texts.join(broadcast_if_small(sample, max_examples), ["doc_id", "text_hash"])
        .groupBy("doc_id", "grade")
        .agg(F.max("text").alias("text"))
        .select("grade", terms.alias("terms"))
    )


def _select_significant_terms(
    examples: DataFrame, sizes: dict[int, int], min_z: float
) -> np.ndarray:
    """Select terms significantly associated with higher grades, using a likelihood-ratio test."""
    total = sum(sizes.values())
    doc_freq = F.count("*")

    def deviance_term(observed: Column, base_rate: float) -> Column:
        return F.zeroifnull(2 * observed * F.log(observed / (base_rate * doc_freq)))

    def z_score(grade: int) -> Column:
        base_rate = (
            sum(size for other_grade, size in sizes.items() if other_grade > grade)
            / total
        )
        n_above = F.count_if(F.col("grade") > grade)
        g_stat = deviance_term(n_above, base_rate) + deviance_term(
            doc_freq - n_above, 1 - base_rate
        )
        return F.when(n_above > base_rate * doc_freq, F.sqrt(F.abs(g_stat)))

    significant_terms = (
        examples.select("grade", F.explode("terms").alias("term"))
        .groupBy("term")
        .agg(F.array_max(F.array(*map(z_score, sorted(sizes)[:-1]))).alias("z"))
        .filter(F.col("z") >= min_z)
    )
    return np.sort(significant_terms.toArrow()["term"].to_numpy())


def _as_examples(alike: pa.RecordBatch, grades: np.ndarray) -> Examples:
    feature_lists = alike["features"]
    return Examples(
        features=feature_lists.flatten().to_numpy(),
        offsets=lengths_to_offsets(feature_lists.value_lengths().to_numpy()),
        grades=np.searchsorted(grades, alike["grade"].to_numpy()),
        counts=alike["count"].to_numpy(),
    )


def _aggregate_loss_sums(
    alike: DataFrame, grades: np.ndarray, weights: np.ndarray, thresholds: np.ndarray
) -> np.ndarray:
    """Compute ``loss_sums`` on the executors, collecting only one vector per partition."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + len(weights) + len(thresholds))
        for batch in batches:
            for chunk in slice_by_weight(
                batch["features"].value_lengths().to_numpy(), _SUMMED_FEATURES
            ):
                sums += loss_sums(
                    _as_examples(batch[chunk], grades), weights, thresholds
                )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    return sum(
        np.frombuffer(row.sums)
        for row in alike.mapInArrow(sum_partition, "sums binary").collect()
    )


def _distinct_terms(texts: pa.Array) -> pa.Array:
    words = WordBuffer(pc.utf8_lower(texts))
    hashes = np.array([words.hashes(), ~words.hashes(_STEM_BYTES)])
    terms = (hashes >> (64 - _TERM_BITS)).view(np.int64)
    packed_keys = np.sort(
        offsets_to_segment_ids(words.offsets) << _TERM_BITS | terms, axis=None
    )
    packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
    offsets = np.searchsorted(packed_keys, np.arange(len(words.offsets)) << _TERM_BITS)
    return pa.ListArray.from_arrays(offsets, packed_keys & (2**_TERM_BITS - 1))


def _terms_to_features(
    term_lists: pa.Array, vocab: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's index in ``vocab`` and the list offsets, dropping unknown terms."""
    indices = (
        pc.index_in(term_lists.flatten(), pa.array(vocab)).fill_null(-1).to_numpy()
    )
    matches = np.flatnonzero(indices >= 0)
    return indices[matches], np.searchsorted(
        matches, lengths_to_offsets(term_lists.value_lengths().to_numpy())
    )


def _predict_severity(model: SeverityModel) -> Column:
    terms, weights, grades, thresholds = model

    def predict_batch(texts: pa.Array) -> pa.Array:
        features, offsets = _terms_to_features(_distinct_terms(texts), terms)
        scores = np.bincount(
            offsets_to_segment_ids(offsets), weights[features], len(texts)
        )
        exceedance_probs = sigmoid(scores[:, None] - thresholds)
        columns = {
            "severity": grades[0] + exceedance_probs @ np.diff(grades),
            "grade": grades[(exceedance_probs >= 0.5).sum(axis=1)].astype(np.int32),
            "toxic_chance": exceedance_probs.max(axis=1, initial=0),
        }
        return pa.record_batch(columns).to_struct_array()

    return_type = "severity double, grade int, toxic_chance double"
    return text_udf(predict_batch, return_type)(F.make_valid_utf8("text"))
