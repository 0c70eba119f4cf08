"""Detect box score lines that pass the range checks but are internally inconsistent.

The model predicts each stat in a line from the other stats using least squares. It has no
basketball-specific rules: relationships such as points to made shots, or shots to minutes, are
learned from the data. A stat with a large residual is likely to be a recording error.
"""

import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopmart.models.star import STAT_RANGES, int_player_game_stats
from hoopmart.sources.tables import replace_nan_with_null
from hoopmart.storage.scratch import stage

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DETAIL_STATS = (
    "fgm",
    "fga",
    "fg3m",
    "fg3a",
    "ftm",
    "fta",
    "oreb",
    "dreb",
    "stl",
    "blk",
    "tov",
    "pf",
)
STAT_COLUMNS = (*STAT_RANGES, *_DETAIL_STATS)

_LINE_KEY = ("game_id", "player_id", "team_id")

# Stats are counts, so a residual of about one is never anomalous, even for an exact relationship.
_MIN_VARIANCE = 0.25

# Keeps the covariance matrix invertible when stats are perfectly collinear.
_RIDGE = 1e-4

# Infinite values are clipped to this bound, whose square is still finite.
_ALMOST_INFINITE = 1e100


class StatCovarianceModel(NamedTuple):
    """Means and covariance of the stats, used to predict any stat from any subset of the others."""

    means: np.ndarray
    covariance: np.ndarray

    def deviations(self, observed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return predictions and absolute standardized residuals. Missing stats (NaN) score 0."""
        observed = observed.clip(-_ALMOST_INFINITE, _ALMOST_INFINITE)
        expected = np.zeros_like(observed)
        scores = np.zeros_like(observed)
        missing_patterns = np.isnan(observed) @ 2 ** np.arange(len(self.means))
        for pattern in np.unique(missing_patterns):
            rows = np.flatnonzero(missing_patterns == pattern)
            is_present = ~np.isnan(observed[rows[0]])
            cells = np.ix_(rows, is_present)
            precision = np.linalg.inv(self.covariance[np.ix_(is_present, is_present)])
            scaled_residuals = (observed[cells] - self.means[is_present]) @ precision
            variances = 1 / np.diag(precision)
            expected[rows] = self.means + scaled_residuals @ self.covariance[is_present]
            expected[cells] = observed[cells] - scaled_residuals * variances
            # The variance of a count grows with its expected value.
            variance_scale = (np.abs(expected[cells]) + 1) / (
                np.abs(self.means[is_present]) + 1
            )
            scores[cells] = np.abs(scaled_residuals * variances) / np.sqrt(
                variances * variance_scale + _MIN_VARIANCE
            )
        return expected, scores


def detect_anomalous_lines(
    players_fact: DataFrame,
    team_games: DataFrame,
    threshold: float = 7.0,
    num_refits: int = 3,
) -> DataFrame:
    """Return in-range lines with a stat over ``threshold`` standard deviations from its prediction.

    The output includes the ``score``, the ``suspect`` stat and its ``observed`` and ``expected``
    values. Each line is scored on its non-null stats. The model is initialized from quantiles and
    refitted on all lines, downweighting outliers so that they do not mask each other.
    """
    stat_lines = replace_nan_with_null(
        int_player_game_stats(players_fact, team_games, keep=_DETAIL_STATS)
    )
    for name, bounds in STAT_RANGES.items():
        stat_lines = stat_lines.filter(
            F.col(name).isNull() | F.col(name).between(*bounds)
        )
    stat_lines = stage(stat_lines.select(*_LINE_KEY, *STAT_COLUMNS))

    model = _init_model_from_quantiles(stat_lines)
    for _ in range(num_refits):
        model = refit(stat_lines, model, threshold)
    flagged = score_lines(stat_lines, model).filter(F.col("score") > threshold)
    return flagged.drop(*STAT_COLUMNS).distinct()


def refit(
    stat_lines: DataFrame, model: StatCovarianceModel, threshold: float
) -> StatCovarianceModel:
    """Run one iteration of reweighted least squares, imputing missing stats with predictions.

    Above ``threshold``, a line's weight decays with the fourth power of its score. Its cross
    products grow only quadratically, so more extreme outliers have less influence on the model.
    """
    num_terms = len(STAT_COLUMNS) + 1

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_terms, num_terms))
        for batch in batches:
            observed = _as_matrix(batch.columns).clip(
                -_ALMOST_INFINITE, _ALMOST_INFINITE
            )
            expected, scores = model.deviations(observed)
            design_matrix = np.insert(
                np.where(np.isnan(observed), expected, observed), 0, 1, axis=1
            )
            weighted = (
                design_matrix
                / np.maximum(scores.max(axis=1, keepdims=True) / threshold, 1) ** 2
            )
            sums += weighted.T @ weighted
        yield pa.record_batch({"place": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = stat_lines.select(*STAT_COLUMNS).mapInArrow(
        accumulate_moments, "place bigint, total double"
    )
    moments = np.zeros((num_terms, num_terms))
    for flat_index, total in partial_sums.groupBy("place").sum("total").collect():
        moments.flat[flat_index] = total
    if not moments[0, 0]:
        return model
    moments /= moments[0, 0]
    means = moments[0, 1:]
    return StatCovarianceModel(
        means, moments[1:, 1:] - np.outer(means, means) + _RIDGE * np.eye(num_terms - 1)
    )


def score_lines(stat_lines: DataFrame, model: StatCovarianceModel) -> DataFrame:
    """Add the ``score``, name, ``observed`` and ``expected`` value of each line's top outlier."""

    @F.arrow_udf("score double, suspect string, observed double, expected double")
    def find_most_anomalous_stat(*columns: pa.Array) -> pa.Array:
        observed = _as_matrix(columns)
        expected, scores = model.deviations(observed)
        max_index = np.arange(len(scores)), scores.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [
                scores[max_index],
                np.array(STAT_COLUMNS)[max_index[1]],
                observed[max_index],
                expected[max_index],
            ],
            names=["score", "suspect", "observed", "expected"],
        )

    # Wrap the UDF in a generator so it runs once, even if its result is filtered on and returned.
    return stat_lines.select(
        "*", F.inline(F.array(find_most_anomalous_stat(*STAT_COLUMNS)))
    )


def _init_model_from_quantiles(stat_lines: DataFrame) -> StatCovarianceModel:
    """Build an initial model with diagonal covariance, using quantiles to be robust to outliers."""
    stat_quantiles = stat_lines.select(
        *[F.percentile_approx(name, [0.05, 0.5, 0.95], 200) for name in STAT_COLUMNS]
    )
    low, median, high = np.array(
        [quantiles or [0.0] * 3 for quantiles in stat_quantiles.first()]
    ).T
    return StatCovarianceModel(median, np.diag(((high - low) / 3) ** 2 + 1))


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
