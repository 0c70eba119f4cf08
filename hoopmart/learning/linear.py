"""Linear models fitted with Spark ML, stored as weight tables and scored as column expressions."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTERCEPT = "intercept"

# Partial sums are merged in nondeterministic order, which affects a weight's last digits. Rounding
# makes predictions reproducible for the same input.
_WEIGHT_DECIMALS = 5


def fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    feature_cols: Sequence[str],
) -> DataFrame:
    """Fit a model to ``label`` and return the ``weight`` of each ``feature`` and the intercept."""
    assembled_df = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(examples)
    model = estimator.fit(assembled_df)
    weights = [
        round(value, _WEIGHT_DECIMALS)
        for value in (model.intercept, *model.coefficients)
    ]
    weights_table = pa.table({"feature": [INTERCEPT, *feature_cols], "weight": weights})
    return examples.sparkSession.createDataFrame(weights_table).coalesce(1)


def with_neutral_examples(examples: DataFrame, labels: Sequence[float]) -> DataFrame:
    """Add an example with all-zero features for each label, so that the fit is always defined."""
    zeros = dict.fromkeys(examples.columns, 0.0)
    neutral_examples = pa.Table.from_pylist(
        [zeros | {"label": label} for label in labels]
    )
    return examples.unionByName(examples.sparkSession.createDataFrame(neutral_examples))


def linear_score(model: DataFrame) -> Column:
    """Build a stored model's scoring expression: the intercept plus the weighted features."""
    weights = dict(sorted(model.select("feature", "weight").collect()))
    intercept = F.lit(weights.pop(INTERCEPT))
    return sum((F.col(name) * weight for name, weight in weights.items()), intercept)
