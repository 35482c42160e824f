"""Logistic regression, fitted with Spark ML and persisted as a small table of feature weights."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, exp, lit

from feltwork.schemas import DOUBLE, STRING, build_schema
from feltwork.sources.tables import read_table, create_local_df, write_table

WEIGHTS_SCHEMA = build_schema(feature=STRING, weight=DOUBLE)


@dataclass(frozen=True)
class LogisticModel:
    """Binary classifier over named numeric columns. Scoring is a column expression, so it also works on streams."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class for each row."""
        logit = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        return 1 / (1 + exp(-logit))

    def save(self, spark: SparkSession, path: str) -> None:
        """Overwrite the table at ``path`` with one row per feature, plus an intercept row with a null feature name."""
        write_table(
            create_local_df(
                spark, [(None, self.intercept), *self.weights.items()], WEIGHTS_SCHEMA
            ),
            path,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LogisticModel:
        """Load a model written by ``save``."""
        weights = dict(read_table(spark, path, WEIGHTS_SCHEMA).collect())
        return cls(weights.pop(None), weights)


def fit_logistic(
    examples: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    penalty: float = 1e-3,
) -> LogisticModel:
    """Fit a model to the 0/1 ``label_col``. If either class is absent, the model predicts the smoothed positive rate."""
    n_total, n_positive = examples.agg(
        count("*"), count_if(col(label_col) == 1)
    ).first()
    if n_positive in (0, n_total):
        return LogisticModel(
            math.log((n_positive + 1) / (n_total - n_positive + 1)), {}
        )
    feature_vector = array_to_vector(
        array(*(col(name).cast("double") for name in feature_cols))
    )
    training_df = examples.select(
        feature_vector.alias("features"), col(label_col).alias("label")
    )
    model = LogisticRegression(regParam=penalty, maxIter=40, tol=1e-4).fit(training_df)
    return LogisticModel(
        model.intercept, dict(zip(feature_cols, model.coefficients.toArray().tolist()))
    )
