"""Logistic regression over low-cardinality features."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from masthead.scratch import materialize

_REGULARIZATION = 1e-3
_TOLERANCE = 1e-4


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LogisticRegressionModel:
    """Fit a logistic regression model that predicts the boolean ``label_col``.

    Examples are first aggregated into one weighted row per combination of features and label. The
    row count is bounded by feature cardinality, so optimizer iterations cost the same at any scale.
    Sorting these rows makes the coefficients independent of how the input is partitioned.
    One synthetic example per class keeps the fit well defined when a class is missing.
    """
    columns = [*feature_cols, label_col]
    observed = train_df.select(*(F.col(column).cast("double") for column in columns))
    synthetic = train_df.sparkSession.range(2, numPartitions=1).select(
        *(F.lit(0.0) for _ in feature_cols), F.col("id").cast("double")
    )
    counts = materialize(observed.union(synthetic).groupBy(*columns).count())
    ordered = counts.coalesce(1).sortWithinPartitions(*columns)
    vectors = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(ordered)
    estimator = LogisticRegression(
        labelCol=label_col, weightCol="count", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    return estimator.fit(vectors)


def predict_probability(
    model: LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return the predicted probability as a column expression that needs no feature vector."""
    weights = model.coefficients.toArray().tolist()
    terms = (
        F.col(name).cast("double") * weight
        for name, weight in zip(feature_cols, weights)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
