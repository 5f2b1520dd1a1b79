"""Linear regression with predictions returned as a column expression."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Minimal L2 regularization, to keep the fit solvable when features are collinear.
_RIDGE_PENALTY = 1e-4


def fit_linear_regression(
    training_df: DataFrame, label: Column, features: Sequence[Column], default: Column
) -> Column:
    """Fit a least-squares model and return an expression that predicts ``label`` from ``features``.

    Features must be non-null. Returns ``default`` if there are no training rows.
    """
    feature_names = [f"x{i}" for i in range(len(features))]
    labeled_df = training_df.select(label, *features).toDF("label", *feature_names)
    if labeled_df.isEmpty():
        return default
    assembled_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(labeled_df)
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(assembled_df)
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return reduce(operator.add, terms, lit(model.intercept))
