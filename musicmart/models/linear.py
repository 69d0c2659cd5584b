"""Fit linear models whose predictions are plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    estimator: LinearRegression | LogisticRegression,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
) -> Column:
    """Fit on feature and label SQL expressions and return the linear predictor, or 0 if ``train_df`` is empty."""
    if train_df.isEmpty():
        return F.lit(0.0)
    inputs = [F.expr(f"double({feature})") for feature in features]
    examples = train_df.select(
        array_to_vector(F.array(*inputs)).alias("features"),
        F.expr(f"double({label}) AS label"),
    )
    model = estimator.fit(examples)
    terms = (
        value * weight
        for value, weight in zip(inputs, model.coefficients.toArray().tolist())
    )
    return sum(terms, F.lit(model.intercept))
