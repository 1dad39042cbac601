"""Logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ridge penalty has the weight of this many samples, so it only matters for small training sets.
_PRIOR_SAMPLE_SIZE = 2.0


def fit_probability(
    cases: DataFrame, features: Sequence[Column], outcome: str
) -> Column:
    """Fit a model on non-null numeric `features` and return the probability of the boolean `outcome` as a column.

    Return a smoothed constant if the training set is empty or contains only one class.
    """
    sample_count, positive_count = cases.select(
        F.count("*"), F.count_if(outcome)
    ).first()
    if positive_count in (0, sample_count):
        return F.lit((positive_count + 1) / (sample_count + 2))
    feature_vector = array_to_vector(
        F.array(*(feature.cast("double") for feature in features))
    )
    training = cases.select(
        feature_vector.alias("features"), F.col(outcome).cast("double").alias("label")
    )
    model = LogisticRegression(
        regParam=_PRIOR_SAMPLE_SIZE / sample_count, tol=1e-5
    ).fit(training)
    terms = (
        feature * float(weight)
        for feature, weight in zip(features, model.coefficients, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
