"""Least squares from aggregated sums. Fitted models are column expressions, so scoring is plain arithmetic."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_linear(
    training_df: DataFrame,
    features: Sequence[Column],
    target: Column,
    ridge: float = 1.0,
) -> Column:
    """Fit a ridge regression of ``target`` on ``features`` in one pass and return the prediction expression.

    There is no intercept unless a feature is constant. The ``ridge`` penalty keeps the weights finite
    for any data; they are all zero if the training set is empty.
    """
    names = [f"term_{index}" for index in range(len(features) + 1)]
    terms_df = training_df.select(
        *(term.cast("double") for term in (*features, target))
    ).toDF(*names)
    rows, columns = np.triu_indices(len(names))
    sums = terms_df.selectExpr(
        *(f"coalesce(sum({names[i]} * {names[j]}), 0)" for i, j in zip(rows, columns))
    ).first()

    gram_matrix = np.empty((len(names), len(names)))
    gram_matrix[rows, columns] = gram_matrix[columns, rows] = sums
    weights = np.linalg.solve(
        gram_matrix[:-1, :-1] + ridge * np.eye(len(features)), gram_matrix[:-1, -1]
    )
    return sum(float(weight) * feature for weight, feature in zip(weights, features))


def fit_group_effects(
    training_df: DataFrame,
    keys: Sequence[str],
    residual: Column,
    output_column: str,
    prior_rows: float,
) -> DataFrame:
    """Return the mean ``residual`` per key, shrunk towards zero by ``prior_rows`` zero-valued pseudo-observations."""
    return training_df.groupBy(*keys).agg(
        (F.sum(residual) / (F.count("*") + prior_rows)).alias(output_column)
    )
