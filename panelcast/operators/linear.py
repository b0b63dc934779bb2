"""One linear model for every series, fitted in a single aggregation.

Least squares needs no more of the training rows than the sums of their inputs'
products.  Those are ordinary aggregates, so a series' rows never meet in one place,
however long it is, and what is left is one small system of equations a series.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def product_sums(columns: Sequence[Column]) -> Column:
    """The upper triangle of the columns' products, row by row, summed over a group."""
    return F.array(*[F.sum(a * b) for i, a in enumerate(columns) for b in columns[i:]])


def solve(sums: np.ndarray, inputs: int, penalty: float) -> np.ndarray:
    """(intercept, coefficients) of each series from the product sums of 1, the inputs and the label."""
    size = inputs + 2
    products = np.zeros((len(sums), size, size))
    upper = np.triu_indices(size)
    products[:, upper[0], upper[1]] = sums
    products[:, upper[1], upper[0]] = sums
    count, means = products[:, 0, 0], products[:, 0, 1:] / products[:, :1, 0]
    centred = products[:, 1:, 1:] - count[:, None, None] * means[:, :, None] * means[:, None, :]
    left = centred[:, :-1, :-1] + penalty * np.eye(inputs)
    weights = np.linalg.solve(left, centred[:, :-1, -1:])[:, :, 0]
    return np.column_stack([means[:, -1] - (weights * means[:, :-1]).sum(axis=1), weights])


def fit_by_series(
    train: DataFrame, inputs: Sequence[str], label: str = "demand", key: str = "series_id", penalty: float = 1.0
) -> DataFrame:
    """(key, training_rows, intercept, coefficients): one linear model for each series.

    Coefficients are in the order of ``inputs``.  They minimise the squared errors plus
    ``penalty`` times the squared coefficients; the intercept is free of the penalty.
    """
    columns = [F.lit(1.0), *[F.col(c).cast("double") for c in (*inputs, label)]]

    @F.pandas_udf("array<double>")
    def solved(sums: pd.Series) -> pd.Series:
        return pd.Series(list(solve(np.array(sums.tolist()), len(inputs), penalty)))

    sums = train.groupBy(key).agg(F.count("*").alias("training_rows"), product_sums(columns).alias("sums"))
    found = sums.select(key, "training_rows", solved("sums").alias("x"))
    return found.select(key, "training_rows", F.col("x")[0].alias("intercept"), F.slice("x", 2, len(inputs)).alias("coefficients"))


def predict_by_series(rows: DataFrame, models: DataFrame, inputs: Sequence[str], key: str = "series_id", out: str = "prediction") -> DataFrame:
    """The rows with their own series' forecast; null for a series without a model."""
    joined = rows.join(models.select(key, "intercept", "coefficients"), key, "left")
    forecast = F.col("intercept")
    for i, name in enumerate(inputs):
        forecast = forecast + F.col("coefficients")[i] * F.col(name)
    return joined.withColumn(out, forecast).drop("intercept", "coefficients")
