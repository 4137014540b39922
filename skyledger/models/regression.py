"""Linear least squares in one pass over the data."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def fit_linear(
    training: DataFrame,
    feature_cols: Sequence[str],
    target: Column,
    penalty: float = 1.0,
) -> Column:
    """Fit a ridge regression of ``target`` on non-null feature columns and return the prediction expression.

    The executors sum the pairwise products of all terms, so only a small matrix is collected to the driver.
    The ridge ``penalty`` has roughly the weight of that many rows: it is negligible on large datasets, and
    with little or no data it shrinks the prediction towards 0 instead of letting the fit fail.
    """
    terms = ["1d", *(f"double(`{name}`)" for name in feature_cols), "double(_target)"]
    upper_indices = np.triu_indices(len(terms))
    sum_exprs = [
        f"coalesce(sum({terms[row]} * {terms[column]}), 0d)"
        for row, column in zip(*upper_indices, strict=True)
    ]
    products = np.zeros((len(terms), len(terms)))
    products[upper_indices] = products.T[upper_indices] = (
        training.withColumn("_target", target).selectExpr(*sum_exprs).first()
    )

    gram = products[:-1, :-1]
    moments = products[:-1, -1]
    row_count = max(products[0, 0], 1)
    weights = np.linalg.lstsq(
        gram + np.diag(gram.diagonal()) * penalty / row_count, moments, rcond=None
    )[0]
    return expr(
        " + ".join(
            f"{float(weight)!r}d * {term}"
            for weight, term in zip(weights, terms[:-1], strict=True)
        )
    )
