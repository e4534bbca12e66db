"""Least-squares regression from one pass of moments, so that no row leaves the executors."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Smallest eigenvalue of the correlation matrix at which coefficients still count as unique.
MIN_EIGENVALUE = 1e-10


def linear_fit(df: DataFrame, target: str, measures: Sequence[str]) -> DataFrame:
    """``(term, coefficient, standard_error, r_squared)`` for the intercept and each of ``measures``.

    ``target`` is fitted as a constant plus a weighted sum of the measures, without a penalty, over the
    rows where all are present and finite. All values are null if there are no more rows than terms, if
    the coefficients are not unique, or if the target is constant.
    """
    names = [*measures, target]
    finite = [F.col(c).cast("double").alias(c) for c in names]
    rows = df.select(*finite).where(" AND ".join(f"abs(`{c}`) < double('infinity')" for c in names))
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    found = rows.agg(
        F.count(F.lit(1)),
        *[F.avg(c) for c in names],
        *[F.covar_pop(names[i], names[j]) for i, j in pairs],
    ).first()
    n, means = found[0], found[1 : len(names) + 1]
    terms = ["intercept", *measures]
    result = [(t, None, None, None) for t in terms]
    if n > len(terms):
        spread = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, found[len(names) + 1 :], strict=True):
            spread[i, j] = spread[j, i] = value
        scale = np.sqrt(np.diag(spread))
        if scale.all() and np.linalg.eigvalsh((spread / np.outer(scale, scale))[:-1, :-1])[0] > MIN_EIGENVALUE:
            means, inverse = np.array(means), np.linalg.inv(spread[:-1, :-1])
            weights = inverse @ spread[:-1, -1]
            constant = means[-1] - weights @ means[:-1]
            # A second pass over the residuals keeps a close fit from vanishing in rounding errors.
            fitted = sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, measures, strict=True)), F.lit(float(constant)))
            error = rows.agg(F.sum((F.col(target) - fitted) ** 2)).first()[0]
            around = means[:-1] @ inverse @ means[:-1]
            errors = np.sqrt(error / (n - len(terms)) * np.array([1 + around, *np.diag(inverse)]) / n)
            r_squared = min(max(1 - error / (n * spread[-1, -1]), 0.0), 1.0)
            values = zip(terms, [constant, *weights], errors, strict=True)
            result = [(t, float(c), float(e), float(r_squared)) for t, c, e in values]
    return df.sparkSession.createDataFrame(
        result, "term string, coefficient double, standard_error double, r_squared double"
    )
