"""Least-squares regression in a single aggregation, either globally or per group."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, lit, sqrt, try_divide


@dataclass(frozen=True)
class LinearFit:
    intercept: float
    weights: dict[str, float]
    rmse: float

    def prediction(self) -> Column:
        """Return the predicted value as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return sum(terms, lit(self.intercept))


def fit_linear(df: DataFrame, features: Sequence[str], label: str) -> LinearFit | None:
    """Fit a linear model on the rows without missing values, or return `None` if there are none.

    Only the Gram matrix is collected to the driver. Collinear features share their weight.
    """
    gram = _gram_matrix(df, [*features, label])
    if not gram[0, 0]:
        return None
    moments = gram / gram[0, 0]
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    # A tiny ridge term suppresses directions whose variance is only rounding noise.
    ridge = np.diag(1e-12 * np.diag(moments)[1:-1])
    weights = np.linalg.lstsq(
        covariance[:-1, :-1] + ridge, covariance[:-1, -1], rcond=None
    )[0]
    residual_variance = covariance[-1, -1] - weights @ covariance[:-1, -1]
    return LinearFit(
        intercept=float(means[-1] - weights @ means[:-1]),
        weights=dict(zip(features, weights.tolist())),
        rmse=math.sqrt(max(residual_variance, 0.0)),
    )


def fit_ridge_with_prior(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    prior: LinearFit,
    penalty: float = 1.0,
) -> tuple[LinearFit, int]:
    """Fit a ridge model that shrinks towards `prior`; return it with the count of complete rows.

    The penalty is fixed, so the prior has less influence as rows are added. With no rows, the fit
    equals the prior. In the RMSE, the prior's error has the weight of `penalty` rows.
    """
    gram = _gram_matrix(df, [*features, label])
    prior_coefs = np.array(
        [prior.intercept, *(prior.weights.get(name, 0.0) for name in features)]
    )
    xtx, n_rows = gram[:-1, :-1], int(gram[0, 0])
    delta = np.linalg.solve(
        xtx + penalty * np.eye(len(prior_coefs)), gram[:-1, -1] - xtx @ prior_coefs
    )
    intercept, *weights = (prior_coefs + delta).tolist()
    residual_coefs = np.append(prior_coefs + delta, -1)
    squared_error = (
        max(residual_coefs @ gram @ residual_coefs, 0.0) + penalty * prior.rmse**2
    )
    rmse = math.sqrt(squared_error / (n_rows + penalty))
    return LinearFit(intercept, dict(zip(features, weights)), rmse), n_rows


def _gram_matrix(df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the Gram matrix of an intercept and `columns`, skipping rows with missing values."""
    terms = ["1D", *columns]
    sum_exprs = [
        f"nvl(sum({a} * {b}), 0)" for a, b in combinations_with_replacement(terms, 2)
    ]
    upper = np.zeros((len(terms), len(terms)))
    upper[np.triu_indices(len(terms))] = (
        df.dropna(subset=columns).selectExpr(*sum_exprs).first()
    )
    return upper + np.triu(upper, 1).T


def fit_linear_per_group(
    df: DataFrame, key_cols: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Fit a model per key: ``rows``, a weight named after each feature, ``intercept`` and ``rmse``.

    The normal equations are solved by Gauss-Jordan elimination written as column expressions,
    which suits a small number of features and any number of groups.
    """
    terms = [*features, label]
    n_features = len(features)

    def cell(row: int, column: int) -> Column:
        return col(f"_{row}_{column}")

    indices = [
        (row, column)
        for row in range(n_features + 1)
        for column in range(n_features + 1)
    ]
    matrix = df.groupBy(*key_cols).agg(
        count("*").alias("rows"),
        *(avg(name).alias(f"_mean_{name}") for name in terms),
        *(
            covar_pop(*sorted((terms[i], terms[j]))).alias(f"_{i}_{j}")
            for i, j in indices
        ),
    )
    for pivot in range(n_features):
        scaled = {
            j: try_divide(cell(pivot, j), cell(pivot, pivot))
            for j in range(n_features + 1)
        }
        matrix = matrix.withColumns(
            {
                f"_{i}_{j}": (
                    scaled[j] if i == pivot else cell(i, j) - cell(i, pivot) * scaled[j]
                )
                for i, j in indices
                if j > pivot
            }
        )

    weights = {name: cell(row, n_features) for row, name in enumerate(features)}
    explained_mean = sum(
        weight * col(f"_mean_{name}") for name, weight in weights.items()
    )
    return matrix.select(
        *key_cols,
        "rows",
        *(weight.alias(name) for name, weight in weights.items()),
        (col(f"_mean_{label}") - explained_mean).alias("intercept"),
        sqrt(F.abs(cell(n_features, n_features))).alias("rmse"),
    )
