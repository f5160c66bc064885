"""The market factor: the first principal component of daily returns."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from afterbell.execution import materialize
from afterbell.operators.comovement import kernels, tiles

_LANCZOS_BLOCK_SIZE = 48
_MAX_BASIS = 8 * _LANCZOS_BLOCK_SIZE
_TOLERANCE = 1e-9
_LOADINGS_SCHEMA = "ticker string, n_days bigint, loading double"


@dataclass(frozen=True)
class Factor:
    """A factor's days, its eigenvalue (``strength``), and its unit-norm returns on those days."""

    days: np.ndarray
    strength: float
    returns: np.ndarray


def _leading_eigenpair(
    matmul: Callable[[np.ndarray], np.ndarray], size: int
) -> tuple[float, np.ndarray]:
    """Compute the largest eigenvalue and its eigenvector by block Lanczos iteration.

    This takes far fewer passes over the data than power iteration. When the basis is full, it
    restarts from the leading vectors, so memory stays bounded however long convergence takes.
    """
    basis = product = np.empty((size, 0))
    block = np.random.default_rng(0).standard_normal((size, _LANCZOS_BLOCK_SIZE))
    while True:
        new_basis = np.linalg.qr(np.hstack([basis, block])).Q[:, basis.shape[1] :]
        block = matmul(new_basis)
        basis = np.hstack([basis, new_basis])
        product = np.hstack([product, block])
        ritz_values, ritz_coeffs = np.linalg.eigh(basis.T @ product)
        eigenvalue = ritz_values[-1]
        eigenvector = basis @ ritz_coeffs[:, -1]
        residual_norm = np.linalg.norm(
            product @ ritz_coeffs[:, -1] - eigenvalue * eigenvector
        )
        if residual_norm <= _TOLERANCE * eigenvalue or basis.shape[1] == size:
            return float(eigenvalue), eigenvector
        if basis.shape[1] >= _MAX_BASIS:
            leading_coeffs = ritz_coeffs[:, -_LANCZOS_BLOCK_SIZE:]
            basis = basis @ leading_coeffs
            product = product @ leading_coeffs
            block = product


def compute_leading_factor(histories: tiles.ReturnHistories) -> Factor:
    """Compute the first principal component of one or more non-constant return histories.

    The ticker-by-ticker matrix is never built. The solver iterates on daily factor returns, so
    driver state is bounded by the number of trading days and the histories stay distributed.
    """
    days = np.sort(
        histories.rows.select(explode("days")).distinct().toArrow().column(0)
    )

    def gram_matmul(vectors: np.ndarray) -> np.ndarray:
        cols = [f"v{index}" for index in range(vectors.shape[1])]
        schema = ", ".join(["day int", *(f"{name} double" for name in cols)])
        kernel = partial(kernels.gram_product, days=days, vectors=vectors)
        day_sums = (
            histories.rows.mapInArrow(kernel, schema)
            .groupBy("day")
            .sum(*cols)
            .toArrow()
        )
        product = np.zeros_like(vectors)
        product[np.searchsorted(days, day_sums["day"])] = np.column_stack(
            day_sums.columns[1:]
        )
        return product

    return Factor(days, *_leading_eigenpair(gram_matmul, len(days)))


def project_onto_factor(histories: tiles.ReturnHistories, factor: Factor) -> DataFrame:
    """Compute each ticker's factor loading, signed so that the sum of loadings is non-negative."""
    vector = factor.returns / math.sqrt(factor.strength)
    kernel = partial(kernels.projections, days=factor.days, vector=vector)
    loadings = materialize(histories.rows.mapInArrow(kernel, _LOADINGS_SCHEMA))
    (loading_sum,) = loadings.agg(F.sum("loading")).first()
    return loadings.withColumn(
        "loading", col("loading") * math.copysign(1, loading_sum)
    )


def compute_market_loadings(prices: DataFrame) -> DataFrame:
    """Compute each ticker's market factor loading and the factor's explained variance ratio."""
    histories = tiles.ReturnHistories.of(
        tiles.drop_constant_histories(tiles.daily_returns(prices))
    )
    if histories.count == 0:
        return prices.sparkSession.createDataFrame(
            [], f"{_LOADINGS_SCHEMA}, explained_share double"
        )
    factor = compute_leading_factor(histories)
    explained_share = lit(factor.strength / histories.count)
    return project_onto_factor(histories, factor).withColumn(
        "explained_share", explained_share
    )
