"""Principal component analysis (PCA) of pollutant concentrations across the network."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from airshed.operators.frames import create_small_df
from airshed.schemas import POLLUTANTS

_SCHEMA = "component int, pollutant string, loading double, explained_share double, days bigint"
_NUM_POLLUTANTS = len(POLLUTANTS)


def compute_principal_components(station_days: DataFrame) -> DataFrame:
    """Return the eigenvectors of the pollutant correlation matrix, using station-days with all six pollutants.

    A single aggregation computes the 21 covariances. Components are ranked by explained variance and signed so that
    their largest-magnitude loading is positive. Returns no rows for too few days, a constant pollutant or an overflow.
    """
    covariances = ", ".join(
        f"covar_pop({x}, {y})" for x, y in combinations_with_replacement(POLLUTANTS, 2)
    )
    all_vary_sql = " AND ".join(f"min({name}) < max({name})" for name in POLLUTANTS)
    complete_days = station_days.dropna(subset=list(POLLUTANTS))
    num_days, all_vary, upper_triangle = complete_days.selectExpr(
        "count(*)", all_vary_sql, f"array({covariances})"
    ).first()
    is_defined = (
        num_days > _NUM_POLLUTANTS and all_vary and np.isfinite(upper_triangle).all()
    )
    components = _iter_components(upper_triangle) if is_defined else ()
    rows = [
        (rank, pollutant, loading, variance_ratio, num_days)
        for rank, (variance_ratio, loadings) in enumerate(components, start=1)
        for pollutant, loading in zip(POLLUTANTS, loadings)
    ]
    return create_small_df(station_days.sparkSession, rows, _SCHEMA)


def _iter_components(
    upper_triangle: list[float],
) -> Iterator[tuple[float, list[float]]]:
    """Yield each component's explained variance ratio and loadings, in descending order of variance."""
    covariance = np.zeros((_NUM_POLLUTANTS, _NUM_POLLUTANTS))
    covariance[np.triu_indices(_NUM_POLLUTANTS)] = upper_triangle
    stddevs = np.sqrt(np.diag(covariance))
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance / np.outer(stddevs, stddevs), UPLO="U"
    )
    for eigenvalue, eigenvector in zip(eigenvalues[::-1], eigenvectors.T[::-1]):
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        yield max(float(eigenvalue), 0.0) / _NUM_POLLUTANTS, loadings.tolist()
