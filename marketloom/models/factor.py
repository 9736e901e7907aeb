"""The first principal component of all instruments' daily returns.

The number of symbols grows with the market but the number of days does not, so the component is computed
in the day dimension, from partial sums that each task calculates over its own symbols. Each symbol's
loading is then a single dot product.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from marketloom.models.profiles import (
    MIN_RETURNS,
    iter_tiles,
    build_return_profiles,
    shared_calendar,
    to_matrix,
    drop_constant_profiles,
)
from marketloom.session import cut_lineage

# Values per day in the broadcast basis and in each task's partial sum: under 200 kB for a year of history.
BASIS_WIDTH = 64
_BANDS = 16
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 200

_LOADINGS_SCHEMA = "symbol string, loading double, explained_share double"


def _standardize_returns(profiles: pd.DataFrame, calendar: np.ndarray) -> np.ndarray:
    returns = to_matrix(profiles, calendar, np.nan)
    centered = returns - np.nanmean(returns, axis=1, keepdims=True)
    return np.nan_to_num(centered / np.nanstd(returns, axis=1, keepdims=True))


def _day_sums(
    profiles: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return ``Z.T @ Z @ basis``, the column sums and the sum of squares of the standardised symbol-by-day matrix Z."""
    broadcast_basis = profiles.sparkSession.sparkContext.broadcast(basis)

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(calendar), broadcast_basis.value.shape[1] + 2))
        for tile in iter_tiles(batches):
            z = _standardize_returns(tile, calendar)
            total += np.column_stack(
                [z.T @ (z @ broadcast_basis.value), z.sum(axis=0), (z * z).sum(axis=0)]
            )
        yield pd.DataFrame(
            {
                "band": range(_BANDS),
                "sums": [band.tobytes() for band in np.array_split(total, _BANDS)],
            }
        )

    def merge_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {}
        for batch in batches:
            for band, sums in zip(batch["band"], batch["sums"]):
                totals[band] = totals.get(band, 0) + np.frombuffer(sums)
        if totals:
            yield pd.DataFrame(
                {
                    "band": list(totals),
                    "sums": [total.tobytes() for total in totals.values()],
                }
            )

    schema = "band int, sums binary"
    bands = (
        profiles.mapInPandas(compute_partial_sums, schema)
        .repartition("band")
        .mapInPandas(merge_sums, schema)
        .collect()
    )
    broadcast_basis.unpersist()
    sums = np.frombuffer(b"".join(band.sums for band in sorted(bands))).reshape(
        len(calendar), -1
    )
    return sums[:, :-2], sums[:, -2], sums[:, -1].sum()


def principal_factor(
    bars: DataFrame, min_returns: int = MIN_RETURNS, basis_width: int = BASIS_WIDTH
) -> DataFrame:
    """Return each instrument's ``loading`` on the common factor and the factor's ``explained_share`` of variance.

    Returns are standardised per symbol, with missing days filled with 0. The loadings have unit norm and a
    positive sum. The factor is computed by subspace iteration on a low-dimensional basis.
    """
    profiles = cut_lineage(
        drop_constant_profiles(build_return_profiles(bars, min_returns))
    )
    calendar = shared_calendar(profiles)
    num_days = len(calendar)
    if not num_days:
        return bars.sparkSession.createDataFrame([], _LOADINGS_SCHEMA)

    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(num_days, basis_width))
    ).Q
    for _ in range(_MAX_ITERATIONS):
        gram_product, day_totals, sum_of_squares = _day_sums(profiles, calendar, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ gram_product)
        eigenvalue, factor = eigenvalues[-1], basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(gram_product @ eigenvectors[:, -1] - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            break
        basis = np.linalg.qr(gram_product).Q
    else:
        raise RuntimeError(
            f"no single factor stands out after {_MAX_ITERATIONS} passes"
        )
    weights = np.copysign(eigenvalue**-0.5, factor @ day_totals) * factor

    def compute_loadings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in iter_tiles(batches):
            loading = _standardize_returns(tile, calendar) @ weights
            yield tile[["symbol"]].assign(
                loading=loading, explained_share=eigenvalue / sum_of_squares
            )

    return profiles.mapInPandas(compute_loadings, _LOADINGS_SCHEMA)
