"""Ridge regression for any number of groups in a single aggregation.

Spark reduces each group to its means and covariances using partial aggregation, so skewed group sizes
are not a problem. Only these summary statistics are passed to the solver.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, covar_pop, lit


def fit_ridge(
    examples: DataFrame,
    features: Sequence[str],
    target: str,
    by: Sequence[str] = (),
    penalty: float = 1.0,
) -> DataFrame:
    """Fit one model per group and return its ``example_count``, ``intercept``, ``weights`` and training ``rmse``.

    The fit minimises the sum of squared errors plus ``penalty`` times the sum of squared weights; the
    intercept is not penalised. Examples with a null feature or target are dropped.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    input_cols = [*features, target]
    covariances = (
        covar_pop(x, y) for x, y in combinations_with_replacement(input_cols, 2)
    )
    moments = (
        examples.dropna(subset=input_cols)
        .groupBy(*by)
        .agg(
            count("*").alias("example_count"),
            array(*map(avg, input_cols)).alias("means"),
            array(*covariances).alias("covariances"),
        )
        .where(col("example_count") > 0)
    )

    def solve_ridge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, columns = np.triu_indices(len(input_cols))
        for batch in batches:
            counts = batch["example_count"].to_numpy()
            means = np.stack(batch["means"])
            cov_matrix = np.empty((len(batch), len(input_cols), len(input_cols)))
            cov_matrix[:, rows, columns] = cov_matrix[:, columns, rows] = np.stack(
                batch["covariances"]
            )
            shrinkage = np.eye(len(features)) * (penalty / counts)[:, None, None]
            weights = np.linalg.solve(
                cov_matrix[:, :-1, :-1] + shrinkage, cov_matrix[:, :-1, -1:]
            )[:, :, 0]
            residual_coefs = np.column_stack([-weights, np.ones(len(batch))])
            mse = np.einsum("gi,gij,gj->g", residual_coefs, cov_matrix, residual_coefs)
            yield batch.drop(columns=["means", "covariances"]).assign(
                intercept=(residual_coefs * means).sum(axis=1),
                weights=list(weights),
                rmse=np.sqrt(mse.clip(0)),
            )

    base_schema = moments.drop("means", "covariances").schema.toDDL()
    return moments.mapInPandas(
        solve_ridge,
        f"{base_schema}, intercept double, weights array<double>, rmse double",
    )


def prediction(features: Sequence[str]) -> Column:
    """Return the prediction from joined ``intercept`` and ``weights`` columns, or 0 for rows without a model."""
    terms = (col("weights")[index] * col(name) for index, name in enumerate(features))
    return coalesce(sum(terms, col("intercept")), lit(0.0))


def pooled_prediction(
    examples: DataFrame, features: Sequence[str], target: str
) -> Column:
    """Fit one model on all examples and return its prediction expression, or 0 if there are no examples."""
    model = fit_ridge(examples, features, target).first()
    if model is None:
        return lit(0.0)
    return sum(
        (col(name) * weight for name, weight in zip(features, model.weights)),
        lit(model.intercept),
    )
