"""Trends that depend on a series' whole history and cannot be expressed with a window frame.

Each series is collected into one row of arrays, bounded by the number of calendar days, so that thousands
of series can be sent to a Python worker in a single batch.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, date_from_unix_date, inline

from marketloom.models.profiles import pack_histories

# Standard Hodrick-Prescott smoothing parameter for monthly data, and EWMA decay factor for daily variance.
MONTHLY_SMOOTHING = 129600.0
VARIANCE_DECAY = 0.94


def apply_to_history(
    series: DataFrame,
    value_col: str,
    output_cols: Sequence[str],
    compute: Callable[[np.ndarray], Sequence[np.ndarray]],
    min_rows: int = 1,
) -> DataFrame:
    """Add ``output_cols`` by applying ``compute`` to each symbol's non-null values in date order.

    Symbols with fewer than ``min_rows`` values are dropped, and NaN in an output becomes null.
    """

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [compute(values) for values in batch[value_col]]
            yield batch.assign(
                **{
                    name: [result[i] for result in results]
                    for i, name in enumerate(output_cols)
                }
            )

    array_fields = ", ".join(
        f"{name} array<double>" for name in [value_col, *output_cols]
    )
    return (
        pack_histories(series, value_col, min_rows)
        .mapInPandas(process_batches, f"symbol string, days array<int>, {array_fields}")
        .select("symbol", inline(arrays_zip("days", value_col, *output_cols)))
        .select(
            "symbol", date_from_unix_date("days").alias("date"), value_col, *output_cols
        )
    )


def exponential_trend(
    bars: DataFrame, spans: Sequence[int] = (12, 26), decay: float = VARIANCE_DECAY
) -> DataFrame:
    """Compute ``ema_<span>`` of the adjusted close and ``ewma_volatility`` of its returns, for positive prices only."""

    def smooth_prices(values: np.ndarray) -> list[np.ndarray]:
        prices = pd.Series(values)
        variance = (
            ((prices / prices.shift() - 1) ** 2)
            .ewm(alpha=1 - decay, adjust=False)
            .mean()
        )
        averages = [prices.ewm(span=span, adjust=False).mean() for span in spans]
        return [result.to_numpy() for result in (*averages, variance**0.5)]

    output_cols = [*(f"ema_{span}" for span in spans), "ewma_volatility"]
    return apply_to_history(
        bars.where(col("adj_close") > 0), "adj_close", output_cols, smooth_prices
    ).drop("adj_close")


def _solve_second_differences(rhs: np.ndarray, ridge: float) -> np.ndarray:
    """Solve (DD' + ridge * I) x = rhs in linear time, where D is the second-difference matrix.

    The bands of DD' are 6, -4 and 1. Padding with two leading zeros lets every row use the same LDL' recurrence.
    """
    pivots = [np.inf, np.inf]
    subdiag1 = [0.0, 0.0]
    subdiag2 = [0.0, 0.0]
    forward = [0.0, 0.0]
    for value in rhs.tolist():
        coupling = -4 - subdiag1[-1]
        subdiag2.append(1 / pivots[-2])
        subdiag1.append(coupling / pivots[-1])
        pivots.append(6 + ridge - subdiag2[-1] - subdiag1[-1] * coupling)
        forward.append(value - subdiag1[-1] * forward[-1] - subdiag2[-1] * forward[-2])
    subdiag1 = [*subdiag1, 0.0]
    subdiag2 = [*subdiag2, 0.0, 0.0]
    solution = [0.0] * (len(rhs) + 4)
    for row in range(len(rhs) + 1, 1, -1):
        off_diagonal_sum = (
            subdiag1[row + 1] * solution[row + 1]
            + subdiag2[row + 2] * solution[row + 2]
        )
        solution[row] = forward[row] / pivots[row] - off_diagonal_sum
    return np.array(solution[2:-2])


def hodrick_prescott(
    indicators: DataFrame, smoothing: float = MONTHLY_SMOOTHING, min_values: int = 24
) -> DataFrame:
    """Return each value with its series' Hodrick-Prescott ``trend``, treating the values as equally spaced."""
    if min_values < 3 or smoothing <= 0:
        raise ValueError(
            "a trend needs at least three values and a positive smoothing weight"
        )

    def compute_trend(values: np.ndarray) -> list[np.ndarray]:
        # Solve for the cycle so rounding error is independent of the level and a linear series equals its trend exactly.
        cycle = np.convolve(
            _solve_second_differences(np.diff(values, 2), 1 / smoothing), [1, -2, 1]
        )
        return [values - cycle]

    return apply_to_history(indicators, "value", ["trend"], compute_trend, min_values)
