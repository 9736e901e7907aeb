"""Rolling sum, minimum and maximum over each symbol's last N rows.

Spark recomputes a sliding frame from scratch for every row, which makes a one-year frame slow. These
functions aggregate a short sliding chunk and build the full window from lags of that chunk. Unlike
subtracting two cumulative sums, this loses no precision to an outlier that has left the window.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lag, least, lit

from marketloom.operators.series import series_window

CHUNK_ROWS = 10


def trailing_window(rows: int) -> WindowSpec:
    """Return a window over a symbol's last ``rows`` rows in date order, including the current row."""
    return series_window().rowsBetween(1 - rows, 0)


def _chunk_aggregates(
    agg_func: Callable[[Column], Column], column: Column, rows: int, chunk: int
) -> list[Column]:
    """Aggregate the last ``rows`` rows in consecutive chunks; chunks before the series starts are null."""
    remainder = rows % chunk
    remainder_aggs = (
        [agg_func(column).over(trailing_window(remainder))] if remainder else []
    )
    chunk_agg = agg_func(column).over(trailing_window(chunk))
    window = series_window()
    return remainder_aggs + [
        lag(chunk_agg, offset).over(window) for offset in range(remainder, rows, chunk)
    ]


def trailing_sum(column: Column, rows: int, chunk: int = CHUNK_ROWS) -> Column:
    """Return the rolling sum over up to ``rows`` rows."""
    return sum(
        coalesce(chunk_sum, lit(0))
        for chunk_sum in _chunk_aggregates(F.sum, column, rows, chunk)
    )


def trailing_max(column: Column, rows: int, chunk: int = CHUNK_ROWS) -> Column:
    """Return the rolling maximum over up to ``rows`` rows."""
    return reduce(greatest, _chunk_aggregates(F.max, column, rows, chunk))


def trailing_min(column: Column, rows: int, chunk: int = CHUNK_ROWS) -> Column:
    """Return the rolling minimum over up to ``rows`` rows."""
    return reduce(least, _chunk_aggregates(F.min, column, rows, chunk))
