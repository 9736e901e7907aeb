"""Return profiles: each symbol's daily returns collected into one row, for matrix operations within tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    col,
    collect_list,
    desc,
    explode,
    row_number,
    sort_array,
    struct,
    unix_date,
)

from marketloom.operators.returns import daily_returns

MIN_RETURNS = 60
SYMBOLS_PER_TILE = 1000

# Matrix products of identical rows can differ by floating-point error; rounding to this precision makes them tie.
SCORE_DECIMALS = 12


def pack_histories(series: DataFrame, value_col: str, min_rows: int = 1) -> DataFrame:
    """Collect each symbol's non-null values and their epoch ``days`` into one row of date-ordered arrays.

    Symbols with fewer than ``min_rows`` values are dropped. A symbol has at most one row per day, so
    array size is bounded by the number of calendar days.
    """
    history = sort_array(
        collect_list(struct(unix_date("date").alias("days"), value_col))
    )
    return (
        series.where(col(value_col).isNotNull())
        .groupBy("symbol")
        .agg(history.alias("history"))
        .where(array_size("history") >= min_rows)
        .select("symbol", "history.days", f"history.{value_col}")
    )


def build_return_profiles(bars: DataFrame, min_returns: int = MIN_RETURNS) -> DataFrame:
    """Build ``days`` and ``returns`` arrays for each symbol with at least ``min_returns`` daily returns."""
    return pack_histories(
        daily_returns(bars).withColumnRenamed("daily_return", "returns"),
        "returns",
        min_returns,
    )


def drop_constant_profiles(profiles: DataFrame) -> DataFrame:
    """Drop profiles whose returns are all equal."""
    return profiles.where(array_max("returns") > array_min("returns"))


def shared_calendar(profiles: DataFrame) -> np.ndarray:
    """Collect the sorted, distinct days on which any symbol has a return (at most 366 values per year)."""
    days = profiles.select(explode("days")).distinct().collect()
    return np.array(sorted(row[0] for row in days), dtype=np.int64)


def to_matrix(
    profiles: pd.DataFrame, calendar: np.ndarray | None = None, missing: float = 0.0
) -> np.ndarray:
    """Convert profiles to a symbol-by-day matrix. ``calendar`` defaults to the days present in the profiles."""
    days = np.concatenate(profiles["days"].to_list())
    if calendar is None:
        calendar = np.unique(days)
    row_indices = np.repeat(np.arange(len(profiles)), profiles["days"].map(len))
    matrix = np.full((len(profiles), len(calendar)), missing)
    matrix[row_indices, np.searchsorted(calendar, days)] = np.concatenate(
        profiles["returns"].to_list()
    )
    return matrix


def iter_tiles(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Split a task's profile batches into tiles of at most ``SYMBOLS_PER_TILE`` rows to limit matrix size."""
    for batch in batches:
        for start in range(0, len(batch), SYMBOLS_PER_TILE):
            yield batch.iloc[start : start + SYMBOLS_PER_TILE]


def top_k_in_tile(
    scores: np.ndarray, symbols: pd.Series, other_symbols: pd.Series, k: int
) -> pd.DataFrame:
    """Return each row's top ``k`` non-NaN scores as (symbol, other, score). ``other_symbols`` must be sorted."""
    scores = np.round(scores, SCORE_DECIMALS)
    top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    top_k = {
        "symbol": np.repeat(symbols.to_numpy(), top_indices.shape[1]),
        "other": other_symbols.to_numpy()[top_indices.ravel()],
        "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
    }
    return pd.DataFrame(top_k).dropna(subset="score")


def merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-tile candidates into each symbol's top ``k``, ranked in ``place`` with ties broken by ``other``."""
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("score"), "other")
    )
    return candidates.withColumn("place", rank).where(col("place") <= k)
