"""Daily and monthly returns of instruments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, month, when

from marketloom.functions.dates import month_number, month_parts, month_start
from marketloom.functions.numbers import percent_change, relative_change
from marketloom.operators.series import (
    series_window,
    pct_change_over_months,
    pct_change_over_rows,
)
from marketloom.operators.versions import latest_by_date


def get_priced_bars(bars: DataFrame) -> DataFrame:
    """Keep current bars with a positive ``adj_close`` and add the ``daily_return`` since the previous such bar."""
    priced = bars.where(col("adj_close") > 0).select("symbol", "date", "adj_close")
    return priced.withColumn(
        "daily_return",
        relative_change("adj_close", lag("adj_close").over(series_window())),
    )


def daily_returns(bars: DataFrame) -> DataFrame:
    """Compute ``daily_return`` as a fraction for each of a symbol's priced days except the first."""
    return (
        get_priced_bars(bars).where(col("daily_return").isNotNull()).drop("adj_close")
    )


def get_month_end_bars(bars: DataFrame) -> DataFrame:
    """Return the latest bar per symbol and month, with the month start as ``date`` and its date as ``last_date``.

    The bar is used even if its price is null or the month is incomplete. Overlapping loads need no
    prior deduplication, which saves a shuffle of every daily row.
    """
    latest_bars = latest_by_date(
        bars.withColumn("_month", month_start("date")), ["symbol", "_month"]
    )
    return latest_bars.select(
        "symbol",
        col("_month").alias("date"),
        col("date").alias("last_date"),
        "adj_close",
    )


def monthly_returns(bars: DataFrame) -> DataFrame:
    """Return month-end prices with ``market_return``, the percent change since the previous month with bars."""
    returns = get_month_end_bars(bars).withColumn(
        "market_return", pct_change_over_rows("adj_close", 1)
    )
    return returns.drop("last_date").withColumns(month_parts("date"))


def non_null_monthly_returns(bars: DataFrame) -> DataFrame:
    """Select ``symbol``, ``date`` and ``market_return`` for months with a non-null return."""
    returns = monthly_returns(bars).select("symbol", "date", "market_return")
    return returns.where(col("market_return").isNotNull())


def trailing_returns(
    bars: DataFrame, horizons: Sequence[int] = (1, 3, 12)
) -> DataFrame:
    """Add ``return_<n>m`` per horizon and ``return_ytd`` to month-end prices; null if the base month is missing."""
    past_year_window = (
        Window.partitionBy("symbol").orderBy(month_number("date")).rangeBetween(-12, -1)
    )
    prior_year_close = F.max(when(month("date") == 12, col("adj_close"))).over(
        past_year_window
    )
    return get_month_end_bars(bars).select(
        "*",
        *(
            pct_change_over_months("adj_close", months).alias(f"return_{months}m")
            for months in horizons
        ),
        percent_change("adj_close", prior_year_close).alias("return_ytd"),
    )
