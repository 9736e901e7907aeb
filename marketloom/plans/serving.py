"""Dashboard queries over the gold fact tables.

Symbols and dates are bound as values and never interpolated into SQL. Date ranges exclude the
start and include the end. A dashboard shows one or two symbols at one row per day, month or candle, so
its size depends on the time range and not on the size of the fact table.
"""

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, avg, col, desc, make_date, row_number

from marketloom.functions.dates import MINUTE, floor_time
from marketloom.operators.bars import BAR_FIELDS
from marketloom.operators.candles import CANDLE_FIELDS
from marketloom.operators.facts import INDICATOR_COLUMNS
from marketloom.operators.selection import select_range
from marketloom.sources.lakehouse import GOLD, Lakehouse

DateLike = str | dt.date


class Dashboard(NamedTuple):
    """A sorted detail table, numbered by ``row_no``, and its chart data."""

    detail: DataFrame
    chart: DataFrame


def _filter_fact(
    fact_df: DataFrame, symbols: list[str], start: DateLike | None, end: DateLike | None
) -> DataFrame:
    return select_range(
        fact_df.where(col("symbol").isin(symbols)), start, end, include_start=False
    )


def _add_row_number(df: DataFrame, *order_by: Column) -> DataFrame:
    row_no = row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.select(row_no.alias("row_no"), "*").orderBy("row_no")


def compare_indicators(
    indicators: DataFrame,
    symbol: str,
    compare_symbol: str,
    start: DateLike,
    end: DateLike,
) -> Dashboard:
    """Return two indicators over the same range, newest first, with a chart of their mean value per day."""
    detail_df = _filter_fact(indicators, [symbol, compare_symbol], start, end).select(
        *INDICATOR_COLUMNS
    )
    chart_df = detail_df.groupBy("date", "symbol").agg(avg("value").alias("mean_value"))
    return Dashboard(_add_row_number(detail_df, desc("date"), asc("symbol")), chart_df)


def price_history(
    prices: DataFrame, symbol: str, start: DateLike, end: DateLike
) -> Dashboard:
    """Return an instrument's daily bars, newest first, with a chart of its mean close per day."""
    detail_df = _filter_fact(prices, [symbol], start, end).select(
        "symbol", "date", *BAR_FIELDS
    )
    chart_df = detail_df.groupBy("date", "symbol").agg(avg("close").alias("mean_close"))
    return Dashboard(_add_row_number(detail_df, desc("date")), chart_df)


def intraday_history(
    candles: DataFrame,
    symbol: str,
    start: DateLike | None = None,
    end: DateLike | None = None,
) -> Dashboard:
    """Return an instrument's candles in an optional UTC date range, oldest first, with a chart of mean close per minute."""
    dated_df = candles.withColumn("date", make_date("year", "month", "day"))
    detail_df = _filter_fact(dated_df, [symbol], start, end).select(
        "trade_timestamp", "symbol", *CANDLE_FIELDS
    )
    minute = floor_time("trade_timestamp", MINUTE).alias("minute")
    chart_df = detail_df.groupBy(minute).agg(avg("close").alias("mean_close"))
    return Dashboard(_add_row_number(detail_df, asc("trade_timestamp")), chart_df)


def return_vs_indicator(
    panel: DataFrame,
    symbol: str,
    start: DateLike,
    end: DateLike,
    indicator: str = "VIX",
) -> Dashboard:
    """Return an instrument's panel rows, newest first, with one (indicator, return) chart point per month."""
    detail_df = _add_row_number(_filter_fact(panel, [symbol], start, end), desc("date"))
    return Dashboard(
        detail_df,
        detail_df.select("row_no", "date", "symbol", indicator, "market_return"),
    )


# Maps each dashboard name to its query function and source gold table.
DASHBOARDS = {
    "compare_indicators": (compare_indicators, "indicator_series"),
    "price_history": (price_history, "daily_prices"),
    "intraday_history": (intraday_history, "intraday_candles"),
    "return_vs_indicator": (return_vs_indicator, "monthly_panel"),
}


def serve_dashboard(lake: Lakehouse, dashboard: str, **parameters: object) -> Dashboard:
    """Run a dashboard query, reading only its published gold table."""
    query_fn, table_name = DASHBOARDS[dashboard]
    return query_fn(lake.read(f"{lake.namespace(GOLD)}.{table_name}"), **parameters)
