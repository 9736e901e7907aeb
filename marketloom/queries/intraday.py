"""Batch queries on intraday trades."""

from pyspark.sql import DataFrame, SparkSession

from marketloom.analytics import intraday, sketches
from marketloom.operators import candles
from marketloom.operators.series import bucket_means
from marketloom.operators.trades import clean_trades
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import GOLD, Lakehouse


def _read_trades(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).read("trades")


def _materialize_summaries(summaries: DataFrame, name: str) -> DataFrame:
    table = Lakehouse.scratch(summaries.sparkSession).table(GOLD, name)
    table.overwrite(summaries)
    return table.read()


def intraday_candles(
    spark: SparkSession, folder: str, window: str = candles.DEFAULT_WINDOW
) -> DataFrame:
    """Recompute the candle fact table in batch, including the late trades and open windows that streaming omits."""
    return candles.intraday_candles(_read_trades(spark, folder), window)


def multi_width_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate cleaned trades into 1-minute, 5-minute, hourly and daily candles at full timestamp precision."""
    return candles.multi_width_candles(clean_trades(_read_trades(spark, folder)))


def gap_filled_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Return five-minute candles with gaps forward-filled within each instrument's trading day."""
    return candles.gap_filled_candles(clean_trades(_read_trades(spark, folder)))


def time_bucket_means(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's mean trade price per minute and per day for charting."""
    return bucket_means(
        _read_trades(spark, folder), "trade_timestamp", "price", ["minute", "day"]
    )


def running_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trade with the day's running volume-weighted average price (VWAP), volume, high and low."""
    return intraday.running_vwap(_read_trades(spark, folder))


def realized_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's daily realized volatility from its five-minute closes."""
    return intraday.realized_volatility(_read_trades(spark, folder))


def approx_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate trade arrival latency per hour to help choose the watermark delay."""
    return sketches.arrival_delays(_read_trades(spark, folder))


def approx_trade_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each instrument's trade size quantiles from materialized daily sketches."""
    return sketches.size_quantiles(
        _materialize_summaries(
            sketches.daily_size_sketches(_read_trades(spark, folder)), "size_sketches"
        )
    )


def approx_active_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct count of traded symbols per hour, per day and overall from materialized hourly sketches."""
    hourly_sketches = sketches.hourly_symbol_sketches(_read_trades(spark, folder))
    return sketches.active_symbols(
        _materialize_summaries(hourly_sketches, "symbol_sketches")
    )
