"""Intraday metrics computed from valid, deduplicated trades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log, sqrt

from marketloom.functions.dates import HOUR, MINUTE, floor_time, utc_date
from marketloom.functions.numbers import relative_change
from marketloom.operators.candles import DEFAULT_WINDOW, build_candles
from marketloom.operators.joins import join_lookup
from marketloom.operators.ordered import (
    BLOCK_ROWS,
    exact_median,
    running_max,
    running_min,
    running_sum,
    time_blocks,
    with_running,
)
from marketloom.operators.trades import clean_trades, filter_valid_trades

_SPIKE_OUTPUT_COLUMNS = ("trade_id", "symbol", "trade_timestamp", "price")


def running_vwap(
    trades: DataFrame, block_seconds: int = 5 * MINUTE, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each trade with the running volume, VWAP, high and low for its symbol and UTC day."""
    price, volume = col("price"), col("volume")
    running_aggs = {
        "day_volume": running_sum(volume),
        "turnover": running_sum(price * volume),
        "day_high": running_max(price),
        "day_low": running_min(price),
    }
    order_cols = ["trade_timestamp", "trade_id"]
    block = time_blocks(trades, ["symbol"], order_cols, block_seconds, block_rows)
    dated_trades = clean_trades(trades).withColumn("date", utc_date("trade_timestamp"))
    return with_running(
        dated_trades, ["symbol", "date"], order_cols, block, running_aggs
    ).select(
        *_SPIKE_OUTPUT_COLUMNS,
        "day_volume",
        (col("turnover") / col("day_volume")).alias("vwap"),
        "day_high",
        "day_low"
    )


def detect_price_spikes(
    trades: DataFrame, tolerance: float = 0.1, min_trades: int = 5
) -> DataFrame:
    """Return trades whose price deviates from the symbol's exact hourly median by more than ``tolerance``.

    Hours with fewer than ``min_trades`` trades are skipped. Only hours whose minimum or maximum price
    is an outlier are joined back to the trades.
    """

    def is_outlier(price_col: str) -> Column:
        return F.abs(relative_change(price_col, "median")) > tolerance

    keys = ["symbol", "hour"]
    hourly_trades = filter_valid_trades(trades).withColumn(
        "hour", floor_time("trade_timestamp", HOUR)
    )
    medians = exact_median(hourly_trades.distinct(), keys, "price")
    spike_hours = medians.where(
        (col("value_count") >= min_trades)
        & (is_outlier("least") | is_outlier("greatest"))
    )
    return (
        join_lookup(hourly_trades, spike_hours.select(*keys, "median"), keys)
        .where(is_outlier("price"))
        .select(
            *_SPIKE_OUTPUT_COLUMNS,
            col("median").alias("median_price"),
            relative_change("price", "median").alias("deviation")
        )
        .distinct()
    )


def realized_volatility(trades: DataFrame, window: str = DEFAULT_WINDOW) -> DataFrame:
    """Compute the square root of the sum of squared log returns between candle closes, per symbol and UTC day."""
    day_window = Window.partitionBy("symbol", "date").orderBy("window_start")
    return (
        build_candles(clean_trades(trades), window, whole_seconds=False)
        .withColumn("date", utc_date("window_start"))
        .withColumn("move", log(col("close") / lag("close").over(day_window)))
        .where(col("move").isNotNull())
        .groupBy("symbol", "date")
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
            F.max(F.abs("move")).alias("largest_move"),
        )
    )
