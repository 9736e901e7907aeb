"""Aggregate trades into open-high-low-close (OHLC) candles."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    timestamp_seconds,
    try_divide,
    unix_micros,
    unix_seconds,
    when,
)

from marketloom.functions.dates import (
    MINUTE,
    floor_time,
    from_stream_clock,
    minute_parts,
    to_stream_clock,
    utc_date,
)

CANDLE_FIELDS = ("open", "high", "low", "close", "volume", "trade_count")

DEFAULT_WINDOW = "5 minutes"
DEFAULT_WATERMARK = "1 minute"


def _tick_measures() -> list[Column]:
    """Return the trade aggregates. Price breaks timestamp ties, so open and close do not depend on row order."""
    tick = struct(unix_micros("trade_timestamp").alias("at"), "price")
    return [
        F.min(tick).alias("first_tick"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max(tick).alias("last_tick"),
        F.sum("volume").alias("volume"),
        count("*").alias("trade_count"),
    ]


def _with_open_and_close(candles: DataFrame) -> DataFrame:
    return candles.withColumns(
        {"open": col("first_tick.price"), "close": col("last_tick.price")}
    )


def with_stream_clock(trades: DataFrame, watermark: str) -> DataFrame:
    """Add the watermarked event-time column ``clock``: the trade timestamp converted to the stream clock."""
    return trades.withColumn("clock", to_stream_clock("trade_timestamp")).withWatermark(
        "clock", watermark
    )


def build_candles(
    trades: DataFrame,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    *,
    whole_seconds: bool = True,
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Aggregate batch or streaming trades into one candle per symbol and non-empty ``[window_start, end)`` window.

    Only trades with a null timestamp are filtered out. On a stream, a candle is final once the latest
    trade is ``watermark`` past the window end. Each task partially aggregates its trades before the
    shuffle, so a high-volume symbol does not cause skew.
    """
    if whole_seconds:
        trades = trades.withColumn("trade_timestamp", floor_time("trade_timestamp", 1))
    time_col = "trade_timestamp"
    window_start = col("window.start")
    if trades.isStreaming:
        trades = with_stream_clock(trades, watermark)
        time_col = "clock"
        window_start = from_stream_clock(window_start)
    candles = trades.groupBy("symbol", F.window(time_col, window)).agg(
        *_tick_measures(), *measures
    )
    return (
        _with_open_and_close(candles)
        .withColumn("window_start", window_start)
        .drop("window")
    )


def combine_candles(
    partial_candles: DataFrame, measures: Sequence[Column] = ()
) -> DataFrame:
    """Merge partial candles for the same symbol and window that were built from different trades."""
    combined = partial_candles.groupBy("symbol", "window_start").agg(
        F.min("first_tick").alias("first_tick"),
        F.max("last_tick").alias("last_tick"),
        *_candle_merge_aggregates(),
        *measures,
    )
    return _with_open_and_close(combined)


def _candle_merge_aggregates() -> list[Column]:
    return [
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
        F.sum("trade_count").alias("trade_count"),
    ]


def intraday_candles(
    trades: DataFrame,
    window: str = DEFAULT_WINDOW,
    watermark: str = DEFAULT_WATERMARK,
    *,
    whole_seconds: bool = True,
) -> DataFrame:
    """Build the candle fact table, with the window start as ``trade_timestamp`` and its derived time columns."""
    candles = build_candles(trades, window, watermark, whole_seconds=whole_seconds)
    facts = candles.select(
        col("window_start").alias("trade_timestamp"), "symbol", *CANDLE_FIELDS
    )
    return facts.withColumns(minute_parts("trade_timestamp"))


def multi_width_candles(
    trades: DataFrame, widths: Sequence[int] = (1, 5, 60, 1440)
) -> DataFrame:
    """Build candles with ``vwap`` for several window widths in minutes, using full-precision trade timestamps.

    Only the smallest width reads trades. Each larger width is rolled up from the previous one and
    must be a multiple of it.
    """
    if not widths or any(
        wide <= narrow or wide % narrow for narrow, wide in pairwise(widths)
    ):
        raise ValueError(
            f"each width must be a larger multiple of the one before it: {list(widths)}"
        )
    turnover = F.sum(col("price") * col("volume")).alias("turnover")
    base_candles = build_candles(
        trades, f"{widths[0]} minutes", whole_seconds=False, measures=[turnover]
    )
    # Spark reuses a shuffle exchange across widths only if they select its columns in the same order.
    levels = [base_candles.select("symbol", "window_start", *CANDLE_FIELDS, "turnover")]
    for width in widths[1:]:
        levels.append(_roll_up_candles(levels[-1], width))
    vwap = try_divide("turnover", "volume").alias("vwap")
    labelled_levels = (
        level.select(
            lit(width).alias("width_minutes"),
            "symbol",
            "window_start",
            *CANDLE_FIELDS,
            vwap,
        )
        for width, level in zip(widths, levels)
    )
    return reduce(DataFrame.unionByName, labelled_levels)


def _roll_up_candles(candles: DataFrame, minutes: int) -> DataFrame:
    partial_candles = candles.withColumnRenamed("window_start", "part_start")
    return partial_candles.groupBy(
        "symbol", floor_time("part_start", minutes * MINUTE).alias("window_start")
    ).agg(
        min_by("open", "part_start").alias("open"),
        max_by("close", "part_start").alias("close"),
        *_candle_merge_aggregates(),
        F.sum("turnover").alias("turnover"),
    )


def gap_filled_candles(trades: DataFrame, minutes: int = 5) -> DataFrame:
    """Build candles and fill the gaps between each symbol's first and last window of a UTC day.

    An empty window forward-fills the previous close with zero volume and is marked ``is_filled``. Gap rows
    are exploded from the preceding candle, which avoids a cross join of all symbols and windows.
    """
    step_seconds = minutes * MINUTE
    day_window = Window.partitionBy("symbol", utc_date("window_start")).orderBy(
        "window_start"
    )
    start_seconds = unix_seconds("window_start")
    gap_count = coalesce(
        (lead(start_seconds).over(day_window) - start_seconds) / step_seconds - 1,
        lit(0),
    ).cast("int")
    is_filled = col("ahead") > 0

    def fill_gap(name: str, fill_value: Column | int) -> Column:
        return when(is_filled, fill_value).otherwise(col(name)).alias(name)

    return (
        build_candles(trades, f"{minutes} minutes", whole_seconds=False)
        .withColumn("quiet_after", gap_count)
        .withColumn("ahead", explode(sequence(lit(0), "quiet_after")))
        .select(
            "symbol",
            timestamp_seconds(start_seconds + col("ahead") * step_seconds).alias(
                "window_start"
            ),
            *(fill_gap(name, col("close")) for name in ("open", "high", "low")),
            "close",
            *(fill_gap(name, 0) for name in ("volume", "trade_count")),
            is_filled.alias("is_filled"),
        )
    )
