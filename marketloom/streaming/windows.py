"""Append-only windowed aggregations over the trade stream, with state bounded by a watermark."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, session_window
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import from_stream_clock
from marketloom.operators.candles import with_stream_clock
from marketloom.operators.trades import filter_valid_trades
from marketloom.sources.tables import Table
from marketloom.streaming.sinks import AVAILABLE_NOW, append_stream

LIVE_WATERMARK = "2 minutes"

# Merge session windows within each task first, so high-volume symbols shuffle sessions instead of individual trades.
_LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def _deduplicate_within_batches(trades: DataFrame) -> DataFrame:
    """Deduplicate trades by ``trade_id`` within each Arrow batch.

    Streaming deduplication has no map-side step before the shuffle, so without this every copy of a
    heavily replayed trade would be sent to the same task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["trade_id"], return_index=True)[1])

    return trades.mapInArrow(deduplicate, trades.schema)


def _clean_stream(trades: DataFrame, watermark: str) -> DataFrame:
    return with_stream_clock(
        _deduplicate_within_batches(filter_valid_trades(trades)), watermark
    ).dropDuplicates(["trade_id", "clock"])


def append_sliding_vwap(
    trades: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    window: str = "15 minutes",
    slide: str = "5 minutes",
    watermark: str = LIVE_WATERMARK,
) -> StreamingQuery:
    """Append each symbol's volume-weighted average price (VWAP) over sliding windows as they close."""
    windowed_vwap = (
        _clean_stream(trades, watermark)
        .groupBy("symbol", F.window("clock", window, slide))
        .agg(
            count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.sum(col("price") * col("volume")).alias("turnover"),
        )
        .select(
            "symbol",
            from_stream_clock("window.start").alias("window_start"),
            from_stream_clock("window.end").alias("window_end"),
            "trade_count",
            "volume",
            (col("turnover") / col("volume")).alias("vwap"),
        )
    )
    return append_stream(windowed_vwap, table, run_mode)


def append_trading_bursts(
    trades: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    gap_duration: str = "60 seconds",
    watermark: str = LIVE_WATERMARK,
) -> StreamingQuery:
    """Append per-symbol session window aggregates. A session closes after inactivity longer than ``gap_duration``."""
    sessions = (
        _clean_stream(trades, watermark)
        .groupBy("symbol", session_window("clock", gap_duration))
        .agg(
            F.min("trade_timestamp").alias("first_trade"),
            F.max("trade_timestamp").alias("last_trade"),
            count("*").alias("trade_count"),
            F.sum("volume").alias("volume"),
            F.max("price").alias("high"),
            F.min("price").alias("low"),
        )
        .drop("session_window")
    )
    return append_stream(sessions, table, run_mode, _LOCAL_SESSION_MERGE_CONF)
