"""Rebuild the live tables by replaying the archive through their streaming jobs.

Queries that take ``batches`` or ``cuts`` replay rows in arrival order and restart the job
from its checkpoint for each batch.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from marketloom.operators.candles import CANDLE_FIELDS, build_candles
from marketloom.operators.trades import TRADE_COLUMNS
from marketloom.plans.silver import HOUR_PARTITION_COLUMNS, MONTH_PARTITION_COLUMNS
from marketloom.sources.archive import Archive
from marketloom.sources.lakehouse import GOLD, SILVER, Lakehouse
from marketloom.streaming import upserts, windows
from marketloom.streaming.arrivals import (
    ARRIVAL_PARTITION_COLUMNS,
    append_distinct_trades,
)
from marketloom.streaming.replay import Cutoffs, compute_even_cutoffs, replay
from marketloom.streaming.sinks import append_stream


def _read_trade_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return Archive(spark, folder).read("trades").select(*TRADE_COLUMNS, "received_at")


def _replay_in_batches(
    lake: Lakehouse, df: DataFrame, batches: int, arrival: str = "received_at"
) -> Iterator[DataFrame]:
    return replay(
        df, arrival, compute_even_cutoffs(df, arrival, batches), lake.landing("replay")
    )


def stream_late_trades(
    spark: SparkSession,
    folder: str,
    cuts: Cutoffs = ("2025-12-31 14:36", "2026-01-02 14:41"),
) -> DataFrame:
    """Stream candles, restarting at each cutoff and recording each candle's run number in ``emitted_in``.

    A late trade is included while its window is open, and dropped if an earlier run has finalized the window.
    """
    lake = Lakehouse.scratch(spark)
    table = lake.table(GOLD, "candles_by_run")
    runs = replay(
        _read_trade_arrivals(spark, folder), "received_at", cuts, lake.landing("replay")
    )
    for run_number, trades_df in enumerate(runs, start=1):
        candles_df = build_candles(
            trades_df, watermark=windows.LIVE_WATERMARK, whole_seconds=False
        )
        append_stream(
            candles_df.select(
                "symbol",
                "window_start",
                *CANDLE_FIELDS,
                lit(run_number).alias("emitted_in")
            ),
            table,
        )
    return table.read().select(
        "symbol", "window_start", "emitted_in", "trade_count", "volume"
    )


def stream_corrected_candles(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Upsert live candles, including open windows and corrections from arbitrarily late trades."""
    lake = Lakehouse.scratch(spark)
    table = lake.table(GOLD, "live_candles", partition_by=HOUR_PARTITION_COLUMNS)
    distinct_trades_table = lake.table(
        SILVER, "distinct_trades", partition_by=ARRIVAL_PARTITION_COLUMNS
    )
    for trades_df in _replay_in_batches(
        lake, _read_trade_arrivals(spark, folder), batches
    ):
        upserts.maintain_candles(trades_df, table, distinct_trades_table)
    return table.read().select("symbol", "window_start", *CANDLE_FIELDS)


def stream_dedupe_trades(
    spark: SparkSession, folder: str, batches: int = 3
) -> DataFrame:
    """Deduplicate the trade stream."""
    lake = Lakehouse.scratch(spark)
    table = lake.table(
        SILVER, "distinct_trades", partition_by=ARRIVAL_PARTITION_COLUMNS
    )
    for trades_df in _replay_in_batches(
        lake, _read_trade_arrivals(spark, folder), batches
    ):
        append_distinct_trades(trades_df, table)
    return table.read().select(
        "trade_id", "symbol", "price", "volume", "trade_timestamp", "received_at"
    )


def stream_sliding_vwap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each instrument's VWAP over a 15-minute window that slides every 5 minutes."""
    table = Lakehouse.scratch(spark).table(GOLD, "sliding_vwap")
    windows.append_sliding_vwap(
        Archive(spark, folder).source("trades").stream(spark), table
    )
    return table.read()


def stream_trading_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each instrument's trading bursts as closed session windows, which also reveal gaps in its feed."""
    table = Lakehouse.scratch(spark).table(GOLD, "trading_bursts")
    windows.append_trading_bursts(
        Archive(spark, folder).source("trades").stream(spark), table
    )
    return table.read()


def stream_last_price(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Upsert the latest trade for each instrument from the stream."""
    lake = Lakehouse.scratch(spark)
    table = lake.table(GOLD, "last_prices", partition_by=["bucket"])
    for trades_df in _replay_in_batches(
        lake, _read_trade_arrivals(spark, folder), batches
    ):
        upserts.maintain_last_prices(trades_df, table)
    return table.read().select(
        "symbol", "trade_id", "trade_timestamp", "price", "volume"
    )


def stream_move_alerts(spark: SparkSession, folder: str, batches: int = 3) -> DataFrame:
    """Emit one alert per instrument and day when a trade price deviates more than 3% from the previous close."""
    lake = Lakehouse.scratch(spark)
    close_ranges_table = lake.table(SILVER, "close_ranges", partition_by=["last_month"])
    close_ranges_table.overwrite(
        upserts.close_ranges(Archive(spark, folder).current_bars())
    )
    table = lake.table(GOLD, "move_alerts", partition_by=["date"])
    for trades_df in _replay_in_batches(
        lake, _read_trade_arrivals(spark, folder), batches
    ):
        upserts.maintain_alerts(trades_df, close_ranges_table.read(), table)
    return table.read().select(
        "symbol",
        "date",
        "trade_id",
        "trade_timestamp",
        "price",
        "previous_close",
        "move_percent",
    )


def stream_indicator_upsert(
    spark: SparkSession, folder: str, batches: int = 3, buckets: int = 4
) -> DataFrame:
    """Upsert observation documents into the indicator table and return each row with its merge outcome."""
    archive = Archive(spark, folder)
    lake = Lakehouse.scratch(spark)
    table = lake.table(
        SILVER, "live_indicators", partition_by=[*MONTH_PARTITION_COLUMNS, "bucket"]
    )
    upserts.seed_indicators(table, archive.read("indicator_values"), buckets)
    for documents_df in _replay_in_batches(
        lake, archive.documents("observation_docs"), batches, "landed_at"
    ):
        upserts.maintain_indicators(documents_df, table, buckets=buckets)
    return table.read().select("symbol", "date", "value", "updated_at", "outcome")
