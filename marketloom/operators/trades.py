"""Extract individual trades from messages, then validate and deduplicate them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from marketloom.functions.dates import floor_time, from_epoch_millis, hour_parts

TRADE_COLUMNS = ("trade_id", "symbol", "trade_timestamp", "price", "volume")

_MESSAGE_LINEAGE_COLUMNS = ("_ingested_at", "_topic", "_partition", "_offset")


def unpack_trades(messages: DataFrame, *, whole_seconds: bool = True) -> DataFrame:
    """Explode decoded batch or streaming messages into one typed row per element of ``data``.

    Each trade keeps its message's lineage columns and gains UTC hour parts. Timestamps are floored
    to the second unless ``whole_seconds`` is false.
    """
    lineage_cols = [
        name for name in _MESSAGE_LINEAGE_COLUMNS if name in messages.columns
    ]
    timestamp = from_epoch_millis(col("t"))
    return (
        messages.select(*lineage_cols, inline("data"))
        .select(
            col("s").alias("symbol"),
            col("p").alias("price"),
            col("v").alias("volume"),
            (floor_time(timestamp, 1) if whole_seconds else timestamp).alias(
                "trade_timestamp"
            ),
            col("c").alias("conditions"),
            *lineage_cols,
        )
        .withColumns(hour_parts("trade_timestamp"))
    )


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Keep trades with a symbol, a timestamp, and a positive price and volume. Replays are not deduplicated."""
    has_required_fields = col("symbol").isNotNull() & col("trade_timestamp").isNotNull()
    return trades.where(
        has_required_fields & (col("price") > 0) & (col("volume") > 0)
    ).select(*TRADE_COLUMNS)


def clean_trades(trades: DataFrame) -> DataFrame:
    """Return a batch's distinct valid trades. Replays are exact duplicates and are combined before the shuffle."""
    return filter_valid_trades(trades).distinct()
