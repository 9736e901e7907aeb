"""Deduplication of replayed trades, regardless of arrival order.

A replayed trade keeps its original ``received_at``. The deduplicated table is partitioned by that hour, so each
batch is checked only against its own partitions. The stream is stateless and never drops late trades.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import hour_parts, utc_date
from marketloom.sources.tables import Table
from marketloom.streaming.sinks import AVAILABLE_NOW, start_foreach_batch

ARRIVAL_PARTITION_COLUMNS = ("received_date", "received_hour")


def record_arrivals(table: Table, trades: DataFrame, batch_id: int) -> DataFrame:
    """Append distinct trades not already in the table, and return those first seen in this batch.

    Partition the table by ``ARRIVAL_PARTITION_COLUMNS``. A retried batch appends nothing and returns the same rows.
    """
    partition_values = dict(
        zip(
            ARRIVAL_PARTITION_COLUMNS,
            [utc_date("received_at"), hour_parts("received_at")["hour"]],
        )
    )
    batch = trades.withColumns(
        {"_batch_id": lit(batch_id).cast("bigint"), **partition_values}
    )
    table.declare(batch.schema)
    affected_partitions = table.partitions_of(batch)
    table.append(
        batch.distinct().join(
            table.read_partitions(affected_partitions), "trade_id", "left_anti"
        )
    )
    return table.read_partitions(affected_partitions).where(
        col("_batch_id") == batch_id
    )


def append_distinct_trades(
    trades: DataFrame, table: Table, run_mode: str = AVAILABLE_NOW
) -> StreamingQuery:
    """Append a stream deduplicated by ``trade_id``, including trades with a late or missing event time."""
    return start_foreach_batch(trades, table, partial(record_arrivals, table), run_mode)
