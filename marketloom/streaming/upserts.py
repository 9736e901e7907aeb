"""Streaming upserts that keep tables up to date and accept arbitrarily late data.

The target table serves as the state. Each micro-batch is reduced to one row per key and merged
idempotently into the affected partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, lead, lit, pmod, struct, when
from pyspark.sql.streaming import StreamingQuery

from marketloom.functions.dates import hour_parts, month_parts, month_start, utc_date
from marketloom.functions.numbers import percent_change, relative_change
from marketloom.operators.candles import DEFAULT_WINDOW, build_candles, combine_candles
from marketloom.operators.documents import (
    OBSERVATION_LIST_SCHEMA,
    parse_documents,
    explode_observations,
)
from marketloom.operators.joins import join_lookup
from marketloom.operators.series import series_window
from marketloom.operators.trades import filter_valid_trades
from marketloom.operators.versions import (
    DOCUMENT_ORDER,
    SERIES_KEY,
    deduplicate_loads,
    latest_per_key,
)
from marketloom.sources.tables import Table
from marketloom.streaming.arrivals import record_arrivals
from marketloom.streaming.sinks import AVAILABLE_NOW, start_foreach_batch

SYMBOL_BUCKETS = 8
ALERT_THRESHOLD = 0.03


def merge_candles(
    table: Table, trades: DataFrame, batch_id: int, window: str = DEFAULT_WINDOW
) -> None:
    """Aggregate a batch of new trades into candles and merge them with the existing candles.

    Volumes are additive, so each candle stores the last applied ``batch_id`` to avoid double counting
    on retry. The table may be partitioned by any of the window's ``hour_parts`` columns.
    """
    join_keys = ["symbol", "window_start"]

    def merge_partial_candles(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        unapplied = incoming.join(
            existing.where(col("batch_id") >= batch_id), join_keys, "left_anti"
        )
        combined = combine_candles(
            existing.unionByName(unapplied), [F.max("batch_id").alias("batch_id")]
        )
        return combined.withColumns(hour_parts("window_start"))

    candles = build_candles(trades.where(col("symbol").isNotNull()), window)
    metadata_columns = {
        "batch_id": lit(batch_id).cast("bigint"),
        **hour_parts("window_start"),
    }
    table.merge(candles.withColumns(metadata_columns), merge_partial_candles)


def maintain_candles(
    trades: DataFrame,
    table: Table,
    dedup_table: Table,
    run_mode: str = AVAILABLE_NOW,
    window: str = DEFAULT_WINDOW,
) -> StreamingQuery:
    """Maintain a candle table that includes open windows and is updated by arbitrarily late trades.

    Distinct trades are stored in ``dedup_table`` to detect replays. That table must be dedicated to this stream.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        merge_candles(
            table, record_arrivals(dedup_table, batch, batch_id), batch_id, window
        )

    return start_foreach_batch(trades, table, process_batch, run_mode)


def _symbol_bucket(buckets: int) -> Column:
    return pmod(F.hash("symbol"), lit(buckets))


def merge_last_prices(
    table: Table, trades: DataFrame, buckets: int = SYMBOL_BUCKETS
) -> None:
    """Upsert each symbol's latest valid trade. The table may be partitioned by the symbol's ``bucket``."""
    bucketed_trades = filter_valid_trades(trades).withColumn(
        "bucket", _symbol_bucket(buckets)
    )
    keys = ["symbol"]
    order_by = ["trade_timestamp", "trade_id"]
    table.upsert(latest_per_key(bucketed_trades, keys, order_by), keys, order_by)


def maintain_last_prices(
    trades: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain a table of the latest trade per symbol. Out-of-order trades never overwrite newer ones."""
    return start_foreach_batch(
        trades,
        table,
        lambda batch, _: merge_last_prices(table, batch, buckets),
        run_mode,
    )


def close_ranges(bars: DataFrame) -> DataFrame:
    """Return each positive close as the ``previous_close`` for dates from ``valid_from`` through ``valid_through``.

    A symbol's latest close has a null ``valid_through``. Materialize the result once, partitioned by
    ``last_month``, so each batch of trades can prune ranges that ended before its dates.
    """
    closes = bars.where(col("close") > 0).withColumn(
        "valid_through", lead("date").over(series_window())
    )
    return closes.select(
        "symbol",
        col("close").alias("previous_close"),
        date_add("date", 1).alias("valid_from"),
        "valid_through",
        month_start("valid_through").alias("last_month"),
    )


def find_first_breaches(
    trades: DataFrame, closes: DataFrame, threshold: float = ALERT_THRESHOLD
) -> DataFrame:
    """Return the first trade per symbol and UTC day more than ``threshold`` away from its ``close_ranges`` close."""
    valid_trades = filter_valid_trades(trades).withColumn(
        "date", utc_date("trade_timestamp")
    )
    first_month = lit(valid_trades.agg(F.min(month_start("date"))).first()[0])
    candidate_closes = closes.where(
        col("last_month").isNull() | (col("last_month") >= first_month)
    )
    in_validity_range = col("date").between(
        col("valid_from"), coalesce("valid_through", "date")
    )
    previous_closes = (
        valid_trades.select(*SERIES_KEY)
        .distinct()
        .join(candidate_closes, "symbol")
        .where(in_validity_range)
    )
    breaches = (
        join_lookup(valid_trades, previous_closes, SERIES_KEY)
        .where(F.abs(relative_change("price", "previous_close")) > threshold)
        .withColumn("move_percent", percent_change("price", "previous_close"))
    )
    return _first_breach_per_day(breaches)


def _first_breach_per_day(breaches: DataFrame) -> DataFrame:
    alert = struct(
        "trade_timestamp", "trade_id", "price", "previous_close", "move_percent"
    )
    return (
        breaches.groupBy(*SERIES_KEY)
        .agg(F.min(alert).alias("alert"))
        .select(*SERIES_KEY, "alert.*")
    )


def merge_alerts(
    table: Table,
    trades: DataFrame,
    closes: DataFrame,
    threshold: float = ALERT_THRESHOLD,
) -> None:
    """Merge a batch's alerts, keeping the earliest breach per symbol and day. Partition the table by ``date``."""
    alerts = find_first_breaches(trades, closes, threshold)
    table.merge(
        alerts,
        lambda existing, incoming: _first_breach_per_day(
            existing.unionByName(incoming)
        ),
    )


def maintain_alerts(
    trades: DataFrame,
    closes: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    threshold: float = ALERT_THRESHOLD,
) -> StreamingQuery:
    """Maintain one alert per symbol and day for live trades that deviate from the stored ``close_ranges``."""
    return start_foreach_batch(
        trades,
        table,
        lambda batch, _: merge_alerts(table, batch, closes, threshold),
        run_mode,
    )


def seed_indicators(
    table: Table, loads: DataFrame, buckets: int = SYMBOL_BUCKETS
) -> None:
    """Initialize the indicator table with the latest loaded values.

    The table may be partitioned by ``year``, ``month`` and the symbol's ``bucket``; ``buckets`` must then never change.
    """
    seed_rows = deduplicate_loads(loads).select(
        *SERIES_KEY,
        "value",
        col("ingested_at").alias("updated_at"),
        lit(None).cast("bigint").alias("doc_id"),
        lit(None).cast("int").alias("position"),
        lit(True).alias("was_seeded"),
        col("value").alias("seed_value"),
    )
    table.overwrite(_with_merge_outcome(seed_rows, buckets))


def merge_observations(
    table: Table, documents: DataFrame, buckets: int = SYMBOL_BUCKETS
) -> None:
    """Merge observation documents into the indicator table, keeping the latest version of each observation."""
    observations = explode_observations(
        parse_documents(documents, OBSERVATION_LIST_SCHEMA)
    )
    updates = latest_per_key(observations, SERIES_KEY, DOCUMENT_ORDER).select(
        *SERIES_KEY,
        "value",
        col("landed_at").alias("updated_at"),
        "doc_id",
        "position",
        lit(False).alias("was_seeded"),
        lit(None).cast("double").alias("seed_value"),
    )

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        # Seed rows have a null doc_id, which sorts lowest, so documents win ties on updated_at.
        merged = (
            existing.unionByName(incoming)
            .groupBy(*SERIES_KEY)
            .agg(
                F.max(struct("updated_at", "doc_id", "position", "value")).alias(
                    "winner"
                ),
                F.max("was_seeded").alias("was_seeded"),
                F.max("seed_value").alias("seed_value"),
            )
        )
        return _with_merge_outcome(
            merged.select(*SERIES_KEY, "winner.*", "was_seeded", "seed_value"), buckets
        )

    table.merge(_with_merge_outcome(updates, buckets), merge_latest)


def _with_merge_outcome(observations: DataFrame, buckets: int) -> DataFrame:
    """Add partition columns and an ``outcome`` comparing each value to its seed, ignoring intermediate updates."""
    outcome = (
        when(col("doc_id").isNull(), "kept")
        .when(~col("was_seeded"), "inserted")
        .when(col("value").eqNullSafe(col("seed_value")), "confirmed")
        .otherwise("revised")
    )
    return observations.withColumns(
        {"outcome": outcome, "bucket": _symbol_bucket(buckets), **month_parts("date")}
    )


def maintain_indicators(
    documents: DataFrame,
    table: Table,
    run_mode: str = AVAILABLE_NOW,
    buckets: int = SYMBOL_BUCKETS,
) -> StreamingQuery:
    """Maintain the indicator table from a stream of observation documents."""
    return start_foreach_batch(
        documents,
        table,
        lambda batch, _: merge_observations(table, batch, buckets),
        run_mode,
    )
