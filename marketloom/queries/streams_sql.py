"""DuckDB reference queries for the expected state of the live tables after streaming the archive."""

from marketloom.queries.shared_sql import (
    CURRENT_BARS,
    CANDLE_COLUMNS,
    CLEAN_TRADES,
    CURRENT_INDICATORS,
    NEWEST_DOCUMENT_FIRST,
    OBSERVATIONS,
    candles,
    truncate_to_second,
)

CANDLES_BY_RUN = """
WITH arrived AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) AS window_start,
           window_start + INTERVAL 5 MINUTE + INTERVAL 2 MINUTE AS closes_at,
           CASE WHEN received_at < '2025-12-31 14:36:00' THEN 1
                WHEN received_at < '2026-01-02 14:41:00' THEN 2 ELSE 3 END AS run
    FROM trades WHERE trade_timestamp IS NOT NULL
), timed AS (
    SELECT *, CASE WHEN closes_at <= max(trade_timestamp) FILTER (run <= 1) OVER () THEN 1
                   WHEN closes_at <= max(trade_timestamp) FILTER (run <= 2) OVER () THEN 2
                   WHEN closes_at <= max(trade_timestamp) OVER () THEN 3 END AS emitted_in
    FROM arrived
)
SELECT symbol, window_start, emitted_in, count(*) AS trade_count, sum(volume) AS volume
FROM timed WHERE run <= emitted_in GROUP BY 1, 2, 3
"""

CORRECTED_CANDLES = f"""
SELECT symbol, window_start, {CANDLE_COLUMNS}
FROM {candles(truncate_to_second("(SELECT DISTINCT * FROM trades)"))} WHERE symbol IS NOT NULL
"""

DISTINCT_TRADES = "SELECT DISTINCT trade_id, symbol, price, volume, trade_timestamp, received_at FROM trades"

SLIDING_VWAP = f"""
WITH used AS {CLEAN_TRADES}, placed AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, trade_timestamp) - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM used
)
SELECT symbol, window_start, window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS trade_count,
       sum(volume) AS volume, sum(price * volume) / sum(volume) AS vwap
FROM placed WHERE window_end <= (SELECT max(trade_timestamp) FROM used) - INTERVAL 2 MINUTE GROUP BY 1, 2
"""

TRADING_BURSTS = f"""
WITH used AS {CLEAN_TRADES}, paused AS (
    SELECT *, trade_timestamp - INTERVAL 60 SECOND
              > lag(trade_timestamp) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS starts_burst
    FROM used
), numbered AS (
    SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS burst
    FROM paused
)
SELECT symbol, min(trade_timestamp) AS first_trade, max(trade_timestamp) AS last_trade,
       count(*) AS trade_count, sum(volume) AS volume, max(price) AS high, min(price) AS low
FROM numbered GROUP BY symbol, burst
HAVING last_trade <= (SELECT max(trade_timestamp) FROM used) - INTERVAL 3 MINUTE
"""

LAST_PRICES = f"""
SELECT symbol, trade_id, trade_timestamp, price, volume FROM {CLEAN_TRADES}
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC, trade_id DESC) = 1
"""

MOVE_ALERTS = f"""
SELECT t.symbol, t.date, trade_id, trade_timestamp, price, close AS previous_close,
       (price / close - 1) * 100 AS move_percent
FROM {CLEAN_TRADES} t ASOF JOIN (FROM {CURRENT_BARS} WHERE close > 0) b ON t.symbol = b.symbol AND t.date > b.date
WHERE abs(price / close - 1) > 0.03
QUALIFY row_number() OVER (PARTITION BY t.symbol, t.date ORDER BY trade_timestamp, trade_id) = 1
"""

MERGED_INDICATORS = f"""
WITH updates AS (
    SELECT * FROM {OBSERVATIONS} WHERE date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date {NEWEST_DOCUMENT_FIRST}) = 1
), paired AS (
    SELECT symbol, date, s.value AS seeded, u.value AS updated, ingested_at, landed_at,
           landed_at IS NULL OR coalesce(ingested_at > landed_at, false) AS is_kept
    FROM {CURRENT_INDICATORS} s FULL JOIN updates u USING (symbol, date)
)
SELECT symbol, date, if(is_kept, seeded, updated) AS value, if(is_kept, ingested_at, landed_at) AS updated_at,
       CASE WHEN is_kept THEN 'kept' WHEN ingested_at IS NULL THEN 'inserted'
            WHEN seeded IS NOT DISTINCT FROM updated THEN 'confirmed' ELSE 'revised' END AS outcome
FROM paired
"""
