"""DuckDB reference queries for the exact batch reports on trades."""

from marketloom.queries.shared_sql import (
    CANDLE_COLUMNS,
    CLEAN_TRADES,
    HOUR_PARTS,
    candles,
    truncate_to_second,
)

ALL_CANDLES = f"""
SELECT window_start AS trade_timestamp, symbol, {CANDLE_COLUMNS}, {HOUR_PARTS}, minute(window_start)::INT AS minute
FROM {candles(truncate_to_second("trades"))}
"""

MULTI_WIDTH_CANDLES = " UNION ALL ".join(f"""
    SELECT {width} AS width_minutes, symbol, window_start, {CANDLE_COLUMNS}, turnover / volume AS vwap
    FROM {candles(CLEAN_TRADES, f"INTERVAL {width} MINUTE")}
    """ for width in (1, 5, 60, 1440))

GAP_FILLED_CANDLES = f"""
WITH traded AS {candles(CLEAN_TRADES)}, grid AS (
    SELECT symbol, unnest(generate_series(min(window_start), max(window_start), INTERVAL 5 MINUTE)) AS slot
    FROM traded GROUP BY symbol, window_start::DATE
), carried AS (
    SELECT traded.*, slot, slot > window_start AS is_filled
    FROM grid ASOF JOIN traded ON grid.symbol = traded.symbol AND slot >= window_start
)
SELECT symbol, slot AS window_start, if(is_filled, close, open) AS open, if(is_filled, close, high) AS high,
       if(is_filled, close, low) AS low, close, if(is_filled, 0, volume) AS volume,
       if(is_filled, 0, trade_count) AS trade_count, is_filled
FROM carried
"""

BUCKET_MEANS = """
SELECT unit, symbol, date_trunc(unit, trade_timestamp) AS bucket,
       avg(price) AS mean_price, count(price) AS price_count
FROM (SELECT *, unnest(['minute', 'day']) AS unit FROM trades WHERE trade_timestamp IS NOT NULL)
GROUP BY 1, 2, 3
"""

RUNNING_VWAP = f"""
SELECT trade_id, symbol, trade_timestamp, price, sum(volume) OVER so_far AS day_volume,
       sum(price * volume) OVER so_far / sum(volume) OVER so_far AS vwap,
       max(price) OVER so_far AS day_high, min(price) OVER so_far AS day_low
FROM {CLEAN_TRADES} WINDOW so_far AS (PARTITION BY symbol, date ORDER BY trade_timestamp, trade_id)
"""

REALIZED_VOLATILITY = f"""
SELECT symbol, date, count(*) AS return_count, sqrt(sum(step * step)) AS volatility,
       max(abs(step)) AS largest_move
FROM (
    SELECT symbol, window_start::DATE AS date,
           ln(close / lag(close) OVER (PARTITION BY symbol, window_start::DATE ORDER BY window_start)) AS step
    FROM {candles(CLEAN_TRADES)}
)
WHERE step IS NOT NULL GROUP BY 1, 2
"""
