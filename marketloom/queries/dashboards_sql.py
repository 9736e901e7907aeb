"""DuckDB reference queries for the dashboards with their default parameters."""

from marketloom.queries.layers_sql import MONTHLY_PANEL
from marketloom.queries.shared_sql import (
    BAR_COLUMNS,
    CURRENT_BARS,
    CANDLE_COLUMNS,
    CURRENT_INDICATORS,
    as_of,
    candles,
    pct_change,
    truncate_to_second,
)

COMPARED_INDICATORS = f"""
SELECT row_number() OVER (ORDER BY date DESC, symbol) AS row_no, *
FROM (
    SELECT symbol, date, if(symbol = 'CPI_US', {pct_change("value", "lag(value, 12) OVER series")}, value) AS value,
           frequency, geo
    FROM {CURRENT_INDICATORS} WHERE symbol IN ('CPI_US', 'US_10Y')
    WINDOW series AS (PARTITION BY symbol, geo ORDER BY date)
)
WHERE date > '2023-06-01' AND date <= '2025-10-01'
"""

PRICE_HISTORY = f"""
SELECT row_number() OVER (ORDER BY date DESC) AS row_no, symbol, date, {BAR_COLUMNS}
FROM {CURRENT_BARS} WHERE symbol = 'QVXA' AND date > '2024-01-02' AND date <= '2025-12-31'
"""

INTRADAY_HISTORY = f"""
SELECT row_number() OVER (ORDER BY window_start) AS row_no, window_start AS trade_timestamp, symbol, {CANDLE_COLUMNS}
FROM {candles(truncate_to_second("trades"))} WHERE symbol = 'QVXA'
"""

PANEL_HISTORY = f"""
SELECT row_number() OVER (ORDER BY date DESC) AS row_no, *
FROM ({MONTHLY_PANEL}) WHERE symbol = 'LUMQ.EX' AND date > '2023-12-01' AND date <= '2025-12-01'
"""

INDICATOR_CHART = f"SELECT date, symbol, avg(value) AS mean_value FROM ({COMPARED_INDICATORS}) GROUP BY 1, 2"

PRICE_CHART = f"SELECT date, symbol, avg(close) AS mean_close FROM ({PRICE_HISTORY}) GROUP BY 1, 2"

INTRADAY_CHART = f"""
SELECT date_trunc('minute', trade_timestamp) AS minute, avg(close) AS mean_close FROM ({INTRADAY_HISTORY}) GROUP BY 1
"""

RETURN_SCATTER = (
    f"SELECT row_no, date, symbol, VIX, market_return FROM ({PANEL_HISTORY})"
)

_POINTS = f"""
SELECT 'compare_indicators' AS dashboard, row_no, symbol, date::TIMESTAMPTZ AS point_time, NULL::DOUBLE AS x, value AS y
FROM ({COMPARED_INDICATORS})
UNION ALL SELECT 'price_history', row_no, symbol, date, NULL, close FROM ({PRICE_HISTORY})
UNION ALL SELECT 'intraday_history', row_no, symbol, trade_timestamp, NULL, close FROM ({INTRADAY_HISTORY})
UNION ALL SELECT 'return_vs_indicator', row_no, symbol, date, VIX, market_return FROM ({RETURN_SCATTER})
"""

DASHBOARD_SNAPSHOTS = f"""
SELECT 1 AS edition, *
FROM ({as_of(_POINTS, daily_bars="2025-07-01", indicator_values="2025-07-01", trades="2026-01-01")})
UNION ALL SELECT 2, * FROM ({_POINTS})
"""
