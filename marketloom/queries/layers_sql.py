"""DuckDB reference queries for the expected contents of the silver and gold tables."""

from marketloom.queries.cubes_sql import CUBE_SERIES
from marketloom.queries.shared_sql import (
    BAR_COLUMNS,
    CURRENT_BARS,
    CANDLE_COLUMNS,
    CUBE_CELLS,
    DAY_PARTS,
    HOUR_PARTS,
    CURRENT_INDICATORS,
    MESSAGES,
    MONTH_PARTS,
    MONTHLY_RETURNS,
    NEWEST_DOCUMENT_FIRST,
    OBSERVATIONS,
    candles,
    pct_change,
    deduplicate_loads_sql,
    monthly_returns,
    truncate_to_second,
)


def _closed_candles(trades: str) -> str:
    return f"""
    SELECT window_start AS trade_timestamp, symbol, {CANDLE_COLUMNS} FROM {candles(truncate_to_second(trades))}
    WHERE window_start + INTERVAL 5 MINUTE <= (SELECT max(t.trade_timestamp) FROM {trades} t) - INTERVAL 2 MINUTE
    """


def _build_panel_sql(indicators: str) -> str:
    prior_year_value = "lag(value, 12) OVER (PARTITION BY symbol, if(symbol = 'CPI_US', geo, NULL) ORDER BY date)"
    return f"""
    WITH figures AS (
        SELECT symbol, date AS observed,
               if(symbol IN ('CPI_US', 'INDUSTRIAL_PRODUCTION_EU'), {pct_change("value", prior_year_value)}, value) AS value
        FROM {indicators}
    ), wide AS (
        SELECT date_trunc('month', observed)::DATE AS date,
               avg(value) FILTER (symbol = 'VIX') AS VIX,
               avg(value) FILTER (symbol = 'US_10Y') AS US_10Y,
               arg_max_null(value, observed) FILTER (symbol = 'FED_FUNDS') AS FED_FUNDS,
               arg_max_null(value, observed) FILTER (symbol = 'CPI_US') AS CPI_US,
               arg_max_null(value, observed) FILTER (symbol = 'HICP_EU') AS HICP_EU,
               arg_max_null(value, observed) FILTER (symbol = 'INDUSTRIAL_PRODUCTION_EU')
                   AS INDUSTRIAL_PRODUCTION_EU_YOY,
               arg_max_null(value, observed) FILTER (symbol = 'BUSINESS_SENTIMENT_EU') AS BUSINESS_SENTIMENT_EU
        FROM figures GROUP BY 1
    )
    SELECT date, symbol, adj_close, market_return, wide.* EXCLUDE (date), {MONTH_PARTS}
    FROM {MONTHLY_RETURNS} LEFT JOIN wide USING (date)
    """


SILVER_OBSERVATIONS = f"""
SELECT symbol, date, value, frequency, geo, realtime_start, realtime_end, doc_id, {DAY_PARTS}
FROM {OBSERVATIONS} LEFT JOIN series_catalog USING (symbol)
WHERE date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, date {NEWEST_DOCUMENT_FIRST}) = 1
"""

SILVER_BARS = f"SELECT symbol, date, {BAR_COLUMNS}, {DAY_PARTS}, load_id, ingested_at AS _ingested_at FROM {CURRENT_BARS}"

SILVER_TRADES = f"""
SELECT trade.s AS symbol, trade.p AS price, trade.v AS volume,
       to_timestamp(floor(trade.t / 1000)) AS trade_timestamp, trade.c AS conditions,
       topic AS _topic, msg_partition AS _partition, msg_offset AS _offset, {HOUR_PARTS}
FROM (SELECT topic, msg_partition, msg_offset, unnest(data) AS trade FROM {MESSAGES})
"""

SILVER_INFLATION = f"""
SELECT dataset, codes['geo'] AS geo, codes['coicop'] AS coicop, codes['unit'] AS unit, date, value,
       lower(labels['freq']) AS frequency, labels['geo'] AS geo_label, labels['coicop'] AS coicop_label,
       labels['unit'] AS unit_label, updated, source, version, {DAY_PARTS}
FROM {CUBE_CELLS} WHERE family = 'inflation' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, geo, coicop, unit, date {NEWEST_DOCUMENT_FIRST}) = 1
"""

SILVER_SENTIMENT = f"""
SELECT dataset, codes['geo'] AS geo, codes['indic'] AS indic, codes['s_adj'] AS s_adj, date, value,
       labels['freq'] AS frequency, labels['geo'] AS geo_label, labels['indic'] AS indicator,
       labels['s_adj'] AS seasonal_adjustment, updated, source, version, {DAY_PARTS}
FROM {CUBE_CELLS} WHERE family = 'sentiment' AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dataset, geo, indic, s_adj, date {NEWEST_DOCUMENT_FIRST}) = 1
"""

SILVER_PRODUCTION = f"""
SELECT dataset, 'monthly' AS frequency, codes['indic_bt'] AS indic_bt, codes['nace_r2'] AS nace_r2,
       codes['s_adj'] AS s_adj, codes['unit'] AS unit, codes['geo'] AS geo, codes['time'] AS time,
       date, value, {DAY_PARTS}
FROM {CUBE_CELLS} WHERE family = 'production' AND date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY dataset, indic_bt, nace_r2, s_adj, unit, geo, date {NEWEST_DOCUMENT_FIRST}
) = 1
"""

MERGED_BARS = f"""
SELECT symbol, date, {BAR_COLUMNS}, load_id, {MONTH_PARTS}
FROM {deduplicate_loads_sql("(FROM daily_bars WHERE ingested_at < '2025-10-01')")}
"""

CLOSED_CANDLES = f"""
SELECT *, {HOUR_PARTS}, minute(trade_timestamp)::INT AS minute FROM ({_closed_candles("trades")})
"""

REFRESHED_PRICES = f"""
SELECT symbol, date, {BAR_COLUMNS}, {DAY_PARTS}
FROM {deduplicate_loads_sql("(FROM daily_bars WHERE ingested_at < '2026-01-01' OR date >= '2025-10-01')")}
WHERE symbol IN (SELECT symbol FROM instruments)
"""

INDICATOR_FACT = f"""
SELECT symbol, date, if(fact_rule = 'yoy', {pct_change("value", "lag(value, 12) OVER series")}, value) AS value,
       i.frequency, i.geo, {DAY_PARTS}
FROM {CURRENT_INDICATORS} i JOIN series_catalog USING (symbol)
WINDOW series AS (PARTITION BY symbol, i.geo ORDER BY date)
"""

MONTHLY_PANEL = _build_panel_sql(CURRENT_INDICATORS)

PARTLY_REBUILT_RETURNS = f"""
SELECT symbol, date, adj_close, market_return, {MONTH_PARTS}, 1 AS built_by
FROM {monthly_returns(deduplicate_loads_sql("(FROM daily_bars WHERE ingested_at < '2025-07-01')"))}
WHERE date NOT BETWEEN '2025-04-01' AND '2025-09-01'
UNION ALL
SELECT symbol, date, adj_close, market_return, {MONTH_PARTS}, 2
FROM {MONTHLY_RETURNS} WHERE date BETWEEN '2025-04-01' AND '2025-09-01'
"""

ADJUSTED_BARS = f"""
SELECT symbol, date, adj_close / nullif(close, 0) AS factor,
       open * factor AS adj_open, high * factor AS adj_high, low * factor AS adj_low, adj_close
FROM {CURRENT_BARS}
"""

LATEST_OBSERVATIONS = """
SELECT source, symbol, date, value, ingested_at
FROM (
    SELECT 'prices' AS source, symbol, date, adj_close AS value, ingested_at, load_id FROM daily_bars
    UNION ALL
    SELECT 'indicators', symbol, date, value, ingested_at, load_id FROM indicator_values
)
QUALIFY row_number() OVER (PARTITION BY source, symbol ORDER BY date DESC, ingested_at DESC, load_id DESC) = 1
"""

CANDLES_FROM_MESSAGES = _closed_candles(f"({SILVER_TRADES})")

PANEL_FROM_DOCUMENTS = _build_panel_sql(f"""(
    SELECT symbol, date, value, NULL AS geo
    FROM (
        SELECT symbol, date, value, 1 AS priority FROM ({CUBE_SERIES})
        UNION ALL
        SELECT symbol, date, value, 2 FROM ({SILVER_OBSERVATIONS})
    )
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY priority) = 1
)""")
