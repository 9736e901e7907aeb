"""DuckDB reference queries for the daily price reports."""

from marketloom.queries.shared_sql import (
    BAR_COLUMNS,
    CURRENT_BARS,
    DAILY_RETURNS,
    MONTHLY_RETURNS,
    PRICED_BARS,
    pct_change,
)

TRAILING_RETURNS = f"""
WITH months AS {MONTHLY_RETURNS}
SELECT m.symbol, m.date, m.last_date, m.adj_close,
       {pct_change("m.adj_close", "a.adj_close")} AS return_1m, {pct_change("m.adj_close", "b.adj_close")} AS return_3m,
       {pct_change("m.adj_close", "c.adj_close")} AS return_12m, {pct_change("m.adj_close", "d.adj_close")} AS return_ytd
FROM months m
LEFT JOIN months a ON a.symbol = m.symbol AND a.date = m.date - INTERVAL 1 MONTH
LEFT JOIN months b ON b.symbol = m.symbol AND b.date = m.date - INTERVAL 3 MONTH
LEFT JOIN months c ON c.symbol = m.symbol AND c.date = m.date - INTERVAL 12 MONTH
LEFT JOIN months d ON d.symbol = m.symbol AND d.date = make_date(year(m.date) - 1, 12, 1)
"""

RESAMPLED_BARS = f"""
SELECT symbol, period, date_trunc(period, date)::DATE AS period_start,
       arg_min_null(open, date) AS open, max(high) AS high, min(low) AS low, arg_max_null(close, date) AS close,
       arg_max_null(adj_close, date) AS adj_close, sum(volume)::BIGINT AS volume, count(*) AS bar_count
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS period FROM {CURRENT_BARS} WHERE close IS NOT NULL)
GROUP BY 1, 2, 3
"""

RESTATEMENTS = f"""
WITH compared AS (
    SELECT load_id, symbol, date,
           CASE WHEN row_number() OVER loads = 1 THEN 'new'
                WHEN [{BAR_COLUMNS}] IS DISTINCT FROM lag([{BAR_COLUMNS}]) OVER loads THEN 'restated'
                ELSE 'unchanged' END AS kind
    FROM (SELECT DISTINCT * FROM daily_bars)
    WINDOW loads AS (PARTITION BY symbol, date ORDER BY ingested_at, load_id)
)
SELECT load_id, symbol, count(*) FILTER (kind = 'new') AS new_count,
       count(*) FILTER (kind = 'restated') AS restated_count,
       count(*) FILTER (kind = 'unchanged') AS unchanged_count,
       min(date) FILTER (kind <> 'unchanged') AS rebuild_from
FROM compared GROUP BY 1, 2
"""

ROLLING_STATISTICS = f"""
SELECT *,
       if(count(*) OVER last_20 = 20, avg(adj_close) OVER last_20, NULL) AS mean_20,
       if(count(*) OVER last_200 = 200, avg(adj_close) OVER last_200, NULL) AS mean_200,
       if(count(daily_return) OVER last_20 = 20, stddev_samp(daily_return) OVER last_20 * sqrt(252), NULL)
           AS volatility_20,
       max(adj_close) OVER last_252 AS high_252, min(adj_close) OVER last_252 AS low_252
FROM {PRICED_BARS}
WINDOW last_20 AS (PARTITION BY symbol ORDER BY date ROWS 19 PRECEDING),
       last_200 AS (PARTITION BY symbol ORDER BY date ROWS 199 PRECEDING),
       last_252 AS (PARTITION BY symbol ORDER BY date ROWS 251 PRECEDING)
"""

DRAWDOWNS = f"""
WITH days AS (
    SELECT *, max(adj_close) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM {PRICED_BARS}
), troughs AS (
    SELECT symbol, peak, (adj_close / peak - 1) * 100 AS depth, if(depth < 0, date, NULL) AS trough_date
    FROM days QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY depth, date) = 1
)
SELECT symbol, depth AS max_drawdown,
       max(date) FILTER (date <= trough_date AND adj_close = t.peak) AS peak_date, trough_date,
       min(date) FILTER (date > trough_date AND adj_close >= t.peak) AS recovery_date
FROM troughs t JOIN days USING (symbol) GROUP BY symbol, depth, trough_date
"""

SECTOR_INDEX = f"""
SELECT *, 100 * exp(sum(ln(1 + mean_return)) OVER (PARTITION BY sector ORDER BY date)) AS index_level
FROM (
    SELECT coalesce(sector, 'unknown') AS sector, date, count(*) AS member_count,
           count(*) FILTER (daily_return > 0) AS advancers, count(*) FILTER (daily_return < 0) AS decliners,
           avg(daily_return) AS mean_return
    FROM {DAILY_RETURNS} LEFT JOIN instruments USING (symbol) GROUP BY 1, 2
)
"""

TOP_MOVERS = f"""
WITH moves AS (
    SELECT date, coalesce(sector, 'unknown') AS sector, symbol, market_return
    FROM {MONTHLY_RETURNS} LEFT JOIN instruments USING (symbol) WHERE market_return IS NOT NULL
), ranked AS (
    SELECT *, 'best' AS side,
           row_number() OVER (PARTITION BY date, sector ORDER BY market_return DESC, symbol) AS place
    FROM moves
    UNION ALL
    SELECT *, 'worst', row_number() OVER (PARTITION BY date, sector ORDER BY market_return, symbol) FROM moves
)
SELECT date, sector, side, place::INT AS place, symbol, market_return FROM ranked WHERE place <= 5
"""

ROLLING_BETA = f"""
WITH returns AS {DAILY_RETURNS}, pairs AS (
    SELECT r.symbol, date, r.daily_return AS y, m.daily_return AS x
    FROM returns r JOIN returns m USING (date) WHERE m.symbol = '^QX100'
)
SELECT symbol, date,
       if(min(x) OVER w < max(x) OVER w, covar_samp(y, x) OVER w / var_samp(x) OVER w, NULL) AS beta,
       if(min(x) OVER w < max(x) OVER w AND min(y) OVER w < max(y) OVER w, corr(y, x) OVER w, NULL)
           AS correlation
FROM pairs WINDOW w AS (PARTITION BY symbol ORDER BY date ROWS 59 PRECEDING)
QUALIFY count(*) OVER w = 60
"""

REBASED_PRICES = f"""
WITH factors AS (
    SELECT DISTINCT symbol, date, load_id, ingested_at, adj_close / close AS factor
    FROM daily_bars WHERE adj_close > 0 AND close > 0
), days AS (
    SELECT symbol, date, close, adj_close, lead(date) OVER (PARTITION BY symbol ORDER BY date) AS next_date
    FROM {CURRENT_BARS} WHERE adj_close > 0 AND close > 0
), links AS (
    SELECT d.symbol, d.date, a.load_id AS link_load_id, a.factor / b.factor AS link
    FROM days d JOIN factors a ON a.symbol = d.symbol AND a.date = d.date
    JOIN factors b ON b.symbol = d.symbol AND b.date = d.next_date AND b.load_id = a.load_id
    QUALIFY row_number() OVER (PARTITION BY d.symbol, d.date ORDER BY a.ingested_at DESC, a.load_id DESC) = 1
)
SELECT *, close * rebased_factor AS rebased_close
FROM (
    SELECT symbol, date, close, adj_close, link_load_id,
           product(if(next_date IS NULL, adj_close / close, coalesce(link, 1)))
               OVER (PARTITION BY symbol ORDER BY date DESC) AS rebased_factor
    FROM days LEFT JOIN links USING (symbol, date)
)
"""
