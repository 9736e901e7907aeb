"""Brute-force DuckDB reference queries for the models that can be expressed exactly in SQL."""

from marketloom.queries.shared_sql import DAILY_RETURNS, PRICED_BARS

_PEER_PAIRS = f"""(
    WITH members AS (SELECT * FROM {DAILY_RETURNS} JOIN instruments USING (symbol))
    SELECT a.symbol, b.symbol AS peer, round(corr(a.daily_return, b.daily_return), 12) AS correlation,
           count(*) AS day_count
    FROM members a JOIN members b USING (peer_group, date)
    WHERE a.symbol <> b.symbol GROUP BY 1, 2
    HAVING count(*) >= 60 AND min(a.daily_return) < max(a.daily_return)
       AND min(b.daily_return) < max(b.daily_return)
)"""

CLOSEST_PEERS = f"""
SELECT symbol, (row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, peer))::INT AS place,
       peer, correlation, day_count
FROM {_PEER_PAIRS} QUALIFY place <= 3
"""

COMOVEMENT_CLUSTERS = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT symbol, peer FROM {_PEER_PAIRS} WHERE correlation >= 0.5
), reach AS (
    SELECT DISTINCT symbol, symbol AS reached FROM daily_bars
    UNION
    SELECT reach.symbol, links.peer FROM reach JOIN links ON links.symbol = reach.reached
)
SELECT symbol, min(reached) AS cluster, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach GROUP BY symbol
"""

EXPONENTIAL_TREND = f"""
WITH days AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS n FROM {PRICED_BARS})
SELECT symbol, d.date,
       sum(p.adj_close * if(p.n = 1, 1, 2 / 13) * pow(11 / 13, d.n - p.n)) AS ema_12,
       sum(p.adj_close * if(p.n = 1, 1, 2 / 27) * pow(25 / 27, d.n - p.n)) AS ema_26,
       sqrt(sum(pow(p.daily_return, 2) * if(p.n = 2, 1, 0.06) * pow(0.94, d.n - p.n))) AS ewma_volatility
FROM days d JOIN days p USING (symbol) WHERE p.n <= d.n GROUP BY 1, 2
"""
