"""DuckDB reference queries for the reports relating returns to indicators."""

from marketloom.queries.shared_sql import (
    DAILY_RETURNS,
    INDICATOR_MONTHS,
    MONTHLY_RETURNS,
)

RETURN_INDICATOR_FITS = f"""
WITH pairs AS (
    SELECT r.symbol, i.symbol AS indicator, mean AS x, market_return AS y
    FROM {MONTHLY_RETURNS} r JOIN {INDICATOR_MONTHS} i USING (date)
    WHERE i.symbol IN ('VIX', 'US_10Y', 'FED_FUNDS', 'HICP_EU', 'BUSINESS_SENTIMENT_EU')
      AND mean IS NOT NULL AND market_return IS NOT NULL
)
SELECT symbol, indicator, count(*) AS month_count,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS correlation,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       if(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept
FROM pairs GROUP BY 1, 2 HAVING count(*) >= 12
"""

LEAD_LAG_SCREEN = f"""
WITH months AS {INDICATOR_MONTHS}, changes AS (
    SELECT m.symbol, m.date, m.mean - p.mean AS x, unnest(range(-6, 7))::INT AS lead_months
    FROM months m JOIN months p ON p.symbol = m.symbol AND p.date = m.date - INTERVAL 1 MONTH
), market AS (
    SELECT date, market_return AS y FROM {MONTHLY_RETURNS} WHERE symbol = '^QX100'
)
SELECT symbol, lead_months, count(*) AS month_count,
       if(max(x) - min(x) >= 1e-9 AND max(y) - min(y) >= 1e-9, corr(y, x), NULL) AS correlation
FROM changes JOIN market ON market.date = changes.date + to_months(lead_months)
WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 12
"""

REGIME_SUMMARY = f"""
WITH labelled AS (
    SELECT coalesce(sector, 'unknown') AS sector, market_return,
           CASE WHEN mean < 15 THEN 'calm' WHEN mean < 25 THEN 'normal' WHEN mean >= 25 THEN 'stressed'
                ELSE 'unknown' END AS regime
    FROM {MONTHLY_RETURNS}
    LEFT JOIN instruments USING (symbol)
    LEFT JOIN (SELECT date, mean FROM {INDICATOR_MONTHS} WHERE symbol = 'VIX') USING (date)
    WHERE market_return IS NOT NULL
)
SELECT sector, regime, count(*) AS return_count, avg(market_return) AS mean_return,
       median(market_return) AS median_return, avg((market_return > 0)::INT) AS positive_share
FROM labelled GROUP BY CUBE (sector, regime) HAVING count(*) > 0
"""

RELEASE_DAY_MOVES = f"""
WITH releases AS (
    SELECT DISTINCT symbol AS indicator, min(ingested_at)::DATE AS date, true AS released
    FROM indicator_values i WHERE value IS NOT NULL GROUP BY symbol, i.date
)
SELECT symbol, indicator, count(released) AS release_count, count(*) - count(released) AS other_count,
       avg(abs(daily_return)) FILTER (released) AS release_move,
       avg(abs(daily_return)) FILTER (released IS NULL) AS other_move
FROM (SELECT *, unnest(['CPI_US', 'FED_FUNDS', 'HICP_EU']) AS indicator FROM {DAILY_RETURNS})
LEFT JOIN releases USING (indicator, date) GROUP BY 1, 2
"""
