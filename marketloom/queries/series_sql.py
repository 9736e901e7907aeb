"""DuckDB reference queries for the indicator series transformations."""

from marketloom.queries.shared_sql import (
    CURRENT_BARS,
    DAY_PARTS,
    INDICATOR_MONTHS,
    CURRENT_INDICATORS,
    pct_change,
)

TAGGED_SERIES = f"""
SELECT *, {DAY_PARTS}
FROM (
    SELECT 'prices' AS source, symbol, date, adj_close AS value FROM daily_bars
    UNION ALL SELECT 'indicators', symbol, date, value FROM indicator_values
    UNION ALL SELECT 'trades', symbol, trade_timestamp::DATE, price FROM trades
)
"""

MONTHLY_GRID = f"""
SELECT symbol, symbol || if(panel_rule = 'yoy', '_YOY', '') AS series, date,
       CASE panel_rule
           WHEN 'mean' THEN mean
           WHEN 'yoy' THEN {pct_change("latest", "lag(latest, 12) OVER (PARTITION BY symbol ORDER BY date)")}
           ELSE latest END AS value,
       observation_count
FROM {INDICATOR_MONTHS} JOIN series_catalog USING (symbol)
"""

_CONCEPTS = "('volatility', 'bond_yield', 'policy_rate', 'price_index', 'inflation', 'production', 'sentiment')"

REGIONAL_PIVOT = f"""
WITH shown AS (
    SELECT geo, date, concept, mean FROM {INDICATOR_MONTHS} JOIN series_catalog USING (symbol)
    WHERE geo IS NOT NULL AND concept IN {_CONCEPTS}
    QUALIFY row_number() OVER (PARTITION BY geo, date, concept ORDER BY symbol) = 1
)
PIVOT shown ON concept IN {_CONCEPTS} USING max(mean) GROUP BY geo, date
"""

YEARLY_CHANGES = f"""
WITH months AS (
    SELECT * FROM {INDICATOR_MONTHS}
    WHERE symbol IN (SELECT symbol FROM series_catalog WHERE frequency = 'monthly')
)
SELECT m.symbol, m.date, m.latest AS value, {pct_change("m.latest", "ago.latest")} AS yoy_calendar,
       {pct_change("m.latest", "lag(m.latest, 12) OVER series")} AS yoy_rows,
       coalesce(lag(m.date, 12) OVER series <> m.date - INTERVAL 1 YEAR, false) AS base_shifted
FROM months m LEFT JOIN months ago ON ago.symbol = m.symbol AND ago.date = m.date - INTERVAL 1 YEAR
WINDOW series AS (PARTITION BY m.symbol ORDER BY m.date)
"""

REVISION_HISTORY = """
WITH arrivals AS (
    SELECT symbol, date, ingested_at, arg_max_null(value, load_id) AS value FROM indicator_values GROUP BY ALL
), starts AS (
    SELECT * FROM arrivals
    WINDOW figure AS (PARTITION BY symbol, date ORDER BY ingested_at)
    QUALIFY row_number() OVER figure = 1 OR value IS DISTINCT FROM lag(value) OVER figure
)
SELECT symbol, date, (row_number() OVER versions)::INT AS version, value, ingested_at AS valid_from,
       lead(ingested_at) OVER versions AS valid_to, value - lag(value) OVER versions AS revision
FROM starts WINDOW versions AS (PARTITION BY symbol, date ORDER BY ingested_at)
"""

_FIRST_RELEASES = """(
    SELECT symbol, date, value AS first_value, ingested_at::DATE AS released_on
    FROM indicator_values WHERE value IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at, load_id) = 1
)"""

REVISION_SUMMARY = f"""
SELECT symbol, count(*) AS figure_count, count(*) FILTER (value <> first_value) AS revised_count,
       count(*) - count(value) AS withdrawn_count, avg(value - first_value) AS mean_revision,
       avg(abs(value - first_value)) AS mean_absolute_revision
FROM {_FIRST_RELEASES} JOIN {CURRENT_INDICATORS} USING (symbol, date) GROUP BY symbol
"""

RELEASE_SCHEDULE = f"""
WITH gaps AS (
    SELECT *, released_on - lag(released_on) OVER (PARTITION BY symbol ORDER BY released_on) AS gap
    FROM (SELECT DISTINCT symbol, released_on FROM {_FIRST_RELEASES})
), schedule AS (
    SELECT symbol, max(released_on) AS last_release, ceil(median(gap))::INT AS usual_gap_days,
           last_release + usual_gap_days AS next_release,
           (SELECT max(ingested_at)::DATE FROM indicator_values) - next_release AS lateness
    FROM gaps GROUP BY symbol
)
SELECT * EXCLUDE (lateness), if(lateness < 0, 0, lateness)::INT AS days_overdue FROM schedule
"""

_PANEL_SYMBOLS = """(
    'VIX', 'US_10Y', 'FED_FUNDS', 'CPI_US', 'HICP_EU', 'INDUSTRIAL_PRODUCTION_EU', 'BUSINESS_SENTIMENT_EU'
)"""

POINT_IN_TIME_PANEL = f"""
WITH known AS (
    SELECT days.date, i.symbol AS indicator, i.date AS observed,
           last(value ORDER BY ingested_at, load_id) AS value
    FROM (SELECT DISTINCT date FROM daily_bars) days
    JOIN indicator_values i ON i.date <= days.date AND i.ingested_at::DATE <= days.date
    WHERE i.symbol IN {_PANEL_SYMBOLS} GROUP BY 1, 2, 3
), latest AS (
    SELECT date, indicator, arg_max(value, observed) AS value FROM known WHERE value IS NOT NULL GROUP BY 1, 2
), wide AS (
    PIVOT latest ON indicator IN {_PANEL_SYMBOLS} USING max(value) GROUP BY date
)
SELECT symbol, date, adj_close, wide.* EXCLUDE (date) FROM {CURRENT_BARS} LEFT JOIN wide USING (date)
"""
