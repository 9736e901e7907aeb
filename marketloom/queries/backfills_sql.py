"""DuckDB reference queries for backfill requests."""

from marketloom.queries.shared_sql import (
    CURRENT_BARS,
    CURRENT_INDICATORS,
    parse_date,
    parse_month,
)

_REQUESTS = """(
    SELECT request_id, feed, symbol, nullif(start_date, '') AS lower, nullif(end_date, '') AS upper,
           if(len(periods) > 0, periods, NULL) AS listed
    FROM load_requests
)"""

REQUESTED_DATES = f"""
WITH series AS (
    SELECT *, date = max(date) OVER (PARTITION BY feed, symbol) AS is_newest
    FROM (
        SELECT 'prices' AS feed, symbol, date, adj_close AS value FROM {CURRENT_BARS}
        UNION ALL
        SELECT 'list', symbol, date, value FROM {CURRENT_INDICATORS}
    )
)
SELECT request_id, symbol, date, value
FROM {_REQUESTS} JOIN series USING (feed, symbol)
WHERE (lower IS NULL OR date >= {parse_date("lower")})
  AND (upper IS NULL OR date <= {parse_date("upper")})
  AND (lower IS NOT NULL OR upper IS NOT NULL OR is_newest)
"""

REQUESTED_MONTHS = f"""
WITH judged AS (
    SELECT *, {parse_month("lower")} AS first_month, {parse_month("upper")} AS last_month,
           CASE WHEN listed IS NOT NULL AND coalesce(lower, upper) IS NOT NULL THEN 'conflict'
                WHEN (lower IS NULL) <> (upper IS NULL) THEN 'half_range'
                WHEN lower IS NOT NULL AND (first_month IS NULL OR last_month IS NULL) THEN 'bad_format'
                WHEN len([p FOR p IN listed IF {parse_month("p")} IS NULL]) > 0 THEN 'bad_format'
                WHEN lower > upper THEN 'reversed'
                WHEN lower IS NOT NULL THEN 'range'
                WHEN listed IS NOT NULL THEN 'list'
                ELSE 'all' END AS status
    FROM {_REQUESTS} WHERE feed = 'cube'
)
SELECT request_id, symbol, status,
       unnest(CASE status
           WHEN 'range'
               THEN [strftime(m, '%Y-%m') FOR m IN generate_series(first_month, last_month, INTERVAL 1 MONTH)]
           WHEN 'list' THEN list_distinct(listed)
           ELSE [NULL] END) AS period
FROM judged
"""

REQUESTED_MONTH_VALUES = f"""
SELECT request_id, symbol, date, value
FROM ({REQUESTED_MONTHS}) JOIN {CURRENT_INDICATORS} USING (symbol)
WHERE status = 'all' OR period = strftime(date, '%Y-%m')
"""
