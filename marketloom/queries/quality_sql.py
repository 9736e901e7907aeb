"""DuckDB reference queries for the data quality checks."""

from marketloom.queries.shared_sql import (
    CURRENT_BARS,
    CLEAN_TRADES,
    CUBES,
    HOUR_PARTS,
    OBSERVATION_LISTS,
    MESSAGES,
    MONTHLY_INDICATORS,
    OBSERVATIONS,
)

QUARANTINED_BARS = f"""
SELECT symbol, date, load_id, [r FOR r IN checks IF r IS NOT NULL] AS reasons
FROM (
    SELECT *, [
        if(open + high + low + close + adj_close IS NULL, 'null_price', NULL),
        if(open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 OR adj_close <= 0, 'nonpositive_price', NULL),
        if(high < low, 'high_below_low', NULL),
        if(open > high OR open < low OR close > high OR close < low, 'outside_range', NULL),
        if(volume IS NULL OR volume < 0, 'bad_volume', NULL)
    ] AS checks
    FROM {CURRENT_BARS}
)
WHERE list_count(checks) > 0
"""

DOCUMENT_LEDGER = f"""
WITH counted AS (
    SELECT 'list' AS feed, doc_id, dataset, body, doc, len(observations) AS entries, usable
    FROM {OBSERVATION_LISTS} LEFT JOIN (
        SELECT doc_id, count(*) AS usable FROM {OBSERVATIONS}
        WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY 1
    ) USING (doc_id)
    UNION ALL
    SELECT 'cube', doc_id, dataset, body, doc, len(figures),
           len([f FOR f IN figures
                IF f.value IS NOT NULL AND f.key::BIGINT >= 0 AND f.key::BIGINT < list_product(size)])
    FROM {CUBES}
)
SELECT feed, doc_id, dataset,
       CASE WHEN coalesce(body, '') = '' THEN 'blank'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN (doc ->> 'error_code') IS NOT NULL THEN 'error'
            WHEN coalesce(entries, 0) = 0 THEN 'empty'
            WHEN coalesce(usable, 0) < entries THEN 'partial'
            ELSE 'ok' END AS status,
       if(status IN ('partial', 'ok'), entries, 0) AS entry_count,
       if(status IN ('partial', 'ok'), coalesce(usable, 0), 0) AS usable_count
FROM counted
"""

LOG_AUDIT = f"""
WITH offsets AS (
    SELECT topic, msg_partition, msg_offset, count(*) AS copies, bool_or(doc IS NULL) AS unreadable,
           lead(msg_offset) OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset) - msg_offset - 1 AS gap
    FROM {MESSAGES} GROUP BY 1, 2, 3
)
SELECT topic, msg_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       count(*) AS message_count, sum(copies - 1)::BIGINT AS replay_count,
       count(*) FILTER (gap > 0) AS gap_count, last_offset - first_offset + 1 - count(*) AS missing_offsets,
       coalesce(max(gap), 0) AS longest_gap, count(*) FILTER (unreadable) AS unreadable_count
FROM offsets GROUP BY 1, 2
"""

AFFECTED_PARTITIONS = f"""
SELECT received_at::DATE AS arrival_date, {HOUR_PARTS}, count(*) AS row_count,
       coalesce(trade_timestamp::DATE < received_at::DATE, false) AS is_backfill
FROM trades GROUP BY ALL
"""

MISSING_MONTHS = f"""
WITH present AS (
    SELECT DISTINCT symbol, date_trunc('month', date) AS slot FROM {MONTHLY_INDICATORS} WHERE value IS NOT NULL
), absent AS (
    SELECT symbol, unnest(generate_series(min(slot), max(slot), INTERVAL 1 MONTH)) AS slot
    FROM present GROUP BY 1
    EXCEPT SELECT * FROM present
), runs AS (
    SELECT *, year(slot) * 12 + month(slot) - row_number() OVER (PARTITION BY symbol ORDER BY slot) AS run
    FROM absent
)
SELECT symbol, strftime(min(slot), '%Y-%m') AS first_month, strftime(max(slot), '%Y-%m') AS last_month,
       count(*)::INT AS month_count
FROM runs GROUP BY symbol, run
"""

MISSING_TRADING_DAYS = f"""
WITH listed AS (
    SELECT symbol, venue, date, close FROM {CURRENT_BARS} JOIN instruments USING (symbol) WHERE venue IS NOT NULL
), grid AS (
    SELECT symbol, venue, date, close, count(close) OVER (PARTITION BY symbol ORDER BY date) AS run,
           count(close) OVER (PARTITION BY symbol) AS prices
    FROM (SELECT DISTINCT symbol, venue FROM listed)
    JOIN (SELECT DISTINCT venue, date FROM listed) USING (venue)
    LEFT JOIN listed USING (symbol, venue, date)
)
SELECT symbol, venue, min(date) AS first_date, max(date) AS last_date, count(*)::INT AS day_count
FROM grid WHERE close IS NULL AND run > 0 AND run < prices GROUP BY symbol, venue, run
"""

RECONCILIATION = f"""
WITH feed AS (
    SELECT symbol, date, last(price ORDER BY trade_timestamp, trade_id) AS feed_close, sum(volume) AS feed_volume
    FROM {CLEAN_TRADES} GROUP BY 1, 2
), covered AS (
    SELECT * FROM {CURRENT_BARS} WHERE date IN (SELECT date FROM feed)
)
SELECT symbol, date, feed_close, feed_volume, close AS bar_close, volume AS bar_volume,
       CASE WHEN load_id IS NULL THEN 'trades_only'
            WHEN feed_close IS NULL THEN 'bar_only'
            WHEN coalesce(close, 0) <= 0 THEN 'no_close'
            WHEN abs(feed_close / close - 1) > 0.01 THEN 'differs'
            ELSE 'agrees' END AS status
FROM feed FULL JOIN covered USING (symbol, date)
"""

PRICE_SPIKES = f"""
SELECT trade_id, symbol, trade_timestamp, price, median(price) OVER same_hour AS median_price,
       price / median_price - 1 AS deviation
FROM {CLEAN_TRADES} WINDOW same_hour AS (PARTITION BY symbol, date_trunc('hour', trade_timestamp))
QUALIFY count(*) OVER same_hour >= 5 AND abs(deviation) > 0.1
"""
