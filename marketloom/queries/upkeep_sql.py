"""DuckDB reference queries for the expected final state of incrementally maintained tables."""

from marketloom.queries.cubes_sql import CUBE_SERIES
from marketloom.queries.layers_sql import MONTHLY_PANEL, SILVER_OBSERVATIONS
from marketloom.queries.shared_sql import (
    BAR_COLUMNS,
    CURRENT_BARS,
    as_of,
    deduplicate_loads_sql,
)

_VALUE_COLUMNS = """adj_close market_return VIX US_10Y FED_FUNDS CPI_US HICP_EU INDUSTRIAL_PRODUCTION_EU_YOY
    BUSINESS_SENTIMENT_EU""".split()
_CHANGED_PREDICATE = " OR ".join(
    f"coalesce(abs({name} - lag({name}) OVER w) > 1e-9, {name} IS DISTINCT FROM lag({name}) OVER w)"
    for name in _VALUE_COLUMNS
)


def _union_run_snapshots(query: str, tables: list[str], cutoffs: list[str]) -> str:
    snapshot_queries = [
        as_of(query, **dict.fromkeys(tables, cutoff)) for cutoff in cutoffs
    ]
    return " UNION ALL ".join(
        f"SELECT *, {n} AS run FROM ({sql})"
        for n, sql in enumerate([*snapshot_queries, query], 1)
    )


REFRESHED_PANEL = f"""
WITH runs AS ({_union_run_snapshots(MONTHLY_PANEL, ["daily_bars", "indicator_values"], ["2025-07-01", "2025-11-15"])}),
marked AS (
    SELECT *, lag(run) OVER w IS NULL OR {_CHANGED_PREDICATE} AS moved
    FROM runs WINDOW w AS (PARTITION BY symbol, date ORDER BY run)
)
SELECT * EXCLUDE (run, moved), min(run) OVER w AS first_run, max(if(moved, run, NULL)) OVER w AS changed_run
FROM marked WINDOW w AS (PARTITION BY symbol, date) QUALIFY run = 3
"""

_BOTH_FEEDS = f"""
SELECT 'list' AS feed, symbol, date, value, doc_id FROM ({SILVER_OBSERVATIONS})
UNION ALL SELECT 'cube', * FROM ({CUBE_SERIES})
"""

EVOLVED_SERIES = f"""
SELECT * EXCLUDE (run), min(run) OVER (PARTITION BY feed, symbol, date) AS first_run
FROM ({_union_run_snapshots(_BOTH_FEEDS, ["observation_docs", "cube_docs"], ["2025-12-15", "2026-01-01"])}) QUALIFY run = 3
"""

LISTED_BARS_BY_FORMAT = f"""
SELECT unnest(['parquet', 'orc']) AS table_format, symbol, date, {BAR_COLUMNS}, load_id, bronze_count
FROM {deduplicate_loads_sql("(SELECT *, count(*) OVER (PARTITION BY symbol, date) AS bronze_count FROM daily_bars)")}
WHERE symbol IN (SELECT symbol FROM instruments)
"""

_ACTIVE_LOADS = """(
    FROM daily_bars
    WHERE load_id NOT IN (SELECT load_id FROM daily_bars WHERE high < low OR ingested_at >= '2026-01-01')
)"""

RETRACTED_BARS = f"""
SELECT symbol, date,
       CASE WHEN load_id IS NULL THEN 'deleted' WHEN load_id = old_load_id THEN 'kept' ELSE 'restored' END AS outcome,
       old_load_id, load_id, {BAR_COLUMNS}
FROM (SELECT symbol, date, load_id AS old_load_id FROM {CURRENT_BARS}) LEFT JOIN {deduplicate_loads_sql(_ACTIVE_LOADS)} USING (symbol, date)
"""
