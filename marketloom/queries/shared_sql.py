"""SQL fragments shared by the DuckDB reference queries. Archive tables are exposed as views of the same name."""


def deduplicate_loads_sql(source: str) -> str:
    """Return SQL that keeps the most recently loaded row per symbol and date of a table or subquery."""
    return f"""(
        SELECT * FROM {source}
        QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY ingested_at DESC, load_id DESC) = 1
    )"""


def as_of(query: str, **cutoffs: str) -> str:
    """Wrap a query so it reads only rows that arrived before each named table's cutoff time."""
    arrival_columns = {
        "trades": "received_at",
        "observation_docs": "landed_at",
        "cube_docs": "landed_at",
    }
    ctes = (
        f"{table} AS (FROM main.{table} WHERE {arrival_columns.get(table, 'ingested_at')} < '{cutoff}')"
        for table, cutoff in cutoffs.items()
    )
    return f"WITH {', '.join(ctes)} FROM ({query})"


def pct_change(value: str, base: str) -> str:
    """Return SQL for the percent change from ``base`` to ``value``, yielding null if the base is zero."""
    return f"({value} / nullif({base}, 0) - 1) * 100"


def json_object(expr: str) -> str:
    """Return SQL that casts a string to JSON, yielding null unless it is a single valid object."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr}::JSON END END"


def parse_date(expr: str) -> str:
    """Return SQL that parses a strict YYYY-MM-DD string to a date, yielding null if invalid."""
    return rf"CASE WHEN regexp_full_match({expr}, '\d\d\d\d-\d\d-\d\d') THEN try_cast({expr} AS DATE) END"


def parse_month(expr: str) -> str:
    """Return SQL that parses a strict YYYY-MM string to the first day of the month, yielding null if invalid."""
    return parse_date(f"({expr} || '-01')")


def monthly_returns(bars: str) -> str:
    """Return SQL that computes month-end prices and monthly returns from deduplicated bars."""
    previous_close = "lag(adj_close) OVER (PARTITION BY symbol ORDER BY date)"
    return f"""(
        SELECT *, {pct_change("adj_close", previous_close)} AS market_return
        FROM (
            SELECT symbol, date_trunc('month', b.date)::DATE AS date, max(b.date) AS last_date,
                   arg_max_null(adj_close, b.date) AS adj_close
            FROM {bars} b GROUP BY 1, 2
        )
    )"""


def candles(trades: str, window_duration: str = "INTERVAL 5 MINUTE") -> str:
    """Return SQL that aggregates trades into candles, selecting open and close by timestamp, then price."""
    return f"""(
        SELECT symbol, time_bucket({window_duration}, trade_timestamp) AS window_start,
               first(price ORDER BY trade_timestamp, price NULLS FIRST) AS open,
               max(price) AS high, min(price) AS low,
               last(price ORDER BY trade_timestamp, price NULLS FIRST) AS close,
               sum(volume) AS volume, count(*) AS trade_count, sum(price * volume) AS turnover
        FROM {trades} GROUP BY 1, 2
    )"""


def truncate_to_second(trades: str) -> str:
    """Return SQL that truncates trade timestamps to the second and drops rows with a null timestamp."""
    return f"""(
        SELECT * REPLACE (date_trunc('second', trade_timestamp) AS trade_timestamp)
        FROM {trades} WHERE trade_timestamp IS NOT NULL
    )"""


BAR_COLUMNS = "adj_close, close, high, low, open, volume"
CANDLE_COLUMNS = "open, high, low, close, volume, trade_count"
MONTH_PARTS = "year(date)::INT AS year, month(date)::INT AS month"
DAY_PARTS = f"{MONTH_PARTS}, day(date)::INT AS day"
HOUR_PARTS = """year(trade_timestamp)::INT AS year, month(trade_timestamp)::INT AS month,
    day(trade_timestamp)::INT AS day, hour(trade_timestamp)::INT AS hour"""

CURRENT_BARS = deduplicate_loads_sql("daily_bars")
CURRENT_INDICATORS = deduplicate_loads_sql("indicator_values")
MONTHLY_RETURNS = monthly_returns(CURRENT_BARS)

MONTHLY_INDICATORS = f"""(
    SELECT * FROM {CURRENT_INDICATORS} WHERE symbol IN (SELECT symbol FROM series_catalog WHERE frequency = 'monthly')
)"""

INDICATOR_MONTHS = f"""(
    SELECT symbol, date_trunc('month', i.date)::DATE AS date, avg(value) AS mean,
           arg_max_null(value, i.date) AS latest, count(value) AS observation_count
    FROM {CURRENT_INDICATORS} i GROUP BY 1, 2
)"""

PRICED_BARS = f"""(
    SELECT symbol, date, adj_close,
           adj_close / lag(adj_close) OVER (PARTITION BY symbol ORDER BY date) - 1 AS daily_return
    FROM {CURRENT_BARS} WHERE adj_close > 0
)"""

DAILY_RETURNS = f"(SELECT * FROM {PRICED_BARS} WHERE daily_return IS NOT NULL)"

CLEAN_TRADES = """(
    SELECT DISTINCT trade_id, symbol, trade_timestamp, price, volume, trade_timestamp::DATE AS date
    FROM trades WHERE symbol IS NOT NULL AND trade_timestamp IS NOT NULL AND price > 0 AND volume > 0
)"""

MESSAGES = f"""(
    SELECT *, doc ->> 'type' AS type,
           from_json(doc -> 'data', '[{{"c": ["VARCHAR"], "p": "DOUBLE", "s": "VARCHAR", "t": "BIGINT",
                                        "v": "DOUBLE"}}]') AS data
    FROM (SELECT *, {json_object("try(decode(msg_value))")} AS doc FROM trade_messages)
)"""

OBSERVATION_LISTS = f"""(
    SELECT *, from_json(doc -> 'observations', '[{{"date": "VARCHAR", "value": "VARCHAR",
                        "realtime_start": "VARCHAR", "realtime_end": "VARCHAR"}}]') AS observations
    FROM (SELECT *, {json_object("body")} AS doc FROM observation_docs)
)"""

OBSERVATIONS = rf"""(
    SELECT dataset AS symbol, doc_id, landed_at, position, {parse_date("o.date")} AS date,
           CASE WHEN regexp_full_match(o.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(o.value AS DOUBLE)) THEN try_cast(o.value AS DOUBLE) END AS value,
           {parse_date("o.realtime_start")} AS realtime_start, {parse_date("o.realtime_end")} AS realtime_end
    FROM (
        SELECT dataset, doc_id, landed_at, unnest(observations) AS o,
               generate_subscripts(observations, 1) AS position
        FROM {OBSERVATION_LISTS}
    )
)"""

CUBES = f"""(
    SELECT *, (doc -> 'id')::VARCHAR[] AS id, (doc -> 'size')::BIGINT[] AS size,
           doc ->> 'updated' AS updated, doc ->> 'source' AS source, doc ->> 'version' AS version,
           map_entries((doc -> 'value')::MAP(VARCHAR, DOUBLE)) AS figures
    FROM (SELECT *, {json_object("body")} AS doc FROM cube_docs)
)"""

CUBE_CODES = f"""(
    SELECT doc_id, dataset, landed_at, dimension, c.key AS code, c.value AS coordinate, labels[c.key] AS label
    FROM (
        SELECT doc_id, dataset, landed_at, d.key AS dimension,
               (d.value -> '$.category.label')::MAP(VARCHAR, VARCHAR) AS labels,
               unnest(map_entries((d.value -> '$.category.index')::MAP(VARCHAR, BIGINT))) AS c
        FROM (
            SELECT doc_id, dataset, landed_at, unnest(map_entries((doc -> 'dimension')::MAP(VARCHAR, JSON))) AS d
            FROM {CUBES}
        )
    )
)"""

CUBE_CELLS = f"""(
    WITH figures AS (
        SELECT doc_id, id, size, f.key::BIGINT AS position, f.value AS value
        FROM (SELECT doc_id, id, size, unnest(figures) AS f FROM {CUBES})
    ), located AS (
        SELECT doc_id, position, value, len(id) AS dimensions, id[n] AS dimension,
               position // list_product(size[n + 1:] || [1])::BIGINT % size[n] AS coordinate
        FROM (SELECT *, generate_subscripts(id, 1) AS n FROM figures)
        WHERE value IS NOT NULL AND position >= 0 AND position < list_product(size)
    ), sole_codes AS (
        SELECT * FROM {CUBE_CODES} QUALIFY count(*) OVER (PARTITION BY doc_id, dimension, coordinate) = 1
    ), cells AS (
        SELECT doc_id, position, value,
               map_from_entries(list((dimension, code) ORDER BY dimension)) AS codes,
               map_from_entries(list((dimension, label) ORDER BY dimension)) AS labels
        FROM located JOIN sole_codes USING (doc_id, dimension, coordinate)
        GROUP BY doc_id, position, value, dimensions HAVING count(*) = dimensions
    )
    SELECT cells.*, dataset, family, landed_at, updated, source, version, {parse_month("codes['time']")} AS date
    FROM cells JOIN {CUBES} USING (doc_id)
)"""

NEWEST_DOCUMENT_FIRST = "ORDER BY landed_at DESC, doc_id DESC, position DESC"
