"""DuckDB reference queries for the expected output of landing and bronze ingestion."""

from marketloom.queries.shared_sql import (
    BAR_COLUMNS,
    CUBES,
    OBSERVATION_LISTS,
    MESSAGES,
    json_object,
)

LANDED_DOCUMENTS = """
SELECT feed, dataset, feed || '/' || dataset || strftime(landed_at, '/year=%Y/month=%m/day=%d') AS folder,
       strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM (
    SELECT 'list' AS feed, * FROM observation_docs
    UNION ALL BY NAME
    SELECT 'cube' AS feed, * FROM cube_docs
)
WHERE body <> ''
QUALIFY row_number() OVER (PARTITION BY folder ORDER BY landed_at DESC, doc_id DESC) = 1
"""

RELAYED_FRAMES = f"""
SELECT frame_id, 'market_trades' AS topic, NULL::BLOB AS msg_key, encode(frame) AS msg_value,
       coalesce(json_array_length(doc -> 'data'), 0)::INT AS trade_count, received_at::DATE AS landed_date
FROM (SELECT *, {json_object("frame")} AS doc FROM socket_frames)
WHERE (doc ->> 'type') = 'trade'
"""

BRONZE_OBSERVATION_LISTS = f"""
SELECT doc_id, dataset, landed_at::DATE AS _landed_date, doc IS NULL AS is_corrupt, observations
FROM {OBSERVATION_LISTS} WHERE body <> ''
"""

BRONZE_CUBES = f"""
SELECT doc_id, dataset, landed_at::DATE AS _landed_date, doc IS NULL AS is_corrupt,
       id, size, updated, source, version,
       if(doc IS NULL, NULL, coalesce(len([f FOR f IN figures IF f.value IS NOT NULL]), 0))::INT AS value_count,
       if(doc IS NULL, NULL, coalesce(len(json_keys(doc, '$.dimension.time.category.index')), 0))::INT
           AS period_count
FROM {CUBES} WHERE body <> ''
"""

BRONZE_PRICES = f"SELECT load_id, symbol, ingested_at::DATE AS _landed_date, date, {BAR_COLUMNS} FROM daily_bars"

BRONZE_MESSAGES = f"""
SELECT topic AS _topic, msg_partition AS _partition, msg_offset AS _offset, msg_timestamp AS _timestamp,
       msg_key AS _key, msg_value AS _value, headers AS _headers, type, data
FROM {MESSAGES}
"""

LIST_HEADERS = f"""
SELECT doc_id, dataset, doc ->> 'units' AS units, doc ->> 'sort_order' AS sort_order,
       (doc ->> 'count')::BIGINT AS count, doc ->> 'release' AS release,
       (doc ->> 'revision')::BIGINT AS revision, (doc ->> 'error_code')::BIGINT AS error_code
FROM {OBSERVATION_LISTS} WHERE doc IS NOT NULL
"""
