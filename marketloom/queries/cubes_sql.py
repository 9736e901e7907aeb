"""DuckDB reference queries for cube decoding."""

from marketloom.queries.shared_sql import CUBE_CELLS, CUBE_CODES, NEWEST_DOCUMENT_FIRST

FLAT_CELLS = f"""
SELECT doc_id, position, dataset, [c.key || '=' || c.value FOR c IN map_entries(codes)] AS coordinates, value
FROM {CUBE_CELLS}
"""

CUBE_SERIES = f"""
SELECT symbol, date, value, doc_id
FROM {CUBE_CELLS} JOIN series_catalog USING (dataset)
WHERE feed = 'cube' AND date IS NOT NULL
  AND coalesce(len([p FOR p IN dim_filter IF (codes[p.dimension] = p.code) IS NOT TRUE]), 0) = 0
QUALIFY row_number() OVER (PARTITION BY symbol, date {NEWEST_DOCUMENT_FIRST}) = 1
"""

CODE_LISTS = f"""
SELECT dataset, dimension, code,
       last(c.label ORDER BY landed_at, doc_id) FILTER (c.label IS NOT NULL) AS label,
       count(DISTINCT c.label) AS label_count, count(*) AS doc_count, min(landed_at) AS first_landed_at
FROM {CUBE_CODES} c GROUP BY 1, 2, 3
"""
