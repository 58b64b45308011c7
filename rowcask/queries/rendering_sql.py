"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.rendering`."""

from rowcask.queries.common_sql import (
    assign_chunks_sql,
    literal_sql,
    chunk_plan_sql,
    tuple_sql,
)

ESCAPE_TEXT = f"""
SELECT 'films' AS source, film_id AS id, {literal_sql("description", "string")} AS literal FROM films
UNION ALL
SELECT 'pages', page_id, {literal_sql("html", "string")} FROM pages
"""

RENDER_TUPLES = f"SELECT film_id, {tuple_sql('films')} AS tuple_text FROM films"

RENDER_BINARY_TUPLES = f"""
SELECT 'addresses' AS table_name, address_id AS id, {tuple_sql("addresses")} AS tuple_text
FROM addresses
UNION ALL
SELECT 'staff', staff_id, {tuple_sql("staff")} FROM staff
"""

RENDER_CHUNK_TEXT = f"""
SELECT seq, concat_ws(chr(10), 'USE `shop`;',
                      '-- Chunk ' || seq || ' - from ' || lo || ' to ' || coalesce(hi, 0),
                      'INSERT INTO `actors` VALUES ', body || ';', '') AS chunk_text
FROM (SELECT seq, string_agg({tuple_sql("actors")}, ',' || chr(10) ORDER BY actor_id) AS body
      FROM ({assign_chunks_sql("actors", "actor_id")}) GROUP BY seq)
JOIN ({chunk_plan_sql("actors", "actor_id")}) USING (seq)
"""
