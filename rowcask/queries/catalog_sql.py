"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.catalog`."""

from rowcask.queries.common_sql import quote_identifier_sql

_BASE_TABLES = "(SELECT * FROM catalog_tables WHERE table_type = 'BASE TABLE')"

_SERVER_TABLES = f"""(
SELECT * FROM {_BASE_TABLES}
WHERE table_schema <> 'performance_schema'
  AND NOT (table_schema = 'mysql' AND table_name IN ('slow_log', 'general_log')))"""

SELECT_ALL_DATABASES = f"""
SELECT table_schema, table_name,
       {quote_identifier_sql("table_schema")} || '.' || {quote_identifier_sql("table_name")} AS quoted_name
FROM {_SERVER_TABLES}
"""

SELECT_NAMED_TABLES = f"""
SELECT table_schema, table_name,
       table_type IS NOT NULL AND table_schema IN ('shop', 'ledger', ' sys') AS by_database,
       listed IS NOT NULL AS by_name, table_type IS NOT NULL AS in_catalog
FROM {_BASE_TABLES}
FULL JOIN (VALUES ('sys', 'settings', 1), ('shop', 'films', 1), ('mysql', 'slow_log', 1),
                  ('attic', 'gone', 1)) n(table_schema, table_name, listed)
USING (table_schema, table_name)
WHERE by_database OR by_name
"""

CATALOG_STATISTICS = f"""
SELECT table_schema, table_name, engine, table_collation,
       coalesce(data_length, 0) + coalesce(index_length, 0) AS total_bytes,
       CASE WHEN table_rows > 0 THEN table_rows // 1000 + 1 ELSE 0 END AS estimated_chunks,
       (sum(total_bytes) OVER (PARTITION BY table_schema))::BIGINT AS schema_bytes,
       (sum(estimated_chunks) OVER (PARTITION BY table_schema))::BIGINT AS schema_chunks
FROM {_BASE_TABLES}
"""

_CHOSEN_KEYS = f"""(
SELECT *,
       [c FOR c IN column_list IF c.column_name IS NOT NULL AND c.data_type IN
           ('tinyint', 'smallint', 'int', 'mediumint', 'bigint', 'timestamp')] AS eligible,
       [c FOR c IN eligible IF c.column_key = 'PRI'] AS primaries,
       [c FOR c IN eligible IF c.column_key = 'UNI'] AS uniques,
       CASE WHEN len(primaries) = 1 THEN 'primary' WHEN len(uniques) > 0 THEN 'unique'
            ELSE 'none' END AS basis,
       CASE basis WHEN 'primary' THEN primaries[1] ELSE uniques[1] END AS chosen
FROM {_BASE_TABLES})"""

CHOOSE_CHUNK_KEY = f"""
SELECT table_schema, table_name, chosen.column_name AS chunk_key, basis,
       CASE WHEN basis = 'primary' AND len([c FOR c IN column_list IF c.column_key = 'PRI']) > 1
            THEN 'partial_primary' WHEN chosen.is_nullable THEN 'nullable' END AS risk
FROM {_CHOSEN_KEYS}
"""

KEYLESS_POLICY_CHECK = f"""
SELECT table_schema, count(*) AS n_tables, count(*) FILTER (basis = 'none') AS n_keyless,
       coalesce(sum(table_rows) FILTER (basis = 'none'), 0)::BIGINT AS keyless_rows,
       first(table_name ORDER BY coalesce(table_rows, 0) DESC, table_name)
           FILTER (basis = 'none') AS largest_keyless,
       n_keyless > 0 AS aborts
FROM {_CHOSEN_KEYS}
GROUP BY table_schema
"""

WRITE_DEFINITIONS = f"""
SELECT table_schema, table_name,
       table_schema || '.' || table_name || '-definition.sql' AS file_name,
       concat_ws(';' || chr(10), 'USE ' || {quote_identifier_sql("table_schema")},
                 '/*!40101 SET NAMES binary*/', '/*!40014 SET FOREIGN_KEY_CHECKS=0*/',
                 'DROP TABLE IF EXISTS ' || {quote_identifier_sql("table_name")},
                 create_sql, '') AS content
FROM {_SERVER_TABLES}
WHERE create_sql IS NOT NULL
"""

_PARENT_TABLE_PATTERN = r"^(?:`((?:[^`]|``)+)`\.)?`((?:[^`]|``)+)`(?:[^`.]|$)"

_EDGES = f"""edges AS (
SELECT DISTINCT c.table_schema, c.table_name, p.table_schema AS up_schema, p.table_name AS up_name
FROM (SELECT table_schema, table_name, line[strpos(line, ') REFERENCES ') + 13:] AS parent
      FROM (SELECT *, unnest(string_split(create_sql, chr(10))) AS line FROM {_BASE_TABLES})
      WHERE starts_with(line, '  CONSTRAINT') AND contains(line, ') REFERENCES ')) c
JOIN {_BASE_TABLES} p
  ON p.table_name = replace(nullif(regexp_extract(parent, '{_PARENT_TABLE_PATTERN}', 2), ''), '``', '`')
 AND p.table_schema = coalesce(
         replace(nullif(regexp_extract(parent, '{_PARENT_TABLE_PATTERN}', 1), ''), '``', '`'), c.table_schema)
WHERE (p.table_schema, p.table_name) <> (c.table_schema, c.table_name))"""

_ANCESTORS = """ancestors(table_schema, table_name, up_schema, up_name, distance)
USING KEY (table_schema, table_name, up_schema, up_name) AS (
    SELECT *, 1 FROM edges
    UNION ALL
    SELECT DISTINCT a.table_schema, a.table_name, e.up_schema, e.up_name, a.distance + 1
    FROM ancestors a
    JOIN edges e ON e.table_schema = a.up_schema AND e.table_name = a.up_name
    ANTI JOIN recurring.ancestors seen
      ON (seen.table_schema, seen.table_name, seen.up_schema, seen.up_name)
       = (a.table_schema, a.table_name, e.up_schema, e.up_name))"""

DEPENDENCY_CLOSURE = f"""
WITH RECURSIVE {_EDGES}, {_ANCESTORS}
SELECT table_schema, table_name, up_schema AS needed_schema, up_name AS needed_table, distance
FROM ancestors
WHERE (table_schema, table_name) <> (up_schema, up_name)
"""

RESTORE_ORDER = f"""
WITH RECURSIVE {_EDGES}, {_ANCESTORS},
on_cycle AS (SELECT up_schema, up_name FROM ancestors
             WHERE (table_schema, table_name) = (up_schema, up_name)),
stuck AS (SELECT table_schema, table_name FROM ancestors JOIN on_cycle USING (up_schema, up_name)),
free_edges AS (SELECT * FROM edges ANTI JOIN stuck USING (table_schema, table_name)),
depths AS (
    SELECT table_schema, table_name, 0 AS depth
    FROM {_BASE_TABLES} ANTI JOIN edges USING (table_schema, table_name)
    UNION
    SELECT e.table_schema, e.table_name, depth + 1
    FROM depths d JOIN free_edges e ON e.up_schema = d.table_schema AND e.up_name = d.table_name)
SELECT table_schema, table_name, coalesce(n, 0) AS n_parents, wave, wave IS NULL AS blocked
FROM {_BASE_TABLES}
LEFT JOIN (SELECT table_schema, table_name, count(*) AS n FROM edges GROUP BY ALL)
    USING (table_schema, table_name)
LEFT JOIN (SELECT table_schema, table_name, max(depth) AS wave FROM depths GROUP BY ALL)
    USING (table_schema, table_name)
"""
