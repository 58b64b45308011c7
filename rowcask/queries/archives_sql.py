"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.archives`."""

from rowcask.queries.catalog_sql import SELECT_ALL_DATABASES
from rowcask.queries.common_sql import (
    DATA_LINES,
    DEFINITION_LINES,
    LATEST_TUPLES,
    RANGE_HEADERS,
    STORED_RANGES,
    VALID_TUPLES,
    archived_rows_sql,
    assign_chunks_sql,
    get_column_names,
    crc32_sql,
)


def _backup_diff_sql(archived_table: str, live_table: str) -> str:
    key, *value_columns = get_column_names(archived_table)
    diff_exprs = ", ".join(
        f"CASE WHEN b.{c} IS DISTINCT FROM l.{c} THEN '{c}' END" for c in value_columns
    )
    return f"""
    SELECT coalesce(l.{key}, b.{key}) AS id, concat_ws(',', {diff_exprs}) AS unequal,
           CASE WHEN b.{key} IS NULL THEN 'missing' WHEN l.{key} IS NULL THEN 'extra'
                WHEN unequal <> '' THEN 'changed' ELSE 'equal' END AS status
    FROM ({archived_rows_sql("2024-11-30", archived_table)}) b FULL JOIN {live_table} l ON l.{key} = b.{key}"""


BACKUP_INVENTORY = f"""
SELECT folder, table_name, count(DISTINCT file_name) AS n_data_files,
       count(*) FILTER (is_tuple) AS n_tuple_lines,
       coalesce(sum(strlen(line) + 1), 0)::BIGINT AS n_bytes,
       bool_or(line IS NULL) AS has_definition
FROM (FROM ({DATA_LINES}) UNION ALL BY NAME FROM ({DEFINITION_LINES}))
GROUP BY folder, table_name
"""

BACKUP_COVERAGE = f"""
WITH newest AS (
    SELECT *, count(*) OVER (PARTITION BY table_name) AS n FROM ({BACKUP_INVENTORY})
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY n_tuple_lines = 0, NOT has_definition, folder DESC) = 1),
live AS (
    SELECT table_schema || '.' || table_name AS table_name, table_rows, table_type
    FROM catalog_tables SEMI JOIN ({SELECT_ALL_DATABASES}) USING (table_schema, table_name))
SELECT table_name, coalesce(n, 0) AS n_backups, folder AS newest_backup, n_tuple_lines, table_rows,
       CASE WHEN folder IS NULL THEN 'unprotected' WHEN table_type IS NULL THEN 'retired'
            WHEN n_tuple_lines = 0 AND table_rows IS DISTINCT FROM 0 THEN 'no_data'
            WHEN NOT has_definition THEN 'no_definition' ELSE 'covered' END AS status
FROM live FULL JOIN newest USING (table_name)
"""

AUDIT_CHUNK_CONTENTS = f"""
WITH lines AS ({DATA_LINES}),
headers AS (
    SELECT *, lead(line_no) OVER (PARTITION BY folder, file_name ORDER BY line_no) AS next_no
    FROM (SELECT folder, file_name, line_no, seq, lo, hi FROM ({RANGE_HEADERS})
          UNION ALL
          SELECT folder, file_name, line_no, 1, NULL, NULL
          FROM lines WHERE starts_with(line, '-- Single chunk on '))),
tuples AS (
    SELECT *, CASE WHEN regexp_full_match(tokens[1], '-?[0-9]+') THEN tokens[1]::BIGNUM END AS key
    FROM lines WHERE is_tuple)
SELECT h.folder, h.file_name, h.line_no, seq, count(t.line) AS n_tuples,
       count(t.line) FILTER (tokens IS NULL) AS n_malformed,
       count(*) FILTER (key < lo::BIGNUM OR key > hi::BIGNUM) AS n_outside,
       coalesce(arg_max(tokens IS NOT NULL AND t.line[-1] = ';', t.line_no), false) AS closed
FROM headers h
LEFT JOIN tuples t ON t.folder = h.folder AND t.file_name = h.file_name
                  AND t.line_no > h.line_no AND coalesce(t.line_no < next_no, true)
GROUP BY h.folder, h.file_name, h.line_no, seq
"""

AUDIT_CHUNK_SEQUENCE = f"""
SELECT *, seq - lag(seq, 1, -1) OVER found - 1 AS missing_before,
       CASE WHEN row_number() OVER found = 1 THEN lo <= 0
            ELSE coalesce(lo = lag(hi) OVER found + 1, false) END AS contiguous
FROM ({STORED_RANGES})
WINDOW found AS (PARTITION BY folder, table_name ORDER BY seq)
"""

CHECK_UNIQUE_KEYS = f"""
SELECT folder, table_name, id, count(*) AS n_tuples, count(DISTINCT tuple_text) AS n_versions,
       n_versions > 1 AS conflicting
FROM ({VALID_TUPLES})
GROUP BY folder, table_name, id HAVING count(*) > 1
"""

SCHEMA_DRIFT = f"""
WITH lines AS (
    SELECT folder, split_part(table_name, '.', 1) AS table_schema,
           table_name[strpos(table_name, '.') + 1:] AS table_name, line_no, column_name, data_type
    FROM ({DEFINITION_LINES}) WHERE contains(table_name, '.')),
archived AS (
    SELECT folder, table_schema, table_name, column_name, arg_min(data_type, line_no) AS old_type
    FROM lines WHERE column_name IS NOT NULL GROUP BY ALL),
entries AS (
    SELECT folder, table_schema, table_name, unnest(column_list, recursive := true),
           generate_subscripts(column_list, 1) AS place
    FROM (SELECT DISTINCT folder, table_schema, table_name FROM lines)
    JOIN catalog_tables USING (table_schema, table_name)),
today AS (
    SELECT folder, table_schema, table_name, column_name, arg_min(data_type, place) AS new_type
    FROM entries WHERE column_name IS NOT NULL AND data_type IS NOT NULL GROUP BY ALL)
SELECT folder, table_schema, table_name, column_name,
       CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'dropped'
            ELSE 'retyped' END AS change, old_type, new_type
FROM archived FULL JOIN today USING (folder, table_schema, table_name, column_name)
WHERE old_type IS DISTINCT FROM new_type
"""

STORED_PLAN_DRIFT = f"""
WITH stored AS (
    FROM ({STORED_RANGES}) WHERE folder = '2024-09-30' AND table_name = 'shop.renters'),
hits AS (
    SELECT seq, customer_id
    FROM stored JOIN renters ON customer_id >= lo AND coalesce(customer_id <= hi, true))
SELECT seq, lo, hi, count(customer_id) AS live_rows
FROM stored LEFT JOIN hits USING (seq) GROUP BY ALL
UNION ALL
SELECT -1, NULL, NULL, count(*) FROM renters ANTI JOIN hits USING (customer_id)
"""

RECONCILE_ROWS = f"""
SELECT id AS customer_id, status, CASE WHEN status = 'changed' THEN unequal END AS changed_columns
FROM ({_backup_diff_sql("shop.renters", "renters")}) WHERE status <> 'equal'
"""

RECONCILE_CHUNKS = f"""
WITH ends AS (SELECT seq, max(film_id) AS hi FROM ({assign_chunks_sql("films", "film_id")}) GROUP BY seq)
SELECT coalesce(seq, (SELECT max(seq) FROM ends)) AS seq,
       count(*) FILTER (status <> 'extra') AS live_rows,
       count(*) FILTER (status <> 'missing') AS backup_rows,
       count(*) FILTER (status = 'missing') AS n_missing,
       count(*) FILTER (status = 'extra') AS n_extra,
       count(*) FILTER (status = 'changed') AS n_changed,
       n_missing + n_extra + n_changed = 0 AS matches
FROM ({_backup_diff_sql("shop.films", "films")}) ASOF LEFT JOIN ends ON id <= hi
WHERE EXISTS (FROM films)
GROUP BY 1
"""

DIFF_BACKUPS = f"""
WITH latest AS (FROM ({LATEST_TUPLES}) WHERE table_name IN ('shop.renters', 'shop.films'))
SELECT table_name, id,
       CASE WHEN o.folder IS NULL THEN 'added' WHEN n.folder IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.tuple_text AS old_tuple, n.tuple_text AS new_tuple
FROM (FROM latest WHERE folder = '2024-09-30') o
FULL JOIN (FROM latest WHERE folder = '2024-11-30') n USING (table_name, id)
WHERE o.tuple_text IS DISTINCT FROM n.tuple_text
"""

REWRITE_BACKUP = f"""
SELECT folder, table_name, seq, count(*) AS n_rows, min(id) AS min_key, max(id) AS max_key,
       sum({crc32_sql("tuple_text")})::BIGINT AS checksum
FROM ({assign_chunks_sql(f"({LATEST_TUPLES})", "id", 5000, per="folder, table_name")})
GROUP BY folder, table_name, seq
"""
