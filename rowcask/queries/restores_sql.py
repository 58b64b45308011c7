"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.restores`."""

from rowcask.queries.common_sql import (
    CHECKED_TUPLES,
    DATA_LINES,
    DEFINITION_LINES,
    FILM_UPSERTS_AND_DELETES,
    archived_rows_sql,
    get_column_names,
    literal_sql,
    union_sql,
    unquote_sql,
)

_SHOP_TABLES = "rentals payments inventory films film_actors actors renters addresses staff".split()

# Foreign keys as (child table, child column, parent table).
_FOREIGN_KEYS = [
    ("rentals", "inventory_id", "inventory"),
    ("rentals", "customer_id", "renters"),
    ("rentals", "staff_id", "staff"),
    ("payments", "customer_id", "renters"),
    ("payments", "staff_id", "staff"),
    ("payments", "rental_id", "rentals"),
    ("inventory", "film_id", "films"),
    ("film_actors", "actor_id", "actors"),
    ("film_actors", "film_id", "films"),
    ("renters", "address_id", "addresses"),
    ("staff", "address_id", "addresses"),
    ("staff", "store_address_id", "addresses"),
]


def _orphan_counts_sql(child: str, column: str, parent: str) -> str:
    return f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
           count(*) AS n_rows, count(*) - count(value) AS n_nulls,
           count(*) FILTER (dangles) AS n_orphans,
           count(DISTINCT value) FILTER (dangles) AS n_missing_keys,
           min(value) FILTER (dangles) AS least_missing
    FROM (SELECT c.{column} AS value,
                 c.{column} IS NOT NULL AND NOT EXISTS (
                     FROM {parent} p WHERE p.{get_column_names(parent)[0]} = c.{column}) AS dangles
          FROM {child} c)"""


RESTORE_DATABASE = union_sql(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS position,
               count(*) AS n_rows, count(*) - count({column}) AS n_nulls,
               count(DISTINCT {column}) AS n_distinct, 0::BIGINT AS n_mismatched
        FROM {table}"""
    for table in _SHOP_TABLES
    for position, column in enumerate(get_column_names(table), start=1)
)

ROUNDTRIP_LONG_TEXT = f"""
SELECT *, strlen({literal_sql("text", "string")}) AS literal_bytes FROM documents
"""

ROUNDTRIP_FLOATS_AND_TIMES = """
SELECT * REPLACE (CASE WHEN isfinite(value) THEN value END AS value) FROM events
"""

ROUNDTRIP_LISTS = """
SELECT * REPLACE ([CASE WHEN isfinite(x) THEN x END FOR x IN embedding] AS embedding)
FROM embeddings
"""

RESTORE_RETIRED_TABLE = archived_rows_sql("2024-09-30", "shop.payments_2022")

RESTORE_ESCAPED_TEXT = archived_rows_sql("2024-11-30", "shop.films")

RESTORE_TO_SERVER = archived_rows_sql("2024-09-30", "shop.renters")

RESTORE_BY_DEFINITIONS = f"""
WITH defined AS (
    SELECT table_name, column_name, data_type, count(*) OVER (PARTITION BY table_name) AS arity,
           row_number() OVER (PARTITION BY table_name ORDER BY line_no)::INT AS position
    FROM ({DEFINITION_LINES}) WHERE folder = '2024-11-30' AND column_name IS NOT NULL),
cells AS (
    SELECT d.*, tokens[position] AS token
    FROM defined d
    LEFT JOIN (FROM ({DATA_LINES}) WHERE folder = '2024-11-30') l
      ON l.table_name = d.table_name AND len(tokens) = arity)
SELECT table_name, position, column_name, data_type, count(token) AS n_rows,
       count(*) FILTER (token = 'NULL') AS n_nulls,
       max(strlen(CASE WHEN token[1] = '''' THEN {unquote_sql("token")}
                       ELSE nullif(token, 'NULL') END)) AS max_bytes
FROM cells GROUP BY table_name, position, column_name, data_type
"""

RESTORE_QUARANTINE = f"""
SELECT folder, file_name, line_no, table_name, reason,
       CASE WHEN reason = 'type' THEN list_position(fits, false) END AS bad_position, line
FROM ({CHECKED_TUPLES}) WHERE reason IS NOT NULL
"""

RESTORE_MERGE = f"""
WITH backup AS ({archived_rows_sql("2024-11-30", "shop.renters")})
SELECT b.*, CASE WHEN r.customer_id IS NULL THEN 'inserted'
                 WHEN b IS DISTINCT FROM r THEN 'updated' ELSE 'unchanged' END AS action
FROM backup b LEFT JOIN renters r ON r.customer_id = b.customer_id
UNION ALL
SELECT *, 'kept' FROM renters ANTI JOIN backup USING (customer_id)
"""

RESTORE_WITH_INCREMENT = f"""
WITH backup AS ({archived_rows_sql("2024-11-30", "shop.renters")}),
recent AS (FROM renters WHERE last_update IS NULL OR last_update >= '2024-11-30 02:00:00+00')
SELECT r.*, CASE WHEN b.customer_id IS NULL THEN 'inserted'
                 WHEN b IS DISTINCT FROM r THEN 'updated' ELSE 'unchanged' END AS action
FROM recent r LEFT JOIN backup b ON r.customer_id = b.customer_id
UNION ALL
SELECT *, 'kept' FROM backup ANTI JOIN recent USING (customer_id)
"""

RESTORE_POINT_IN_TIME = f"""
WITH source AS (
    SELECT nullif(regexp_extract(arg_min(line, line_no) FILTER (line LIKE 'Master File:%'),
                                 '^Master File: +([^ ].*)$', 1), '') AS start_file,
           try_cast(regexp_extract(arg_min(line, line_no) FILTER (line LIKE 'Master Position:%'),
                                   '^Master Position: +([0-9]+)$', 1) AS BIGINT) AS start_pos
    FROM backup_lines WHERE folder = '2024-11-30' AND file_name = 'master-data.sql'),
last_effects AS (
    SELECT e.* FROM ({FILM_UPSERTS_AND_DELETES}) e
    JOIN source ON start_pos IS NOT NULL AND start_file IS NOT NULL
               AND (log_file, log_pos) >= (start_file, start_pos)
    WHERE changed_at < '2025-02-01 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY film_id
                               ORDER BY log_file DESC, log_pos DESC, deleted) = 1)
SELECT film_id, title, description, rental_rate, 'backup' AS origin
FROM ({archived_rows_sql("2024-11-30", "shop.films")}) ANTI JOIN last_effects USING (film_id)
UNION ALL
SELECT film_id, title, description, rental_rate, 'log' FROM last_effects WHERE NOT deleted
"""

CASCADE_KEY_CHANGES = """
WITH RECURSIVE steps AS MATERIALIZED (
    SELECT DISTINCT dense_rank() OVER (ORDER BY log_file, log_pos) AS step, op,
           old_film_id AS from_id, new_film_id AS to_id
    FROM film_changes
    WHERE changed_at >= '2025-01-01 00:00:00+00'
      AND (op = 'delete' OR (op = 'update' AND old_film_id <> new_film_id))),
trails AS (
    SELECT DISTINCT film_id AS origin, film_id AS id, 0::BIGINT AS step, 0::BIGINT AS n_moves,
           false AS gone
    FROM inventory
    UNION ALL
    SELECT origin, CASE op WHEN 'update' THEN to_id ELSE id END, s.step,
           n_moves + (op = 'update')::INT, op = 'delete'
    FROM trails t JOIN steps s ON s.from_id = t.id AND s.step > t.step
    WHERE NOT gone
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY s.step) = 1)
SELECT inventory_id, origin AS old_film_id, id AS film_id, n_moves, gone AS film_deleted
FROM inventory
JOIN (FROM trails QUALIFY row_number() OVER (PARTITION BY origin ORDER BY step DESC) = 1)
  ON origin = inventory.film_id
"""

CHECK_FOREIGN_KEYS = union_sql(_orphan_counts_sql(*key) for key in _FOREIGN_KEYS)
