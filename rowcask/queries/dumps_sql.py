"""DuckDB reference queries for the jobs in :mod:`rowcask.queries.dumps`, run on source tables."""

from rowcask.queries.common_sql import (
    assign_chunks_sql,
    crc32_sql,
    chunk_plan_sql,
    tuple_sql,
    union_sql,
)

_SHOP_KEYS = {
    "rentals": "rental_id",
    "payments": "payment_id",
    "inventory": "inventory_id",
    "films": "film_id",
    "film_actors": None,
    "actors": "actor_id",
    "renters": "customer_id",
    "addresses": "address_id",
    "staff": "staff_id",
}

_INTEGER_COLUMNS = {
    "orders": ["o_orderkey", "o_custkey"],
    "lineitem": ["l_orderkey", "l_partkey", "l_suppkey", "l_linenumber"],
    "customer": ["c_custkey", "c_nationkey"],
    "part": ["p_partkey", "p_size"],
    "supplier": ["s_suppkey", "s_nationkey"],
    "nation": ["n_nationkey", "n_regionkey"],
    "region": ["r_regionkey"],
}


def _dry_run_sql(table: str, key: str | None) -> str:
    return f"""
    SELECT '{table}' AS table_name, nullif('{key or ""}', '') AS chunk_key, count(*) AS n_chunks,
           coalesce((SELECT table_rows // 1000 + 1 FROM catalog_tables c
                     WHERE table_schema = 'shop' AND c.table_name = '{table}' AND table_rows > 0),
                    0) AS estimated_chunks,
           '   ' || count(*) || ' -> `shop`.`{table}`' AS summary
    FROM ({chunk_plan_sql(table, key)})"""


def _insert_statements_sql(table: str) -> str:
    key = _SHOP_KEYS[table]
    return f"""
    SELECT '{table}' AS table_name, seq, position // 1000 AS stmt, count(*) AS n_rows,
           min({key}) AS first_key, max({key}) AS last_key,
           md5('INSERT INTO `{table}` VALUES ' || chr(10)
               || string_agg({tuple_sql(table)}, ',' || chr(10) ORDER BY {key}) || ';') AS sql_md5
    FROM ({assign_chunks_sql(table, key, 50000)}) GROUP BY seq, stmt"""


def _chunks_if_key_chosen_sql(table: str, key: str | None) -> str:
    uniqueness_checks = (
        f"WHEN count(DISTINCT {c}) = count(*) THEN '{c}'"
        for c in _INTEGER_COLUMNS[table]
    )
    return f"""
    SELECT '{table}' AS table_name, seq, nullif('{key or ""}', '') AS chunk_key,
           kind, lo, hi, n_rows
    FROM ({chunk_plan_sql(table, key)})
    WHERE (SELECT CASE {" ".join(uniqueness_checks)} ELSE '' END FROM {table}) = '{key or ""}'"""


def _manifest(table: str) -> str:
    key = _SHOP_KEYS[table]
    return f"""
    SELECT '{table}' AS table_name, seq, count(*) AS n_rows, min({key}) AS min_key,
           max({key}) AS max_key, sum(strlen(tuple_text))::BIGINT AS n_bytes,
           sum({crc32_sql("tuple_text")})::BIGINT AS checksum
    FROM (SELECT *, {tuple_sql(table)} AS tuple_text FROM ({assign_chunks_sql(table, key)})) GROUP BY seq"""


def _incremental_rows_sql(table: str) -> str:
    key = _SHOP_KEYS[table]
    changed_rows_sql = (
        f"(FROM {table} WHERE coalesce(last_update >= '2024-11-30 02:00:00+00', true))"
    )
    return f"""
    SELECT '{table}' AS table_name, {key} AS id, seq, last_update FROM ({assign_chunks_sql(changed_rows_sql, key)})"""


DUMP_DATABASE = union_sql(
    f"SELECT '{table}' AS table_name, seq, kind, lo, hi, n_rows FROM ({chunk_plan_sql(table, key)})"
    for table, key in _SHOP_KEYS.items()
)

DUMP_DRY_RUN = union_sql(_dry_run_sql(table, key) for table, key in _SHOP_KEYS.items())

DUMP_TABLES_COMPRESSED = union_sql(map(_insert_statements_sql, ["payments", "rentals"]))

DUMP_KEYLESS_TABLE = f"""
SELECT {tuple_sql("film_changes")} AS tuple_text, count(*) AS copies FROM film_changes GROUP BY ALL
"""

DUMP_FILE_TABLES = union_sql(
    _chunks_if_key_chosen_sql(table, key)
    for table, columns in _INTEGER_COLUMNS.items()
    for key in [*columns, None]
)

DUMP_MANIFEST = union_sql(map(_manifest, ["payments", "rentals", "inventory"]))

DUMP_INCREMENTAL = union_sql(
    map(_incremental_rows_sql, ["payments", "rentals", "renters"])
)

# Expected per-chunk totals for a resumed dump, excluding which run wrote each chunk.
RENTAL_CHUNK_TOTALS = f"""
SELECT seq, count(*) AS n_rows, min(rental_id) AS min_key, max(rental_id) AS max_key,
       sum(rental_id)::DECIMAL(38, 0) AS key_sum
FROM ({assign_chunks_sql("rentals", "rental_id")}) GROUP BY seq
"""

DUMP_WITH_SOURCE_POSITION = """
WITH changes AS (SELECT {'file': log_file, 'pos': log_pos} AS place, changed_at FROM film_changes),
source AS (SELECT min(place) AS start FROM changes WHERE changed_at >= '2025-01-01 00:00:00+00')
SELECT start.file AS log_file, start.pos AS log_pos, (SELECT count(*) FROM films) AS n_rows,
       (SELECT count(DISTINCT place) FROM changes WHERE place >= start) AS changes_to_replay
FROM source
"""

BATCH_BY_PACKET_SIZE = f"""
WITH RECURSIVE sized AS MATERIALIZED (
    SELECT film_id, seq, position, strlen({tuple_sql("film_text")}) + 2 AS size
    FROM ({assign_chunks_sql("films", "film_id")})),
packed AS (
    SELECT film_id, seq, position, 0::BIGINT AS stmt, 31 + size AS used
    FROM sized WHERE position = 0
    UNION ALL
    SELECT s.film_id, s.seq, s.position, stmt + (used + size > 16384)::INT,
           CASE WHEN used + size > 16384 THEN 31 ELSE used END + size
    FROM packed p JOIN sized s ON s.seq = p.seq AND s.position = p.position + 1)
SELECT seq, stmt, count(*) AS n_rows, min(film_id) AS first_key, max(film_id) AS last_key,
       max(used) AS n_bytes, max(used) > 16384 AS oversized
FROM packed GROUP BY seq, stmt
"""
