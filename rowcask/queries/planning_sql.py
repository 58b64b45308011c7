"""DuckDB reference queries for the exact jobs in :mod:`rowcask.queries.planning`."""

from rowcask.queries.common_sql import assign_chunks_sql, chunk_plan_sql, union_sql

# Integer and temporal columns of each table, in order. A leading @ marks a temporal column.
_KEY_CANDIDATES = {
    "rentals": "rental_id @rental_date inventory_id customer_id @return_date staff_id @last_update",
    "payments": "payment_id customer_id staff_id rental_id @payment_date @last_update",
    "film_actors": "actor_id film_id @last_update",
    "events": "event_id @ts user_id",
    "labels": "doc_id quality toxic",
    "conversations": "conv_id turn",
    "lineitem": "l_orderkey l_partkey l_suppkey l_linenumber @l_shipdate",
    "film_changes": "log_pos @changed_at old_film_id new_film_id",
}


def _chunks_by_value_sql(column: str) -> str:
    return f"""
    WITH present AS (SELECT {column} AS value FROM payments WHERE {column} IS NOT NULL),
    ranked AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS place FROM present),
    borders AS (SELECT DISTINCT value AS hi FROM ranked WHERE place > 0 AND place % 1000 = 0)
    SELECT row_number() OVER (ORDER BY hi NULLS LAST) - 1 AS seq,
           CASE WHEN hi IS NULL THEN 'last' ELSE 'range' END AS kind,
           min(value) AS least_value, hi, count(*) AS n_rows, count(DISTINCT value) AS n_keys
    FROM present ASOF LEFT JOIN borders ON value <= hi
    GROUP BY hi"""


def _select_statements_sql(table: str, key: str | None) -> str:
    return f"""
    SELECT '{table}' AS table_name, seq,
           'SELECT /*!40001 SQL_NO_CACHE */ * FROM `shop`.`{table}`' || CASE kind
               WHEN 'range' THEN ' WHERE {key} BETWEEN ' || lo || ' AND ' || hi || ' ORDER BY {key}'
               WHEN 'last' THEN ' WHERE {key} >= ' || lo || ' ORDER BY {key}'
               ELSE '' END AS select_sql
    FROM ({chunk_plan_sql(table, key)})"""


def _key_profile_sql(table: str, candidate: str) -> str:
    column = candidate.lstrip("@")
    value = f"epoch_us({column})" if candidate.startswith("@") else f"{column}::BIGINT"
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           count(*) - count({column}) AS n_nulls, count(DISTINCT {column}) AS n_distinct,
           min({value}) AS min_value, max({value}) AS max_value, n_distinct = n_rows AS is_key
    FROM {table}"""


def _key_discovery_sql(table: str) -> str:
    columns = _KEY_CANDIDATES[table].replace("@", "").split()
    unique_checks = ", ".join(
        f"CASE WHEN count(DISTINCT {c}) = count(*) THEN '{c}' END" for c in columns
    )
    return f"""
    SELECT '{table}' AS table_name, list_any_value(usable) AS chunk_key,
           CASE WHEN chunk_key IS NULL THEN 'single-chunk' ELSE 'ranges' END AS method,
           n_rows, list_count(usable)::INT AS n_usable
    FROM (SELECT count(*) AS n_rows, [{unique_checks}] AS usable FROM {table})"""


PLAN_CHUNKS = chunk_plan_sql("rentals", "rental_id")

PLAN_CHUNKS_BY_TIME = f"""
SELECT seq, kind, least_value AS min_time, hi, n_rows FROM ({_chunks_by_value_sql("last_update")})
UNION ALL
SELECT -1, 'nulls', NULL, NULL, count(*) FROM payments WHERE last_update IS NULL HAVING count(*) > 0
"""

PLAN_CHUNKS_REPEATED_KEY = f"""
SELECT seq, kind, coalesce(lag(hi) OVER (ORDER BY seq) + 1, least(0, least_value)) AS lo, hi,
       n_rows, n_keys, n_rows > 2000 AS oversized
FROM ({_chunks_by_value_sql("customer_id")})
"""

PLAN_CHUNKS_COMPOSITE_KEY = f"""
SELECT seq, CASE WHEN count(*) = 1000 + (seq = 0)::INT THEN 'range' ELSE 'last' END AS kind,
       arg_min(actor_id, position) AS first_actor_id, arg_min(film_id, position) AS first_film_id,
       arg_max(actor_id, position) AS last_actor_id, arg_max(film_id, position) AS last_film_id,
       count(*) AS n_rows
FROM ({assign_chunks_sql("film_actors", "actor_id, film_id")})
GROUP BY seq
"""

ASSIGN_CHUNKS = f"""
SELECT payment_id, seq, position // 250 AS stmt, position FROM ({assign_chunks_sql("payments", "payment_id")})
"""

CHUNK_SELECT_STATEMENTS = union_sql(
    [
        _select_statements_sql("inventory", "inventory_id"),
        _select_statements_sql("renters", "customer_id"),
        _select_statements_sql("film_actors", None),
    ]
)

READ_CHUNKS = f"""
SELECT * FROM ({assign_chunks_sql("rentals", "rental_id")})
QUALIFY seq IN (0, (max(seq) OVER () + 1) // 2, max(seq) OVER ())
"""

PROFILE_KEYS = union_sql(
    _key_profile_sql(table, candidate)
    for table in ("rentals", "payments", "film_actors")
    for candidate in _KEY_CANDIDATES[table].split()
)

DISCOVER_CHUNK_KEY = union_sql(
    _key_discovery_sql(table)
    for table in (
        "events",
        "labels",
        "conversations",
        "lineitem",
        "film_actors",
        "film_changes",
    )
)
