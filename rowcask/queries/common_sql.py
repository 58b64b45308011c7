"""DuckDB SQL fragments shared by the reference queries.

These are independent of the library's logic, so a library bug cannot also affect the expected
results and go undetected.
"""

from collections.abc import Iterable

# Logical column types per table: int, decimal, boolean, string, bytes, list, clock (timestamp
# without time zone) and instant (timestamp with time zone).
_COLUMNS = {
    "payments": "payment_id:int customer_id:int staff_id:int rental_id:int amount:decimal "
    "payment_date:clock last_update:instant",
    "rentals": "rental_id:int rental_date:clock inventory_id:int customer_id:int return_date:clock "
    "staff_id:int last_update:instant",
    "inventory": "inventory_id:int film_id:int store_id:int last_update:instant",
    "film_actors": "actor_id:int film_id:int last_update:instant",
    "actors": "actor_id:int first_name:string last_name:string last_update:instant",
    "renters": "customer_id:int store_id:int first_name:string last_name:string email:string "
    "address_id:int active:boolean create_date:clock last_update:instant",
    "films": "film_id:int title:string description:string release_year:int language_id:int "
    "original_language_id:int rental_duration:int rental_rate:decimal length:int "
    "replacement_cost:decimal rating:string special_features:string last_update:instant "
    "categories:list",
    "film_text": "film_id:int title:string description:string",
    "addresses": "address_id:int address:string address2:string district:string city:string "
    "country:string postal_code:string phone:string location:bytes last_update:instant",
    "staff": "staff_id:int first_name:string last_name:string address_id:int picture:bytes "
    "email:string store_id:int active:boolean username:string store_address_id:int "
    "last_update:instant",
    "film_changes": "log_file:string log_pos:int changed_at:instant op:string old_film_id:int "
    "old_title:string old_description:string new_film_id:int new_title:string "
    "new_description:string new_rental_rate:decimal",
}

# Column names and DuckDB types for the archived tables.
_ARCHIVED_COLUMNS = {
    "shop.renters": "customer_id:BIGINT store_id:BIGINT first_name:VARCHAR last_name:VARCHAR "
    "email:VARCHAR address_id:BIGINT active:BOOLEAN create_date:TIMESTAMP last_update:TIMESTAMPTZ",
    "shop.films": "film_id:BIGINT title:VARCHAR description:VARCHAR release_year:INTEGER "
    "language_id:BIGINT original_language_id:BIGINT rental_duration:SMALLINT "
    "rental_rate:DECIMAL(4,2) length:INTEGER replacement_cost:DECIMAL(5,2) rating:VARCHAR "
    "special_features:VARCHAR last_update:TIMESTAMPTZ",
    "shop.payments_2022": "payment_id:BIGINT customer_id:BIGINT staff_id:BIGINT rental_id:BIGINT "
    "amount:DECIMAL(5,2) payment_date:TIMESTAMP last_update:TIMESTAMPTZ",
}


def _parse_column_specs(specs: str) -> list[list[str]]:
    return [spec.split(":") for spec in specs.split()]


def union_sql(queries: Iterable[str]) -> str:
    """Combine queries with ``UNION ALL``."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def literal_sql(value: str, data_type: str) -> str:
    """Build an expression that formats a value as a SQL literal."""
    if data_type == "list":
        value = f"to_json({value})::VARCHAR"
        data_type = "string"
    if data_type == "instant":
        value = f"make_timestamp(epoch_us({value}))"
        data_type = "clock"
    escaped = rf"""regexp_replace({value}, '([''"\\])', '\\\1', 'g')"""
    timestamp_expr = (
        f"replace(strftime({value}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')"
    )
    exprs_by_type = {
        "int": f"{value}::VARCHAR",
        "decimal": f"{value}::VARCHAR",
        "boolean": f"{value}::INT::VARCHAR",
        "bytes": f"'X''' || hex({value}) || ''''",
        "clock": f"'''' || {timestamp_expr} || ''''",
        "string": rf"'''' || replace(replace({escaped}, chr(10), '\n'), chr(13), '\r') || ''''",
    }
    return f"coalesce({exprs_by_type[data_type]}, 'NULL')"


def tuple_sql(table: str) -> str:
    """Build an expression that formats a table row as a SQL tuple."""
    values = ", ".join(
        literal_sql(name, data_type)
        for name, data_type in _parse_column_specs(_COLUMNS[table])
    )
    return f"('(' || concat_ws(',', {values}) || ')')"


def crc32_sql(value: str) -> str:
    """Build an expression that computes a string's CRC-32 bit by bit from the polynomial."""
    bits = (
        f"flatten(list_transform(regexp_extract_all(hex({value}), '..'), "
        "lambda byte: [('0x' || byte)::BIGINT, 0, 0, 0, 0, 0, 0, 0]))"
    )
    reducer = "lambda crc, b: xor(xor(crc, b) >> 1, (xor(crc, b) & 1) * 3988292384)"
    return f"xor(list_reduce({bits}, {reducer}, 4294967295), 4294967295)"


def quote_identifier_sql(name: str) -> str:
    """Build an expression that quotes an identifier with backticks."""
    return f"('`' || replace({name}, '`', '``') || '`')"


def assign_chunks_sql(
    relation: str, key: str, chunk_size: int = 1000, per: str = ""
) -> str:
    """Build a query adding each row's chunk ``seq`` and ``position``, partitioned by ``per``."""
    partition_clause = f"PARTITION BY {per}" if per else ""
    return f"""
    SELECT * EXCLUDE (place),
           CASE WHEN place <= {chunk_size} + 1 THEN 0 ELSE (place - 2) // {chunk_size} END AS seq,
           CASE WHEN place <= {chunk_size} + 1 THEN place - 1 ELSE (place - 2) % {chunk_size} END AS position
    FROM (SELECT *, row_number() OVER ({partition_clause} ORDER BY {key}) AS place FROM {relation})"""


def chunk_plan_sql(table: str, key: str | None) -> str:
    """Build a chunk plan query: ``seq``, ``kind``, ``lo``, ``hi``, ``n_rows`` and min/max keys."""
    if key is None:
        return f"""
        SELECT 1::BIGINT AS seq, 'single' AS kind, NULL::BIGINT AS lo, NULL::BIGINT AS hi,
               count(*) AS n_rows, NULL::BIGINT AS min_key, NULL::BIGINT AS max_key
        FROM {table} HAVING count(*) > 0"""
    return f"""
    SELECT seq, CASE WHEN n_rows = 1000 + (seq = 0)::INT THEN 'range' ELSE 'last' END AS kind,
           coalesce(lag(max_key) OVER (ORDER BY seq) + 1, least(0, min_key)) AS lo,
           CASE WHEN kind = 'range' THEN max_key END AS hi, n_rows, min_key, max_key
    FROM (SELECT seq, count(*) AS n_rows,
                 min({key})::BIGINT AS min_key, max({key})::BIGINT AS max_key
          FROM ({assign_chunks_sql(table, key)}) GROUP BY seq)"""


def unquote_sql(token: str) -> str:
    """Build an expression that unquotes a string literal and decodes its escape sequences."""
    segments = rf"regexp_extract_all({token}[2:-2], '(?s)\\.|[^\\]+')"
    unescape = r"""lambda p: CASE WHEN p = '\n' THEN chr(10) WHEN p = '\r' THEN chr(13)
                             WHEN p[1] = '\' THEN p[2:] ELSE p END"""
    return f"coalesce(array_to_string(list_transform({segments}, {unescape}), ''), '')"


def _cast_token_sql(token: str, sql_type: str) -> str:
    if sql_type == "VARCHAR":
        return f"CASE WHEN {token}[1] = '''' THEN {unquote_sql(token)} END"
    timestamp_pattern = (
        "''[1-9][0-9]{3}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]''"
    )
    pattern, unquoted = {
        "BOOLEAN": ("[01]", token),
        "DECIMAL": (r"''-?[0-9]+\.[0-9]{2}''", f"{token}[2:-2]"),
        "TIMESTAMP": (timestamp_pattern, f"{token}[2:-2]"),
        "TIMESTAMPTZ": (timestamp_pattern, f"{token}[2:-2] || '+00'"),
    }.get(sql_type.partition("(")[0], ("-?[0-9]+", token))
    matches_pattern = f"regexp_full_match({token}, '{pattern}')"
    return f"CASE WHEN {matches_pattern} THEN try_cast({unquoted} AS {sql_type}) END"


def typed_columns_sql(table: str) -> str:
    """Build a select list that casts ``tokens`` to the typed columns of an archived table."""
    columns = enumerate(_parse_column_specs(_ARCHIVED_COLUMNS[table]), start=1)
    return ", ".join(
        f"{_cast_token_sql(f'tokens[{i}]', sql_type)} AS {name}"
        for i, (name, sql_type) in columns
    )


def get_column_names(table: str) -> list[str]:
    """Return the column names of a live or archived table."""
    return [
        name for name, _ in _parse_column_specs((_COLUMNS | _ARCHIVED_COLUMNS)[table])
    ]


def _type_checks_sql(table: str) -> str:
    columns = enumerate(_parse_column_specs(_ARCHIVED_COLUMNS[table]), start=1)
    checks = (
        f"tokens[{i}] = 'NULL' OR {_cast_token_sql(f'tokens[{i}]', sql_type)} IS NOT NULL"
        for i, (_, sql_type) in columns
    )
    return f"WHEN '{table}' THEN [{', '.join(checks)}]"


_VALUE_PATTERN = r"(?:NULL|-?[0-9]+|''(?:[^''\\]|\\.)*'')"

DATA_LINES = rf"""
SELECT DISTINCT *, regexp_extract(file_name, '(?s)^(.*)-thread[0-9]+\.sql$', 1) AS table_name,
       line[1] = '(' AS is_tuple,
       CASE WHEN regexp_full_match(line, '(?s)\({_VALUE_PATTERN}(,{_VALUE_PATTERN})*\)[,;]')
            THEN regexp_extract_all(line, '(?s){_VALUE_PATTERN}') END AS tokens
FROM backup_lines
WHERE regexp_full_match(file_name, '(?s).*-thread[0-9]+\.sql')
"""

CHECKED_TUPLES = f"""
SELECT *, CASE WHEN tokens IS NULL THEN 'syntax'
               WHEN fits IS NULL THEN NULL
               WHEN len(tokens) <> len(fits) THEN 'arity'
               WHEN tokens[1] = 'NULL' THEN 'null_key'
               WHEN list_contains(fits, false) THEN 'type' END AS reason
FROM (SELECT *, CASE table_name {" ".join(map(_type_checks_sql, _ARCHIVED_COLUMNS))} END AS fits
      FROM ({DATA_LINES}) WHERE is_tuple)
"""

VALID_TUPLES = f"""
SELECT folder, file_name, line_no, table_name, tokens,
       try_cast(tokens[1] AS BIGINT) AS id, line[:-2] AS tuple_text
FROM ({CHECKED_TUPLES})
WHERE reason IS NULL AND fits IS NOT NULL
"""

LATEST_TUPLES = f"""
SELECT * FROM ({VALID_TUPLES})
QUALIFY row_number() OVER (PARTITION BY folder, table_name, id
                           ORDER BY file_name DESC, line_no DESC) = 1
"""

_HEADER_PATTERN = "^-- Chunk ([0-9]{1,18}) - from (-?[0-9]{1,18}) to (-?[0-9]{1,18})$"

RANGE_HEADERS = f"""
SELECT folder, file_name, line_no, table_name,
       try_cast(regexp_extract(line, '{_HEADER_PATTERN}', 1) AS BIGINT) AS seq,
       try_cast(regexp_extract(line, '{_HEADER_PATTERN}', 2) AS BIGINT) AS lo,
       nullif(try_cast(regexp_extract(line, '{_HEADER_PATTERN}', 3) AS BIGINT), 0) AS hi
FROM ({DATA_LINES})
WHERE regexp_matches(line, '{_HEADER_PATTERN}')
"""

STORED_RANGES = f"""
SELECT folder, table_name, seq, count(*) OVER chunk AS n_headers, lo, hi
FROM ({RANGE_HEADERS})
WINDOW chunk AS (PARTITION BY folder, table_name, seq)
QUALIFY row_number() OVER (chunk ORDER BY file_name DESC, line_no DESC) = 1
"""

_COLUMN_LINE_PATTERN = "^  `((?:[^`]|``)+)` ([A-Za-z]+)"

DEFINITION_LINES = f"""
SELECT DISTINCT folder, file_name[:-16] AS table_name, line_no,
       replace(nullif(regexp_extract(line, '{_COLUMN_LINE_PATTERN}', 1), ''), '``', '`') AS column_name,
       regexp_extract(line, '{_COLUMN_LINE_PATTERN}', 2) AS data_type
FROM backup_lines
WHERE ends_with(file_name, '-definition.sql')
"""

FILM_UPSERTS_AND_DELETES = """
SELECT old_film_id AS film_id, true AS deleted, NULL AS title, NULL AS description,
       NULL AS rental_rate, *
FROM film_changes WHERE op IN ('delete', 'update') AND old_film_id IS NOT NULL
UNION ALL
SELECT new_film_id, false, new_title, new_description, new_rental_rate, *
FROM film_changes WHERE op IN ('insert', 'update') AND new_film_id IS NOT NULL
"""


def archived_rows_sql(folder: str, table: str) -> str:
    """Build a query for a table's typed rows in one backup, deduplicated by key."""
    return f"""
    SELECT {typed_columns_sql(table)} FROM ({LATEST_TUPLES})
    WHERE folder = '{folder}' AND table_name = '{table}'"""
