"""Restore each archived table using the types, constraints and primary key in its definition file.

An archive may hold many small tables, so all of them are processed together: each line is joined
to its table's column definitions, which keeps the number of Spark jobs constant.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from rowcask.archive.lines import (
    IS_TUPLE_LINE,
    LINE_KEY_COLUMNS,
    LINE_SORT_COLUMNS,
    select_data_lines,
    select_definition_lines,
)
from rowcask.errors import IncompleteDumpError
from rowcask.functions import ddl
from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.functions.parsing import STRICT, unquote_string, trim_bytes
from rowcask.operators.frames import aggregate, with_column_evaluated_once
from rowcask.operators.keyed import latest_per_key, lookup_join
from rowcask.restore.archived import store_tables
from rowcask.storage.workspace import materialize

_TABLE_KEY = ["folder", "table_name"]

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "mediumint": 24, "int": 32, "bigint": 64}
_NON_TEXT_TYPES = (*_INTEGER_BITS, "decimal", "double", "date", "datetime", "timestamp")
_VALUE_KINDS = ("number", "double", "time", "text")

# Regex for each kind of literal as it appears in a backup.
_LITERAL_PATTERNS = {
    "decimal": STRICT.decimal.replace("SCALE", "2"),
    "date": "'[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}'",
    "time": STRICT.time,
}


class TypedArchive(NamedTuple):
    """The tables of all backups, each identified by ``folder`` and ``table_name``.

    Attributes:
        definitions: The valid table definitions: ``columns``, ``column_lines`` and ``primary_key``.
        rows: The ``file_name``, ``line_no`` and ``cells`` (one per column) of each retained line. A
            cell has ``number_value``, ``double_value``, ``time_value`` and ``text_value``, of which
            at most one is non-null.
        quarantine: The rejected tuple lines, with the ``reason``: ``no_definition``,
            ``syntax``, ``arity``, ``null`` or ``type``.
        undefined: The tables that have ``n_lines`` of data but no valid definition.
    """

    definitions: DataFrame
    rows: DataFrame
    quarantine: DataFrame
    undefined: DataFrame

    def values(self) -> DataFrame:
        """Explode ``rows`` into one row per cell, with its 1-based ``position`` and ``column_name``."""
        cells = self.rows.selectExpr(
            *_TABLE_KEY, *LINE_SORT_COLUMNS, "posexplode(cells) AS (place, cell)"
        )
        return cells.selectExpr(
            *_TABLE_KEY, *LINE_SORT_COLUMNS, "place + 1 AS position", "cell.*"
        )

    def table(self, folder: str, name: str) -> DataFrame:
        """Return one table with the column names and types from its definition."""
        table_filter = f"folder = {text(folder)} AND table_name = {text(name)}"
        definition = self.definitions.where(table_filter).first()
        if definition is None:
            raise IncompleteDumpError(
                f"the backup {folder} has no readable definition of {name}"
            )
        columns = ddl.parse_ddl_columns("\n".join(definition.column_lines))
        return self.rows.where(table_filter).selectExpr(
            *(
                f"{_cast_cell(f'cells[{index}]', column.dataType)} AS {quote_name(column.name)}"
                for index, column in enumerate(columns)
            )
        )


def restore_typed(lines: DataFrame, target: str) -> TypedArchive:
    """Restore backup lines into the four stored tables of a :class:`TypedArchive` at ``target``.

    Valid lines are deduplicated by primary key, keeping the last one. A table without a primary key
    keeps all its lines. Duplicate deliveries of the same line count once.
    """
    (definitions,) = store_tables(target, definitions=_parse_table_definitions(lines))
    tuples = select_data_lines(lines.where(IS_TUPLE_LINE))
    validated = materialize(
        _validate_lines(
            lookup_join(
                tuples,
                definitions.drop("column_lines"),
                _TABLE_KEY,
                LINE_SORT_COLUMNS,
                "left",
            )
        )
    )
    accepted = validated.where("reason IS NULL").drop("reason", "line")
    rows = latest_per_key(accepted, [*_TABLE_KEY, "key"], LINE_SORT_COLUMNS).drop("key")
    rejected = validated.where("reason IS NOT NULL").drop("cells", "key").distinct()
    rows, quarantine = store_tables(target, rows=rows, quarantine=rejected)
    unmatched_lines = quarantine.where("reason = 'no_definition'")
    undefined = aggregate(unmatched_lines, _TABLE_KEY, "count(*) AS n_lines")
    return TypedArchive(
        definitions, rows, quarantine, *store_tables(target, undefined=undefined)
    )


def _parse_table_definitions(lines: DataFrame) -> DataFrame:
    is_column = ddl.is_column_line("line")
    is_key = ddl.is_primary_key_line("line")
    sorted_column_lines = (
        f"sort_array(collect_set(struct(line_no, line)) FILTER (WHERE {is_column}))"
    )
    definitions = aggregate(
        select_definition_lines(lines),
        _TABLE_KEY,
        f"{sorted_column_lines}.line AS column_lines",
        f"coalesce(min_by(line, line_no) FILTER (WHERE {is_key}), '') AS key_line",
    ).selectExpr(
        *_TABLE_KEY,
        "column_lines",
        f"transform(column_lines, line -> {ddl.parse_column_spec('line')}) AS columns",
        f"{ddl.parse_key_columns('key_line')} AS primary_key",
    )
    key_columns_exist = "size(array_except(primary_key, columns.name)) = 0"
    return definitions.where(f"size(columns) > 0 AND {key_columns_exist}")


def _validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``cells`` and ``key``; invalid ones get a ``reason`` and keep their ``line``."""
    lines = with_column_evaluated_once(lines, "tokens", STRICT.tokens("line"))
    lines = with_column_evaluated_once(
        lines,
        "cells",
        f"zip_with(tokens, columns, (token, it) -> {_parse_cell_expr()})",
    )
    is_empty = " AND ".join(f"cell.{kind}_value IS NULL" for kind in _VALUE_KINDS)
    reason_expr = f"""CASE
        WHEN columns IS NULL THEN 'no_definition'
        WHEN tokens IS NULL THEN 'syntax'
        WHEN size(tokens) <> size(columns) THEN 'arity'
        WHEN array_max(zip_with(tokens, columns, (token, it) -> token = 'NULL' AND it.not_null))
            THEN 'null'
        WHEN array_max(zip_with(tokens, cells, (token, cell) -> token <> 'NULL' AND {is_empty}))
            THEN 'type' END AS reason"""
    key_expr = f"""struct(
        filter(cells, cell -> array_contains(primary_key, cell.column_name)) AS cells,
        IF(size(primary_key) = 0, struct({", ".join(LINE_SORT_COLUMNS)}), NULL) AS place) AS key"""
    return lines.selectExpr("*", reason_expr).selectExpr(
        *LINE_KEY_COLUMNS,
        "table_name",
        "reason",
        "cells",
        key_expr,
        "nvl2(reason, line, NULL) AS line",
    )


def _parse_cell_expr() -> str:
    """Build SQL that parses ``token`` for column ``it``. All value fields are null if it is invalid."""
    unquoted = trim_bytes("token", 1, 1)

    def matches_literal(kind: str) -> str:
        return f"token RLIKE {text(rf'\A(?:{_LITERAL_PATTERNS[kind]})\z')}"

    int_value = "try_cast(token AS decimal(38, 2))"
    int_cases = " ".join(
        f"WHEN it.type = '{name}' THEN IF({int_value} BETWEEN IF(it.unsigned, 0, {-(2 ** (bits - 1))}) "
        f"AND IF(it.unsigned, {2**bits - 1}, {2 ** (bits - 1) - 1}), {int_value}, NULL)"
        for name, bits in _INTEGER_BITS.items()
    )
    decimal_value = f"try_cast({unquoted} AS decimal(38, 2))"
    integer_digits = f"length(trim(LEADING '-0' FROM {unquoted})) - 3"
    in_range = (
        f"{integer_digits} <= coalesce(get(it.sizes, 0), 10) - coalesce(get(it.sizes, 1), 0) "
        f"AND NOT (it.unsigned AND {decimal_value} < 0)"
    )
    is_time = (
        f"it.type = 'date' AND {matches_literal('date')} "
        f"OR it.type IN ('datetime', 'timestamp') AND {matches_literal('time')}"
    )
    non_text_types = ", ".join(map(text, _NON_TEXT_TYPES))
    return f"""struct(
        it.name AS column_name,
        CASE {int_cases}
             WHEN it.type = 'decimal' AND {matches_literal("decimal")} AND {in_range} THEN {decimal_value}
        END AS number_value,
        IF(it.type = 'double', try_cast(token AS double), NULL) AS double_value,
        IF({is_time}, try_cast({unquoted} AS timestamp_ntz), NULL) AS time_value,
        IF(it.type NOT IN ({non_text_types}) AND startswith(token, '\\''), {unquote_string("token")}, NULL)
            AS text_value)"""


def _cast_cell(cell: str, data_type: DataType) -> str:
    match data_type:
        case DoubleType():
            value = f"{cell}.double_value"
        case IntegralType() | DecimalType():
            value = f"coalesce({cell}.number_value, try_cast({cell}.text_value AS decimal(38, 2)))"
        case TimestampType():
            value = f"concat({cell}.time_value, 'Z')"
        case DateType() | TimestampNTZType():
            value = f"{cell}.time_value"
        case _:
            value = f"{cell}.text_value"
    return f"CAST({value} AS {data_type.simpleString()})"
