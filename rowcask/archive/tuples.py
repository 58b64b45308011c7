"""Validate tuple lines and parse the valid ones into typed rows."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from rowcask.archive.lines import (
    IS_TUPLE_LINE,
    LINE_KEY_COLUMNS,
    LINE_SORT_COLUMNS,
    select_data_lines,
    filter_by_folder,
)
from rowcask.dump.reader import parse_typed_rows
from rowcask.functions.constants import is_one_of, text
from rowcask.functions.parsing import (
    FULL,
    Grammar,
    first_token,
    passes_fast_validation,
    trim_bytes,
)
from rowcask.operators.frames import with_column_evaluated_once
from rowcask.operators.keyed import latest_per_key
from rowcask.storage.workspace import materialize


@dataclass(frozen=True)
class Archive:
    """Backup lines and the known schemas of their tables.

    Each tuple line is validated independently, without a shuffle. A valid tuple is kept even if its
    statement is truncated or its key is outside its chunk range, and invalid lines never fail a job.

    Attributes:
        lines: The backup lines, as a batch or streaming DataFrame.
        tables: The columns of each known ``schema.table``. Operations keyed on ``id`` require the
            first column to be the table's integer key and to be declared non-nullable.
        grammar: The literal syntax allowed in the backups.
        checked: The result of :meth:`checked_lines`, if materialized by :meth:`checked_once`.
    """

    lines: DataFrame
    tables: Mapping[str, StructType]
    grammar: Grammar = FULL
    checked: DataFrame | None = None

    def backup(self, *folders: str) -> Self:
        """Return the archive filtered to the given backups."""
        return replace(self, lines=filter_by_folder(self.lines, *folders), checked=None)

    def checked_once(self, tables: Sequence[str]) -> Self:
        """Return an archive of the given known tables with its validation results materialized.

        Use this when a job needs both the valid rows and the rejected lines.
        """
        filtered = replace(
            self, lines=select_data_lines(self.lines, tables).drop("table_name")
        )
        return replace(filtered, checked=materialize(self.checked_lines(tables)))

    def checked_lines(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Validate tuple lines of ``tables`` (default: all), adding ``reason`` and ``bad_position``.

        ``reason`` is null for a valid line. Otherwise it names the first failed check: ``syntax``,
        ``arity`` (wrong number of values), ``null_key`` or ``type``. For ``type``,
        ``bad_position`` is the 1-based position of the first value that is invalid for its column.
        Tables with no known schema are only checked for syntax.
        """
        if self.checked is not None:
            return self.checked.where(is_one_of("table_name", tables or self.tables))
        schemas = {name: self.tables[name] for name in tables or self.tables}
        lines = select_data_lines(self.lines.where(IS_TUPLE_LINE), tables)
        fast_path_expr = _build_case_by_table(
            schemas, lambda schema: passes_fast_validation("line", schema), "false"
        )
        arity = _build_case_by_table(schemas, len, "int(NULL)")
        first_type_mismatch = _build_case_by_table(
            schemas, self._first_unfit, "int(NULL)"
        )
        is_keyed = is_one_of(
            "table_name", (name for name in schemas if not schemas[name][0].nullable)
        )
        error_expr = f"""CASE WHEN is_plain THEN NULL
                        WHEN tokens IS NULL THEN 'syntax'
                        WHEN size(tokens) <> {arity} THEN 'arity'
                        WHEN {is_keyed} AND get(tokens, 0) = 'NULL' THEN 'null_key' END AS flaw"""

        lines = with_column_evaluated_once(lines, "is_plain", fast_path_expr)
        lines = with_column_evaluated_once(
            lines, "tokens", f"IF(is_plain, NULL, {self.grammar.tokens('line')})"
        )
        bad_position = f"IF(is_plain OR flaw IS NOT NULL, NULL, {first_type_mismatch})"
        return with_column_evaluated_once(
            lines.selectExpr("*", error_expr), "bad_position", bad_position
        ).selectExpr(
            *LINE_KEY_COLUMNS,
            "table_name",
            "IF(bad_position IS NULL, flaw, 'type') AS reason",
            "bad_position",
            "line",
        )

    def rejected_lines(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return the distinct invalid tuple lines with their location and rejection reason."""
        return self.checked_lines(tables).where("reason IS NOT NULL").distinct()

    def valid_tuples(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return each valid line's location, ``id`` and ``tuple_text`` (default: all known tables)."""
        valid_lines = self.checked_lines(tables or list(self.tables)).where(
            "reason IS NULL"
        )
        return valid_lines.selectExpr(
            *LINE_KEY_COLUMNS,
            "table_name",
            f"try_cast({first_token('line')} AS bigint) AS id",
            f"{trim_bytes('line', 0, 1)} AS tuple_text",
        )

    def latest_tuples(self, tables: Sequence[str] | None = None) -> DataFrame:
        """Return the last valid ``tuple_text`` per backup, table and ``id``, which a reload keeps."""
        key_columns = ["folder", "table_name", "id"]
        return latest_per_key(
            self.valid_tuples(tables), key_columns, LINE_SORT_COLUMNS
        ).drop(*LINE_SORT_COLUMNS)

    def rows(self, folder: str, table: str) -> DataFrame:
        """Return a table from one backup as typed rows, deduplicated by key."""
        return parse_typed_rows(
            self.backup(folder).latest_tuples([table]), self.tables[table]
        )

    def _first_unfit(self, schema: StructType) -> str:
        type_checks = (
            self.grammar.fits(f"get(tokens, {i})", field.dataType)
            for i, field in enumerate(schema)
        )
        branches = " ".join(
            f"WHEN NOT {check} THEN {position}"
            for position, check in enumerate(type_checks, start=1)
        )
        return f"CASE {branches} END"


def _build_case_by_table(
    schemas: Mapping[str, StructType],
    build_expr: Callable[[StructType], object],
    otherwise: str,
) -> str:
    branches = " ".join(
        f"WHEN {text(name)} THEN {build_expr(schemas[name])}" for name in schemas
    )
    return f"CASE table_name {branches} ELSE {otherwise} END" if branches else otherwise
