"""Table selection for backups."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from rowcask.errors import OptionError
from rowcask.functions.constants import is_one_of
from rowcask.functions.names import quote_name
from rowcask.operators.frames import aggregate, create_small_df

IS_BASE_TABLE = "table_type = 'BASE TABLE'"

# Server query logs and performance counters are dumped only when selected explicitly.
_IS_LOG_TABLE = "(table_schema = 'mysql' AND table_name IN ('slow_log', 'general_log'))"
_IS_PERFORMANCE_SCHEMA_TABLE = "(table_schema = 'performance_schema')"


@dataclass(frozen=True)
class TableSelection:
    """A selection of ``databases`` and individual ``tables``. ``all_databases`` overrides both."""

    databases: tuple[str, ...] = ()
    tables: tuple[tuple[str, str], ...] = ()
    all_databases: bool = False

    @classmethod
    def parse(
        cls, databases: str = "", tables: str = "", all_databases: bool = False
    ) -> Self:
        """Parse comma-separated lists, such as ``shop,ledger`` and ``shop.films,sys.settings``.

        Entries are not trimmed. Each table entry must contain a dot and is split at the first one.
        """
        if all_databases:
            return cls(all_databases=True)
        parsed_tables = []
        for entry in _entries(tables):
            schema, dot, table = entry.partition(".")
            if not dot:
                raise OptionError(
                    f"the table {entry!r} must be written as schema.table"
                )
            parsed_tables.append((schema, table))
        return cls(_entries(databases), tuple(parsed_tables))

    def among(self, available: Sequence[tuple[str, str]]) -> list[tuple[str, str]]:
        """Filter a small list of (schema, table) pairs, raising if a requested table is missing."""
        missing = [".".join(table) for table in self.tables if table not in available]
        if missing and not self.all_databases:
            raise OptionError(f"the source has no table {', '.join(missing)}")
        return [table for table in available if self.covers(*table)]

    def covers(self, schema: str, table: str) -> bool:
        """Return whether the table is selected."""
        return (
            self.all_databases
            or schema in self.databases
            or (schema, table) in self.tables
        )

    def __str__(self) -> str:
        """Return the selection in canonical form, with entries deduplicated and sorted."""
        entries = {f"{quote_name(database)}.*" for database in self.databases}
        entries |= {quote_name(*table) for table in self.tables}
        return "*.*" if self.all_databases else ",".join(sorted(entries))


ALL_TABLES = TableSelection(all_databases=True)


def select_base_tables(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to base tables, excluding views."""
    return catalog.where(IS_BASE_TABLE)


def select_server_tables(catalog: DataFrame) -> DataFrame:
    """Filter the catalog to the tables included in a full server backup."""
    return select_base_tables(catalog).where(
        f"NOT {_IS_PERFORMANCE_SCHEMA_TABLE} AND NOT {_IS_LOG_TABLE}"
    )


def select_tables(catalog: DataFrame, selection: TableSelection) -> DataFrame:
    """Resolve a selection into one row per table.

    Returns:
        A DataFrame with ``table_schema``, ``table_name``, ``by_database`` and ``by_name`` (how the
        table was selected), and ``in_catalog``, which is false if a requested table is not a base
        table in the catalog.
    """
    key_cols = ["table_schema", "table_name"]
    if selection.all_databases:
        return select_server_tables(catalog).selectExpr(
            *key_cols, "true AS by_database", "false AS by_name", "true AS in_catalog"
        )
    database_filter = (
        f"{is_one_of('table_schema', selection.databases)} AND NOT {_IS_LOG_TABLE}"
    )
    name_filter = is_one_of("table_name", (table for _, table in selection.tables))
    candidates_df = (
        select_base_tables(catalog)
        .where(f"{database_filter} OR {name_filter}")
        .selectExpr(*key_cols, f"{database_filter} AS by_database", "false AS by_name")
    )
    entries = [
        {"table_schema": schema, "table_name": table}
        for schema, table in selection.tables
    ]
    requested_df = create_small_df(
        catalog.sparkSession, entries, "table_schema string, table_name string"
    )
    return aggregate(
        candidates_df.union(requested_df.selectExpr(*key_cols, "false", "true")),
        key_cols,
        "any(by_database) AS by_database",
        "any(by_name) AS by_name",
        "any(NOT by_name) AS in_catalog",
    ).where("by_database OR by_name")


def _entries(comma_separated: str) -> tuple[str, ...]:
    return tuple(dict.fromkeys(comma_separated.split(","))) if comma_separated else ()
