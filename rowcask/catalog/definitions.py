"""Schema-only backups: the DDL statements that recreate a server's tables."""

import logging
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from rowcask.functions.constants import text
from rowcask.functions.ddl import definition_template
from rowcask.functions.dump_format import DEFINITION_SUFFIX
from rowcask.functions.names import quoted_name
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import observe_metrics

_log = logging.getLogger(__name__)


def render_definitions(
    tables: DataFrame, use_database: bool = True, add_drop_table: bool = False
) -> DataFrame:
    """Render the ``file_name`` and ``content`` of the definition file for each catalog row.

    ``content`` is null for tables with no ``create_sql`` in the catalog.
    """
    field_exprs = {
        "schema": quoted_name("table_schema"),
        "table": quoted_name("table_name"),
        "create_sql": "create_sql",
        None: "''",
    }
    template = Formatter().parse(definition_template(use_database, add_drop_table))
    concat_args = ", ".join(
        f"{text(literal)}, {field_exprs[field]}" for literal, field, _, _ in template
    )
    return tables.selectExpr(
        "table_schema",
        "table_name",
        f"concat(table_schema, '.', table_name, {text(DEFINITION_SUFFIX)}) AS file_name",
        f"concat({concat_args}) AS content",
    )


class SchemaBackup:
    """Table definitions stored as rows of a single table to avoid millions of small files."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def write(
        self, tables: DataFrame, use_database: bool = True, add_drop_table: bool = False
    ) -> None:
        """Write the definitions for the given catalog rows and log a warning if any are missing."""
        definitions, observation = observe_metrics(
            render_definitions(tables, use_database, add_drop_table),
            n_undefined="count_if(content IS NULL)",
        )
        self._table.replace(
            definitions.sortWithinPartitions("table_schema", "table_name")
        )
        if observation.get["n_undefined"]:
            _log.warning(
                "%d selected tables have no CREATE TABLE text",
                observation.get["n_undefined"],
            )

    def definitions(self) -> DataFrame:
        """Return ``table_schema``, ``table_name``, ``file_name`` and ``content`` per definition."""
        return self._table.read().where("content IS NOT NULL")

    def undefined_tables(self) -> DataFrame:
        """Return the selected tables that have no DDL and cannot be recreated from this backup."""
        return (
            self._table.read()
            .where("content IS NULL")
            .select("table_schema", "table_name")
        )

    def definition_of(self, schema: str, table: str) -> str | None:
        """Return the DDL for a table, or None if it is not in the backup."""
        predicate = f"table_schema = {text(schema)} AND table_name = {text(table)}"
        row = self.definitions().where(predicate).first()
        return row.content if row else None
