"""Restore tables from archived backups, quarantining lines that cannot be loaded."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowcask.archive.lines import (
    IS_TUPLE_LINE,
    LINE_SORT_COLUMNS,
    select_data_lines,
    select_definition_lines,
    collect_small_files,
)
from rowcask.archive.tuples import Archive
from rowcask.dump.reader import parse_typed_rows
from rowcask.errors import IncompleteDumpError
from rowcask.functions import ddl
from rowcask.functions.dump_format import DEFINITION_SUFFIX
from rowcask.functions.parsing import parse_untyped_value
from rowcask.operators.frames import aggregate, with_column_evaluated_once
from rowcask.operators.keyed import latest_per_key, lookup_join
from rowcask.parallel import parallel_map
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import materialize

_BACKUP_POSITION = "place_in_backup"


class RestoredTable(NamedTuple):
    """A table's restored rows and quarantined tuple lines."""

    rows: DataFrame
    quarantine: DataFrame


class RestoredBackup(NamedTuple):
    """All tables in a backup, stored as a single long-format table of values.

    Attributes:
        definitions: One row per ``table_name``, with ``columns`` (``column_name``, ``data_type``).
        values: One row per value: ``table_name``; ``file_name`` and ``line_no``, which identify
            the source row; ``position``; ``column_name``; and ``value`` as a string.
        quarantine: Rejected tuple lines, with the ``reason``: ``syntax``,
            ``no_definition`` or ``arity``.
    """

    definitions: DataFrame
    values: DataFrame
    quarantine: DataFrame

    def column_summary(self) -> DataFrame:
        """Return ``n_rows``, ``n_nulls`` and ``max_bytes`` (longest value) per defined column."""
        columns_df = self.definitions.selectExpr(
            "table_name", "posexplode(columns)"
        ).selectExpr("table_name", "pos + 1 AS position", "col.*")
        stats_df = aggregate(
            self.values,
            ["table_name", "position"],
            "count(*) AS n_rows",
            "count_if(value IS NULL) AS n_nulls",
            "bigint(max(octet_length(value))) AS max_bytes",
        )
        return columns_df.join(stats_df, ["table_name", "position"], "left").fillna(
            0, ["n_rows", "n_nulls"]
        )


def restore_table(
    archive: Archive, folder: str, table: str, target: str
) -> RestoredTable:
    """Restore a table with a known schema to ``target/rows`` and ``target/quarantine``.

    Deduplicates by key, keeping the last valid line. A rerun overwrites both stored tables.
    """
    backup = archive.backup(folder).checked_once([table])
    restored_df = parse_typed_rows(backup.latest_tuples([table]), backup.tables[table])
    return RestoredTable(
        *store_tables(target, rows=restored_df, quarantine=backup.rejected_lines())
    )


def restore_defined_table(
    archive: Archive, folder: str, table: str, target: str
) -> RestoredTable:
    """Restore any table like :func:`restore_table`, using the schema and key from its DDL file.

    The primary key may consist of any columns. Tables without one are not deduplicated.
    """
    ddl_file = table + DEFINITION_SUFFIX
    ddl_text = collect_small_files(archive.backup(folder).lines, [ddl_file]).get(
        (folder, ddl_file), ""
    )
    schema = ddl.parse_ddl_columns(ddl_text)
    primary_key = ddl.parse_primary_key(ddl_text)
    if not schema:
        raise IncompleteDumpError(f"the backup {folder} has no definition of {table}")
    backup = replace(archive.backup(folder), tables={table: schema}).checked_once(
        [table]
    )
    position_expr = f"struct({', '.join(LINE_SORT_COLUMNS)}) AS {_BACKUP_POSITION}"
    parsed_df = parse_typed_rows(backup.valid_tuples(), schema, position_expr)
    restored_df = latest_per_key(
        parsed_df, primary_key or [_BACKUP_POSITION], [_BACKUP_POSITION]
    ).drop(_BACKUP_POSITION)
    return RestoredTable(
        *store_tables(target, rows=restored_df, quarantine=backup.rejected_lines())
    )


def restore_all_tables(archive: Archive, folder: str, target: str) -> RestoredBackup:
    """Restore every table in a backup using its DDL file, writing the results under ``target``.

    A backup may contain many small tables, so they are processed in a single DataFrame to keep
    the number of Spark jobs constant. Types are not validated and duplicate keys are retained.
    """
    backup = archive.backup(folder)
    (definitions,) = store_tables(target, definitions=_parse_column_definitions(backup))

    raw_lines = select_data_lines(backup.lines.where(IS_TUPLE_LINE))
    joined_df = lookup_join(
        raw_lines.distinct(),
        definitions,
        on=["table_name"],
        spread_by=LINE_SORT_COLUMNS,
        how="left",
        keys_like=raw_lines,
    )
    reason_expr = """CASE WHEN tokens IS NULL THEN 'syntax'
                     WHEN columns IS NULL THEN 'no_definition'
                     WHEN size(tokens) <> size(columns) THEN 'arity' END AS reason"""
    validated_df = with_column_evaluated_once(
        joined_df, "tokens", backup.grammar.tokens("line")
    ).selectExpr("*", reason_expr)
    validated_df = materialize(
        validated_df.withColumn("line", expr("IF(reason IS NULL, NULL, line)"))
    )

    values_df = _explode_column_values(validated_df.where("reason IS NULL"))
    rejected_df = validated_df.where("reason IS NOT NULL").drop("columns", "tokens")
    return RestoredBackup(
        definitions, *store_tables(target, values=values_df, quarantine=rejected_df)
    )


def _explode_column_values(lines: DataFrame) -> DataFrame:
    id_cols = ["table_name", *LINE_SORT_COLUMNS]
    return lines.selectExpr(
        *id_cols, "columns", "posexplode(tokens) AS (place, token)"
    ).selectExpr(
        *id_cols,
        "place + 1 AS position",
        "columns[place].column_name AS column_name",
        f"{parse_untyped_value('token')} AS value",
    )


def store_tables(target: str, **tables: DataFrame) -> list[DataFrame]:
    """Overwrite each named table under ``target`` and return the stored DataFrames."""
    spark = next(iter(tables.values())).sparkSession
    return parallel_map(
        spark,
        lambda name: StoredTable(spark, f"{target}/{name}").replace(tables[name]),
        tables,
    )


def _parse_column_definitions(backup: Archive) -> DataFrame:
    fields = f"{ddl.column_name('line')} AS column_name, {ddl.column_type('line')} AS data_type"
    return aggregate(
        select_definition_lines(backup.lines).where(ddl.is_column_line("line")),
        ["table_name"],
        f"sort_array(collect_set(struct(line_no, struct({fields}) AS entry))).entry AS columns",
    )
