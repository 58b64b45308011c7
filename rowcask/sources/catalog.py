"""Dump source for Parquet tables described by a server's catalog."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame

from rowcask.catalog.declared_keys import with_chunk_key
from rowcask.catalog.selection import TableSelection, select_tables
from rowcask.functions.names import quote_name
from rowcask.operators.frames import create_small_df
from rowcask.plans.keys import discover_keys
from rowcask.sources.snapshot import (
    TABLES_PER_JOB,
    Snapshot,
    Source,
    TableSnapshot,
    snapshot_tables,
)

_TABLE_KEY = ["table_schema", "table_name"]


@dataclass(frozen=True)
class CatalogSource(Source):
    """A source that reads table names, chunk keys and full DDL from a catalog.

    Attributes:
        catalog: One row per table, with its type, ``column_list`` and ``create_sql``.
        locations: The data path of each (schema, table). Catalog tables without a location or
            without ``create_sql`` cannot be dumped and are skipped.
    """

    catalog: DataFrame
    locations: Mapping[tuple[str, str], str]

    def selected(self, selection: TableSelection) -> DataFrame:
        """Return catalog rows for the selected base tables, with their declared ``chunk_key``."""
        selected_df = select_tables(self.catalog, selection)
        return with_chunk_key(self.catalog).join(selected_df, _TABLE_KEY, "left_semi")

    def snapshot(self, selection: TableSelection) -> Snapshot:
        """Snapshot the selected tables, keeping only declared keys that are valid for the data."""
        spark = self.catalog.sparkSession
        entries = [
            dict(zip(_TABLE_KEY, table_id, strict=True)) for table_id in self.locations
        ]
        available_df = create_small_df(
            spark, entries, "table_schema string, table_name string"
        )
        dumpable_df = (
            self.selected(selection)
            .where("create_sql IS NOT NULL")
            .join(available_df, _TABLE_KEY)
        )
        catalog_rows = sorted(
            dumpable_df.select(*_TABLE_KEY, "chunk_key", "create_sql").collect()
        )

        snapshots = snapshot_tables(
            spark, {row[:2]: self.locations[row[:2]] for row in catalog_rows}
        )
        tables = [
            replace(table, key=row.chunk_key, create_sql=row.create_sql)
            for table, row in zip(snapshots, catalog_rows, strict=True)
        ]
        keys = self._true_keys(
            [table for table in tables if table.key in table.columns.names]
        )
        return Snapshot(
            [replace(table, key=keys.get(table.quoted_name)) for table in tables]
        )

    def _true_keys(self, tables: Sequence[TableSnapshot]) -> dict[str, str | None]:
        spark, keys = self.catalog.sparkSession, {}
        for batch in batched(tables, TABLES_PER_JOB):
            key_dfs = {
                t.quoted_name: t.rows(spark).select(quote_name(t.key)) for t in batch
            }
            keys.update(
                discover_keys(key_dfs).select("table_name", "chunk_key").collect()
            )
        return keys
