"""Read a folder of Parquet tables, each a file or subfolder named ``<table>.parquet``."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from rowcask.catalog.selection import TableSelection
from rowcask.parallel import parallel_map
from rowcask.plans.keys import discover_keys, is_integer
from rowcask.sources.snapshot import (
    TABLES_PER_JOB,
    Snapshot,
    Source,
    TableSnapshot,
    snapshot_tables,
)
from rowcask.storage.folder import Folder, escape_glob

_PARQUET_SUFFIX = ".parquet"


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}{_PARQUET_SUFFIX}"


def read_table(
    spark: SparkSession, folder: str, name: str, merge_columns: bool = False
) -> DataFrame:
    """Read a table from ``folder``. With ``merge_columns``, merge the schemas of all its files."""
    reader = spark.read.option("mergeSchema", "true") if merge_columns else spark.read
    return reader.parquet(escape_glob(table_path(folder, name)))


def read_tables(
    spark: SparkSession, folder: str, names: Sequence[str], merge_columns: bool = False
) -> dict[str, DataFrame]:
    """Read tables from ``folder`` into a dict keyed by name, listing their files in parallel."""
    dfs = parallel_map(
        spark, lambda name: read_table(spark, folder, name, merge_columns), names
    )
    return dict(zip(names, dfs, strict=True))


@dataclass(frozen=True)
class ParquetSource(Source):
    """A source for the Parquet tables in ``folder``, dumped as the database ``schema``.

    ``keys`` maps each table to its chunk key, or to None if it has none. For tables missing
    from ``keys``, the key is inferred from the data.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Mapping[str, str | None] = field(default_factory=dict)

    def snapshot(self, selection: TableSelection) -> Snapshot:
        """Snapshot the current files of the selected tables."""
        entries = Folder(self.spark, self.folder).names()
        available = [
            (self.schema, e.removesuffix(_PARQUET_SUFFIX))
            for e in entries
            if e.endswith(_PARQUET_SUFFIX)
        ]
        roots = {
            table_id: table_path(self.folder, table_id[1])
            for table_id in selection.among(available)
        }
        tables = snapshot_tables(self.spark, roots)
        keys = {
            **self._discover([t for t in tables if t.name not in self.keys]),
            **self.keys,
        }
        return Snapshot([replace(table, key=keys[table.name]) for table in tables])

    def _discover(self, tables: Sequence[TableSnapshot]) -> dict[str, str | None]:
        keys = {}
        for batch in batched(tables, TABLES_PER_JOB):
            keys_df = discover_keys(
                {t.name: t.rows(self.spark) for t in batch}, is_integer
            )
            keys.update(keys_df.select("table_name", "chunk_key").collect())
        return keys
