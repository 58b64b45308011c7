"""Point-in-time snapshots of the tables to dump.

A snapshot lists every data file of its tables. Planning, writing, task retries and resumed
dumps all read exactly those files, so every step sees the same rows even if new data arrives
in the meantime.
"""

from abc import ABC, abstractmethod
from bisect import bisect_left
from collections.abc import Hashable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any, NamedTuple, Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowcask.catalog.selection import TableSelection
from rowcask.errors import IntegrityError
from rowcask.functions.ddl import create_table_sql
from rowcask.functions.dump_format import file_stem
from rowcask.functions.names import quote_name
from rowcask.parallel import parallel_map
from rowcask.sources.footers import read_schema_fingerprint
from rowcask.storage.folder import Folder, escape_glob
from rowcask.storage.workspace import WorkingCopy

# With more tables than this, query planning would dominate a job's runtime.
TABLES_PER_JOB = 64

# Up to this many files per table, comparing footers directly is cheaper than running a Spark job.
_SMALL_TABLE_MAX_FILES = 8

_TEXT_COLUMNS = "id bigint, tuple_text string"


class SourceFile(NamedTuple):
    """A file's metadata at snapshot time."""

    path: str
    n_bytes: int
    modified_millis: int


def list_files(spark: SparkSession, paths: Sequence[str]) -> tuple[SourceFile, ...]:
    """List the data files at or under ``paths`` in sorted order, without reading their contents."""
    if not paths:
        return ()
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load([escape_glob(path) for path in paths])
    file_rows = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime)"
    ).collect()
    return tuple(sorted({SourceFile(*row) for row in file_rows}))


def filter_files_under(
    files: Sequence[SourceFile], root: str
) -> tuple[SourceFile, ...]:
    """Return the files at or under the absolute path ``root``. ``files`` must be sorted."""

    def slice_by_path(start: str, stop: str) -> tuple[SourceFile, ...]:
        return tuple(files[bisect_left(files, (start,)) : bisect_left(files, (stop,))])

    # "0" sorts immediately after "/", so it serves as the exclusive upper bound.
    return slice_by_path(root, root + "\0") or slice_by_path(root + "/", root + "0")


@dataclass(frozen=True)
class TableSnapshot:
    """A snapshot of a single table.

    Attributes:
        schema: The table's database name in the dump.
        name: The table's name in the dump.
        columns: The columns to dump, which may be a subset of those in the files.
        files: The table's Parquet data files.
        base_path: The root folder for partition discovery, if any.
        key: A unique, non-null integer or temporal column, or None.
        condition: An optional Spark SQL predicate that filters the rows to dump.
        create_sql: The original ``CREATE TABLE`` statement; derived from ``columns`` if None.
        is_text: Whether the rows are already serialized as SQL. If so, instead of ``columns`` the
            files contain ``id`` (the key) and ``tuple_text``, which is written verbatim.
        label: A file name prefix that distinguishes multiple versions of the table in one dump.
    """

    schema: str
    name: str
    columns: StructType
    files: tuple[SourceFile, ...]
    base_path: str | None = None
    key: str | None = None
    condition: str | None = None
    create_sql: str | None = None
    is_text: bool = False
    label: str = ""

    @classmethod
    def of_parquet(
        cls,
        spark: SparkSession,
        schema: str,
        name: str,
        root: str,
        listing: Sequence[SourceFile] | None = None,
        **more: Any,
    ) -> Self:
        """Snapshot the Parquet table at ``root``; ``more`` sets additional attributes.

        Unless ``columns`` is given, the schemas of all files are merged by column name.
        Pass ``listing`` to reuse a :func:`list_files` result that covers ``root``.

        Raises:
            IntegrityError: Two files have conflicting types for the same column.
        """
        base_path = Folder(spark, root).absolute_path()
        files = (
            list_files(spark, [root])
            if listing is None
            else filter_files_under(listing, base_path)
        )
        if any(file.path == base_path for file in files):
            base_path = None
        attributes = {"columns": StructType(), **more}
        table = cls(
            schema=schema, name=name, files=files, base_path=base_path, **attributes
        )
        return (
            table
            if "columns" in more
            else replace(table, columns=_read_merged_schema(spark, table))
        )

    @classmethod
    def from_json(cls, document: Mapping[str, Any]) -> Self:
        """Deserialize a document produced by :meth:`to_json`."""
        columns = StructType.fromJson(document["columns"])
        files = tuple(SourceFile(*entry) for entry in document["files"])
        return cls(**{**document, "columns": columns, "files": files})

    def to_json(self) -> dict[str, Any]:
        """Return the snapshot as a JSON-serializable dict."""
        return {**vars(self), "columns": self.columns.jsonValue()}

    @property
    def quoted_name(self) -> str:
        """The quoted, qualified table name used in SQL and in messages."""
        return quote_name(self.schema, self.name)

    @property
    def stem(self) -> str:
        """The file name prefix of the table's dump files."""
        return self.label + file_stem(self.schema, self.name)

    @property
    def n_bytes(self) -> int:
        """The total size of the source files in bytes."""
        return sum(file.n_bytes for file in self.files)

    def definition(self) -> str:
        """Return the table's ``CREATE TABLE`` statement."""
        if self.create_sql is None:
            return create_table_sql(self.name, self.columns, self.key)
        return self.create_sql

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read the table's rows as of the snapshot."""
        reader = spark.read.schema(_TEXT_COLUMNS if self.is_text else self.columns)
        if self.base_path:
            reader = reader.option("basePath", self.base_path)
        df = reader.parquet(*(escape_glob(file.path) for file in self.files))
        if self.condition:
            df = df.where(self.condition)
        if self.is_text:
            df = df.selectExpr(f"id AS {quote_name(self.key)}", "tuple_text")
        return df

    def check_unchanged(self, spark: SparkSession) -> None:
        """Raise :class:`IntegrityError` if any source file has been removed or rewritten."""
        try:
            current_files = list_files(spark, [file.path for file in self.files])
        except AnalysisException as error:
            raise IntegrityError(
                f"a source file of {self.quoted_name} is gone"
            ) from error
        if current_files != self.files:
            raise IntegrityError(
                f"a source file of {self.quoted_name} has been rewritten"
            )


def snapshot_tables(
    spark: SparkSession, roots: Mapping[tuple[str, str], str]
) -> list[TableSnapshot]:
    """Snapshot Parquet tables, keyed by (schema, name), using a single file listing.

    Small tables with the same file layout and schema, as is common across tenants, also share
    one schema inference job.
    """
    listing = list_files(spark, list(roots.values()))

    def snapshot_files(name: tuple[str, str]) -> TableSnapshot:
        return TableSnapshot.of_parquet(
            spark, *name, roots[name], listing, columns=StructType()
        )

    tables = parallel_map(spark, snapshot_files, roots)
    fingerprints = parallel_map(
        spark, lambda table: _get_schema_fingerprint(spark, table), tables
    )
    samples = dict(zip(fingerprints, tables, strict=True))
    schemas = parallel_map(
        spark, lambda table: _read_merged_schema(spark, table), samples.values()
    )
    schema_by_fingerprint = dict(zip(samples, schemas, strict=True))
    return [
        replace(table, columns=schema_by_fingerprint[fp])
        for table, fp in zip(tables, fingerprints, strict=True)
    ]


def _get_schema_fingerprint(spark: SparkSession, table: TableSnapshot) -> Hashable:
    """Return a fingerprint shared only by tables with the same data and partition columns."""
    if len(table.files) > _SMALL_TABLE_MAX_FILES:
        return table.schema, table.name

    def get_partition_path(file: SourceFile) -> str:
        return file.path.removeprefix(table.base_path or file.path).rpartition("/")[0]

    return tuple(
        (get_partition_path(f), read_schema_fingerprint(spark, f.path, f.n_bytes))
        for f in table.files
    )


def _read_merged_schema(spark: SparkSession, table: TableSnapshot) -> StructType:
    reader = (
        spark.read.option("basePath", table.base_path)
        if table.base_path
        else spark.read
    )
    paths = [escape_glob(file.path) for file in table.files]
    try:
        return reader.parquet(*paths, mergeSchema=True).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        message = f"the files of {table.quoted_name} disagree on a column's type"
        raise IntegrityError(message) from error


class TableCount(NamedTuple):
    """A table's name, chunk key and row count, as needed for a dry run."""

    schema: str
    name: str
    key: str | None
    n_rows: int


class Source(ABC):
    """Base class for sources that a dump reads tables from."""

    @abstractmethod
    def snapshot(self, selection: TableSelection) -> "Snapshot":
        """Snapshot the current state of the selected tables."""

    def count_rows(
        self, spark: SparkSession, selection: TableSelection
    ) -> list[TableCount]:
        """Return the exact row count of each selected table."""

        def count_table(table: TableSnapshot) -> TableCount:
            return TableCount(
                table.schema, table.name, table.key, table.rows(spark).count()
            )

        return parallel_map(spark, count_table, self.snapshot(selection).tables)

    def known_keyless(self, selection: TableSelection) -> list[tuple[str, str]]:
        """Return selected tables known to have no key, for sources that are costly to snapshot."""
        return []


@dataclass(frozen=True)
class Snapshot(Source):
    """A point-in-time set of tables, with sidecar text files such as the log position.

    ``copies`` are owned by this snapshot and are released when its dump completes.
    """

    tables: Sequence[TableSnapshot]
    attachments: Mapping[str, str] = field(default_factory=dict)
    copies: Sequence[WorkingCopy] = ()

    def snapshot(self, selection: TableSelection) -> Self:
        """Return a copy of this snapshot containing only the selected tables."""
        selected = set(
            selection.among([(table.schema, table.name) for table in self.tables])
        )
        return replace(
            self, tables=[t for t in self.tables if (t.schema, t.name) in selected]
        )
