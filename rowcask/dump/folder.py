"""Directory layout and metadata of a dump.

::

    shop.films-definition.sql    one definition per table
    shop.films-thread0.sql       data files, numbered per table in key order
    master-data.sql              the source's log position, if it has one
    meta/dump.json               the source snapshot, the options and the list of data files
    meta/plan/                   the chunk plan
    meta/attempts/               one record per Spark job that started writing data files
    meta/progress/               one record per group of committed data files
    meta/manifest/               rows, bytes and checksums per chunk, computed from the data files
    meta/files/                  a digest of the full contents of each SQL file
    _COMPLETE                    the completion marker, written last
"""

import gzip
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowcask.dump.layout import DataFile
from rowcask.dump.reader import read_statements, explode_tuples
from rowcask.errors import IncompleteDumpError
from rowcask.functions.constants import constant_array, text
from rowcask.functions.dump_format import GZIP_SUFFIX, POSITION_FILE
from rowcask.operators.frames import create_small_df
from rowcask.sources.position import LogPosition, parse_position
from rowcask.sources.snapshot import Snapshot, TableSnapshot
from rowcask.storage.folder import Folder
from rowcask.storage.stored_table import StoredTable

_METADATA_PATH = "meta/dump.json"
_ATTEMPTS_PATH = "meta/attempts"
_PROGRESS_PATH = "meta/progress"
_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class DumpMetadata:
    """The snapshot, settings and file list of a dump, fixed before any rows are written."""

    snapshot: Snapshot
    settings: Mapping[str, Any]
    files: Sequence[DataFile]


class WriteAttempt(NamedTuple):
    """A Spark job in run ``run_no`` that writes file ``names[n]`` to ``staging/file_no=n``."""

    run_no: int
    staging: str
    names: Sequence[str]


class Commit(NamedTuple):
    """A commit record for a group of fully written data files.

    Attributes:
        run_no: The 1-based number of the run that wrote the files.
        staged: Maps each final file name to its staging path, relative to the dump folder. The
            path is None if the file belongs to a keyless table and received no rows.
        n_not_finite: The number of NaN or infinite values written as null.
    """

    run_no: int
    staged: Mapping[str, str | None]
    n_not_finite: int


class DumpFolder:
    """A complete or in-progress dump stored at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    @cached_property
    def plan_table(self) -> StoredTable:
        """The table that stores the chunk plan."""
        return StoredTable(self.spark, self.folder.path("meta/plan"))

    @cached_property
    def manifest_table(self) -> StoredTable:
        """The table that stores the manifest."""
        return StoredTable(self.spark, self.folder.path("meta/manifest"))

    @cached_property
    def file_table(self) -> StoredTable:
        """The table that stores the file-level digests."""
        return StoredTable(self.spark, self.folder.path("meta/files"))

    @cached_property
    def description(self) -> DumpMetadata:
        """The dump metadata, which is immutable once written."""
        if not self.is_started():
            raise IncompleteDumpError(f"there is no dump in {self.folder.root}")
        document = self.folder.read_json(_METADATA_PATH)
        tables = [TableSnapshot.from_json(table) for table in document["tables"]]
        files = [DataFile(**file) for file in document["files"]]
        return DumpMetadata(
            Snapshot(tables, document["attachments"]), document["settings"], files
        )

    @property
    def tables(self) -> Sequence[TableSnapshot]:
        """The dumped tables, with their columns and source files."""
        return self.description.snapshot.tables

    def is_started(self) -> bool:
        """Return whether a dump has been planned in this folder."""
        return self.folder.exists(_METADATA_PATH)

    def is_complete(self) -> bool:
        """Return whether every chunk has been written and verified by reading it back."""
        return self.folder.exists(_COMPLETE)

    def require_complete(self) -> None:
        """Raise :class:`IncompleteDumpError` unless the dump is complete."""
        if not self.is_complete():
            raise IncompleteDumpError(f"{self.folder.root} holds no complete dump")

    def commits(self) -> list[Commit]:
        """Return the recorded commits, oldest first."""
        names = self.folder.names(_PROGRESS_PATH)
        return [
            Commit(**self.folder.read_json(f"{_PROGRESS_PATH}/{name}"))
            for name in names
        ]

    def last_attempt(self) -> WriteAttempt | None:
        """Return the latest write attempt, if any, whether or not it finished."""
        names = self.folder.names(_ATTEMPTS_PATH)
        return (
            WriteAttempt(**self.folder.read_json(f"{_ATTEMPTS_PATH}/{names[-1]}"))
            if names
            else None
        )

    def n_not_finite(self) -> int:
        """Count the NaN or infinite values written as null because they have no SQL literal."""
        return sum(commit.n_not_finite for commit in self.commits())

    @cached_property
    def data_files(self) -> dict[str, list[str]]:
        """The data file names of a complete dump, keyed by ``schema.table``."""
        self.require_complete()
        staged_paths = {
            name: path
            for commit in self.commits()
            for name, path in commit.staged.items()
        }
        files_by_table = {table.stem: [] for table in self.tables}
        for file in self.description.files:
            if staged_paths[file.name]:
                files_by_table[self.tables[file.table_no].stem].append(file.name)
        return files_by_table

    def runs(self) -> DataFrame:
        """Return each committed ``file_name`` with the ``run_no`` that wrote it."""
        files = [
            {"file_name": name, "run_no": commit.run_no}
            for commit in self.commits()
            for name in commit.staged
        ]
        return create_small_df(self.spark, files, "file_name string, run_no int")

    def manifest(self) -> DataFrame:
        """Read a complete dump's manifest, one row per chunk; see :mod:`rowcask.dump.manifest`."""
        self.require_complete()
        return self.manifest_table.read()

    def statements(self) -> DataFrame:
        """Read the dumped statements with ``table_name``, ``file_name``, ``seq`` and ``stmt``."""
        table_names = [
            {"stem": table.stem, "name": table.name} for table in self.tables
        ]
        name_by_stem = f"map_from_entries({constant_array(table_names, 'struct<stem: string, name: string>')})"
        statements_df = read_statements(self.spark, self.folder.root)
        return statements_df.selectExpr(f"{name_by_stem}[stem] AS table_name", "*")

    def tuples(self, table: TableSnapshot | None = None) -> DataFrame:
        """Explode :meth:`statements` into one ``tuple_text`` row per tuple, for one or all tables."""
        table_filter = f"stem = {text(table.stem)}" if table else "true"
        return explode_tuples(self.statements().where(table_filter))

    def position(self) -> LogPosition | None:
        """Return the log position recorded with the dump, if any."""
        return parse_position((self.read_text(POSITION_FILE) or "").split("\n"))

    def read_text(self, name: str) -> str | None:
        """Read a small plain or gzipped file, such as a definition. Return None if it is missing."""
        if self.folder.exists(name + GZIP_SUFFIX):
            return gzip.decompress(self.folder.read_bytes(name + GZIP_SUFFIX)).decode()
        return (
            self.folder.read_bytes(name).decode() if self.folder.exists(name) else None
        )

    def record_start(self, metadata: DumpMetadata) -> None:
        """Write the dump metadata. Once it exists, an interrupted dump can be resumed."""
        document = {
            "settings": metadata.settings,
            "tables": [table.to_json() for table in metadata.snapshot.tables],
            "attachments": metadata.snapshot.attachments,
            "files": [file._asdict() for file in metadata.files],
        }
        self.folder.write_json(_METADATA_PATH, document)
        self.description = metadata

    def record_attempt(self, attempt: WriteAttempt) -> None:
        """Record a job's staging location so that a later run can recover its completed files."""
        self._append(_ATTEMPTS_PATH, attempt)

    def record_commit(self, commit: Commit) -> None:
        """Mark data files as committed."""
        self._append(_PROGRESS_PATH, commit)

    def record_completion(self) -> None:
        """Mark the dump as complete."""
        self.folder.write_bytes(_COMPLETE, b"")

    def _append(self, log_dir: str, record: WriteAttempt | Commit) -> None:
        record_no = len(self.folder.names(log_dir)) + 1
        self.folder.write_json(f"{log_dir}/{record_no:010}.json", record._asdict())
