"""Rewrite a fragmented or corrupt backup as a clean dump, without access to the source database."""

from dataclasses import dataclass
from urllib.parse import quote

from rowcask.archive.lines import collect_small_files
from rowcask.archive.tuples import Archive
from rowcask.catalog.selection import TableSelection
from rowcask.dump.folder import DumpFolder
from rowcask.dump.job import DumpJob
from rowcask.dump.options import DumpOptions
from rowcask.functions.constants import constant_array, text
from rowcask.functions.dump_format import (
    DEFINITION_SUFFIX,
    POSITION_FILE,
    REPLICATION_FILE,
)
from rowcask.functions.parsing import escape_newlines
from rowcask.parallel import run_concurrently
from rowcask.sources.snapshot import (
    Snapshot,
    Source,
    TableSnapshot,
    filter_files_under,
    list_files,
)
from rowcask.storage.folder import Folder
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import WorkingCopy

QUARANTINE_PATH = "meta/quarantine"


def rewrite(archive: Archive, folder: str, options: DumpOptions) -> DumpFolder:
    """Write one backup's known tables as a new dump, deduplicated to one tuple per key.

    Tuple text, table definitions and the log position are preserved. The new dump has complete
    statements and a manifest, so it can be verified and restored like any other. Rejected lines
    are written to the stored table ``meta/quarantine``.
    """
    source = BackupSource(
        archive.backup(folder), f"{options.destination}/{QUARANTINE_PATH}"
    )
    return DumpJob(archive.lines.sparkSession, source, options).run()


def rewrite_all(archive: Archive, options: DumpOptions) -> DumpFolder:
    """Rewrite all backups into one dump using a fixed number of Spark jobs. See :func:`rewrite`.

    Each backup's file names are prefixed with ``backup-<folder>+``.
    """
    source = BackupSource(
        archive, f"{options.destination}/{QUARANTINE_PATH}", labelled=True
    )
    return DumpJob(archive.lines.sparkSession, source, options).run()


def extract_backup_folder(stem: str) -> str:
    """Build a SQL expression that extracts the backup name from a :func:`rewrite_all` file stem."""
    return f"url_decode(regexp_extract({stem}, {text('^backup-([^+]*)')}))"


@dataclass(frozen=True)
class BackupSource(Source):
    """Dump source that reads an archive's valid tuples and writes rejects to ``quarantine``."""

    archive: Archive
    quarantine: str
    labelled: bool = False

    def snapshot(self, selection: TableSelection) -> Snapshot:
        """Stage the latest valid tuple for each key in the shared workspace."""
        spark = self.archive.lines.sparkSession
        schemas = self.archive.tables
        table_by_ddl_file = {table + DEFINITION_SUFFIX: table for table in schemas}
        metadata_files = [POSITION_FILE, REPLICATION_FILE, *table_by_ddl_file]
        archive, metadata = run_concurrently(
            spark,
            lambda: self.archive.checked_once(list(schemas)),
            lambda: collect_small_files(self.archive.lines, metadata_files),
        )
        tables_with_data = (
            archive.checked.select("folder", "table_name").distinct().collect()
        )
        tables_with_ddl = [
            (folder, table_by_ddl_file[name])
            for folder, name in metadata
            if name in table_by_ddl_file
        ]
        table_versions = sorted({*map(tuple, tables_with_data), *tables_with_ddl})

        staging = WorkingCopy(spark)
        run_concurrently(
            spark,
            lambda: _write_latest_tuples(archive, table_versions, staging.path),
            lambda: StoredTable(spark, self.quarantine).replace(
                archive.rejected_lines()
            ),
        )
        staged_files = list_files(spark, [staging.path])
        root = Folder(spark, staging.path).absolute_path()
        tables = [
            TableSnapshot(
                *table.split(".", 1),
                columns=schemas[table],
                files=filter_files_under(staged_files, f"{root}/table_no={table_no}"),
                key=schemas[table].names[0],
                is_text=True,
                label=self._label(folder),
            )
            for table_no, (folder, table) in enumerate(table_versions, start=1)
        ]
        file_contents = {
            self._label(folder) + name: metadata[folder, name]
            for folder, name in metadata
        }
        return Snapshot(tables, file_contents, [staging]).snapshot(selection)

    def _label(self, folder: str) -> str:
        return f"backup-{quote(folder, safe='')}+" if self.labelled else ""


def _write_latest_tuples(
    archive: Archive, table_versions: list[tuple[str, str]], path: str
) -> None:
    versions_expr = constant_array(table_versions, "array<string>")
    tuples = archive.latest_tuples().selectExpr(
        f"array_position({versions_expr}, array(folder, table_name)) AS table_no",
        "id",
        f"{escape_newlines('tuple_text')} AS tuple_text",
    )
    tuples.write.partitionBy("table_no").parquet(path)
