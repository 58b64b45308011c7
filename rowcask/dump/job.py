"""The dump job: take a snapshot, plan the chunks, write the files and verify the output."""

import gzip
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rowcask.dump.dry_run import summarise_tables
from rowcask.dump.folder import WriteAttempt, Commit, DumpMetadata, DumpFolder
from rowcask.dump.layout import DataFile, split_into_commit_groups, plan_data_files
from rowcask.dump.manifest import write_manifest
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.dump.writer import count_non_finite_in_files, write_data_files
from rowcask.errors import EmptySelectionError, KeylessTableError, OptionError
from rowcask.functions.ddl import definition_template
from rowcask.functions.dump_format import DEFINITION_SUFFIX, GZIP_SUFFIX
from rowcask.functions.literals import tuple_text
from rowcask.functions.names import quote_name
from rowcask.parallel import parallel_map
from rowcask.plans.chunks import plan_tables
from rowcask.sources.snapshot import (
    TABLES_PER_JOB,
    Snapshot,
    Source,
    TableCount,
    TableSnapshot,
)
from rowcask.storage.workspace import WorkingCopy, disk_cache

_log = logging.getLogger(__name__)


def run_dump(
    spark: SparkSession,
    source: Source,
    options: DumpOptions,
    *,
    dry_run: bool = False,
    execute: bool | None = None,
) -> DataFrame:
    """Dump the selected tables from a source, or resume the existing dump at the destination.

    Args:
        spark: The Spark session.
        source: The source to read tables from.
        options: The table selection, destination and output format.
        dry_run: Only count the chunks; write nothing to the destination.
        execute: Write the dump. This is the default unless ``dry_run`` is set.

    Returns:
        The manifest, with one row per chunk. For a dry run, one row per table; see
        :func:`rowcask.dump.dry_run.summarise_tables`.
    """
    if execute is None:
        execute = not dry_run
    if dry_run == execute:
        raise OptionError("choose either a dry run or to execute the dump")
    if dry_run:
        tables = source.count_rows(spark, options.selection)
        _validate_tables(tables, options)
        return summarise_tables(spark, tables, options.chunk_size)
    return DumpJob(spark, source, options).run().manifest()


class DumpJob:
    """A single run of a resumable dump.

    Creating the job takes a snapshot and stores it at the destination together with the plan.
    If the destination already contains a dump, the job resumes from the stored snapshot and plan
    without querying the source. It recovers every file that the interrupted run wrote in full,
    even if that run stopped partway through a Spark job. :meth:`run` writes the remaining files.
    """

    def __init__(self, spark: SparkSession, source: Source, options: DumpOptions):
        self.spark = spark
        self.options = options
        self.dump = DumpFolder(spark, options.destination)
        self._copies: Sequence[WorkingCopy] = ()
        if self.dump.is_started():
            self._check_resumable()
            self._adopt_whole_files()
        else:
            self._start(source)

    def pending_files(self) -> list[DataFile]:
        """Return the data files that have not been committed yet."""
        committed_names = {
            name for commit in self.dump.commits() for name in commit.staged
        }
        return [
            file
            for file in self.dump.description.files
            if file.name not in committed_names
        ]

    def run(self, max_files: int | None = None) -> DumpFolder:
        """Write the pending data files, then the definitions, manifest and completion marker.

        Files are written to a hidden staging path and count as finished only once committed, so
        the job can safely be killed at any point. Committed files are never rewritten.

        Args:
            max_files: Stop after about this many data files and leave the rest to a later run,
                for example to fit within a backup window.
        """
        if self.dump.is_complete():
            return self.dump
        previous_commits = self.dump.commits()
        if previous_commits:
            self._publish(previous_commits[-1])
        run_no = previous_commits[-1].run_no + 1 if previous_commits else 1

        group_size = min(
            self.options.files_per_commit, max_files or self.options.files_per_commit
        )
        n_written = 0
        for files in split_into_commit_groups(self.pending_files(), group_size):
            if max_files is not None and n_written >= max_files:
                return self.dump
            self._write_group(files, run_no)
            n_written += len(files)

        self._write_text_files()
        write_manifest(self.dump)
        self.dump.record_completion()
        for copy in self._copies:
            copy.release()
        if n_not_finite := self.dump.n_not_finite():
            _log.warning(
                "%d values were NaN or infinite and are dumped as NULL", n_not_finite
            )
        return self.dump

    def _start(self, source: Source) -> None:
        if any(".sql" in name for name in self.dump.folder.names()):
            raise OptionError(
                f"{self.options.destination} holds the files of another backup"
            )
        snapshot = _take_snapshot(source, self.options)
        self._copies = snapshot.copies
        plan_df = self._store_plan(snapshot.tables)
        files = plan_data_files(plan_df, snapshot.tables, self.options)
        self.dump.record_start(
            DumpMetadata(snapshot, self.options.fixed_settings(), files)
        )
        _log.info(
            "planned %d data files for %d tables", len(files), len(snapshot.tables)
        )

    def _store_plan(self, tables: Sequence[TableSnapshot]) -> DataFrame:
        plan_table = self.dump.plan_table
        with disk_cache() as persist:

            def plan_batch(offset: int) -> DataFrame:
                batch = tables[offset : offset + TABLES_PER_JOB]
                keyed_dfs = [(table.rows(self.spark), table.key) for table in batch]
                plan_df = plan_tables(keyed_dfs, self.options.chunk_size, persist)
                return plan_df.withColumn("table_no", expr(f"table_no + {offset}"))

            plan_dfs = parallel_map(
                self.spark, plan_batch, range(0, len(tables), TABLES_PER_JOB)
            )
            parts = parallel_map(self.spark, plan_table.write_part, plan_dfs)
        plan_table.commit(parts, plan_dfs[0].schema)
        return plan_table.read_parts(parts, plan_dfs[0].schema)

    def _check_resumable(self) -> None:
        stored = self.dump.description.settings
        requested = self.options.fixed_settings()
        if changed := [name for name in requested if requested[name] != stored[name]]:
            raise OptionError(
                f"the dump was started with other options: {', '.join(changed)}"
            )
        pending_table_nos = {file.table_no for file in self.pending_files()}
        tables = [self.dump.tables[table_no] for table_no in pending_table_nos]
        parallel_map(
            self.spark, lambda table: table.check_unchanged(self.spark), tables
        )

    def _adopt_whole_files(self) -> None:
        attempt = self.dump.last_attempt()
        pending = self.pending_files()
        staged_paths = self._staged_files(attempt) if attempt and pending else {}
        if completed_files := [file for file in pending if staged_paths.get(file.name)]:
            n_not_finite = count_non_finite_in_files(
                self.spark, self.dump.tables, completed_files
            )
            recovered_paths = {
                file.name: staged_paths[file.name] for file in completed_files
            }
            self._commit(Commit(attempt.run_no, recovered_paths, n_not_finite))
            _log.info(
                "took over %d data files from a stopped job", len(completed_files)
            )

    def _write_group(self, files: Sequence[DataFile], run_no: int) -> None:
        folder = self.dump.folder
        with folder.staging() as staging_dir:
            attempt = WriteAttempt(run_no, staging_dir, [file.name for file in files])
            self.dump.record_attempt(attempt)
            n_not_finite = write_data_files(
                self.spark,
                self.dump.tables,
                files,
                self.options,
                folder.path(staging_dir),
            )
            self._commit(Commit(run_no, self._staged_files(attempt), n_not_finite))
        _log.info(
            "finished %d data files, the last being %s", len(files), files[-1].name
        )

    def _staged_files(self, attempt: WriteAttempt) -> dict[str, str | None]:
        """Map each file in an attempt to its staging path, or None if no task has produced it."""

        def find_staged_file(file_no: int) -> tuple[str, str | None]:
            partition_dir = f"{attempt.staging}/file_no={file_no}"
            (part_file,) = self.dump.folder.names(partition_dir) or [None]
            return attempt.names[file_no], part_file and f"{partition_dir}/{part_file}"

        return dict(
            parallel_map(self.spark, find_staged_file, range(len(attempt.names)))
        )

    def _commit(self, commit: Commit) -> None:
        self.dump.record_commit(commit)
        self._publish(commit)

    def _publish(self, commit: Commit) -> None:
        """Move committed files to their final paths, including any left by an interrupted run."""
        existing_names = set(self.dump.folder.names())
        parallel_map(
            self.spark,
            lambda name: self.dump.folder.rename(commit.staged[name], name),
            [
                name
                for name, path in commit.staged.items()
                if path and name not in existing_names
            ],
        )

    def _write_text_files(self) -> None:
        template = definition_template(
            self.options.use_database, self.options.add_drop_table
        )
        contents = {
            table.stem
            + DEFINITION_SUFFIX: template.format(
                schema=quote_name(table.schema),
                table=quote_name(table.name),
                create_sql=table.definition(),
            )
            for table in self.dump.tables
        }
        contents |= self.dump.description.snapshot.attachments
        existing_names = set(self.dump.folder.names())

        def write_file(name: str) -> None:
            data = contents[name].encode()
            if self.options.compress:
                name = name + GZIP_SUFFIX
                data = gzip.compress(data, self.options.compression_level)
            if name not in existing_names:
                self.dump.folder.write_bytes(name, data)

        parallel_map(self.spark, write_file, contents)


def _take_snapshot(source: Source, options: DumpOptions) -> Snapshot:
    """Take a snapshot and validate that every table can be dumped with the given options."""
    if options.keyless_policy == KeylessPolicy.ERROR:
        _reject_keyless_tables(source.known_keyless(options.selection))
    snapshot = source.snapshot(options.selection)
    _validate_tables(snapshot.tables, options)
    for table in snapshot.tables:
        try:
            tuple_text(table.columns)
        except TypeError as error:
            raise OptionError(
                f"{table.quoted_name} cannot be dumped: {error}"
            ) from error
    return snapshot


def _validate_tables(
    tables: Sequence[TableSnapshot | TableCount], options: DumpOptions
) -> None:
    if not tables:
        raise EmptySelectionError("no table is selected")
    if options.keyless_policy == KeylessPolicy.ERROR:
        _reject_keyless_tables(
            [(table.schema, table.name) for table in tables if table.key is None]
        )


def _reject_keyless_tables(table_names: Sequence[tuple[str, str]]) -> None:
    if table_names:
        raise KeylessTableError(
            f"no chunk key in {', '.join(quote_name(*name) for name in table_names)}; "
            f"the keyless policy {KeylessPolicy.SINGLE_CHUNK} dumps such tables"
        )
