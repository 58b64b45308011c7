"""Command-line interface for dump, verify, restore, audit and salvage."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from rowcask import __version__
from rowcask.archive import audit
from rowcask.archive.lines import read_backup_lines
from rowcask.archive.tuples import Archive
from rowcask.catalog.selection import TableSelection
from rowcask.dump.folder import DumpFolder
from rowcask.dump.job import run_dump
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.dump.verify import verify_dump, verify_files
from rowcask.errors import OptionError, RowcaskError
from rowcask.restore.archived import restore_defined_table
from rowcask.restore.database import apply_increment, restore_dump
from rowcask.sources.jdbc import Database
from rowcask.sources.parquet import ParquetSource
from rowcask.sources.server import ServerSource
from rowcask.sources.snapshot import Source
from rowcask.storage.folder import Folder
from rowcask.storage.workspace import materialize

_log = logging.getLogger("rowcask")

OK, DAMAGE_FOUND, FAILED = range(3)

_MAX_FINDINGS_SHOWN = 50

# The JVM does not JIT-compile methods over 8000 bytes, which Spark may generate for wide tables.
_HUGE_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the current or a new Spark session, and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.WARNING if args.quiet else logging.INFO)
    spark = SparkSession.builder.appName(f"rowcask {args.command}").getOrCreate()
    if spark.conf.get(_HUGE_METHOD_LIMIT, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT, "8000")
    try:
        return args.run(spark, args)
    except RowcaskError as error:
        _log.error("%s", error)
    except Exception:
        _log.exception("%s failed", args.command)
    return FAILED


def _dump(spark: SparkSession, given: argparse.Namespace) -> int:
    if not (given.databases or given.tables or given.all_databases):
        raise OptionError("choose --databases, --tables or --all-databases")
    option_names = {field.name for field in fields(DumpOptions)} & vars(given).keys()
    options = DumpOptions(
        selection=TableSelection.parse(
            given.databases, given.tables, given.all_databases
        ),
        **{name: getattr(given, name) for name in option_names},
    )
    source = _build_source(spark, given, options.chunk_size)
    result_df = run_dump(
        spark, source, options, dry_run=given.dry_run, execute=given.execute
    )
    if given.dry_run:
        for table in result_df.orderBy("table_schema", "table_name").collect():
            print(table.summary)
    else:
        n_chunks, n_rows = result_df.selectExpr(
            "count(*)", "coalesce(sum(n_rows), 0)"
        ).first()
        print(f"{n_rows} rows in {n_chunks} chunks are in {options.destination}")
    return OK


def _build_source(
    spark: SparkSession, given: argparse.Namespace, chunk_size: int
) -> Source:
    if given.parquet:
        keys = {
            table: key or None for table, key in _parse_key_values(given.key).items()
        }
        return ParquetSource(spark, given.parquet, given.schema, keys)
    lines = (
        given.jdbc_properties.read_text().splitlines() if given.jdbc_properties else []
    )
    return ServerSource(
        Database(spark, given.jdbc_url, _parse_key_values(lines), given.connections),
        chunk_size,
        lock_tables=given.lock_tables,
        log_position=given.log_position,
        replication_position=given.replication_position,
        estimate_rows=given.estimate_rows,
    )


def _parse_key_values(entries: Sequence[str]) -> dict[str, str]:
    pairs = (entry.partition("=") for entry in entries if not entry.startswith("#"))
    return {name.strip(): value.strip() for name, _, value in pairs if name.strip()}


def _verify(spark: SparkSession, given: argparse.Namespace) -> int:
    dump = DumpFolder(spark, given.dump)
    findings = {"damaged chunks": verify_files(dump.manifest(), given.dump)}
    # Dumps written by version 0.1 have no file-level digests.
    if dump.file_table.parts():
        findings["damaged files"] = verify_dump(spark, given.dump)
    return max(
        _report_findings(label, df.where("status <> 'ok'"))
        for label, df in findings.items()
    )


def _restore(spark: SparkSession, given: argparse.Namespace) -> int:
    restore_all = not (given.databases or given.tables)
    selection = TableSelection.parse(given.databases, given.tables, restore_all)
    for name in restore_dump(spark, given.dump, given.target, selection):
        print(f"restored {given.target}/{name}")
    for increment in given.increment:
        apply_increment(spark, increment, given.target, selection)
        print(f"applied {increment}")
    return OK


def _salvage(spark: SparkSession, given: argparse.Namespace) -> int:
    archive = _archive(spark, [given.backup])
    restored = restore_defined_table(archive, given.backup, given.table, given.target)
    print(f"restored {restored.rows.count()} rows to {given.target}/rows")
    return _report_findings("lines set aside", restored.quarantine.drop("line"))


def _audit(spark: SparkSession, given: argparse.Namespace) -> int:
    archive = _archive(spark, given.backup)
    is_corrupt = "n_malformed > 0 OR n_outside > 0 OR NOT closed"
    is_out_of_sequence = "missing_before > 0 OR n_headers > 1 OR NOT contiguous"
    return max(
        _report_findings(
            "tables without definition",
            audit.inventory(archive).where("NOT has_definition"),
        ),
        _report_findings(
            "damaged chunks", audit.chunk_contents(archive).where(is_corrupt)
        ),
        _report_findings(
            "chunks out of sequence",
            audit.chunk_sequence(archive).where(is_out_of_sequence),
        ),
    )


def _archive(spark: SparkSession, folders: Sequence[str]) -> Archive:
    for folder in folders:
        if not any(".sql" in name for name in Folder(spark, folder).names()):
            raise OptionError(f"there is no backup in {folder}")
    lines_df = read_backup_lines(spark, {folder: folder for folder in folders})
    return Archive(materialize(lines_df), tables={})


def _report_findings(label: str, findings_df: DataFrame) -> int:
    findings_df = materialize(findings_df)
    n_findings = findings_df.count()
    print(f"{label}: {n_findings}")
    if not n_findings:
        return OK
    findings_df.orderBy(*findings_df.columns).show(_MAX_FINDINGS_SHOWN, truncate=False)
    return DAMAGE_FOUND


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowcask",
        description="Logical backup and restore of tables on Apache Spark.",
        epilog="An argument @FILE reads further arguments from FILE, one per line; later ones win.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument("--version", action="version", version=__version__)
    parser.add_argument(
        "--quiet", action="store_true", help="log only warnings and errors"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    dump_parser = subparsers.add_parser(
        "dump", help="write tables as SQL files, or finish a stopped dump"
    )
    dump_parser.set_defaults(run=_dump)
    dump_parser.add_argument(
        "--dry-run", action="store_true", help="only count each table's chunks"
    )
    dump_parser.add_argument("--execute", action="store_true", help="write the dump")
    _add_selection_args(dump_parser).add_argument(
        "--all-databases", action="store_true", help="every table"
    )
    _add_source_args(dump_parser)
    _add_output_args(dump_parser)

    verify_parser = subparsers.add_parser(
        "verify", help="check a dump's files against its manifest"
    )
    verify_parser.set_defaults(run=_verify)
    verify_parser.add_argument("dump", help="the dump's folder")

    restore_parser = subparsers.add_parser(
        "restore", help="rebuild a dump's tables as Parquet"
    )
    restore_parser.set_defaults(run=_restore)
    restore_parser.add_argument("dump", help="the dump's folder")
    restore_parser.add_argument("target", help="the folder for the restored tables")
    restore_parser.add_argument(
        "--increment",
        action="append",
        default=[],
        metavar="FOLDER",
        help="apply, oldest first",
    )
    _add_selection_args(restore_parser)

    salvage_parser = subparsers.add_parser(
        "salvage", help="rebuild a table of a backup without manifest"
    )
    salvage_parser.set_defaults(run=_salvage)
    salvage_parser.add_argument("backup", help="the backup's folder")
    salvage_parser.add_argument("table", help="the schema.table to restore")
    salvage_parser.add_argument(
        "target", help="the folder for its rows and its rejected lines"
    )

    audit_parser = subparsers.add_parser(
        "audit", help="look for damage in backups that have no manifest"
    )
    audit_parser.set_defaults(run=_audit)
    audit_parser.add_argument("backup", nargs="+", help="a backup's folder")
    return parser


def _add_selection_args(parser: argparse.ArgumentParser) -> argparse.ArgumentParser:
    parser.add_argument("--databases", default="", help="comma-separated databases")
    parser.add_argument(
        "--tables", default="", help="comma-separated schema.table names"
    )
    return parser


def _add_source_args(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group("source")
    source_type_group = group.add_mutually_exclusive_group(required=True)
    source_type_group.add_argument(
        "--parquet", metavar="FOLDER", help="a folder of <table>.parquet"
    )
    source_type_group.add_argument(
        "--jdbc-url", metavar="URL", help="a database server"
    )
    add = group.add_argument
    add(
        "--schema",
        default="data",
        help="the database name for Parquet tables (default: data)",
    )
    add(
        "--key",
        action="append",
        default=[],
        metavar="TABLE=[COLUMN]",
        help="declare a key",
    )
    add(
        "--jdbc-properties",
        type=Path,
        metavar="FILE",
        help="name=value lines: user, password",
    )
    add(
        "--connections",
        type=int,
        default=8,
        help="parallel reads per table (default: 8)",
    )
    add(
        "--no-lock-tables",
        dest="lock_tables",
        action="store_false",
        help="let writers go on",
    )
    add("--log-position", action="store_true", help="record the server's log position")
    add(
        "--replication-position",
        action="store_true",
        help="record its position as a replica",
    )
    add(
        "--estimate-rows",
        action="store_true",
        help="base a dry run on the server's statistics",
    )


def _add_output_args(parser: argparse.ArgumentParser) -> None:
    """Add the output options. Their names and defaults come from :class:`DumpOptions` fields."""
    add = parser.add_argument_group(
        "output", argument_default=argparse.SUPPRESS
    ).add_argument
    add(
        "--destination", required=True, metavar="FOLDER", help="where to write the dump"
    )
    add(
        "--chunk-size",
        type=int,
        metavar="ROWS",
        help="rows per key range (default: 1000)",
    )
    add(
        "--statement-size",
        type=int,
        metavar="ROWS",
        help="rows per INSERT (default: a chunk)",
    )
    add(
        "--max-statement-bytes",
        type=int,
        metavar="BYTES",
        help="the target's packet limit",
    )
    add("--keyless-policy", choices=[*map(str, KeylessPolicy)], help="default: error")
    add("--compress", action="store_true", help="write gzip files")
    add("--compression-level", type=int, metavar="1-9", help="default: 1")
    add(
        "--add-drop-table",
        action="store_true",
        help="drop each table before creating it",
    )
    add(
        "--skip-use-database",
        dest="use_database",
        action="store_false",
        help="write no USE",
    )
    add(
        "--files-per-commit",
        type=int,
        metavar="N",
        help="the most data files per Spark job",
    )
