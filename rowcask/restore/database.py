"""Restore a complete dump using only the contents of its folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from rowcask.catalog.selection import ALL_TABLES, TableSelection
from rowcask.dump.digests import PART_DIGEST_EXPRS, TUPLE_AGGREGATES
from rowcask.dump.folder import DumpFolder
from rowcask.dump.reader import read_tuple_lines, parse_typed_rows
from rowcask.errors import IntegrityError, OptionError
from rowcask.operators.frames import aggregate
from rowcask.parallel import parallel_map
from rowcask.restore.merge import merge_into
from rowcask.sources.snapshot import TableSnapshot
from rowcask.storage.stored_table import StoredTable
from rowcask.storage.workspace import observe_metrics, create_scratch_folder

_VERIFIED_METRICS = {
    name: TUPLE_AGGREGATES[name] for name in ("n_rows", "n_bytes", "fingerprint")
}


def read_dumped_table(
    dump: DumpFolder, table: TableSnapshot, *extra_exprs: str
) -> DataFrame:
    """Read one of ``dump.tables`` from its data files as typed rows, without a shuffle.

    ``extra_exprs`` is passed to :func:`rowcask.dump.reader.parse_typed_rows`.
    """
    return parse_typed_rows(
        _read_table_tuples(dump, table), table.columns, *extra_exprs
    )


def restore_dump(
    spark: SparkSession,
    dump_path: str,
    target: str,
    selection: TableSelection = ALL_TABLES,
) -> dict[str, DataFrame]:
    """Restore the tables of a dump as stored tables at ``target/<schema>.<table>``.

    Schemas come from the dump. Each table's tuples are counted and hashed during the write, and
    the target table is replaced only if they match the manifest. An interrupted or failed restore
    therefore never leaves a table partially updated, and rerunning it creates no duplicates.

    Returns:
        The restored DataFrames, keyed by ``schema.table``.

    Raises:
        IncompleteDumpError: The dump is incomplete.
        IntegrityError: The data files do not match the manifest.
        OptionError: The dump is incremental and must not overwrite whole tables.
    """
    dump = DumpFolder(spark, dump_path)
    tables = dump.description.snapshot.snapshot(selection).tables
    if dump.description.settings["replace_rows"] and any(
        table.condition for table in tables
    ):
        raise OptionError(
            f"{dump_path} is an incremental dump; apply it to a restored full one"
        )
    return _restore_tables(dump, tables, target)


def apply_increment(
    spark: SparkSession,
    dump_path: str,
    target: str,
    selection: TableSelection = ALL_TABLES,
) -> dict[str, DataFrame]:
    """Upsert an incremental dump into the tables that :func:`restore_dump` wrote to ``target``.

    Increments must be applied oldest first. Reapplying the latest one is idempotent.

    Returns:
        Rows with their ``action``, keyed by ``schema.table``; see :mod:`rowcask.restore.merge`.
    """
    dump = DumpFolder(spark, dump_path)
    tables = [
        table for table in dump.tables if selection.covers(table.schema, table.name)
    ]
    increments = _restore_tables(dump, tables, create_scratch_folder(spark))

    def merge(table: TableSnapshot) -> tuple[str, DataFrame]:
        target_table = StoredTable(spark, f"{target}/{table.stem}")
        if table.condition is None:
            target_table.create_if_missing(table.columns)
        return table.stem, merge_into(target_table, increments[table.stem], table.key)

    return dict(parallel_map(spark, merge, tables))


def _restore_tables(
    dump: DumpFolder, tables: Sequence[TableSnapshot], target: str
) -> dict[str, DataFrame]:
    totals = aggregate(dump.manifest(), ["stem"], *PART_DIGEST_EXPRS)
    expected_metrics = {row.stem: row for row in totals.collect()}
    required_files = {name for table in tables for name in dump.data_files[table.stem]}
    if missing_files := required_files.difference(dump.folder.names()):
        raise IntegrityError(
            f"{len(missing_files)} data files are missing, such as {min(missing_files)}"
        )

    def restore(table: TableSnapshot) -> tuple[str, DataFrame]:
        target_table = StoredTable(dump.spark, f"{target}/{table.stem}")
        return table.stem, _restore_table(
            dump, table, expected_metrics.get(table.stem), target_table
        )

    return dict(parallel_map(dump.spark, restore, tables))


def _restore_table(
    dump: DumpFolder,
    table: TableSnapshot,
    expected_metrics: Row | None,
    target: StoredTable,
) -> DataFrame:
    parts = []
    if expected_metrics:
        tuples, observation = observe_metrics(
            _read_table_tuples(dump, table), **_VERIFIED_METRICS
        )
        parts.append(target.write_part(parse_typed_rows(tuples, table.columns)))
        if any(
            observation.get[name] != expected_metrics[name]
            for name in _VERIFIED_METRICS
        ):
            raise IntegrityError(
                f"the data files of {table.quoted_name} have been altered: they hold "
                f"{observation.get['n_rows'] or 0} rows, and {expected_metrics.n_rows} were dumped"
            )
    target.commit(parts, table.columns, {"restored_from": dump.folder.root})
    return target.read_parts(parts, table.columns)


def _read_table_tuples(dump: DumpFolder, table: TableSnapshot) -> DataFrame:
    paths = [dump.folder.path(name) for name in dump.data_files[table.stem]]
    return read_tuple_lines(dump.spark, paths)
