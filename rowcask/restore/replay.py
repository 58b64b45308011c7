"""Make a dump taken without locks consistent by replaying the change log.

Under concurrent writes, each chunk reflects a different point in time. Every change carries the
full new row, so it is safe to replay even if the dump already includes it. Replaying all changes
from before the first read until after the last one therefore gives the tables as of the last change.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowcask.catalog.selection import TableSelection
from rowcask.dump.folder import DumpFolder
from rowcask.dump.job import DumpJob
from rowcask.dump.options import DumpOptions
from rowcask.errors import IncompleteDumpError, KeylessTableError
from rowcask.functions.dump_format import POSITION_FILE
from rowcask.operators.changes import apply_changes
from rowcask.parallel import parallel_map
from rowcask.restore.database import restore_dump
from rowcask.sources.position import LogPosition, format_position
from rowcask.sources.snapshot import Snapshot, Source, TableSnapshot
from rowcask.storage.workspace import WorkingCopy

REPLAYED_FILE = "replayed-changes.sql"


def repair_dump(
    raw_dump: DumpFolder,
    logs: Mapping[str, DataFrame],
    last_position: LogPosition | None,
    options: DumpOptions,
) -> DumpFolder:
    """Write a consistent dump from an unlocked dump and the change log, without reading the source.

    The new dump's log position is the one right after ``last_position``. The first and last
    replayed positions are recorded in ``replayed-changes.sql``.

    Args:
        raw_dump: A complete dump that recorded the log position before its first read.
        logs: Change logs keyed by ``schema.table``, as in :mod:`rowcask.operators.changes`. A table
            without an entry is treated as unchanged.
        last_position: The last log position when the raw dump finished, or None if there were no
            writes.
        options: Options for the new dump.

    Raises:
        IncompleteDumpError: The raw dump has no log position to start from.
        KeylessTableError: A table has a change log but no key to merge it on.
    """
    return DumpJob(
        raw_dump.spark, _RepairedTables(raw_dump, logs, last_position), options
    ).run()


@dataclass(frozen=True)
class _RepairedTables(Source):
    raw: DumpFolder
    logs: Mapping[str, DataFrame]
    last: LogPosition | None

    def snapshot(self, selection: TableSelection) -> Snapshot:
        spark, start = self.raw.spark, self.raw.position()
        if self.last and not start:
            raise IncompleteDumpError(
                f"{self.raw.folder.root} has recorded no log position"
            )
        end = (
            max(start, self.last._replace(log_pos=self.last.log_pos + 1))
            if self.last
            else start
        )
        replay_filter = (
            f"{start.reached()} AND NOT {end.reached()}" if self.last else "false"
        )
        working_copy = WorkingCopy(spark)
        restored = restore_dump(
            spark, self.raw.folder.root, f"{working_copy.path}/raw", selection
        )

        def repair(table: TableSnapshot) -> TableSnapshot:
            df = restored[table.stem]
            path = f"{working_copy.path}/repaired/{table.stem}"
            if table.stem in self.logs:
                if table.key is None:
                    raise KeylessTableError(
                        f"{table.quoted_name} has no key to replay its log by"
                    )
                df = apply_changes(
                    df, self.logs[table.stem].where(replay_filter), table.key
                )
                df = df.drop("from_log")
            df.write.parquet(path)
            metadata = {
                "columns": table.columns,
                "key": table.key,
                "create_sql": table.create_sql,
            }
            return TableSnapshot.of_parquet(
                spark, table.schema, table.name, path, **metadata
            )

        tables = [table for table in self.raw.tables if table.stem in restored]
        replayed_range = [
            " ".join(map(str, position or ["none"])) for position in (start, self.last)
        ]
        attachments = {
            POSITION_FILE: format_position(end),
            REPLAYED_FILE: "-- First change: {}\n-- Last change: {}\n".format(
                *replayed_range
            ),
        }
        return Snapshot(
            parallel_map(spark, repair, tables), attachments, [working_copy]
        )
