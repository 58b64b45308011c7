"""Incremental dumps of rows inserted or updated since a previous backup."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import TimestampNTZType

from rowcask.catalog.selection import TableSelection
from rowcask.dump.folder import DumpFolder
from rowcask.dump.job import DumpJob
from rowcask.dump.options import DumpOptions, KeylessPolicy
from rowcask.errors import IncompleteDumpError
from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import instant, timestamp_ntz_literal
from rowcask.operators.frames import aggregate, union_all
from rowcask.plans.chunks import key_ordinal_expr
from rowcask.sources.snapshot import Snapshot, Source, TableSnapshot

_HIGH_WATER_MARKS_PATH = "meta/high-water-marks.json"
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def dump_increment(
    spark: SparkSession,
    source: Source,
    options: DumpOptions,
    since: datetime | Mapping[str, datetime],
    timestamp_col: str = "last_update",
) -> DumpFolder:
    """Dump the rows whose ``timestamp_col`` is at or after ``since``, or is null (unknown age).

    Rows are upserted with ``REPLACE`` statements, so every table needs a key and replaying a row
    is idempotent. Deletes are not captured. Each table's high-water mark is recorded only after
    the dump is complete, so a failed run never causes the next one to skip rows.

    Args:
        spark: The Spark session.
        source: The source to read tables from.
        options: The same options as for a full dump.
        since: A single timestamp, or the result of :func:`read_high_water_marks` for the previous
            increment. Tables without a high-water mark are dumped in full.
        timestamp_col: The column holding each row's last-modified timestamp.
    """
    options = replace(options, replace_rows=True, keyless_policy=KeylessPolicy.ERROR)
    job = DumpJob(spark, _IncrementalSource(source, since, timestamp_col), options)
    if not job.dump.folder.exists(_HIGH_WATER_MARKS_PATH):
        # Compute the marks first, because completing the dump releases its copy of the server data.
        high_water_marks = _compute_high_water_marks(job.dump, timestamp_col)
        job.run().folder.write_json(_HIGH_WATER_MARKS_PATH, high_water_marks)
    return job.dump


def read_high_water_marks(dump: DumpFolder) -> dict[str, datetime]:
    """Return the latest modification time seen by an incremental dump for each ``schema.table``."""
    if not dump.folder.exists(_HIGH_WATER_MARKS_PATH):
        raise IncompleteDumpError(
            f"{dump.folder.root} holds no finished incremental dump"
        )
    high_water_marks = dump.folder.read_json(_HIGH_WATER_MARKS_PATH)
    return {
        table: datetime.fromisoformat(timestamp)
        for table, timestamp in high_water_marks.items()
    }


@dataclass(frozen=True)
class _IncrementalSource(Source):
    """A source wrapper that filters each table to the rows of an incremental dump."""

    source: Source
    since: datetime | Mapping[str, datetime]
    column: str

    def snapshot(self, selection: TableSelection) -> Snapshot:
        full_snapshot = self.source.snapshot(selection)
        return replace(
            full_snapshot,
            tables=[self._narrow(table) for table in full_snapshot.tables],
        )

    def _narrow(self, table: TableSnapshot) -> TableSnapshot:
        since = (
            self.since
            if isinstance(self.since, datetime)
            else self.since.get(table.stem)
        )
        if since is None:
            return table
        is_timestamp_ntz = isinstance(
            table.columns[self.column].dataType, TimestampNTZType
        )
        since_expr = (
            timestamp_ntz_literal(since) if is_timestamp_ntz else instant(since)
        )
        timestamp_col = quote_name(self.column)
        incremental_filter = (
            f"({timestamp_col} >= {since_expr} OR {timestamp_col} IS NULL)"
        )
        return replace(
            table, condition=f"({table.condition or 'true'}) AND {incremental_filter}"
        )


def _compute_high_water_marks(dump: DumpFolder, timestamp_col: str) -> dict[str, str]:
    timestamp_dfs = []
    for table in dump.tables:
        df = replace(table, condition=None).rows(dump.spark)
        micros_expr = key_ordinal_expr(df, timestamp_col)
        timestamp_dfs.append(
            df.selectExpr(f"{text(table.stem)} AS stem", f"{micros_expr} AS micros")
        )
    latest_df = aggregate(
        union_all(timestamp_dfs).where("micros IS NOT NULL"), ["stem"], "max(micros)"
    )
    return {
        stem: (_EPOCH + timedelta(microseconds=micros)).isoformat()
        for stem, micros in latest_df.collect()
    }
