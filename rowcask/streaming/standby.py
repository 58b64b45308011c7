"""Continuously restore a table from a stream of backup lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from rowcask.archive.lines import LINE_KEY_COLUMNS, LINE_SORT_COLUMNS
from rowcask.archive.tuples import Archive
from rowcask.dump.reader import parse_typed_rows
from rowcask.functions.parsing import FULL, Grammar
from rowcask.parallel import run_concurrently
from rowcask.streaming.upsert_table import UpsertTable


class Standby:
    """A standby copy of one ``schema.table``, stored at ``path`` and keyed by its first column.

    Keeps the latest valid line per key, ordered by folder, file name and line number regardless of
    arrival order. Backups must therefore be named so that newer ones sort later. Rows are never
    deleted, even if they appear only in an older backup.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        columns: StructType,
        grammar: Grammar = FULL,
    ):
        self._table = table
        self._columns = columns
        self._grammar = grammar
        self._rows = UpsertTable(
            spark, f"{path}/rows", columns.names[:1], LINE_KEY_COLUMNS
        )
        self._rejected = UpsertTable(
            spark, f"{path}/quarantine", LINE_KEY_COLUMNS, ["line"]
        )
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, lines_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies backup lines; see :mod:`rowcask.archive`."""
        self._rows.create_if_missing(like=self._valid_rows(lines_df))
        self._rejected.create_if_missing(like=self._invalid_lines(lines_df))
        writer = lines_df.writeStream.option("checkpointLocation", self._checkpoint)
        return writer.foreachBatch(lambda batch_df, _: self._apply(batch_df))

    def read(self) -> DataFrame:
        """Return the restored rows, each with the ``folder`` of its source backup."""
        return self._rows.read().drop(*LINE_SORT_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return the table's invalid tuple lines, deduplicated, with their rejection reasons."""
        return self._rejected.read()

    def _apply(self, lines_df: DataFrame) -> None:
        run_concurrently(
            lines_df.sparkSession,
            lambda: self._rows.upsert(self._valid_rows(lines_df)),
            lambda: self._rejected.upsert(self._invalid_lines(lines_df)),
        )

    def _valid_rows(self, lines_df: DataFrame) -> DataFrame:
        return parse_typed_rows(
            self._archive(lines_df).valid_tuples(), self._columns, *LINE_KEY_COLUMNS
        )

    def _invalid_lines(self, lines_df: DataFrame) -> DataFrame:
        return self._archive(lines_df).rejected_lines([self._table])

    def _archive(self, lines_df: DataFrame) -> Archive:
        return Archive(lines_df, {self._table: self._columns}, self._grammar)
