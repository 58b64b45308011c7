"""Maintain a table replica from a change data capture (CDC) stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rowcask.operators.changes import LOG_ORDER, to_upserts_and_deletes
from rowcask.streaming.upsert_table import UpsertTable


class Replica:
    """A table replica stored at ``path``, with the given key and value columns.

    Each row stores the log position of its latest change, and deleted rows are kept as tombstones.
    Late or duplicate changes therefore never overwrite newer data or restore deleted rows, so no
    watermark is needed and changes may arrive arbitrarily late.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, values: Sequence[str]):
        self._key = key
        self._values = values
        self._rows = UpsertTable(spark, f"{path}/rows", [key], LOG_ORDER)
        self._checkpoint = f"{path}/checkpoint"

    def follow(self, changes_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies CDC events; see :mod:`rowcask.operators.changes`."""
        updates_df = to_upserts_and_deletes(changes_df, self._key, self._values)
        self._rows.create_if_missing(like=updates_df)
        writer = updates_df.writeStream.option("checkpointLocation", self._checkpoint)
        return writer.foreachBatch(lambda batch_df, _: self._rows.upsert(batch_df))

    def read(self) -> DataFrame:
        """Return each key's ``deleted`` flag, values and log position, including tombstones."""
        return self._rows.read()
