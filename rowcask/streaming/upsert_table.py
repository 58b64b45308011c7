"""A merge-on-read table that keeps the latest row per key, regardless of arrival order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcask.operators.keyed import latest_per_key
from rowcask.storage.stored_table import StoredTable

_PARTS_PER_MERGE = 8
_LEVELS = "levels"


class UpsertTable:
    """A table deduplicated by ``key``, keeping the row with the highest ``order_by`` values.

    An upsert writes only the incoming rows and deduplication happens on read, so write cost scales
    with batch size rather than table size. Stale or duplicate rows have no effect, so replaying a
    batch is idempotent. Every eight parts at one level are compacted into one part at the next
    level, so the part count and write amplification both grow logarithmically.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        order_by: Sequence[str],
    ):
        self._table = StoredTable(spark, path)
        self._key = key
        self._order_by = order_by

    def upsert(self, rows: DataFrame) -> None:
        """Upsert ``rows`` atomically: readers see either the entire batch or none of it."""
        parts = self._table.parts()
        levels = self._table.properties().get(_LEVELS, [])
        parts.append(self._table.write_part(self._winners(rows)))
        levels.append(0)
        while levels[-_PARTS_PER_MERGE:] == [levels[-1]] * _PARTS_PER_MERGE:
            compaction_df = self._table.read_parts(
                parts[-_PARTS_PER_MERGE:], rows.schema
            )
            parts[-_PARTS_PER_MERGE:] = [
                self._table.write_part(self._winners(compaction_df))
            ]
            levels[-_PARTS_PER_MERGE:] = [levels[-1] + 1]
        self._table.commit(parts, rows.schema, {_LEVELS: levels})

    def create_if_missing(self, like: DataFrame) -> None:
        """Create the table with the schema of ``like`` if missing, so it is readable when empty."""
        self._table.create_if_missing(like.schema)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._winners(self._table.read())

    def _winners(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._key, self._order_by)
