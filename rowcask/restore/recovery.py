"""Point-in-time recovery of a table from a backup and the change log."""

from datetime import datetime

from pyspark.sql import DataFrame

from rowcask.functions.ordinals import instant
from rowcask.operators.changes import LOG_ORDER, apply_changes
from rowcask.sources.position import LogPosition
from rowcask.storage.stored_table import StoredTable

_LAST_APPLIED_KEY = "last_applied_position"


def recover_table(
    backup: DataFrame,
    start: LogPosition | None,
    changes: DataFrame,
    key: str,
    until: datetime,
    target: StoredTable,
) -> DataFrame:
    """Replay the changes made before ``until`` onto a backup, starting at its log position.

    The last replayed position is committed with the rows; see :func:`get_last_applied_position`.

    Args:
        backup: The backed-up rows, with the columns for which the log has new values.
        start: The log position recorded by the backup. If None, nothing is replayed.
        changes: The change log, as described in :mod:`rowcask.operators.changes`.
        key: The table's key column.
        until: The point in time to recover to (exclusive).
        target: Where to store the recovered table.

    Returns:
        The recovered rows with ``origin``: ``log`` if a change wrote the row, else ``backup``.
    """
    replay_filter = (
        f"{start.reached()} AND changed_at < {instant(until)}" if start else "false"
    )
    changes_to_apply = changes.where(replay_filter)
    (last_position,) = changes_to_apply.selectExpr(
        f"max(struct({', '.join(LOG_ORDER)}))"
    ).first()
    recovered = apply_changes(backup, changes_to_apply, key).selectExpr(
        *backup.columns, "IF(from_log, 'log', 'backup') AS origin"
    )
    return target.replace(recovered, {_LAST_APPLIED_KEY: last_position})


def get_last_applied_position(table: StoredTable) -> LogPosition | None:
    """Return the last log position replayed during the table's recovery, if any."""
    position = table.properties().get(_LAST_APPLIED_KEY)
    return LogPosition(*position) if position else None
