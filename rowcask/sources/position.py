"""The source log position from which replication or recovery must resume."""

import re
from collections.abc import Iterable, Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from rowcask.functions.constants import text
from rowcask.functions.ordinals import instant
from rowcask.operators.changes import LOG_ORDER

FILE_LABEL = "Master File:"
OFFSET_LABEL = "Master Position:"

# Line templates for the position file, keyed by the server's log status columns.
_POSITION_LINES = {
    "file": FILE_LABEL + " {}",
    "position": OFFSET_LABEL + "  {}",
    "binlog_do_db": "Binlog Do DB:  {}",
    "binlog_ignore_db": "Binlog Ignore DB:  {}",
    "executed_gtid_set": "Executed Gtid Set:  {}",
}

# Line templates for the replication file, keyed by the server's replica status columns.
_REPLICATION_LINES = {
    "connection_name": "Connection Name:  {}",
    "relay_master_log_file": "  Relay Master Log File:  {}",
    "master_host": "  Master Host:  {}",
    "master_port": "  Master Port:  {}",
    "exec_master_log_pos": "  Exec Master Log Pos:  {}",
    "executed_gtid_set": "  Executed GTID Set:  {}",
    "gtid_slave_pos": "  GTID Slave Pos:  {}",
}


class LogPosition(NamedTuple):
    """A position in a change log, ordered by file name, then offset."""

    log_file: str
    log_pos: int

    def reached(self) -> str:
        """Return a SQL predicate for changes at or after this position; it can prune log files."""
        file_literal = text(self.log_file)
        return f"(log_file > {file_literal} OR (log_file = {file_literal} AND log_pos >= {self.log_pos}))"


def find_position_at(changes_df: DataFrame, timestamp: datetime) -> LogPosition | None:
    """Return the lowest log position of a change made at or after ``timestamp``, if any."""
    filtered_df = changes_df.where(f"changed_at >= {instant(timestamp)}")
    (min_position,) = filtered_df.selectExpr(
        f"min(struct({', '.join(LOG_ORDER)}))"
    ).first()
    return LogPosition(*min_position) if min_position else None


def format_position(position: LogPosition | None) -> str:
    """Format the position file, leaving its values empty if ``position`` is None."""
    log_file, log_pos = position or (None, None)
    return format_log_status({"file": log_file, "position": log_pos})


def format_log_status(status: Mapping[str, object]) -> str:
    """Format the position file from a server's log status, keyed by lowercase column name."""
    default_filters = {"binlog_do_db": None, "binlog_ignore_db": None}
    return _format_status_lines({**default_filters, **status}, _POSITION_LINES)


def format_replication_status(channels: Iterable[Mapping[str, object]]) -> str:
    """Format the replication file, which records the server's progress on each channel."""
    return "".join(
        _format_status_lines(
            {"connection_name": status.get("channel_name"), **status},
            _REPLICATION_LINES,
        )
        for status in channels
    )


def parse_position(lines: Iterable[str]) -> LogPosition | None:
    """Parse the log position from a position file, using the first line with each label."""
    lines = list(lines)
    log_file = _find_first_value(lines, FILE_LABEL, "[^ ].*")
    log_pos = _find_first_value(lines, OFFSET_LABEL, "0*[0-9]{1,18}")
    return LogPosition(log_file, int(log_pos)) if log_file and log_pos else None


def _format_status_lines(
    status: Mapping[str, object], templates: Mapping[str, str]
) -> str:
    values = {
        name: "" if value is None else str(value) for name, value in status.items()
    }
    return "".join(
        template.format(values[name].replace("\n", "")) + "\n"
        for name, template in templates.items()
        if name in values
    )


def _find_first_value(lines: list[str], label: str, pattern: str) -> str | None:
    line = next((line for line in lines if line.startswith(label)), "")
    match = re.fullmatch(f"{label} +({pattern})", line)
    return match[1] if match else None
