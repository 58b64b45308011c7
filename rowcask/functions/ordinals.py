"""Map chunk keys to 64-bit ordinals so that one planner handles integers, dates and timestamps.

Dates map to days and timestamps to microseconds since 1970-01-01. Timestamps without a time zone
are treated as UTC. All results are independent of the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

_NTZ_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Catalyst constant-folds this predicate, so UTC sessions skip the time zone conversion.
SESSION_IS_UTC = "current_timezone() IN ('UTC', 'Etc/UTC')"


def has_ordinal(data_type: DataType) -> bool:
    """Return whether a column of this type can be used as a chunk key."""
    return isinstance(
        data_type, IntegralType | DateType | TimestampType | TimestampNTZType
    )


def to_ordinal(value: str, data_type: DataType) -> str:
    """Build a ``bigint`` expression that preserves the ordering and equality of ``value``."""
    match data_type:
        case IntegralType() | DecimalType(scale=0):
            return f"bigint({value})"
        case DateType():
            return f"bigint(unix_date({value}))"
        case TimestampType():
            return f"unix_micros({value})"
        case TimestampNTZType():
            days = f"bigint(unix_date(date({value})))"
            minutes = f"({days} * 24 + hour({value})) * 60 + minute({value})"
            return f"(({minutes}) * 60000000 + bigint(extract(SECOND FROM {value}) * 1000000))"
    raise TypeError(
        f"a column of type {data_type.simpleString()} cannot be a chunk key"
    )


def ordinal_to_literal(ordinal: int, data_type: DataType) -> str:
    """Convert an ordinal back to a typed SQL constant, which allows predicate pushdown."""
    match data_type:
        case DateType():
            return f"date_from_unix_date({ordinal})"
        case TimestampType():
            return f"timestamp_micros({ordinal})"
        case TimestampNTZType():
            return to_utc_ntz(f"timestamp_micros({ordinal})")
    return str(ordinal)


def to_utc_ntz(timestamp: str) -> str:
    """Build a SQL expression that converts a ``timestamp`` to a ``timestamp_ntz`` in UTC."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp}), {_NTZ_EPOCH})"


def instant(dt: datetime) -> str:
    """Return a ``timestamp`` literal. Naive datetimes are treated as UTC."""
    aware_dt = dt if dt.tzinfo else dt.replace(tzinfo=UTC)
    return f"TIMESTAMP '{aware_dt.isoformat()}'"


def timestamp_ntz_literal(dt: datetime) -> str:
    """Return a ``timestamp_ntz`` literal."""
    return f"TIMESTAMP_NTZ '{dt.replace(tzinfo=None).isoformat()}'"
