"""SQL expressions that serialize typed values as SQL literals and rows as SQL tuples.

Literals never contain raw line breaks, so each line of a dump holds at most one row. This lets a
restore split files at any offset and read the splits in parallel.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    CharType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rowcask.functions.constants import text
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import SESSION_IS_UTC, to_utc_ntz

# (character, escape sequence) pairs for string literals. The backslash must come first so that
# backslashes added by the other escapes are not escaped again.
ESCAPES = (
    ("\\", "\\\\"),
    ("'", "\\'"),
    ('"', '\\"'),
    ("\n", "\\n"),
    ("\r", "\\r"),
)

# Spark's JSON defaults would truncate timestamps to milliseconds and use the session time zone.
JSON_OPTIONS = (
    "map('timeZone', 'UTC', "
    "'timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS', "
    "'timestampNTZFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSS')"
)


def tuple_text(schema: StructType) -> str:
    """Serialize a row as ``(value,value,...)``, in schema order."""
    values = ", ',', ".join(
        literal(quote_name(field.name), field.dataType) for field in schema
    )
    return f"concat('(', {values}, ')')"


def literal(value: str, data_type: DataType) -> str:
    """Serialize a value as a SQL literal. Null, NaN and infinities become an unquoted ``NULL``.

    Numbers are unquoted and booleans become 1 or 0. Strings are quoted and escaped, and binary
    values use ``X'..'``. Timestamps are quoted, in UTC, with microseconds only when non-zero.
    Arrays, maps and structs become quoted JSON.
    """
    return f"coalesce({_literal_or_null(_nullify_non_finite(value, data_type), data_type)}, 'NULL')"


def count_non_finite(schema: StructType) -> str:
    """Count a row's non-finite values, nested ones included, which :func:`literal` nullifies."""
    counts = [
        _count_non_finite(quote_name(field.name), field.dataType)
        for field in schema
        if _contains_floats(field.dataType)
    ]
    return " + ".join(counts) or "0"


def is_nested(data_type: DataType) -> bool:
    """Return whether the type is an array, map or struct, all of which are dumped as JSON."""
    return isinstance(data_type, ArrayType | MapType | StructType)


def json_text(value: str) -> str:
    """Serialize a nested value as compact JSON."""
    return f"to_json({value}, {JSON_OPTIONS})"


def _literal_or_null(value: str, data_type: DataType) -> str:
    match data_type:
        case BooleanType():
            return f"string(int({value}))"
        case NumericType() | NullType():
            return f"string({value})"
        case StringType() | VarcharType() | CharType():
            return _single_quote(_escape(value))
        case BinaryType():
            return f"concat('X', {_single_quote(f'hex({value})')})"
        case DateType():
            return _single_quote(f"string({value})")
        case TimestampType():
            utc_string = (
                f"IF({SESSION_IS_UTC}, string({value}), string({to_utc_ntz(value)}))"
            )
            return _single_quote(_pad_fractional_seconds(utc_string))
        case TimestampNTZType():
            return _single_quote(_pad_fractional_seconds(f"string({value})"))
        case ArrayType() | StructType() | MapType(keyType=StringType()):
            return _single_quote(_escape(json_text(value)))
    raise TypeError(f"a value of type {data_type.simpleString()} has no SQL literal")


def _single_quote(value: str) -> str:
    return f"concat('\\'', {value}, '\\'')"


def _escape(value: str) -> str:
    for character, escape in ESCAPES:
        value = f"replace({value}, {text(character)}, {text(escape)})"
    return value


def _pad_fractional_seconds(timestamp: str) -> str:
    """Restore the trailing zeros of fractional seconds, which a cast to string drops."""
    has_fraction = f"octet_length({timestamp}) > 19 AND instr({timestamp}, '.') = 20"
    return f"IF({has_fraction}, rpad({timestamp}, 26, '0'), {timestamp})"


def _contains_floats(data_type: DataType) -> bool:
    match data_type:
        case ArrayType(elementType=item_type) | MapType(valueType=item_type):
            return _contains_floats(item_type)
        case StructType():
            return any(_contains_floats(field.dataType) for field in data_type)
    return isinstance(data_type, FloatType | DoubleType)


def _is_non_finite(value: str) -> str:
    # Spark orders NaN above infinity, so one comparison covers NaN and both infinities.
    return f"abs({value}) >= double('Infinity')"


def _nullify_non_finite(value: str, data_type: DataType) -> str:
    if not _contains_floats(data_type):
        return value
    match data_type:
        case ArrayType(elementType=item_type):
            return (
                f"transform({value}, item -> {_nullify_non_finite('item', item_type)})"
            )
        case MapType(valueType=item_type):
            return f"transform_values({value}, (name, item) -> {_nullify_non_finite('item', item_type)})"
        case StructType():
            fields = ", ".join(
                f"{text(field.name)}, "
                + _nullify_non_finite(
                    f"{value}.{quote_name(field.name)}", field.dataType
                )
                for field in data_type
            )
            return f"IF({value} IS NULL, NULL, named_struct({fields}))"
    return f"IF({_is_non_finite(value)}, NULL, {value})"


def _count_non_finite(value: str, data_type: DataType) -> str:
    match data_type:
        case ArrayType(elementType=item_type):
            merge_expr = (
                f"(total, item) -> total + {_count_non_finite('item', item_type)}"
            )
            return f"coalesce(aggregate({value}, 0, {merge_expr}), 0)"
        case MapType(valueType=item_type):
            return _count_non_finite(f"map_values({value})", ArrayType(item_type))
        case StructType():
            return " + ".join(
                _count_non_finite(f"{value}.{quote_name(field.name)}", field.dataType)
                for field in data_type
                if _contains_floats(field.dataType)
            )
    return f"IF({_is_non_finite(value)}, 1, 0)"
