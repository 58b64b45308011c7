"""SQL expressions that parse SQL tuples into typed values.

A tuple is first split into *tokens*, the raw text of its literals. Each token is then validated
against its column's type and converted.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    CharType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    NumericType,
    ShortType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from rowcask.functions.constants import text
from rowcask.functions.literals import JSON_OPTIONS
from rowcask.functions.names import quote_name
from rowcask.functions.ordinals import SESSION_IS_UTC

# Possessive quantifiers avoid recursion in Java's regex engine, so literals can be any length.
_QUOTED_PATTERN = r"'(?:[^'\\]++|\\.)*+'"
_INTEGER_PATTERN = r"-?[0-9]++"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-5][0-9]:[0-5][0-9]"
_TOKEN_PATTERN = f"(?s)[^(),;'X]++|X?{_QUOTED_PATTERN}"

# Literals that a regex alone can validate: timestamps on any day except 29 February, and
# integers with too few digits to overflow their type.
_FAST_PATH_TIMESTAMP_PATTERN = (
    "'[1-9][0-9]{3}-(?!02-(?:29|3)|(?:0[469]|11)-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01]) "
    "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'"
)
_FAST_PATH_PATTERNS = {
    BooleanType(): "[01]",
    ByteType(): "-?[0-9]{1,2}+",
    ShortType(): "-?[0-9]{1,4}+",
    IntegerType(): "-?[0-9]{1,9}+",
    LongType(): "-?[0-9]{1,18}+",
    StringType(): _QUOTED_PATTERN,
    TimestampType(): _FAST_PATH_TIMESTAMP_PATTERN,
    TimestampNTZType(): _FAST_PATH_TIMESTAMP_PATTERN,
}

_TYPES_WITHOUT_COMMAS = (
    BooleanType | NumericType | DateType | TimestampType | TimestampNTZType
)


@dataclass(frozen=True)
class Grammar:
    """Regular expressions defining the literals allowed in a backup."""

    value: str
    decimal: str
    time: str

    def is_well_formed(self, line: str) -> str:
        """Check that a line is one complete tuple followed by a comma or semicolon."""
        pattern = rf"(?s)\A\((?:{self.value})(?:,(?:{self.value}))*+\)[,;]\z"
        return f"({line} RLIKE {text(pattern)})"

    def tokens(self, line: str) -> str:
        """Split a line into an array of tokens; null if the line is malformed."""
        return f"IF({self.is_well_formed(line)}, {_tokenize_with_regex(line)}, NULL)"

    def fits(self, token: str, data_type: DataType) -> str:
        """Check that a token is ``NULL`` or a valid, in-range literal of ``data_type``."""
        is_parseable = f"{parse_typed_value(token, data_type)} IS NOT NULL"
        match data_type:
            case BooleanType():
                condition = f"{token} IN ('0', '1')"
            case StringType():
                condition = f"startswith({token}, '\\'')"
            case DecimalType(scale=scale):
                pattern = self.decimal.replace("SCALE", str(scale))
                condition = f"{_is_full_match(token, pattern)} AND {is_parseable}"
            case DateType():
                condition = (
                    f"{_is_full_match(token, f"'{_DATE_PATTERN}'")} AND {is_parseable}"
                )
            case TimestampType() | TimestampNTZType():
                condition = f"{_is_full_match(token, self.time)} AND {is_parseable}"
            case _:
                condition = is_parseable
        return f"({token} = 'NULL' OR {condition})"


# For backups containing only integers and quoted strings. Decimals are quoted and padded to their
# full scale; timestamps have second precision and a year of 1000 or later.
STRICT = Grammar(
    value=f"{_QUOTED_PATTERN}|{_INTEGER_PATTERN}|NULL",
    decimal=rf"'{_INTEGER_PATTERN}\.[0-9]{{SCALE}}'",
    time=f"'(?!0){_DATE_PATTERN} {_TIME_PATTERN}'",
)

# Extends STRICT with what this library writes: unquoted fractions, hex literals and microseconds.
FULL = Grammar(
    value=rf"{_QUOTED_PATTERN}|{_INTEGER_PATTERN}(?:\.[0-9]++)?+(?:[Ee][-+]?[0-9]++)?+|NULL|X'[0-9A-Fa-f]*+'",
    decimal=rf"('?){_INTEGER_PATTERN}(?:\.[0-9]{{0,SCALE}})?(?:E-[0-9]+)?\1",
    time=rf"'{_DATE_PATTERN} {_TIME_PATTERN}(?:\.[0-9]{{1,6}})?'",
)


def passes_fast_validation(line: str, schema: StructType) -> str:
    """Validate a line against ``schema`` with a single regex match.

    Under either grammar, this accepts nearly all valid lines and no invalid ones. Only lines that
    fail it need to be tokenized and converted.
    """
    field_patterns = (
        f"(?:{_get_fast_path_pattern(field.dataType)}{'|NULL' if field.nullable else ''})"
        for field in schema
    )
    return _is_full_match(line, rf"(?s)\({','.join(field_patterns)}\)[,;]")


def tokenize_tuple(tuple_text: str, schema: StructType) -> str:
    """Split a tuple into an array of tokens. The tuple must already conform to ``schema``."""
    if all(isinstance(field.dataType, _TYPES_WITHOUT_COMMAS) for field in schema):
        return f"split({trim_bytes(tuple_text, 1, 1)}, ',')"
    return _tokenize_with_regex(tuple_text)


def parse_typed_columns(tokens: str, schema: StructType) -> list[str]:
    """Build one aliased expression per column, parsing the token at that column's position."""
    return [
        f"{parse_typed_value(f'get({tokens}, {index})', field.dataType)} AS {quote_name(field.name)}"
        for index, field in enumerate(schema)
    ]


def parse_typed_value(token: str, data_type: DataType) -> str:
    """Parse a token as ``data_type``; null for ``NULL`` or if the conversion fails."""
    token = f"IF({token} = 'NULL', NULL, {token})"
    unquoted = trim_bytes(token, 1, 1)
    match data_type:
        case BooleanType():
            return f"({token} <> '0')"
        case IntegralType():
            return f"try_cast({token} AS {data_type.simpleString()})"
        case NumericType():
            return f"try_cast(replace({token}, '\\'') AS {data_type.simpleString()})"
        case DateType() | TimestampNTZType():
            return f"try_cast({unquoted} AS {data_type.simpleString()})"
        case TimestampType():
            return f"try_cast(IF({SESSION_IS_UTC}, {unquoted}, concat({unquoted}, 'Z')) AS timestamp)"
        case StringType() | VarcharType() | CharType() | NullType():
            return unquote_string(token)
        case BinaryType():
            hex_digits = trim_bytes(token, 2, 1)
            return f"IF(startswith({token}, 'X'), unhex({hex_digits}), binary({unquote_string(token)}))"
        case ArrayType() | StructType() | MapType():
            return f"from_json({unquote_string(token)}, {text(data_type.json())}, {JSON_OPTIONS})"
    raise TypeError(f"a value of type {data_type.simpleString()} has no SQL literal")


def parse_untyped_value(token: str) -> str:
    """Parse a token as an unquoted, unescaped string; null for ``NULL``."""
    return f"IF(startswith({token}, '\\''), {unquote_string(token)}, nullif({token}, 'NULL'))"


def unquote_string(token: str) -> str:
    r"""Strip a string literal's quotes and unescape it once, from left to right.

    ``\n`` becomes a line feed, ``\r`` a carriage return, and any other escaped character itself.
    """
    unquoted = trim_bytes(token, 1, 1)
    # Append a space to each escaped backslash so that its second character is not misread as the
    # start of \n or \r. The final step removes the space while resolving the remaining escapes.
    value = unquoted
    for old, new in (("\\\\", "\\\\ "), ("\\n", "\n"), ("\\r", "\r")):
        value = f"replace({value}, {text(old)}, {text(new)})"
    value = f"regexp_replace({value}, {text(r'(?s)\\(?:(\\) |(.))')}, '$1$2')"
    return f"IF(contains({unquoted}, '\\\\'), {value}, {unquoted})"


def escape_newlines(tuple_text: str) -> str:
    r"""Escape raw line feeds in a tuple as ``\n`` without changing its parsed values."""
    unescaped = f"regexp_replace({tuple_text}, {text(r'(\\[^\n])|\\(\n)')}, '$1$2')"
    return f"IF(contains({tuple_text}, '\\n'), replace({unescaped}, '\\n', '\\\\n'), {tuple_text})"


def trim_bytes(value: str, leading: int | str, trailing: int) -> str:
    """Trim leading and trailing bytes. Slicing by character would scan the whole string."""
    length = f"octet_length({value}) - ({leading}) - {trailing}"
    return f"string(substring(binary({value}), {leading} + 1, {length}))"


def first_token(tuple_text: str) -> str:
    """Extract a tuple's first token, which must not be a quoted string."""
    return (
        f"substring(substring_index(substring_index({tuple_text}, ',', 1), ')', 1), 2)"
    )


def _get_fast_path_pattern(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType) and 0 < data_type.scale < data_type.precision:
        integer_digits = data_type.precision - data_type.scale
        return rf"'-?[0-9]{{1,{integer_digits}}}+\.[0-9]{{{data_type.scale}}}'"
    return _FAST_PATH_PATTERNS.get(data_type, "(?!)")


def _tokenize_with_regex(tuple_text: str) -> str:
    return f"regexp_extract_all({tuple_text}, {text(_TOKEN_PATTERN)}, 0)"


def _is_full_match(value: str, pattern: str) -> str:
    return f"{value} RLIKE {text(rf'\A(?:{pattern})\z')}"
