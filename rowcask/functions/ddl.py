"""Generate table DDL from Spark schemas, and parse columns and foreign keys from DDL."""

import re

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from rowcask.functions.constants import text
from rowcask.functions.dump_format import DEFINITION_SETTINGS, STATEMENT_TERMINATOR
from rowcask.functions.names import QUOTED_NAME, quote_name, unescape_identifier

# Maps Spark types to SQL column types. Unlisted types are declared as text.
_SQL_TYPES = {
    BooleanType(): "tinyint(1)",
    ByteType(): "tinyint",
    ShortType(): "smallint",
    IntegerType(): "int",
    LongType(): "bigint",
    FloatType(): "float",
    DoubleType(): "double",
    BinaryType(): "longblob",
    DateType(): "date",
    TimestampType(): "timestamp(6)",
    TimestampNTZType(): "datetime(6)",
}

# Maps SQL column types to Spark types that cover their range. Unlisted types are read as strings.
_SPARK_TYPES = {
    "tinyint": ByteType(),
    "tinyint unsigned": ShortType(),
    "smallint": ShortType(),
    "smallint unsigned": IntegerType(),
    "mediumint": IntegerType(),
    "int": IntegerType(),
    "int unsigned": LongType(),
    "bigint": LongType(),
    "bigint unsigned": DecimalType(20, 0),
    "year": ShortType(),
    "float": FloatType(),
    "double": DoubleType(),
    "date": DateType(),
    "datetime": TimestampNTZType(),
    "timestamp": TimestampType(),
    "binary": BinaryType(),
    "varbinary": BinaryType(),
    "tinyblob": BinaryType(),
    "blob": BinaryType(),
    "mediumblob": BinaryType(),
    "longblob": BinaryType(),
}

_COLUMN_LINE_PATTERN = rf"\A  {QUOTED_NAME} ([A-Za-z]+)"
_COLUMN_SIZE_PATTERN = re.compile(
    _COLUMN_LINE_PATTERN + r"(?:\(([0-9]+)(?:,([0-9]+))?\))?( unsigned)?"
)
_TYPE_ARGS_PATTERN = r"\(((?:'(?:[^'\\]++|\\.)*+'|[^')]++)*+)\)"
_COLUMN_SPEC_PATTERN = (
    f"(?s){_COLUMN_LINE_PATTERN}(?:{_TYPE_ARGS_PATTERN})?( unsigned)?( NOT NULL)?"
)
_FOREIGN_KEY_PATTERN = (
    rf"(?s)\A  CONSTRAINT(?>.*?\) REFERENCES )(?:{QUOTED_NAME}\.)?{QUOTED_NAME}(?!\.)"
)


def create_table_sql(table: str, columns: StructType, key: str | None) -> str:
    """Generate a ``CREATE TABLE`` for a table without source DDL, one column or key per line."""
    lines = [
        _render_column_definition(column, column.name == key) for column in columns
    ]
    if key is not None:
        lines.append(f"  PRIMARY KEY ({quote_name(key)})")
    body = ",\n".join(lines)
    return f"CREATE TABLE {quote_name(table)} (\n{body}\n) ENGINE=InnoDB DEFAULT CHARSET=utf8mb4"


def definition_template(use_database: bool, add_drop_table: bool) -> str:
    """Return a DDL file template with placeholders for ``create_sql`` and the quoted ``schema`` and ``table``."""
    use_statement = "USE {schema}" + STATEMENT_TERMINATOR if use_database else ""
    drop_statement = (
        "DROP TABLE IF EXISTS {table}" + STATEMENT_TERMINATOR if add_drop_table else ""
    )
    return (
        use_statement
        + DEFINITION_SETTINGS
        + drop_statement
        + "{create_sql}"
        + STATEMENT_TERMINATOR
    )


def parse_ddl_columns(ddl: str) -> StructType:
    """Parse a ``CREATE TABLE`` statement into a Spark schema with types wide enough for its values."""
    key_columns = parse_primary_key(ddl)
    schema = StructType()
    for match in filter(None, map(_COLUMN_SIZE_PATTERN.match, ddl.split("\n"))):
        name = match[1].replace("``", "`")
        schema.add(
            name,
            _to_spark_type(*match.groups(default="")[1:]),
            nullable=name not in key_columns,
        )
    return schema


def parse_primary_key(ddl: str) -> list[str]:
    """Return the primary key columns of a ``CREATE TABLE`` statement, or an empty list if it has none."""
    line = next(
        (line for line in ddl.split("\n") if line.startswith("  PRIMARY KEY")), ""
    )
    return [name.replace("``", "`") for name in re.findall(QUOTED_NAME, line)]


def is_column_line(line: str) -> str:
    """Build a predicate that checks whether a DDL line declares a column."""
    return f"({line} RLIKE {text(_COLUMN_LINE_PATTERN)})"


def column_name(line: str) -> str:
    """Build an expression that extracts the name from a column definition."""
    return unescape_identifier(
        f"regexp_extract({line}, {text(_COLUMN_LINE_PATTERN)}, 1)"
    )


def column_type(line: str) -> str:
    """Build an expression that extracts a column's type, without size or attributes."""
    return f"regexp_extract({line}, {text(_COLUMN_LINE_PATTERN)}, 2)"


def parse_column_spec(line: str) -> str:
    """Build a struct of a column's ``name``, ``type``, ``sizes``, ``unsigned`` and ``not_null``."""

    def extract_group(group_no: int) -> str:
        return f"regexp_extract({line}, {text(_COLUMN_SPEC_PATTERN)}, {group_no})"

    return f"""struct(
        {column_name(line)} AS name,
        {column_type(line)} AS type,
        try_cast(split({extract_group(3)}, ',') AS array<int>) AS sizes,
        {extract_group(4)} <> '' AS unsigned,
        {extract_group(5)} <> '' AS not_null)"""


def is_primary_key_line(line: str) -> str:
    """Build a predicate that checks whether a DDL line declares the primary key."""
    return f"startswith({line}, '  PRIMARY KEY (')"


def parse_key_columns(line: str) -> str:
    """Build an expression that extracts the array of column names from a key definition."""
    names_expr = f"regexp_extract_all({line}, {text(QUOTED_NAME)})"
    return f"transform({names_expr}, name -> {unescape_identifier('name')})"


def is_foreign_key_line(line: str) -> str:
    """Build a predicate that checks whether a DDL line declares a foreign key constraint."""
    return f"({line} RLIKE {text(_FOREIGN_KEY_PATTERN)})"


def extract_parent_schema(line: str, default_schema: str) -> str:
    """Build an expression that extracts the schema of the table a foreign key references."""
    schema_expr = unescape_identifier(
        f"regexp_extract({line}, {text(_FOREIGN_KEY_PATTERN)}, 1)"
    )
    return f"coalesce(nullif({schema_expr}, ''), {default_schema})"


def parent_table(line: str) -> str:
    """Build an expression that extracts the name of the table a foreign key references."""
    return unescape_identifier(
        f"regexp_extract({line}, {text(_FOREIGN_KEY_PATTERN)}, 2)"
    )


def _render_column_definition(column: StructField, is_key: bool) -> str:
    nullability = "NOT NULL" if is_key else "NULL"
    match column.dataType:
        case DecimalType():
            column_spec = f"{column.dataType.simpleString()} {nullability}"
        case ArrayType() | MapType() | StructType():
            escaped_type = column.dataType.simpleString().replace("'", "''")
            column_spec = f"json {nullability} COMMENT '{escaped_type}'"
        case _:
            column_spec = f"{_SQL_TYPES.get(column.dataType, 'longtext')} {nullability}"
    return f"  {quote_name(column.name)} {column_spec}"


def _to_spark_type(
    sql_type: str, precision: str, scale: str, unsigned: str
) -> DataType:
    sql_type = sql_type.lower()
    if sql_type == "decimal":
        return DecimalType(min(int(precision or 10), 38), int(scale or 0))
    return _SPARK_TYPES.get(sql_type + unsigned) or _SPARK_TYPES.get(
        sql_type, StringType()
    )
