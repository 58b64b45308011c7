"""Backtick quoting of identifiers, shared by Spark SQL and the dump's SQL dialect."""

# Regex for a quoted identifier. The capture group holds the name with backticks still escaped.
QUOTED_NAME = "`((?:[^`]++|``)++)`"


def quote_name(*parts: str) -> str:
    """Quote an identifier in Python: ``quote_name("shop", "films")`` returns `shop`.`films`."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quoted_name(*parts: str) -> str:
    """Build the SQL equivalent of :func:`quote_name` for identifiers stored in columns."""
    quoted_parts = ", ".join(
        f"concat('`', replace({part}, '`', '``'), '`')" for part in parts
    )
    return f"concat_ws('.', {quoted_parts})"


def unescape_identifier(name: str) -> str:
    """Build a SQL expression that unescapes doubled backticks in a quoted identifier's body."""
    return f"replace({name}, '``', '`')"
