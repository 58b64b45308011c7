"""Render Python values as Spark SQL constants."""

import json
from collections.abc import Iterable, Sequence


def text(value: str) -> str:
    """Build a string literal. ``$`` is escaped because Spark substitutes ``${...}`` in SQL text."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate for a string expression, or ``false`` if ``choices`` is empty."""
    in_list = ", ".join(text(choice) for choice in choices)
    return f"({value} IN ({in_list}))" if in_list else "false"


def constant_array(values: Sequence[object], element_type: str) -> str:
    """Build an array constant; dicts become structs. Catalyst constant-folds it once at any length."""
    values_json = json.dumps(list(values), ensure_ascii=False, default=str)
    return f"from_json({text(values_json)}, {text(f'array<{element_type}>')})"


def lookup_by_index(values: Sequence[object], element_type: str, index: str) -> str:
    """Build a ``values[index]`` lookup, null if out of bounds. Avoids a join for short lists."""
    return f"get({constant_array(values, element_type)}, int({index}))"
