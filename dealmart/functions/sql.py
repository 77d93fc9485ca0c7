"""Quoting helpers for building Spark SQL expressions."""

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def identifier(name: str) -> str:
    """Quote `name` as a column or field identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_in(column: str, values: Iterable[str]) -> str:
    """Build an `IN` predicate for string values, or `false` if `values` is empty."""
    in_list = ", ".join(map(literal, values))
    return f"({column} IN ({in_list}))" if in_list else "false"
