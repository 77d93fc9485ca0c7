"""Brute-force DuckDB SQL reference implementations of the corpus queries, over the plain tables."""

from importlib.resources import files


def statement(name: str) -> str:
    """Load the SELECT statement from `sql/<name>.sql`."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
