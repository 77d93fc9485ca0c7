"""Independent reference implementations of the queries, in DuckDB SQL over the plain tables.

Each file in `sql/` defines the relation of the same name and may select from the others.
"""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_sql_definitions() -> dict[str, str]:
    entries = (files(__package__) / "sql").iterdir()
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in entries
    }


def names() -> set[str]:
    """Return the names of the relations that have a SQL definition."""
    return set(_load_sql_definitions())


def _resolve_dependencies(name: str) -> list[str]:
    sources = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_sql_definitions()[name])
    dependencies = [
        n
        for source in sources
        if source in names()
        for n in _resolve_dependencies(source)
    ]
    return list(dict.fromkeys([*dependencies, name]))


def statement(name: str) -> str:
    """Build a self-contained SELECT for the named relation, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{n} AS (\n{_load_sql_definitions()[n]})" for n in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
