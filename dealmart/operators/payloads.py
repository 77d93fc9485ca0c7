"""Schema-on-read: declare typed columns over a JSON payload and parse only the requested fields."""

import re
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dealmart.functions import documents, values
from dealmart.functions.sql import identifier, is_in, literal

DOCUMENT = "document"


def filter_by_modules(records: DataFrame, *modules: str) -> DataFrame:
    """Return the records of the given modules, including soft-deleted ones."""
    return records.filter(is_in("module", modules))


def live(records: DataFrame, *modules: str) -> DataFrame:
    """Return the records of the given modules (default: all), excluding soft-deleted ones."""
    return (filter_by_modules(records, *modules) if modules else records).filter(
        "is_deleted = 0"
    )


def prefilter_by_text(df: DataFrame, value: str) -> DataFrame:
    """Drop payloads that cannot contain `value`, using a substring check much cheaper than parsing.

    Callers must still filter on the parsed value. The only other JSON encoding of letters, digits
    and spaces is `\\u00..`, so payloads with such an escape are kept. No filter is applied if
    `value` contains any other character.
    """
    if not re.fullmatch(r"[A-Za-z0-9 ]+", value):
        return df
    predicates = (f"contains(payload, {literal(text)})" for text in (value, "\\u00"))
    return df.filter(" OR ".join(predicates))


def _parse_document_sql(source: str, schema: str, text_paths: Collection[str]) -> str:
    """Build SQL that parses `source` inside a generator. Spark inlines a projected expression into
    every filter that uses it, so a plain projection would parse each row once per predicate.
    """
    return (
        f"explode({documents.parse_document(source, schema, text_paths)}) AS {DOCUMENT}"
    )


def with_document(
    df: DataFrame, source: str, schema: str, text_paths: Collection[str] = ()
) -> DataFrame:
    """Add `document` by parsing `source`; null unless the whole string is a single JSON object."""
    return df.selectExpr("*", _parse_document_sql(source, schema, text_paths))


_TYPE_CONVERTERS = {
    "text": str,
    "number": values.as_number,
    "flag": values.as_flag,
    "instant": values.as_instant,
    "date": values.as_date,
}


@dataclass(frozen=True)
class PayloadField:
    """A payload field and the type to read it as."""

    kind: str
    path: str

    @property
    def name(self) -> str:
        """The name of the column that holds the extracted value."""
        return identifier(f"{self.kind}_{self.path.replace('.', '_')}")

    @property
    def sql(self) -> str:
        """The SQL expression that extracts, converts and aliases the field."""
        return f"{_TYPE_CONVERTERS[self.kind](documents.get_field(DOCUMENT, self.path))} AS {self.name}"


@dataclass(frozen=True)
class ColumnSpec:
    """A column's SQL expression and the payload fields it depends on."""

    sql: str
    readings: tuple[PayloadField, ...] = ()


def _field(kind: str, path: str) -> ColumnSpec:
    field = PayloadField(kind, path)
    return ColumnSpec(field.name, (field,))


def text(path: str) -> ColumnSpec:
    """Read a field as text. Strings are unescaped; other values keep their raw JSON text."""
    return _field("text", path)


def number(path: str) -> ColumnSpec:
    """Read a field as a double."""
    return _field("number", path)


def flag(path: str) -> ColumnSpec:
    """Read a field as a boolean."""
    return _field("flag", path)


def timestamp(path: str) -> ColumnSpec:
    """Read a field as a timestamp with second precision."""
    return _field("instant", path)


def date(path: str) -> ColumnSpec:
    """Read a field as a UTC date."""
    return _field("date", path)


def source_column(column: str) -> ColumnSpec:
    """Reference an existing column of the input row."""
    return ColumnSpec(column)


def derived(build_sql: Callable[..., str], *inputs: ColumnSpec) -> ColumnSpec:
    """Derive a column spec from a SQL expression over other specs."""
    fields = tuple(field for spec in inputs for field in spec.readings)
    return ColumnSpec(build_sql(*(spec.sql for spec in inputs)), fields)


def first_of(*specs: ColumnSpec) -> ColumnSpec:
    """Coalesce several column specs to their first non-null value."""
    return derived(lambda *exprs: f"coalesce({', '.join(exprs)})", *specs)


def _build_schema(paths: Iterable[str]) -> str:
    """Build a schema with string leaves, as a typed leaf would silently lose `"50"` or `50.0`."""
    subfields_by_name: dict[str, set[str]] = {}
    for path in paths:
        name, *subfields = path.split(".")
        subfields_by_name.setdefault(name, set()).update(subfields)
    field_types = {}
    for name, subfields in subfields_by_name.items():
        leaves = ", ".join(f"{identifier(leaf)}: string" for leaf in sorted(subfields))
        field_types[name] = f"struct<{leaves}>" if leaves else "string"
    return documents.build_fields_schema(field_types)


def _projection_steps(
    columns: Mapping[str, ColumnSpec], keep: Sequence[str]
) -> Iterator[list[str]]:
    """Yield the select lists that parse `payload`, extract its fields and compute `columns`."""
    fields = dict.fromkeys(
        field for spec in columns.values() for field in spec.readings
    )
    if fields:
        schema = _build_schema(field.path for field in fields)
        text_paths = [field.path for field in fields if field.kind == "text"]
        yield ["*", _parse_document_sql("payload", schema, text_paths)]
        yield ["*", *(field.sql for field in fields)]
    yield [
        *keep,
        *(f"{spec.sql} AS {identifier(name)}" for name, spec in columns.items()),
    ]


def project(
    df: DataFrame, columns: Mapping[str, ColumnSpec], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns followed by `columns`, parsing each `payload` at most once."""
    for step in _projection_steps(columns, keep):
        df = df.selectExpr(*step)
    return df


def subquery(source: str, keep: Sequence[str], **columns: ColumnSpec) -> str:
    """Build the SQL subquery form of `project`. `source` is a table with an optional WHERE clause."""
    for step in _projection_steps(columns, keep):
        source = f"(SELECT {', '.join(step)} FROM {source})"
    return source


class TypedView:
    """Typed columns over the given modules' payloads. Rows with a malformed payload are kept."""

    def __init__(self, *modules: str, **columns: ColumnSpec):
        self.modules = modules
        self.columns = columns

    def read(self, records: DataFrame, *columns: str) -> DataFrame:
        """Apply the view to live stored records. Pass `columns` to parse only the fields they need."""
        return self.project(live(records, *self.modules), *columns)

    def project(
        self, df: DataFrame, *columns: str, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Project the view's columns from any DataFrame with a `payload`, such as a feed."""
        return project(
            df, {name: self.columns[name] for name in columns or self.columns}, keep
        )
