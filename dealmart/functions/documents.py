"""SQL expressions for stricter JSON parsing than `from_json` provides.

By default, `from_json` ignores trailing text after the first value, returns partial results for
truncated documents, and continues after a syntax error inside a field. Each of these would let a
malformed record be treated as valid.
"""

from collections.abc import Collection, Mapping

from dealmart.functions import spelling
from dealmart.functions.sql import identifier, literal

# Schema that parses every top-level field as a string.
ALL_FIELDS_SCHEMA = "map<string, string>"

_END_SENTINEL = "__end_of_document__"
_DOCUMENT_WITH_SENTINEL = "__document_and_mark__"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'trouble'
)"""


def build_fields_schema(field_types: Mapping[str, str]) -> str:
    """Build a struct schema from the given field names and types, plus the end sentinel."""
    fields = {**field_types, _END_SENTINEL: "string"}
    return f"struct<{', '.join(f'{identifier(name)}: {dtype}' for name, dtype in fields.items())}>"


def get_field(document: str, path: str) -> str:
    """Return the field at a dotted path, such as `Owner.name`."""
    return ".".join([document, *map(identifier, path.split("."))])


def parse_document(
    raw_json: str, schema: str, string_paths: Collection[str] = ()
) -> str:
    """Parse JSON into a one-element array, holding null unless the input is one valid object.

    Fields at `string_paths` keep their original formatting. A corrupt field may indicate a syntax
    error or only a type mismatch; only these rare documents are reparsed to distinguish the two.
    """
    syntax_only = _parse_with_sentinel(raw_json, build_fields_schema({}))
    is_valid = f"""
        size(parsed.{_DOCUMENT_WITH_SENTINEL}) = 2 AND get(parsed.{_DOCUMENT_WITH_SENTINEL}, 1)['{_END_SENTINEL}'] IS NOT NULL
        AND (parsed.trouble IS NULL OR {syntax_only}.trouble IS NULL)"""
    document = _reparse_preserving_literals(
        f"get(parsed.{_DOCUMENT_WITH_SENTINEL}, 0)", raw_json, schema, string_paths
    )
    parsed = _parse_with_sentinel(raw_json, schema)
    return f"transform(array({parsed}), parsed -> IF({is_valid}, {document}, NULL))"


def _parse_with_sentinel(raw_json: str, schema: str) -> str:
    """Parse `[<raw_json>, <sentinel>]`. The sentinel is reached only after one complete value."""
    prefix = literal(f'{{"{_DOCUMENT_WITH_SENTINEL}":[')
    suffix = literal(f',{{"{_END_SENTINEL}":""}}]}}')
    wrapper_schema = literal(
        f"{_DOCUMENT_WITH_SENTINEL} array<{schema}>, trouble string"
    )
    return f"from_json(concat({prefix}, {raw_json}, {suffix}), {wrapper_schema}, {_STRICT_JSON_OPTIONS})"


def _reparse_preserving_literals(
    document: str, raw_json: str, schema: str, string_paths: Collection[str]
) -> str:
    """Reparse with quoted values in the rare case that a string field looks reformatted."""
    if not string_paths:
        return document
    needs_reparse = spelling.any_reformatted(
        get_field(document, path) for path in string_paths
    )
    quoted_json = spelling.quote_values(
        raw_json, {path.rpartition(".")[2] for path in string_paths}
    )
    reparsed = f"from_json({quoted_json}, {literal(schema)}, map('allowUnquotedControlChars', 'true'))"
    return f"IF({needs_reparse}, {reparsed}, {document})"
