"""Preserve the original formatting of JSON numbers, arrays and objects in string fields.

Spark re-serializes these values when parsing them as strings, so the code `12345678.90` becomes
`1.23456789E7`. Quoting the value before parsing preserves its original text.
"""

import re
import uuid
from collections.abc import Collection, Iterable

from dealmart.functions.sql import literal

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?\d[\d.eE+-]*+"
# Matches JSON text up to and including the next bracket outside a string.
_UP_TO_BRACKET = rf'(?:[^"\[\]{{}}]++|{_STRING})*+[\[\]{{}}]'
# Randomly generated per process to avoid collisions with document content.
_NUMBER_MARKER = f"number-{uuid.uuid4().hex}:"

# Matches a line starting with a re-serialized array, object, decimal or zero (possibly from -0).
_REFORMATTED_LINE = r'\n(?:[\[{"]|-?\d++\.\d|0\n)'

# Matches a quote or backslash between the markers U+0001 and U+0002, starting from the opening
# marker or the previous match. Valid JSON cannot contain these two characters unescaped.
_NEEDS_ESCAPE = r'((?:\x01|\G(?<=["\\]))[^"\\\x02]*+)(["\\])'


def any_reformatted(string_exprs: Iterable[str]) -> str:
    """Check whether any parsed string may differ from its original JSON text."""
    return rf"concat_ws('\n', '', {', '.join(string_exprs)}, '') RLIKE {literal(_REFORMATTED_LINE)}"


def _mark_values(raw_json: str, key: str) -> str:
    """Wrap each unquoted value of `key` in markers, tracking bracket depth to find its end."""
    marked_numbers = (
        rf"regexp_replace(piece, {literal(f'({key})({_NUMBER})')}, '$1\u0001$2\u0002')"
    )
    opening_pattern = literal(rf"({key})([\[{{])\z")
    merge_expr = rf"""CASE
        WHEN seen.depth > 0 AND right(piece, 1) IN ('[', '{{')
            THEN struct(seen.text || piece AS text, seen.depth + 1 AS depth)
        WHEN seen.depth > 0
            THEN struct(
                seen.text || piece || IF(seen.depth = 1, '\u0002', '') AS text,
                seen.depth - 1 AS depth
            )
        ELSE struct(
            seen.text || regexp_replace({marked_numbers}, {opening_pattern}, '$1\u0001$2') AS text,
            int(piece RLIKE {opening_pattern}) AS depth
        )
    END"""
    segments = f"regexp_extract_all({raw_json}, {literal(_UP_TO_BRACKET)}, 0)"
    return f"aggregate({segments}, struct('' AS text, 0 AS depth), (seen, piece) -> {merge_expr}).text"


def quote_values(raw_json: str, field_names: Collection[str]) -> str:
    """Quote the values of the named fields in valid JSON: `{"A":1.50}` becomes `{"A":"1.50"}`.

    Wraps each value in markers, escapes the quotes and backslashes between them, then replaces
    the markers with quotes.
    """
    key_pattern = rf'"(?:{"|".join(sorted(map(re.escape, field_names)))})"\s*:\s*'
    escaped = rf"regexp_replace({_mark_values(raw_json, key_pattern)}, {literal(_NEEDS_ESCAPE)}, '$1\\\\$2')"
    return rf"""translate({escaped}, '\u0001\u0002', '""')"""


def mask_numbers(raw_json: str) -> str:
    """Wrap every number in valid JSON in a marker-prefixed string so parsers cannot round it."""
    next_number_pattern = literal(rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})')
    return f"""regexp_replace({raw_json}, {next_number_pattern}, '$1"{_NUMBER_MARKER}$2"')"""


def unmask_numbers(masked_json: str) -> str:
    """Reverse `mask_numbers` on a JSON fragment, which may be a bare number."""
    return f"""regexp_replace({masked_json}, '"?{_NUMBER_MARKER}([^"]*+)"?', '$1')"""
