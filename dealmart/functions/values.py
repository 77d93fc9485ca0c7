"""Strict SQL parsers that convert a string field to a typed value, or null if it is invalid.

Spark's built-in casts are too lenient (`2025-4-1`, ` 12 `, `1d`, `NaN`) and interpret timestamps
without an offset in the session time zone. These parsers validate the format and always use UTC.
"""

from dealmart.functions.sql import literal

_JSON_NUMBER = r"^-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_DATE_PREFIX_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d"
_DATE_ONLY_PATTERN = _DATE_PREFIX_PATTERN + r"\z"
_TIMESTAMP_PATTERN = (
    _DATE_PREFIX_PATTERN + r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?(?:Z|[+-]\d\d:\d\d)?)?\z"
)

SECONDS_PER_DAY = 86_400


def as_number(text: str) -> str:
    """Parse the text as a double if it is a valid JSON number."""
    return f"CASE WHEN {text} RLIKE {literal(_JSON_NUMBER)} THEN CAST({text} AS DOUBLE) END"


def as_flag(text: str) -> str:
    """Parse the text as a boolean if it is exactly `true` or `false`."""
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def as_instant(text: str) -> str:
    """Parse an ISO date or timestamp, truncated to seconds. Assume UTC if it has no offset."""
    local_datetime = f"rpad({text}, 19, 'T00:00:00')"
    has_offset = f"octet_length({text}) > 19 AND substr({text}, -6, 1) IN ('+', '-')"
    utc_offset = f"IF({has_offset}, substr({text}, -6), 'Z')"
    return (
        f"CASE WHEN {text} RLIKE {literal(_TIMESTAMP_PATTERN)} "
        f"THEN try_cast(concat({local_datetime}, {utc_offset}) AS TIMESTAMP) END"
    )


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    epoch_days = f"floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})"
    return f"date_from_unix_date(CAST({epoch_days} AS INT))"


def format_utc_timestamp(timestamp: str) -> str:
    """Format a timestamp as `YYYY-MM-DDTHH:MM:SSZ`, regardless of the session time zone."""
    utc_datetime = (
        f"timestampadd(SECOND, unix_seconds({timestamp}), TIMESTAMP_NTZ '1970-01-01')"
    )
    return f"translate(string({utc_datetime}), ' ', 'T') || 'Z'"


def as_date(text: str) -> str:
    """The UTC date of an ISO date or time: `2025-04-01T02:00:00+05:30` is 31 March."""
    return to_utc_date(as_instant(text))


def as_strict_date(text: str) -> str:
    """Parse the text as a date if it is a valid calendar date in exactly `YYYY-MM-DD` format."""
    return f"CASE WHEN {text} RLIKE {literal(_DATE_ONLY_PATTERN)} THEN try_cast({text} AS DATE) END"
