"""Exceptions that callers can handle, and argument validation helpers."""

from collections.abc import Iterable, Sequence
from datetime import date


class DealmartError(Exception):
    """Base class for this package's exceptions."""


class InvalidRequestError(DealmartError, ValueError):
    """An argument is unrecognized or out of range."""


class MissingTableError(DealmartError):
    """A required table does not exist yet."""


class ConcurrentWriteError(DealmartError):
    """Another job modified a table after this job read it."""


class RefusedStatementError(DealmartError):
    """An ad hoc statement is not a single read-only SELECT over the views."""


def validate_choices(
    kind: str, requested: Iterable[str] | None, choices: Sequence[str]
) -> list[str]:
    """Validate and deduplicate names, in `choices` order. Return all if none are requested."""
    requested = set(requested or choices)
    unknown = sorted(requested.difference(choices))
    if unknown:
        raise InvalidRequestError(
            f"No such {kind}: {', '.join(unknown)}. Choose from {', '.join(choices)}."
        )
    return [name for name in choices if name in requested]


def parse_date(value: date | str) -> date:
    """Parse a date argument given as a `date` or a `YYYY-MM-DD` string."""
    try:
        return date.fromisoformat(str(value))
    except ValueError as error:
        raise InvalidRequestError(
            f"{value!r} is not a date; write it as YYYY-MM-DD."
        ) from error
