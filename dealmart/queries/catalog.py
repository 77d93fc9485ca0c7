"""Query discovery and dispatch by name for the CLI."""

import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dealmart.errors import InvalidRequestError, validate_choices
from dealmart.queries import (
    analyses,
    audits,
    customers,
    demand,
    ingestion,
    predictions,
    reports,
    serving,
    streams,
    views,
)

_MODULES = (
    views,
    reports,
    audits,
    analyses,
    customers,
    demand,
    predictions,
    ingestion,
    serving,
    streams,
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_default_params(query: Callable[..., DataFrame]) -> dict[str, object]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def run(
    spark: SparkSession, data_dir: str, name: str, params: Sequence[str] = ()
) -> DataFrame:
    """Run a query with `name=value` parameters; list-valued parameters may be repeated."""
    queries = discover_queries()
    validate_choices("query", [name], list(queries))
    defaults = get_default_params(queries[name])
    kwargs = {}
    for param in params:
        key, _, value = param.partition("=")
        if key not in defaults:
            raise InvalidRequestError(
                f"{name} takes {', '.join(defaults) or 'nothing'}, not {key}."
            )
        if isinstance(defaults[key], tuple):
            kwargs.setdefault(key, []).append(value)
        elif isinstance(defaults[key], int) and not value.lstrip("-").isdecimal():
            raise InvalidRequestError(f"{key} must be a whole number, not {value!r}.")
        else:
            kwargs[key] = type(defaults[key])(value)
    return queries[name](spark, data_dir, **kwargs)
