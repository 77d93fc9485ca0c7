"""Spark SQL equivalents of SQLite's date and JSON functions, for queries written for SQLite.

Timestamps are formatted in the session time zone, which `build_session` sets to UTC. Strings that
cannot be parsed as timestamps return null.
"""

from collections.abc import Iterable

from pyspark.sql import SparkSession

# Maps strftime format specifiers to Spark datetime patterns.
_PLACEHOLDERS = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%j": "DDD",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
}
_JULIAN_DAY_OF_EPOCH = 2_440_587.5
_TIMESTAMP_EXPR = "try_cast(moment AS TIMESTAMP)"


def _build_strftime_sql() -> str:
    """Build the SQL body of `strftime`. Unsupported specifiers return null, as in SQLite."""
    expr = f"replace(pattern, '%w', string(dayofweek({_TIMESTAMP_EXPR}) - 1))"
    for placeholder, spark_pattern in _PLACEHOLDERS.items():
        expr = f"replace({expr}, '{placeholder}', date_format({_TIMESTAMP_EXPR}, '{spark_pattern}'))"
    return f"IF(contains({expr}, '%'), NULL, {expr})"


# Maps each function name to its (parameters, SQL body).
FUNCTIONS = {
    "strftime": ("pattern STRING, moment STRING", _build_strftime_sql()),
    "datetime": (
        "moment STRING",
        f"date_format({_TIMESTAMP_EXPR}, 'yyyy-MM-dd HH:mm:ss')",
    ),
    "julianday": (
        "moment STRING",
        f"unix_seconds({_TIMESTAMP_EXPR}) / 86400 + {_JULIAN_DAY_OF_EPOCH}D",
    ),
    "json_extract": ("document STRING, path STRING", "get_json_object(document, path)"),
}


def register(spark: SparkSession, names: Iterable[str]) -> None:
    """Register the named functions as temporary SQL functions in the session."""
    for name in names:
        parameters, body = FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) RETURN {body}"
        )
