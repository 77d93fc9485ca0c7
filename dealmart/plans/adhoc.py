"""Ad hoc queries: read-only Spark SQL SELECT statements over the views and stored tables."""

import logging
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from dealmart.common import settings
from dealmart.errors import DealmartError, RefusedStatementError, validate_choices
from dealmart.functions import sqlite
from dealmart.operators import typed
from dealmart.plans import guard, views
from dealmart.session import run_concurrently
from dealmart.sources.store import Store

log = logging.getLogger(__name__)

STORED_TABLES: dict[str, Callable[[Store], DataFrame]] = {
    "records": Store.read_records,
    "users": lambda store: store.users.read(),
    "sync_state": lambda store: store.sync_state.read(),
    "pipeline_snapshots": lambda store: store.snapshots.read(),
}


@dataclass(frozen=True)
class StatementResult:
    """Outcome of a statement: `ok` with a row count, or `refused` or `error` with a reason."""

    statement_no: int
    outcome: str
    row_count: int | None = None
    reason: str | None = None


def _disable_variable_substitution(spark: SparkSession) -> AbstractContextManager:
    """Temporarily stop Spark from replacing `${...}` with config or environment values."""
    return settings.temporarily(spark, "spark.sql.variable.substitute", False)


def _resolve_relation(store: Store, name: str, columns: set[str] | None) -> DataFrame:
    """Resolve a table or view by name. Record views are pruned to `columns`, if provided."""
    validate_choices("view or table", [name], [*views.view_names(), *STORED_TABLES])
    if name in STORED_TABLES:
        return STORED_TABLES[name](store)
    if columns is None or name not in typed.RECORD_VIEWS:
        return views.view(store, name)
    required_columns = (
        column
        for column in typed.RECORD_VIEWS[name].columns
        if column in {"id", *columns}
    )
    return views.record_view(store, name, *required_columns)


def run_select(store: Store, statement: str) -> DataFrame:
    """Validate a SELECT statement, then return its result without modifying any session views."""
    guard.validate_sql_text(statement)
    spark = store.spark
    tokens = guard.extract_words(statement)
    with _disable_variable_substitution(spark):
        needs_all_columns = guard.validate_and_get_relations(spark, statement)
    columns = {
        name: None if needs_all else tokens
        for name, needs_all in needs_all_columns.items()
    }
    tasks = (
        partial(_resolve_relation, store, *relation_spec)
        for relation_spec in columns.items()
    )
    relations = dict(zip(columns, run_concurrently(spark, *tasks)))
    sqlite.register(spark, sorted(tokens.intersection(sqlite.FUNCTIONS)))
    if relations:
        ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in relations)
        statement = f"WITH {ctes} {statement.replace('{', '{{').replace('}', '}}')}"
    with _disable_variable_substitution(spark):
        return spark.sql(statement, **relations)


def run_statements(store: Store, statements: Sequence[str]) -> list[StatementResult]:
    """Run saved statements concurrently. A refused or failed statement does not block the rest."""

    def run_statement(statement_no: int, statement: str) -> StatementResult:
        try:
            df = run_select(store, statement)
            # Evaluate every column: with only a count, Spark would prune them and hide any errors.
            evaluated = df.selectExpr(
                "count(*)", "sum(length(CAST(struct(*) AS STRING)))"
            )
            return StatementResult(statement_no, "ok", evaluated.first()[0])
        except RefusedStatementError as error:
            return StatementResult(statement_no, "refused", reason=str(error))
        except (DealmartError, PySparkException, Py4JJavaError) as error:
            return StatementResult(
                statement_no, "error", reason=str(error).strip().splitlines()[0]
            )

    numbered = enumerate(statements, start=1)
    results = run_concurrently(
        store.spark, *(partial(run_statement, *entry) for entry in numbered)
    )
    for result in results:
        log.info("%s", result)
    return results
