"""The thirteen named views. They store no data, so changing a definition needs no re-extract."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr

from dealmart.common import frames
from dealmart.errors import InvalidRequestError, validate_choices
from dealmart.functions.sql import is_in
from dealmart.operators import bookings, funnel, payloads, typed
from dealmart.plans.materialized import MaterializedView
from dealmart.session import run_concurrently
from dealmart.sources.store import Store

DEFAULT_ROW_LIMIT = 50_000
MAX_ROW_LIMIT = 100_000

TABLE_VIEWS: dict[str, Callable[[Store], DataFrame]] = {
    "v_users": lambda store: typed.users(store.users.read()),
    "v_pipeline_snapshot": lambda store: typed.snapshots(store.snapshots.read()),
}
DEAL_AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "v_bookings_monthly": bookings.by_month_and_line,
    "v_bookings_fiscal": bookings.by_fiscal_year,
    "v_open_pipeline": funnel.by_line_and_stage,
}
# Deal columns required by the aggregate views.
DEAL_COLUMNS = tuple(dict.fromkeys([*bookings.DEAL_COLUMNS, *funnel.DEAL_COLUMNS]))


def view_names() -> list[str]:
    """Return all view names, sorted."""
    return sorted([*typed.RECORD_VIEWS, *DEAL_AGGREGATES, *TABLE_VIEWS])


def record_view(
    store: Store, name: str, *columns: str, mentioning: Iterable[str] = ()
) -> DataFrame:
    """Return the given columns (default: all) of a record view.

    Reads the materialized view if it is current, and parses the payloads otherwise. `mentioning`
    is a prefilter hint listing strings the caller will filter on; records that do not contain
    them may be skipped before parsing.
    """
    materialized = MaterializedView(store, name)
    if materialized.is_current():
        return materialized.read(*columns)
    definition = typed.RECORD_VIEWS[name]
    records = payloads.live(store.read_records(*definition.modules))
    for value in mentioning:
        records = payloads.prefilter_by_text(records, value)
    return definition.project(records, *columns)


def view(store: Store, name: str) -> DataFrame:
    """Return the named view over the store's current tables."""
    validate_choices("view", [name], view_names())
    if name in TABLE_VIEWS:
        return TABLE_VIEWS[name](store)
    if name in DEAL_AGGREGATES:
        return DEAL_AGGREGATES[name](record_view(store, "v_deals", *DEAL_COLUMNS))
    return record_view(store, name)


def view_rows(store: Store, name: str, limit: int = DEFAULT_ROW_LIMIT) -> DataFrame:
    """Return up to `limit` rows of a view for a client, capped at `MAX_ROW_LIMIT`."""
    if limit < 0:
        raise InvalidRequestError(f"A row limit cannot be negative, but is {limit}.")
    return view(store, name).limit(min(limit, MAX_ROW_LIMIT))


def register(store: Store, names: Iterable[str]) -> dict[str, DataFrame]:
    """Register the given views as temp views in the store's session, replacing existing ones."""
    names = list(names)
    views = run_concurrently(
        store.spark, *(partial(view, store, name) for name in names)
    )
    for name, df in zip(names, views):
        df.createOrReplaceTempView(name)
    return dict(zip(names, views))


def materialize(store: Store, names: Iterable[str] | None = None) -> dict[str, str]:
    """Materialize the given record views (default: all) as Parquet; return each refresh outcome."""
    names = validate_choices("view over records", names, list(typed.RECORD_VIEWS))
    store.require_records()
    refresh_tasks = (MaterializedView(store, name).refresh for name in names)
    return dict(zip(names, run_concurrently(store.spark, *refresh_tasks)))


def refresh_materialized(store: Store) -> dict[str, str]:
    """Refresh all existing materialized views."""
    names = [
        name for name in typed.RECORD_VIEWS if MaterializedView(store, name).exists()
    ]
    return materialize(store, names) if names else {}


def aggregate_sizes(deals: DataFrame, **conditions: str) -> DataFrame:
    """Return one row with each aggregate view's row count and the deal count per condition.

    Booked and open deals are mutually exclusive, so a single groupBy covers all three views.
    """
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    groups = deals.groupBy(
        expr(
            f"IF({bookings.IS_BOOKED}, (fiscal_year, closing_month, pipeline), NULL) AS booked"
        ),
        expr("IF(is_open = 1, (pipeline, stage, stage_order), NULL) AS open"),
    ).agg(count("*"), *counts)
    return groups.selectExpr(
        "count(booked) AS v_bookings_monthly",
        "bigint(size(collect_set(booked.fiscal_year))) AS v_bookings_fiscal",
        "count(open) AS v_open_pipeline",
        *(f"coalesce(sum({name}), 0) AS {name}" for name in conditions),
    )


def _unpivot_counts(counts: DataFrame) -> DataFrame:
    return counts.unpivot([], counts.columns, "view_name", "row_count")


def table_sizes(store: Store) -> DataFrame:
    """Return the `row_count` of each non-aggregate view without reading any payloads."""
    count_exprs = (
        f"count_if({is_in('module', definition.modules)}) AS {name}"
        for name, definition in typed.RECORD_VIEWS.items()
    )
    return frames.stack(
        _unpivot_counts(payloads.live(store.read_records()).selectExpr(*count_exprs)),
        _unpivot_counts(store.users.read().selectExpr("count(*) AS v_users")),
        _unpivot_counts(
            store.snapshots.read().selectExpr("count(*) AS v_pipeline_snapshot")
        ),
    )


def row_counts(store: Store, deals: DataFrame | None = None) -> DataFrame:
    """Return each view's `row_count`. Pass `deals` to reuse an already loaded deals view."""
    if deals is None:
        deals = record_view(store, "v_deals", *DEAL_COLUMNS)
    return frames.stack(table_sizes(store), _unpivot_counts(aggregate_sizes(deals)))


def build_views(store: Store, deals: DataFrame | None = None) -> DataFrame:
    """Register all views and return the `row_count` and `column_count` of each."""
    store.require_records()
    store.snapshots.create_if_missing()
    refresh_materialized(store)
    column_counts = frames.create_literal_df(
        store.spark,
        [
            {"view_name": name, "column_count": len(df.columns)}
            for name, df in register(store, view_names()).items()
        ],
        "view_name string, column_count int",
    )
    return row_counts(store, deals).join(broadcast(column_counts), "view_name")
