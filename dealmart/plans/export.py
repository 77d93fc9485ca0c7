"""Export views as CSV for spreadsheets and BI tools, and as a JSON bundle for static dashboards.

Datasets are written concurrently. Full views are written directly from the store; only the few
deal columns shared by the aggregates are cached. When both exports run together, their shared
views are parsed once and staged as temporary Parquet files.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    collect_list,
    count,
    expr,
    lit,
    map_from_entries,
    struct,
)

from dealmart.common import frames, settings
from dealmart.common.scratch import workspace
from dealmart.config import CONVENTIONS
from dealmart.errors import validate_choices
from dealmart.functions import money
from dealmart.functions.sql import literal
from dealmart.operators import bookings, funnel, reps, snapshots
from dealmart.plans import views
from dealmart.plans.materialized import MaterializedView
from dealmart.session import SQL_DEFAULTS, run_concurrently
from dealmart.sources.exports import DATASET_NAME_EXPR, ExportFolder
from dealmart.sources.store import Store

Aggregate = Callable[[DataFrame], DataFrame]
TableReader = Callable[[Store], DataFrame]
ParsedViews = Mapping[str, DataFrame]

_SHARED_VIEWS = ("v_deals", "v_deal_history")
_BUNDLE_VIEWS = (*_SHARED_VIEWS, "v_users")
_BUNDLE_AGGREGATES: dict[str, Aggregate] = {
    "bookings_fiscal": bookings.by_fiscal_year,
    "bookings_monthly": bookings.monthly_series,
    "open_pipeline": funnel.by_line_and_stage,
    "v_open_pipeline": funnel.by_line_and_stage,
    "pipelines": funnel.line_totals,
    "seasonality": bookings.by_calendar_month,
    "reps": reps.bookings_by_year,
}
_AGGREGATED_COLUMNS = tuple(dict.fromkeys([*views.DEAL_COLUMNS, *reps.DEAL_COLUMNS]))
# Monetary columns in priority order; the first one present in a dataset is used.
_MONEY_COLUMNS = ("amount_inr", "revenue_inr", "value_inr", "won_inr")


def _limit_codegen_size(store: Store) -> AbstractContextManager[None]:
    """Limit generated method size so the JVM can compile the code for full views in any session."""
    key = "spark.sql.codegen.hugeMethodLimit"
    return settings.temporarily(store.spark, key, SQL_DEFAULTS[key])


@contextmanager
def shared_views(store: Store, folder: str) -> Iterator[ParsedViews]:
    """Yield the record views shared by both exports, backed by Parquet until the context exits.

    Views without an up-to-date materialization are staged in a temporary directory under `folder`.
    """
    store.require_records()
    with workspace(store.spark, folder) as materialize, _limit_codegen_size(store):

        def load_view(name: str) -> DataFrame:
            view = MaterializedView(store, name)
            return (
                view.read()
                if view.is_current()
                else materialize(views.view(store, name))
            )

        parsed = run_concurrently(
            store.spark, *(partial(load_view, name) for name in _SHARED_VIEWS)
        )
        yield dict(zip(_SHARED_VIEWS, parsed))


def _export(
    store: Store,
    write: Callable[[str, DataFrame], str],
    tables: Mapping[str, TableReader],
    deal_aggregates: Mapping[str, Aggregate],
    parsed: ParsedViews | None,
) -> dict[str, str]:
    """Write tables and aggregates concurrently, overlapping query planning with writes."""
    if parsed:
        deals_context = nullcontext(parsed["v_deals"].select(*_AGGREGATED_COLUMNS))
    else:
        deals_context = frames.cached(
            views.record_view(store, "v_deals", *_AGGREGATED_COLUMNS)
        )

    def write_dataset(name: str) -> str:
        return write(
            name,
            tables[name](store) if name in tables else deal_aggregates[name](deals),
        )

    names = [*tables, *deal_aggregates]
    with deals_context as deals, _limit_codegen_size(store):
        paths = run_concurrently(
            store.spark, *(partial(write_dataset, name) for name in names)
        )
    return dict(zip(names, paths))


def _build_view_readers(
    names: Iterable[str], parsed: ParsedViews | None
) -> dict[str, TableReader]:
    def read_view(store: Store, name: str) -> DataFrame:
        return parsed[name] if parsed and name in parsed else views.view(store, name)

    return {name: partial(read_view, name=name) for name in names}


def export_csv(
    store: Store,
    target: ExportFolder,
    names: Iterable[str] | None = None,
    parsed: ParsedViews | None = None,
) -> dict[str, str]:
    """Write the named views (default: all) as CSV and return their output paths.

    Pass the result of `shared_views` as `parsed` to reuse already parsed views.
    """
    names = validate_choices("view", names, views.view_names())
    store.require_records()
    aggregates = {
        name: agg_fn for name, agg_fn in views.DEAL_AGGREGATES.items() if name in names
    }
    tables = _build_view_readers(
        (name for name in names if name not in aggregates), parsed
    )
    return _export(store, target.write_csv, tables, aggregates, parsed)


def _bundle_meta(store: Store, deals: DataFrame) -> DataFrame:
    row_count_entries = array_sort(collect_list(struct("view_name", "row_count")))
    return views.row_counts(store, deals).agg(
        *(lit(label).alias(name) for name, label in CONVENTIONS.items()),
        map_from_entries(row_count_entries).alias("row_counts"),
        lit(f"dealmart records, version {store.records.commit.version}").alias(
            "generated_from"
        ),
    )


def _pipeline_history(store: Store) -> DataFrame:
    daily_totals = snapshots.daily_totals(store.snapshots.read())
    return daily_totals.select("snapshot_date", "open_deals", "value_inr")


def export_json_bundle(
    store: Store, target: ExportFolder, parsed: ParsedViews | None = None
) -> dict[str, str]:
    """Write seven aggregates, four full views and a metadata record, and return their paths.

    Pass the result of `shared_views` as `parsed` to reuse already parsed views.
    """
    tables = {
        **_build_view_readers(_BUNDLE_VIEWS, parsed),
        "pipeline_history": _pipeline_history,
    }
    aggregates = {**_BUNDLE_AGGREGATES, "meta": partial(_bundle_meta, store)}
    return _export(store, target.write_json, tables, aggregates, parsed)


def summarize_csv_export(target: ExportFolder, names: Iterable[str]) -> DataFrame:
    """Read back the exported CSV files and return each view's header and row count."""
    headers = {name: target.header(name) for name in names}
    headers_df = frames.create_literal_df(
        target.spark,
        [{"view_name": name, "header": header} for name, header in headers.items()],
        "view_name string, header string",
    )
    records = target.read_csv(headers, "first_cell string")
    counts = frames.count_by(
        records, expr(f"{DATASET_NAME_EXPR} AS view_name"), name="row_count"
    )
    return headers_df.join(counts, "view_name", "left").fillna({"row_count": 0})


def summarize_json_export(target: ExportFolder, names: Iterable[str]) -> DataFrame:
    """Read back the exported JSON and return each dataset's row count and minimum field count."""
    names = list(names)
    datasets = frames.create_literal_df(
        target.spark, [{"dataset": name} for name in names], "dataset string"
    )
    field_counts = target.read_lines(names).selectExpr(
        f"{DATASET_NAME_EXPR} AS dataset", "size(json_object_keys(value)) AS members"
    )
    return (
        frames.stack(field_counts, datasets)
        .groupBy("dataset")
        .agg(count("members").alias("row_count"), F.min("members").alias("field_count"))
    )


def _dataset_totals(
    target: ExportFolder, names: Iterable[str], *amounts: DataFrame
) -> DataFrame:
    datasets = frames.create_literal_df(
        target.spark, ({"dataset": n} for n in names), "dataset string"
    )
    amounts_df = (
        frames.stack(*amounts).toDF("dataset", "amount").withColumn("is_row", lit(True))
    )
    return (
        frames.stack(amounts_df, datasets)
        .groupBy("dataset")
        .agg(
            count("is_row").alias("row_count"),
            money.total("double(amount)").alias("total_inr"),
        )
    )


def csv_totals(target: ExportFolder, names: Collection[str]) -> DataFrame:
    """Read each CSV dataset from its output path and return its row count and INR total."""

    def read_amounts(name: str) -> DataFrame:
        header = target.header(name).split(",")
        amount_expr = next(
            (column for column in _MONEY_COLUMNS if column in header), "string(NULL)"
        )
        df = target.read_csv([name], ", ".join(f"{column} string" for column in header))
        return df.selectExpr(f"{literal(name)} AS dataset", f"{amount_expr} AS amount")

    return _dataset_totals(target, names, *map(read_amounts, names))


def json_totals(target: ExportFolder, names: Collection[str]) -> DataFrame:
    """Read each JSON dataset from its output path and return its row count and INR total."""

    def read_amounts(name: str) -> DataFrame:
        fields = target.members(name)
        amount_column = next(
            (column for column in _MONEY_COLUMNS if column in fields), _MONEY_COLUMNS[0]
        )
        df = target.read_json([name], f"{amount_column} string")
        return df.selectExpr(
            f"{literal(name)} AS dataset", f"{amount_column} AS amount"
        )

    return _dataset_totals(target, names, *map(read_amounts, names))
