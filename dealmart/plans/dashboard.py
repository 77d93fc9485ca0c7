"""Dashboard metadata: reporting conventions, data freshness and data quality caveats."""

from pyspark.sql import DataFrame

from dealmart.common import frames
from dealmart.config import CONVENTIONS
from dealmart.functions.sql import is_in
from dealmart.operators import snapshots
from dealmart.plans import views
from dealmart.sources.store import Store

# Data quality caveats that affect the totals, each reported as a count of matching deals.
_CAVEATS = {
    "usd_deals": "currency = 'USD'",
    "undated_deals": "closing_date IS NULL",
    "undated_won_deals": "closing_date IS NULL AND is_won = 1",
}


def _settings(store: Store) -> DataFrame:
    rows = [{"name": name, "label": label} for name, label in CONVENTIONS.items()]
    settings = frames.create_literal_df(store.spark, rows, "name string, label string")
    return settings.selectExpr("'setting' AS section", "*")


def _last_sync(store: Store) -> DataFrame:
    return store.sync_state.read().selectExpr(
        "'last_sync' AS section",
        "module AS name",
        "records_seen AS number",
        "last_run_at AS label",
    )


def _snapshot_coverage(store: Store) -> DataFrame:
    snapshot_dates = store.snapshots.read().select("snapshot_date").distinct()
    return snapshot_dates.agg(*snapshots.coverage_measures()).selectExpr(
        "'snapshots' AS section",
        """stack(
            3, 'days', days, NULL, 'first_day', NULL, first_day, 'last_day', NULL, last_day
        ) AS (name, number, label)""",
    )


def _deal_metrics(store: Store) -> DataFrame:
    """Compute caveat counts and aggregate view row counts in a single pass over the deals."""
    deals = views.record_view(store, "v_deals", "currency", *views.DEAL_COLUMNS)
    metrics = views.aggregate_sizes(deals, **_CAVEATS)
    return metrics.unpivot([], metrics.columns, "name", "number").selectExpr(
        f"IF({is_in('name', _CAVEATS)}, 'caveat', 'row_count') AS section", "*"
    )


def build_metadata(store: Store) -> DataFrame:
    """Return conventions, row counts, last sync, snapshot coverage and caveats as named values."""
    table_sizes = views.table_sizes(store).selectExpr(
        "'row_count' AS section", "view_name AS name", "row_count AS number"
    )
    sections = frames.stack(
        _settings(store),
        table_sizes,
        _deal_metrics(store),
        _last_sync(store),
        _snapshot_coverage(store),
    )
    return sections.select("section", "name", "number", "label")
