"""Ordered deal events, where the latest event determines a deal's current state.

Change events have typed columns and deletion events have nulls, so a deleted deal is neither open
nor won. Payloads are parsed before any shuffle. The feeds may be streaming DataFrames.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dealmart.common import frames
from dealmart.operators import merge
from dealmart.operators.typed import DEALS

# Within a run, deletions sort after changes.
ORDER_IN_RUN = ["is_deletion", "page_no", "pos"]
ORDER = ["run_id", *ORDER_IN_RUN]

IS_VALID_DEAL = "module = 'Deals' AND id IS NOT NULL"


def stored_events(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return non-deleted stored deals as events. With no run ID, they sort before feed events."""
    return DEALS.read(records, "id", *columns)


def feed_events(
    change_feed: DataFrame, deleted_feed: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Union deal changes, projected to the given deals view columns, with deal deletions."""
    changes = DEALS.project(
        change_feed.filter(IS_VALID_DEAL),
        *columns,
        keep=["id", *merge.ARRIVAL_ORDER, "false AS is_deletion"],
    )
    deletions = deleted_feed.filter(IS_VALID_DEAL).selectExpr(
        "id", "run_id", "true AS is_deletion"
    )
    return frames.stack(changes, deletions)
