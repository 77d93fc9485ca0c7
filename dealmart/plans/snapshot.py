"""The snapshot job. Unlike the other jobs, it cannot recover a missed day by running later."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Row

from dealmart.errors import MissingTableError, parse_date
from dealmart.operators import snapshots
from dealmart.plans import views
from dealmart.sources.store import Store

log = logging.getLogger(__name__)


def snapshot_date(as_of: date | str | None) -> str:
    """Format `as_of` as `YYYY-MM-DD`, defaulting to today."""
    return parse_date(as_of or date.today()).isoformat()


def take_snapshot(
    store: Store, as_of: date | str | None = None, deals: DataFrame | None = None
) -> Row:
    """Snapshot the currently open deals under the `as_of` date and return that day's report.

    The date only labels the partition, which is overwritten even if the snapshot is empty. Other
    partitions are untouched. Pass `deals` to reuse an already loaded deals view.
    """
    as_of_date = snapshot_date(as_of)
    if not store.records.exists():
        raise MissingTableError(
            f"There is no deals view to freeze, as {store.folder} holds no records; "
            "run `extract` first."
        )
    if deals is None:
        deals = views.record_view(store, "v_deals", *snapshots.DEAL_COLUMNS)
    store.snapshots.replace_partitions(
        snapshots.build_snapshot(deals, as_of_date), [as_of_date]
    )
    report = snapshots.report(store.snapshots.read(), as_of_date).first()
    log.info(
        "Froze %d open deals worth %.2f crore as of %s; %d days are held.",
        report.open_deals,
        report.value_cr,
        as_of_date,
        report.days,
    )
    return report
