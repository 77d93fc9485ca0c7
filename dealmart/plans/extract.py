"""Extract job: merge the data landed by the connector into the store.

Users are written first, then records, then the sync state, so a watermark never gets ahead of
its records. The merge is idempotent, so an interrupted extract can simply be rerun.
"""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from operator import itemgetter

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from dealmart.common import frames
from dealmart.config import MODULES
from dealmart.errors import validate_choices
from dealmart.functions.sql import is_in, literal
from dealmart.operators import merge, sync
from dealmart.plans.delivery import Delivery
from dealmart.session import run_concurrently
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store

log = logging.getLogger(__name__)

_FINISHED_PULL = (
    "run_id long, module string, started_at string, finished_at string, fetched long"
)


@dataclass(frozen=True)
class PullReport:
    """Summary of one module's pull in one run: `full`, or a `delta` from `modified_since`."""

    run_id: int
    module: str
    mode: str
    modified_since: str | None
    fetched: int
    watermark_after: str | None

    def __str__(self) -> str:
        since = f" since {self.modified_since}" if self.modified_since else ""
        return f"Run {self.run_id}, {self.module} ({self.mode}{since}): {self.fetched} fetched"


@dataclass(frozen=True)
class ModuleReport:
    """Extract summary for one module. `mode` is `delta` if it started from a saved watermark."""

    module: str
    mode: str
    fetched: int = 0
    live: int = 0
    newly_deleted: int = 0

    def __str__(self) -> str:
        counts = f"{self.fetched} fetched, {self.newly_deleted} newly deleted, {self.live} live"
        return f"{self.module} ({self.mode}): {counts}"


@dataclass(frozen=True)
class ExtractReport:
    """Summary of an extract, including the number of invalid feed rows skipped."""

    pulls: list[PullReport]
    modules: list[ModuleReport]
    unusable_rows: int


def _max_run_ids(*runs_by_module: Mapping[str, int]) -> dict[str, int]:
    max_ids = {}
    for runs in runs_by_module:
        for module, run_id in runs.items():
            max_ids[module] = max(run_id, max_ids.get(module, run_id))
    return max_ids


def last_merged_runs(store: Store) -> dict[str, int]:
    """Return the highest run ID per module that is at least partially merged into the records."""
    return store.records.commit.notes.get("last_runs", {})


def finished_runs(store: Store) -> dict[str, int]:
    """Return the last fully merged run ID per module, which later extracts need not reread."""
    return store.sync_state.commit.notes.get("finished_runs", {})


def _write_records(store: Store, updates: DataFrame, delivery: Delivery) -> DataFrame:
    last_runs = _max_run_ids(last_merged_runs(store), delivery.last_runs)
    return store.records.upsert(updates, delivery.size, last_runs=last_runs)


def merge_batch(
    store: Store, delivery: Delivery, previously_merged: DataFrame | None = None
) -> DataFrame:
    """Merge a delivery with `merge_by_arrival`, then upsert and return the changed records."""
    changes = delivery.changes.rows
    deletions = delivery.deletions.rows
    deletion_targets = delivery.listed_in(store.records)
    updates = merge.merge_by_arrival(
        deletion_targets, changes, deletions, previously_merged
    )
    return _write_records(store, updates, delivery)


def upsert_users(store: Store, user_feed: DataFrame) -> None:
    """Upsert the latest version of each user. Users are never deleted."""
    store.users.replace(merge.merge_users(store.users.read(), user_feed))


def update_sync_state(
    store: Store, sync_runs: DataFrame, change_feed: DataFrame
) -> None:
    """Advance and save the watermarks for finished pulls."""
    state = store.sync_state.read()
    store.sync_state.replace(
        sync.advance_watermarks(state, sync.pulls(state, sync_runs, change_feed))
    )


def apply_tombstones(store: Store, deleted_feed: DataFrame) -> DataFrame:
    """Soft-delete the IDs from recycle bin polls without merging changes; return each outcome."""
    store.require_records()
    delivery = Delivery.of(deletions=deleted_feed)
    deletion_targets = delivery.listed_in(store.records)
    _write_records(store, merge.soft_delete(deletion_targets), delivery)
    return merge.tombstone_outcomes(deletion_targets, deleted_feed)


def merge_newest_versions(store: Store, change_feed: DataFrame) -> None:
    """Merge changes by modification time, for a source that delivers versions out of order."""
    delivery = Delivery.of(changes=change_feed)
    existing = delivery.changes.named_in(store.records)
    _write_records(
        store, merge.merge_by_modified_time(existing, delivery.changes.rows), delivery
    )


def _pending_filter(
    modules: list[str], finished_run_ids: Mapping[str, int], through_run: int | None
) -> str:
    """Build a predicate for pending feed rows that can be pushed down to the Parquet scan.

    Rows from unknown modules are kept so they can be counted as invalid.
    """
    skipped = [
        name for name in MODULES if name in finished_run_ids or name not in modules
    ]
    delta_conditions = [
        f"(module = {literal(name)} AND run_id > {finished_run_ids[name]})"
        for name in modules
        if name in finished_run_ids
    ]
    conditions = [" OR ".join([f"NOT {is_in('module', skipped)}", *delta_conditions])]
    if all(name in finished_run_ids for name in modules):
        conditions.append(f"run_id > {min(finished_run_ids[name] for name in modules)}")
    if through_run is not None:
        conditions.append(f"run_id <= {through_run:d}")
    return " AND ".join(f"({condition})" for condition in conditions)


def _extract_users(store: Store, feeds: Feeds, through_run: int | None) -> None:
    if not feeds.has("user_feed"):
        store.users.create_if_missing()
    elif through_run is None:
        upsert_users(store, feeds.users)
    else:
        upsert_users(store, feeds.users.filter(col("run_id") <= through_run))


def _save_progress(store: Store, pulls: list[Row]) -> None:
    finished_pulls = (row for row in pulls if row.finished_at is not None)
    latest_pulls = {
        row.module: row for row in sorted(finished_pulls, key=itemgetter("run_id"))
    }
    pulls_df = frames.create_literal_df(
        store.spark, map(Row.asDict, latest_pulls.values()), _FINISHED_PULL
    )
    progress = _max_run_ids(
        finished_runs(store), {name: row.run_id for name, row in latest_pulls.items()}
    )
    state = sync.advance_watermarks(store.sync_state.read(), pulls_df)
    store.sync_state.replace(state, finished_runs=progress)


def _build_report(
    modules: list[str], pulls: list[Row], merge_stats: list[Row], unusable_rows: int
) -> ExtractReport:
    modes = {row.module: row.mode for row in pulls if row.run_id is None}
    counts = {module: module_counts for module, *module_counts in merge_stats}

    def build_module_report(name: str) -> ModuleReport:
        fetched = sum(row.fetched for row in pulls if row.module == name)
        return ModuleReport(
            name, modes.get(name, "full"), fetched, *counts.get(name, ())
        )

    started_pulls = (row for row in pulls if row.started_at is not None)
    pull_reports = [
        PullReport(*row)
        for row in sorted(map(itemgetter(*sync.PULL_COLUMNS), started_pulls))
    ]
    return ExtractReport(
        pull_reports, list(map(build_module_report, modules)), unusable_rows
    )


def extract(
    store: Store,
    feeds: Feeds,
    modules: Iterable[str] | None = None,
    full: bool = False,
    through_run: int | None = None,
) -> ExtractReport:
    """Merge the landed pulls for the given modules (default: all) into the store.

    Fully merged runs are skipped unless `full` is set, which also ignores the saved watermarks.
    `through_run` is the last run to include. Pages from an unfinished pull are also merged, but
    do not advance the watermark.
    """
    modules = validate_choices("module", modules, MODULES)
    is_pending = _pending_filter(
        modules, {} if full else finished_runs(store), through_run
    )
    # List the runs first, so all pages are visible for any pull that is marked as finished.
    sync_runs = feeds.runs.filter(is_pending)
    change_feed = feeds.changes.filter(is_pending)
    deleted_feed = feeds.deletions.filter(is_pending)
    summary = sync.pulls(
        store.sync_state.read(), sync_runs, change_feed, deleted_feed, full
    )

    _, pulls = run_concurrently(
        store.spark, lambda: _extract_users(store, feeds, through_run), summary.collect
    )
    delivery = Delivery.measured(change_feed, deleted_feed, pulls)
    upserted = merge_batch(store, delivery)
    counts = sync.merge_summary(
        upserted, store.records.read().filter(is_in("module", modules))
    )
    _, merge_stats = run_concurrently(
        store.spark, lambda: _save_progress(store, pulls), counts.collect
    )

    report = _build_report(modules, pulls, merge_stats, delivery.unusable_rows)
    for entry in (*report.pulls, *report.modules):
        log.info("%s", entry)
    log.info("Left out %d feed rows that name no usable record.", report.unusable_rows)
    return report
