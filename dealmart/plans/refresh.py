"""The scheduled refresh, and the backfill after missed refreshes."""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import asdict
from datetime import UTC, date, datetime
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from dealmart.common import files, frames
from dealmart.operators import snapshots
from dealmart.plans import views
from dealmart.plans.export import (
    ParsedViews,
    export_csv,
    export_json_bundle,
    shared_views,
)
from dealmart.plans.extract import extract, finished_runs, last_merged_runs
from dealmart.plans.snapshot import snapshot_date, take_snapshot
from dealmart.session import run_concurrently
from dealmart.sources.exports import ExportFolder
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store

# Deal columns required by the views and the snapshot, parsed once and shared by both.
_COLUMNS = tuple(dict.fromkeys([*views.DEAL_COLUMNS, *snapshots.DEAL_COLUMNS]))


class RefreshLog:
    """The store's refresh log. Uses one file per entry because object stores cannot append."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.folder = f"{store.folder}/refresh_log"

    def append(self, event: str, detail: object) -> None:
        """Write a log entry; `detail` must be JSON-serializable."""
        now = datetime.now(UTC)
        entry = {"logged_at": now.isoformat(), "event": event, "detail": detail}
        path = f"{self.folder}/{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}.json"
        files.write_line_atomically(self.spark, path, json.dumps(entry))

    def read(self) -> DataFrame:
        """Return all entries, oldest first, with `detail` as a JSON string."""
        reader = self.spark.read.schema(
            "logged_at timestamp, event string, detail string"
        )
        return reader.json(self.folder).orderBy("logged_at")


def daily_refresh(
    store: Store,
    feeds: Feeds,
    as_of: date | str | None = None,
    read_deals: Callable[[], DataFrame] | None = None,
) -> dict:
    """Extract, rebuild the views and take the snapshot; return each stage's report.

    Each stage depends on the previous one's output, so any failure aborts the refresh. To reuse
    the deals view, callers can supply it through `read_deals`, which is called after the extract.
    """
    as_of_date = snapshot_date(as_of)
    refresh_log, reports = RefreshLog(store), {}

    @contextmanager
    def log_stage(name: str) -> Iterator[None]:
        try:
            yield
        except Exception as error:
            refresh_log.append("failed", {"stage": name, "error": str(error)})
            raise
        refresh_log.append(name, reports[name])

    refresh_log.append("start", {"as_of": as_of_date})
    with log_stage("extract"):
        reports["extract"] = asdict(extract(store, feeds))
    with ExitStack() as stack:
        with log_stage("views"):
            views.refresh_materialized(store)
            if read_deals:
                deals = read_deals()
            else:
                deals = views.record_view(store, "v_deals", *_COLUMNS)
                stack.enter_context(frames.cached(deals))
            row_counts = views.build_views(store, deals).select(
                "view_name", "row_count"
            )
            reports["views"] = dict(row_counts.collect())
        with log_stage("snapshot"):
            reports["snapshot"] = take_snapshot(store, as_of_date, deals).asDict()
    views.register(store, ["v_pipeline_snapshot"])
    refresh_log.append("end", {"as_of": as_of_date})
    return reports


def _export_csv_and_json(
    store: Store, csv: ExportFolder, bundle: ExportFolder, parsed: ParsedViews
) -> list[dict[str, str]]:
    return run_concurrently(
        store.spark,
        lambda: export_csv(store, csv, parsed=parsed),
        lambda: export_json_bundle(store, bundle, parsed),
    )


def publish(
    store: Store, csv: ExportFolder, bundle: ExportFolder
) -> list[dict[str, str]]:
    """Export all views as CSV, write the JSON bundle and return the output locations of both."""
    with shared_views(store, csv.folder) as parsed:
        return _export_csv_and_json(store, csv, bundle, parsed)


def refresh_and_publish(
    store: Store,
    feeds: Feeds,
    csv: ExportFolder,
    bundle: ExportFolder,
    as_of: date | str | None = None,
) -> list[dict[str, str]]:
    """Run `daily_refresh`, then publish the exports. Nothing is published if the refresh fails.

    The deals are parsed once for both steps and staged in the store's folder, so an unwritable
    export target cannot prevent the day's snapshot.
    """
    with ExitStack() as stack:
        get_parsed_views = cache(
            lambda: stack.enter_context(shared_views(store, store.folder))
        )
        daily_refresh(store, feeds, as_of, lambda: get_parsed_views()["v_deals"])
        return _export_csv_and_json(store, csv, bundle, get_parsed_views())


def _last_complete_run_per_day(sync_runs: DataFrame) -> list[tuple[int, str]]:
    """Return (run_id, date) for each day's latest run that finished all of its pulls."""
    daily_runs = (
        sync_runs.groupBy("run_id")
        .agg(
            expr("left(min(started_at), 10) AS day"),
            expr("every(finished_at IS NOT NULL) AS complete"),
        )
        .filter("complete")
        .groupBy("day")
        .agg(F.max("run_id").alias("run_id"))
    )
    return [(row.run_id, row.day) for row in daily_runs.collect()]


def process_backlog(store: Store, feeds: Feeds) -> list[str]:
    """Merge a backlog of runs, backfilling a snapshot from each day's last complete run.

    Snapshots are written first, while the records are still in their pre-backlog state. Runs
    older than the last merged run can no longer be snapshotted, so a restart leaves their
    partitions unchanged. Returns the dates written.
    """
    last_merged_run = last_merged_runs(store).get("Deals")
    daily_runs = [
        (run_id, day)
        for run_id, day in _last_complete_run_per_day(feeds.runs)
        if last_merged_run is None or run_id >= last_merged_run
    ]
    dates = sorted(day for _, day in daily_runs)
    if daily_runs:
        last_finished_run = finished_runs(store).get("Deals")
        is_pending = (
            lit(True)
            if last_finished_run is None
            else col("run_id") > last_finished_run
        )
        changes = feeds.changes.filter(is_pending)
        deletions = feeds.deletions.filter(is_pending)
        snapshots_df = snapshots.build_snapshots_after_runs(
            store.records.read(), changes, deletions, daily_runs
        )
        store.snapshots.replace_partitions(snapshots_df, dates)
    extract(store, feeds)
    return dates
