"""Ingestion and snapshot queries: feed reports and dry runs of the jobs that modify the store."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dealmart.common import frames
from dealmart.common.scratch import new_scratch_path
from dealmart.config import MODULES
from dealmart.operators import chains, inventory, snapshots, sync
from dealmart.plans import extract, landing, refresh, snapshot, views
from dealmart.queries import inputs
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an incremental extract of all landed data and return the resulting records."""
    store = Store.trial(spark, data_dir)
    extract.extract(store, Feeds(spark, data_dir))
    return store.records.read()


def extract_full_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty store from the feeds and return its records."""
    store = Store(spark, new_scratch_path(spark, "store"))
    extract.extract(store, Feeds(spark, data_dir), full=True)
    return store.records.read()


def extract_selected_modules(
    spark: SparkSession, data_dir: str, modules: Sequence[str] = ("Deals", "Accounts")
) -> DataFrame:
    """Extract only the given modules and return the resulting records."""
    store = Store.trial(spark, data_dir)
    extract.extract(store, Feeds(spark, data_dir), modules)
    return store.records.read()


def extract_pull_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's mode (full or delta) and its starting and ending watermarks."""
    feeds = Feeds(spark, data_dir)
    pulls = sync.pulls(
        Store(spark, data_dir).sync_state.read(), feeds.runs, feeds.changes
    )
    return pulls.filter("started_at IS NOT NULL").select(sync.PULL_COLUMNS)


def _summarize_store(store: Store) -> DataFrame:
    counts = inventory.module_counts(store.records.read()).filter(
        col("module").isin(*MODULES)
    )
    with_state = counts.join(store.sync_state.read(), "module", "left")
    return with_state.select("module", "records", "live", "watermark")


def extract_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record counts and watermarks at the first interrupted run and after resuming."""
    feeds = Feeds(spark, data_dir)
    stopped_run_id = (
        feeds.runs.filter("finished_at IS NULL").agg(F.min("run_id")).first()[0]
    )
    stopped_store = Store.trial(spark, data_dir)
    extract.extract(stopped_store, feeds, through_run=stopped_run_id)
    resumed_store = stopped_store.reopen()
    extract.extract(resumed_store, feeds)
    return frames.stack(
        _summarize_store(stopped_store).selectExpr("'stopped' AS phase", "*"),
        _summarize_store(resumed_store).selectExpr("'resumed' AS phase", "*"),
    )


def compact_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an extract, compact small files and return the records."""
    store = Store.trial(spark, data_dir)
    extract.extract(store, Feeds(spark, data_dir))
    store.records.compact()
    return store.records.read()


def materialize_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings per fiscal year from a materialized deals view refreshed after an extract."""
    store = Store.trial(spark, data_dir)
    views.materialize(store, ["v_deals"])
    extract.extract(store, Feeds(spark, data_dir), ["Deals"])
    views.refresh_materialized(store)
    return views.view(store, "v_bookings_fiscal")


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each user from the feed and return the users table."""
    store = Store.trial(spark, data_dir)
    extract.upsert_users(store, Feeds(spark, data_dir).users)
    return store.users.read()


def update_sync_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the watermarks for completed pulls and return the sync state."""
    store = Store.trial(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    extract.update_sync_state(store, feeds.runs, feeds.changes)
    return store.sync_state.read()


def apply_tombstones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the deletion feed and return the outcome for each tombstoned ID."""
    return extract.apply_tombstones(
        Store.trial(spark, data_dir), Feeds(spark, data_dir).deletions
    )


def merge_newest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records after merging the newest version of each, regardless of arrival order."""
    store = Store.trial(spark, data_dir)
    extract.merge_newest_versions(store, Feeds(spark, data_dir).changes)
    return store.records.read()


def delta_since_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed records modified since their module's watermark."""
    sync_state = Store(spark, data_dir).sync_state.read()
    return sync.delta_since_watermark(Feeds(spark, data_dir).changes, sync_state)


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched, deleted and live record counts per landed run and module."""
    feeds = Feeds(spark, data_dir)
    records = inputs.records(spark, data_dir)
    return sync.run_report(records, feeds.changes, feeds.deletions, feeds.runs)


def land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw API responses and return the parsed records."""
    responses = Feeds(spark, data_dir).responses
    return landing.land_pages(responses, new_scratch_path(spark, "landing")).records


def extract_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and merge the raw API responses, then report record counts and watermarks per module."""
    store = Store.trial(spark, data_dir)
    landing.extract_pages(
        store, Feeds(spark, data_dir), new_scratch_path(spark, "landing")
    )
    return _summarize_store(store)


def walk_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each pull for completeness by following its pagination tokens."""
    return chains.validate_pagination_chains(Feeds(spark, data_dir).responses)


def take_snapshot(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-06"
) -> DataFrame:
    """Snapshot the open deals under the `as_of` date and return the snapshot table."""
    store = Store.trial(spark, data_dir)
    snapshot.take_snapshot(store, as_of)
    return store.snapshots.read()


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: str = "2026-04-13"
) -> DataFrame:
    """Run the daily refresh end to end and return the snapshot for its date."""
    store = Store.trial(spark, data_dir)
    reports = refresh.daily_refresh(store, Feeds(spark, data_dir), as_of)
    return store.snapshots.read().filter(
        col("snapshot_date") == reports["snapshot"]["as_of"]
    )


def daily_refresh_each_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the backlog with a snapshot per completed run and return daily open deal totals."""
    store = Store.trial(spark, data_dir)
    refresh.process_backlog(store, Feeds(spark, data_dir))
    return snapshots.daily_totals(store.snapshots.read()).drop("value_cr")
