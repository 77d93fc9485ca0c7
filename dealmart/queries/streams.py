"""Dry runs of the streaming jobs, driven by replaying the stored feeds."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.common.scratch import new_scratch_path
from dealmart.queries import inputs
from dealmart.sources.feeds import Feeds
from dealmart.sources.store import Store
from dealmart.streaming.bookings import BookingsStream
from dealmart.streaming.ingest import IngestStream
from dealmart.streaming.replay import FeedReplay
from dealmart.streaming.snapshot_totals import SnapshotTotalsStream
from dealmart.streaming.stage_changes import StageChangeStream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change and deletion feeds into the store and return the merged records."""
    store = Store.trial(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    replay = FeedReplay(spark, change_feed=feeds.changes, deleted_feed=feeds.deletions)
    changes = replay.stream("change_feed")
    deletions = replay.stream("deleted_feed")
    return replay.play(
        IngestStream(store, changes, deletions, new_scratch_path(spark, "stream"))
    )


def stream_bookings_fiscal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update bookings per fiscal year from the change and deletion feeds."""
    records = inputs.records(spark, data_dir)
    feeds = Feeds(spark, data_dir)
    replay = FeedReplay(spark, change_feed=feeds.changes, deleted_feed=feeds.deletions)
    changes = replay.stream("change_feed")
    deletions = replay.stream("deleted_feed")
    job = BookingsStream(records, changes, deletions, new_scratch_path(spark, "stream"))
    return replay.play(job)


def stream_stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stage change log from the stream of deal versions."""
    records = inputs.records(spark, data_dir)
    replay = FeedReplay(spark, change_feed=Feeds(spark, data_dir).changes)
    job = StageChangeStream(
        records, replay.stream("change_feed"), new_scratch_path(spark, "stream")
    )
    return replay.play(job)


def stream_snapshot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily open funnel totals as snapshots arrive."""
    replay = FeedReplay(spark, deal_snapshots=inputs.snapshots(spark, data_dir))
    job = SnapshotTotalsStream(
        Store(spark, replay.folder), new_scratch_path(spark, "stream")
    )
    return replay.play(job)
