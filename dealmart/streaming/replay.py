"""Replay stored feeds as file streams to backfill a streaming job's tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from dealmart.common import files
from dealmart.common.scratch import new_scratch_path
from dealmart.session import run_concurrently
from dealmart.sources.feeds import Feeds
from dealmart.streaming.job import StreamJob

NUM_BATCHES = 3

# Rows that share these keys (a page, a poll or a day) always arrive in the same batch.
_BATCH_KEYS_BY_FEED = {
    "change_feed": ("run_id", "module", "page_no"),
    "deleted_feed": ("run_id", "module"),
    "deal_snapshots": ("snapshot_date",),
}


class FeedReplay:
    """Replays every row of the given feeds, unmodified, in several out-of-order batches."""

    def __init__(self, spark: SparkSession, **feed_dfs: DataFrame):
        self.spark = spark
        self._history = feed_dfs
        self.folder = new_scratch_path(spark, "replay")
        for name in feed_dfs:
            files.make_dirs(spark, f"{self.folder}/{name}.parquet")

    def stream(self, name: str) -> DataFrame:
        """Return the named feed as a streaming DataFrame."""
        return Feeds(self.spark, self.folder).stream(name)

    def play(self, job: StreamJob) -> DataFrame:
        """Run `job` over the feeds, restarting it between batches, and return its result."""
        staging_tasks = (partial(self._stage, name) for name in self._history)
        run_concurrently(self.spark, job.prepare, *staging_tasks)
        for batch_index in range(NUM_BATCHES):
            for name in self._history:
                self._deliver(name, batch_index)
            job.start().awaitTermination()
        return job.result()

    def _stage(self, name: str) -> None:
        """Stage all of a feed's batches in one pass, outside the stream's source folder."""
        batch_index = pmod(xxhash64(*_BATCH_KEYS_BY_FEED[name]), lit(NUM_BATCHES))
        df = self._history[name].withColumn("delivery", batch_index)
        df.write.partitionBy("delivery").parquet(f"{self.folder}/staged/{name}")

    def _deliver(self, name: str, batch_index: int) -> None:
        staging_dir = f"{self.folder}/staged/{name}/delivery={batch_index}"
        for file_name in files.list_dir(self.spark, staging_dir):
            target_path = f"{self.folder}/{name}.parquet/{batch_index}-{file_name}"
            files.move(self.spark, f"{staging_dir}/{file_name}", target_path)
