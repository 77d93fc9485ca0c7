"""Incrementally maintain daily open-funnel totals as snapshots arrive.

The stream watches both sources of a store's snapshots: files added to its plain
`deal_snapshots.parquet` dataset, and partitions committed by its own jobs. Each micro-batch
recomputes only the affected dates, so retaking a snapshot overwrites that date's totals.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dealmart.operators import snapshots
from dealmart.sources.store import Store
from dealmart.sources.table import VersionedTable
from dealmart.streaming.job import StreamJob


class SnapshotTotalsStream(StreamJob):
    """Maintains the `totals` table in `folder` from a store's snapshots."""

    def __init__(self, store: Store, folder: str, files_per_batch: int | None = None):
        options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
        super().__init__(store.snapshots.touched_partitions(**options), folder)
        self.store = store
        totals_schema = snapshots.daily_funnel(store.snapshots.read()).schema
        self.totals = VersionedTable(store.spark, f"{folder}/totals", totals_schema)

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the totals for the snapshot dates in a micro-batch."""
        is_stale = col("snapshot_date").isin(
            [day for (day,) in batch_df.distinct().collect()]
        )
        recomputed_df = snapshots.daily_funnel(
            self.store.reopen().snapshots.read().filter(is_stale)
        )
        self.totals.replace(
            self.totals.read().filter(~is_stale).unionByName(recomputed_df)
        )

    def result(self) -> DataFrame:
        """Return the open-funnel totals for each day."""
        return self.totals.read()
