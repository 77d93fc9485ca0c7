"""Incrementally merge the change and deletion streams into the stored records.

A ledger table tracks the latest change and deletion for each record seen in the streams, which
determines how late-arriving rows are applied. It omits payloads, since they would make the state
as large as the store itself. Each micro-batch rewrites only the buckets that change.
"""

from pyspark.sql import DataFrame

from dealmart.common import frames
from dealmart.operators import merge
from dealmart.plans import extract
from dealmart.plans.delivery import Delivery
from dealmart.session import run_concurrently
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import RECORD_KEY, schema
from dealmart.sources.store import Store
from dealmart.streaming.job import StreamJob

_LEDGER_SCHEMA = schema(
    module="string",
    id="string",
    arrival=schema(run_id="long", page_no="long", pos="long"),
    deleted_run="long",
)


class IngestStream(StreamJob):
    """Merges both feed streams into a store, keeping its checkpoint and ledger in `folder`."""

    def __init__(
        self, store: Store, changes: DataFrame, deletions: DataFrame, folder: str
    ):
        events_df = frames.stack(
            changes.selectExpr("*", "false AS is_deletion"),
            deletions.selectExpr("*", "true AS is_deletion"),
        )
        super().__init__(events_df, folder)
        self.store = store
        self.ledger = KeyedTable(
            store.spark, f"{folder}/ledger", _LEDGER_SCHEMA, RECORD_KEY, "module"
        )

    def on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the records table and the ledger concurrently.

        Each write gives the same result whether or not the other has committed, so retrying a
        batch is idempotent.
        """
        with frames.cached(batch_df):
            delivery = Delivery.of(
                batch_df.filter("NOT is_deletion"), batch_df.filter("is_deletion")
            )
            events = delivery.events()
            previous_df = events.named_in(self.ledger)
            latest_df = merge.get_latest_events(previous_df.unionByName(events.rows))
            run_concurrently(
                self.store.spark,
                lambda: extract.merge_batch(self.store, delivery, previous_df),
                lambda: self.ledger.upsert(latest_df, events.size),
            )

    def result(self) -> DataFrame:
        """Return the stored records."""
        return self.store.records.read()
