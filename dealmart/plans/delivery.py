"""Batches of changes and deletions to merge together, with statistics computed in a single pass."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row

from dealmart.common import frames, joins
from dealmart.functions.sql import is_in
from dealmart.operators import merge, sync
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import CHANGE_FEED, DELETED_FEED, RECORD_KEY


@dataclass(frozen=True)
class FeedBatch:
    """The valid `rows` of one feed, the `size` of their keys and the `modules` they belong to."""

    rows: DataFrame
    size: joins.Size
    modules: frozenset[str]

    def named_in(self, table: KeyedTable) -> DataFrame:
        """Return the stored rows matching this batch's keys, skipping files of other modules."""
        return table.matching(self.rows, self.size).filter(
            is_in("module", sorted(self.modules))
        )


@dataclass(frozen=True)
class Delivery:
    """Change and deletion batches, with their max run ID per module and the invalid row count."""

    changes: FeedBatch
    deletions: FeedBatch
    last_runs: dict[str, int]
    unusable_rows: int

    @classmethod
    def of(
        cls, changes: DataFrame | None = None, deletions: DataFrame | None = None
    ) -> "Delivery":
        """Build a delivery from one or both feeds, without reading any payloads."""
        if changes is None:
            changes = frames.create_empty_df(deletions.sparkSession, CHANGE_FEED)
        if deletions is None:
            deletions = frames.create_empty_df(changes.sparkSession, DELETED_FEED)
        return cls.measured(
            changes, deletions, sync.feed_summary(changes, deletions).collect()
        )

    @classmethod
    def measured(
        cls, changes: DataFrame, deletions: DataFrame, summary: list[Row]
    ) -> "Delivery":
        """Build a delivery from a collected `sync.feed_summary` (a row per known module and run)."""
        valid_stats = [
            row for row in summary if row.module and (row.changes or row.deletions)
        ]

        def build_batch(
            df: DataFrame, count_column: str, bytes_column: str
        ) -> FeedBatch:
            feed_stats = [row for row in valid_stats if row[count_column]]
            size = sum(
                (
                    joins.Size(row[count_column], row[bytes_column])
                    for row in feed_stats
                ),
                joins.Size(),
            )
            return FeedBatch(df, size, frozenset(row.module for row in feed_stats))

        return cls(
            build_batch(
                changes.filter(merge.is_valid_change()), "changes", "change_bytes"
            ),
            build_batch(
                deletions.filter(merge.is_valid_deletion()),
                "deletions",
                "deletion_bytes",
            ),
            last_runs=dict(sorted((row.module, row.run_id) for row in valid_stats)),
            unusable_rows=sum(
                row.changes + row.deletions for row in summary if not row.module
            ),
        )

    @property
    def size(self) -> joins.Size:
        """Combined key size of both feeds, an upper bound on the key size of changed records."""
        return self.changes.size + self.deletions.size

    def events(self) -> FeedBatch:
        """Combine both feeds into a single batch using `merge.events`."""
        events_df = merge.events(self.changes.rows, self.deletions.rows)
        return FeedBatch(
            events_df, self.size, self.changes.modules | self.deletions.modules
        )

    def listed_in(self, records: KeyedTable) -> DataFrame:
        """Return stored records matching the deletions, with only key and flag if already deleted.

        Keys and deletion flags are read first. If the recycle bin has no new deletions, adaptive
        query execution finds no keys to fetch and skips reading payloads. Polls repeatedly return
        the same IDs, so the remaining keys may be small enough to broadcast even if the feed is not.
        """
        flags = self.deletions.named_in(records).select(*RECORD_KEY, "is_deleted")
        to_delete = replace(self.deletions, rows=flags.filter("is_deleted != 1"))
        if not to_delete.size.fits_broadcast:
            to_delete = replace(to_delete, size=joins.measure_size(to_delete.rows))
        return frames.stack(to_delete.named_in(records), flags.filter("is_deleted = 1"))
