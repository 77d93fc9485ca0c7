"""A table with one row per key and a fixed number of hash buckets per partition.

Upserts are copy-on-write, using an anti-join and a union: write the incoming rows, then copy the
unchanged rows of the affected buckets. Buckets are copied in batches whose changed keys are small
enough to broadcast, so existing rows are rewritten without a shuffle regardless of the size of the
upsert. Reads are plain scans.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from dealmart.common import files, frames, joins, settings
from dealmart.errors import InvalidRequestError
from dealmart.session import SQL_DEFAULTS
from dealmart.sources.table import WRITE, PlainTable, Table, read_commit

BUCKETS_SETTING = "spark.dealmart.buckets"
_SHUFFLE_PARTITIONS_PER_BUCKET = 200
_BUCKET = "bucket"


def configured_buckets(spark: SparkSession) -> int:
    """Return the bucket count for a new table, derived from the shuffle partitions if unset."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    default_buckets = max(shuffle_partitions // _SHUFFLE_PARTITIONS_PER_BUCKET, 1)
    num_buckets = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
    if num_buckets < 1:
        raise InvalidRequestError(
            f"{BUCKETS_SETTING} must be positive, but is {num_buckets}."
        )
    return num_buckets


def _enable_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task write to several buckets concurrently instead of sorting its rows first."""
    key = "spark.sql.maxConcurrentOutputFileWriters"
    max_writers = int(spark.conf.get(key)) or SQL_DEFAULTS[key]
    return settings.temporarily(spark, key, str(max_writers))


def _get_partition_names(bucket_names: Iterable[str]) -> set[str]:
    """Extract the partition names from bucket names of the form `<partition>/<number>`."""
    return {name.rpartition("/")[0] for name in bucket_names}


def _batch_buckets(
    sizes: dict[str, joins.Size],
) -> Iterator[tuple[list[str], joins.Size]]:
    """Batch buckets so each batch's keys can be broadcast. An oversized bucket is batched alone."""
    batch, batch_size = [], joins.Size()
    for bucket, size in sorted(sizes.items()):
        if batch and not (batch_size + size).fits_broadcast:
            yield batch, batch_size
            batch, batch_size = [], joins.Size()
        batch.append(bucket)
        batch_size += size
    if batch:
        yield batch, batch_size


class KeyedTable(Table):
    """A bucketed table that supports upserts by key.

    The `key` must be non-null and include the partition column. Using `initial` data requires a
    partition column.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        key: Sequence[str],
        partition_by: str | None = None,
        initial: PlainTable | Table | None = None,
    ):
        super().__init__(spark, folder, schema, partition_by, initial)
        self.key = list(key)
        self._layout = [partition_by, _BUCKET] if partition_by else [_BUCKET]

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions, skipping the initial data if all have been rewritten."""
        if self.commit.uses_initial and self._written_partitions().issuperset(
            partitions
        ):
            buckets = self.commit.folders
            return self._rows_of(
                name for name in buckets if name.rpartition("/")[0] in partitions
            )
        return self.read().filter(col(self.partition_by).isin(*partitions))

    def matching(self, keys: DataFrame, max_size: joins.Size) -> DataFrame:
        """Semi-join the table with `keys`, which may have duplicates and is at most `max_size`."""
        return self.read().join(
            max_size.hinted(keys.selectExpr(*self.key)), self.key, "left_semi"
        )

    def changed_since(self, version: int) -> DataFrame | None:
        """Return the latest row for each key upserted after `version`.

        Return None if the table has since been replaced or a retention job removed an upsert.
        """
        versions = range(version + 1, self.commit.version + 1)
        changes = [
            read_commit(self.spark, self.folder, number).change for number in versions
        ]
        writes = [write for change in changes for write in change.get("upserted", ())]
        all_exist = all(
            files.exists(self.spark, f"{self.folder}/{write}") for write in writes
        )
        if version > self.commit.version or not all(changes) or not all_exist:
            return None
        rows = self._read(writes, StructType(list(self.schema)).add(WRITE, "string"))
        return frames.latest(rows, self.key, [WRITE]).selectExpr(*self.schema.names)

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite the table with `rows`, using the bucket count from `configured_buckets`."""
        self._rewrite(rows, notes, change={})

    def compact(self) -> None:
        """Compact small files and rebucket to `configured_buckets` without changing any rows."""
        self._rewrite(self.read(), {}, change={"upserted": []})

    def upsert(
        self, rows: DataFrame, size_bound: joins.Size | None = None, **notes
    ) -> DataFrame:
        """Insert or replace rows by key and return them as written.

        Pass `size_bound`, an upper bound on the total size of the keys, to skip measuring them
        when they are small enough to broadcast.
        """
        num_buckets = self.commit.buckets or configured_buckets(self.spark)
        write, changed = self._write(self._gathered(rows, num_buckets), *self._layout)
        written_rows = self._read([write], rows.schema)
        folders = self.commit.folders | changed
        if changed and (self.commit.uses_initial or self.commit.folders):
            affected_buckets = self._buckets_to_copy(changed, num_buckets)
            if size_bound and size_bound.fits_broadcast:
                batches = [(affected_buckets, size_bound)]
            else:
                batches = _batch_buckets(
                    self._key_sizes(written_rows, affected_buckets, num_buckets)
                )
            for batch, size in batches:
                batch_folders = [
                    folder for name in batch for folder in changed.get(name, ())
                ]
                keys = size.hinted(
                    self._read(batch_folders, self.schema).select(self.key)
                )
                unchanged_rows = self._held(batch, num_buckets).join(
                    keys, self.key, "left_anti"
                )
                with _enable_concurrent_writers(self.spark):
                    _, copied = self._write(unchanged_rows, *self._layout)
                folders |= {
                    name: [*changed.get(name, ()), *dirs]
                    for name, dirs in copied.items()
                }
        self._publish(
            notes, folders=folders, buckets=num_buckets, change={"upserted": [write]}
        )
        return written_rows

    def _rewrite(self, rows: DataFrame, notes: dict, change: dict) -> None:
        num_buckets = configured_buckets(self.spark)
        rebalanced_rows = self._gathered(
            rows.selectExpr(*self.schema.names), num_buckets
        )
        _, folders = self._write(rebalanced_rows, *self._layout)
        self._publish(
            notes,
            uses_initial=False,
            folders=folders,
            buckets=num_buckets,
            change=change,
        )

    def _written_partitions(self) -> set[str]:
        return _get_partition_names(self.commit.folders)

    def _with_bucket(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        return rows.withColumn(_BUCKET, pmod(xxhash64(*self.key), lit(num_buckets)))

    def _bucket_name(self) -> Column:
        return concat_ws("/", *self._layout)

    def _gathered(self, rows: DataFrame, num_buckets: int) -> DataFrame:
        """Rebalance rows by bucket to avoid small files. Spark splits oversized buckets."""
        return self._with_bucket(rows, num_buckets).hint(
            "rebalance", *map(col, self._layout)
        )

    def _still_initial(self, bucket_names: Iterable[str]) -> set[str]:
        """Return the partitions of the given buckets that are still read from the initial data."""
        partitions = _get_partition_names(bucket_names) - self._written_partitions()
        return partitions if self.commit.uses_initial else set()

    def _buckets_to_copy(self, changed: Collection[str], num_buckets: int) -> list[str]:
        """Return changed buckets plus all buckets of partitions migrating from the initial data."""
        to_migrate = product(self._still_initial(changed), range(num_buckets))
        return sorted(
            {*changed, *(f"{partition}/{bucket}" for partition, bucket in to_migrate)}
        )

    def _key_sizes(
        self, changed_rows: DataFrame, bucket_names: Iterable[str], num_buckets: int
    ) -> dict[str, joins.Size]:
        """Measure the size of the changed keys in each of the given buckets."""
        groups = self._with_bucket(changed_rows, num_buckets).groupBy(
            self._bucket_name()
        )
        bucket_stats = groups.agg(*joins.build_size_aggregates(*self.key)).collect()
        sizes = {name: joins.Size(*size) for name, *size in bucket_stats}
        return {name: sizes.get(name, joins.Size()) for name in bucket_names}

    def _held(self, names: Sequence[str], num_buckets: int) -> DataFrame:
        """Read the existing rows of the named buckets.

        Initial data needs a one-time shuffle into buckets, unless each partition has only one.
        """
        existing = self._with_bucket(self._rows_of(names), num_buckets)
        if partitions := self._still_initial(names):
            initial = self._initial_rows().filter(
                col(self.partition_by).isin(partitions)
            )
            bucketize = self._gathered if num_buckets > 1 else self._with_bucket
            return existing.union(
                bucketize(initial, num_buckets).filter(self._bucket_name().isin(names))
            )
        return existing
