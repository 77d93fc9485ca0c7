"""Parquet tables with atomic commits and immutable data files.

Spark's overwrite mode deletes before it writes, so a failure in between loses the table, and a job
cannot overwrite its own input. Here each write goes to a new folder, and a single-line commit file
then lists the folders that make up the table:

    <table>/write=<id>/snapshot_date=2026-04-06/part-*.parquet
    <table>/_commits/0000000007.json
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode
from pyspark.sql.types import StructType

from dealmart.common import files, frames
from dealmart.errors import ConcurrentWriteError

# Partition column identifying the write that produced a row. Later writes sort higher.
WRITE = "write"
WHOLE_TABLE = "*"
# Row groups cannot be split across tasks, and the default size gives one task too much to parse.
_ROW_GROUP_SIZE_BYTES = 8 * 1024 * 1024


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version.

    `folders` maps each written partition to its data folders. If `uses_initial` is set, all other
    partitions are read from the table's initial data. `notes` holds job progress committed with the
    data, and `change` records the operation: the partitions `replaced` or the writes `upserted`.
    """

    version: int = 0
    uses_initial: bool = False
    folders: dict[str, list[str]] = field(default_factory=dict)
    buckets: int | None = None
    notes: dict = field(default_factory=dict)
    change: dict[str, list[str]] = field(default_factory=dict)


def _commit_path(folder: str, version: int) -> str:
    return f"{folder}/_commits/{version:010d}.json"


def read_commit(spark: SparkSession, folder: str, version: int) -> Commit:
    """Read the commit for the given version of the table in `folder`."""
    return Commit(
        **json.loads(files.read_first_line(spark, _commit_path(folder, version)))
    )


def read_latest_commit(spark: SparkSession, folder: str) -> Commit | None:
    """Read the latest commit, if any. Versions are contiguous, so no file listing is needed."""

    def is_missing(version: int) -> bool:
        return not files.exists(spark, _commit_path(folder, version))

    upper_bound = 1
    while not is_missing(upper_bound):
        upper_bound *= 2
    latest = (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
    return read_commit(spark, folder, latest) if latest else None


@dataclass(frozen=True)
class PlainTable:
    """A read-only, unversioned Parquet dataset."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read the dataset with all columns, including partition columns, in schema order."""
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .selectExpr(*self.schema.names)
        )

    def stream(self, **options) -> DataFrame:
        """Read existing and newly added files as a stream."""
        return (
            self.spark.readStream.schema(self.schema)
            .options(**options)
            .parquet(self.path)
        )


class Table:
    """A table handle that sees the version current at first access, plus its own writes.

    The table is initialized from `initial`, which is read in place and never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        partition_by: str | None = None,
        initial: "PlainTable | Table | None" = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.partition_by = partition_by
        self._initial = initial
        self._listed_rows: DataFrame | None = None

    @cached_property
    def commit(self) -> Commit:
        """The commit that this handle reads from."""
        if commit := read_latest_commit(self.spark, self.folder):
            return commit
        if self._initial is None or not self._initial.exists():
            return Commit()
        notes = self._initial.commit.notes if isinstance(self._initial, Table) else {}
        return Commit(uses_initial=True, notes=notes)

    def exists(self) -> bool:
        """Return whether the table has a commit or initial data."""
        return self.commit != Commit()

    def read(self) -> DataFrame:
        """Read the table (empty if missing). The DataFrame stays valid after later writes."""
        if self._listed_rows is None:
            dfs = [self._initial_rows()] if self.commit.uses_initial else []
            if self.commit.folders or not dfs:
                dfs.append(self._rows_of(self.commit.folders))
            self._listed_rows = frames.stack(*dfs)
        return self._listed_rows

    def create_if_missing(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish({})

    def superseded_folders(self) -> list[str]:
        """List write folders unreferenced by this version, as candidates for a retention job."""
        in_use = {
            folder.partition("/")[0] for folder in chain(*self.commit.folders.values())
        }
        write_dirs = files.list_partitions(self.spark, self.folder, WRITE).values()
        return [
            f"{self.folder}/{write_dir}"
            for write_dir in write_dirs
            if write_dir not in in_use
        ]

    def _written_partitions(self) -> set[str]:
        return set(self.commit.folders)

    def _initial_rows(self) -> DataFrame:
        df = self._initial.read()
        if written_partitions := self._written_partitions():
            df = df.filter(
                ~col(self.partition_by).cast("string").isin(written_partitions)
            )
        return df

    def _rows_of(self, partitions: Iterable[str]) -> DataFrame:
        folders = [
            folder
            for name in partitions
            for folder in self.commit.folders.get(name, ())
        ]
        return self._read(folders, self.schema)

    def _read(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return frames.create_empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.folder)
        df = reader.parquet(*(f"{self.folder}/{folder}" for folder in folders))
        if "" in self.commit.folders:
            # Spark reads an empty-string partition value back as null.
            df = df.fillna({self.partition_by: ""})
        return df.selectExpr(*schema.names)

    def _write(
        self, rows: DataFrame, *partition_by: str
    ) -> tuple[str, dict[str, list[str]]]:
        """Write to a new folder; return it and each partition's folders, relative to the table."""
        write_dir = f"{WRITE}=v{self.commit.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        writer = rows.write.option("parquet.block.size", _ROW_GROUP_SIZE_BYTES)
        writer.parquet(f"{self.folder}/{write_dir}", partitionBy=list(partition_by))
        partition_dirs = {(): write_dir}
        for column in partition_by:
            partition_dirs = {
                (*values, value): f"{parent}/{name}"
                for values, parent in partition_dirs.items()
                for value, name in files.list_partitions(
                    self.spark, f"{self.folder}/{parent}", column
                ).items()
            }
        return write_dir, {
            "/".join(values): [folder] for values, folder in partition_dirs.items()
        }

    def _publish(self, notes: dict, **fields) -> None:
        fields = {"version": self.commit.version + 1, "change": {}, **fields}
        commit = replace(self.commit, notes=self.commit.notes | notes, **fields)
        path = _commit_path(self.folder, commit.version)
        try:
            files.write_line_atomically(self.spark, path, json.dumps(asdict(commit)))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"Another job wrote {self.folder} in the meantime; run this one again."
            ) from error
        self.commit, self._listed_rows = commit, None


class VersionedTable(Table):
    """A table that is overwritten in full or by partition."""

    def replace(self, rows: DataFrame, **notes) -> None:
        """Overwrite an unpartitioned table with `rows`."""
        if self.partition_by:
            raise TypeError(
                f"{self.folder} is partitioned; name the partitions to replace."
            )
        write_dir, _ = self._write(rows.selectExpr(*self.schema.names))
        self._publish(notes, uses_initial=False, folders={WHOLE_TABLE: [write_dir]})

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable, **notes
    ) -> None:
        """Overwrite the given partitions with `rows`, emptying any that receive no rows."""
        names = [str(partition) for partition in partitions]
        _, partition_dirs = self._write(
            rows.selectExpr(*self.schema.names), self.partition_by
        )
        folders = self.commit.folders | {
            name: partition_dirs.get(name, []) for name in names
        }
        self._publish(notes, folders=folders, change={"replaced": names})

    def touched_partitions(self, **options) -> DataFrame:
        """Stream the values of partitions overwritten by a commit or appended to by a new file."""
        commits_dir = f"{self.folder}/_commits"
        files.make_dirs(self.spark, commits_dir)
        reader = self.spark.readStream.schema("change struct<replaced: array<string>>")
        commits_df = reader.options(**options).json(commits_dir)
        changed_df = commits_df.select(
            explode("change.replaced").alias(self.partition_by)
        )
        if isinstance(self._initial, PlainTable) and self.commit.uses_initial:
            return changed_df.union(
                self._initial.stream(**options).select(self.partition_by)
            )
        return changed_df
