"""Storage for raw records, users, sync state and daily snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dealmart.common.scratch import new_scratch_path
from dealmart.errors import MissingTableError
from dealmart.sources import schemas
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import RECORD_KEY
from dealmart.sources.table import PlainTable, Table, VersionedTable


class Store:
    """The four stored tables under one root folder.

    Each table is initialized from the `origin` store, if given, or otherwise from the plain Parquet
    data at `<table>.parquet` in the folder, if it exists. Neither source is ever modified.
    """

    def __init__(self, spark: SparkSession, folder: str, origin: "Store | None" = None):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.origin = origin
        self.tables: dict[str, Table] = {}
        self.records: KeyedTable = self._open(
            "crm_records",
            schemas.RECORDS,
            KeyedTable,
            key=RECORD_KEY,
            partition_by="module",
        )
        self.users = self._open("crm_users", schemas.USERS)
        self.sync_state = self._open("sync_state", schemas.SYNC_STATE)
        self.snapshots = self._open(
            "deal_snapshots", schemas.SNAPSHOTS, partition_by="snapshot_date"
        )

    @classmethod
    def trial(cls, spark: SparkSession, folder: str) -> "Store":
        """Create a scratch store initialized from the current state of the store in `folder`."""
        return cls(spark, new_scratch_path(spark, "store"), origin=cls(spark, folder))

    def reopen(self) -> "Store":
        """Return a new handle on the latest committed state, including other jobs' writes."""
        return Store(self.spark, self.folder, self.origin)

    def require_records(self) -> None:
        """Raise `MissingTableError` if the records table does not exist yet."""
        if not self.records.exists():
            raise MissingTableError(
                f"{self.folder} holds no records table; run `extract` first."
            )

    def read_records(self, *modules: str) -> DataFrame:
        """Read the records of the given modules (default: all). The records table must exist."""
        self.require_records()
        return self.records.read_partitions(modules) if modules else self.records.read()

    def _open(
        self, name: str, schema: StructType, table_cls=VersionedTable, **kwargs
    ) -> Table:
        path = f"{self.folder}/{name}"
        if self.origin:
            initial = self.origin.tables[name]
        else:
            initial = PlainTable(self.spark, f"{path}.parquet", schema)
        self.tables[name] = table_cls(
            self.spark, path, schema, initial=initial, **kwargs
        )
        return self.tables[name]
