"""Materialized views: a record view's typed columns, stored as Parquet alongside the records.

On a large store, JSON parsing dominates the cost of a report. A materialized view parses each
changed record once, and reports then read only the columns they need. It is used only while it
matches the current records version and view definition, so it never serves stale data.
"""

import hashlib

from pyspark.sql import DataFrame

from dealmart.common import frames
from dealmart.operators import payloads, typed
from dealmart.sources.keyed_table import KeyedTable
from dealmart.sources.schemas import RECORD_KEY, RECORDS
from dealmart.sources.store import Store
from dealmart.sources.table import read_latest_commit


class MaterializedView:
    """The persisted copy of a record view, which may be missing or stale."""

    def __init__(self, store: Store, name: str):
        self.store = store
        self.view = typed.RECORD_VIEWS[name]
        self.folder = f"{store.folder}/views/{name}"

    def exists(self) -> bool:
        """Return whether the view has been materialized."""
        return bool(self._made_from())

    def is_current(self) -> bool:
        """Return whether the stored data matches the current records and view definition."""
        return self._made_from() == self._sources()

    def read(self, *columns: str) -> DataFrame:
        """Read the given columns (default: all) from the materialized view."""
        return payloads.live(self._table().read()).selectExpr(
            *(columns or self.view.columns)
        )

    def refresh(self) -> str:
        """Refresh the view and return the outcome: `current`, `updated` or `rebuilt`.

        An incremental update parses only the records changed since the last refresh.
        """
        stored_lineage = self._made_from()
        current_lineage = self._sources()
        if stored_lineage == current_lineage:
            return "current"
        changed = None
        if stored_lineage.get("definition") == current_lineage["definition"]:
            changed = self.store.records.changed_since(
                stored_lineage["records_version"]
            )
        if changed is None:
            self._table().replace(
                self._typed(payloads.live(self.store.read_records())), **current_lineage
            )
            return "rebuilt"
        self._table().upsert(self._typed(changed), **current_lineage)
        return "updated"

    def _sources(self) -> dict:
        definition = repr((self.view.modules, self.view.columns)).encode()
        return {
            "definition": hashlib.sha256(definition).hexdigest(),
            "records_version": self.store.records.commit.version,
        }

    def _made_from(self) -> dict:
        commit = read_latest_commit(self.store.spark, self.folder)
        return commit.notes if commit else {}

    def _typed(self, records: DataFrame) -> DataFrame:
        """Project typed columns, keeping soft-deleted records as tombstones for the upsert."""
        module_records = payloads.filter_by_modules(records, *self.view.modules)
        return self.view.project(module_records, keep=["module", "is_deleted"])

    def _table(self) -> KeyedTable:
        schema = self._typed(frames.create_empty_df(self.store.spark, RECORDS)).schema
        return KeyedTable(self.store.spark, self.folder, schema, RECORD_KEY)
