"""Readers for the feeds that a CRM connector writes to a landing folder.

A feed is either Parquet (`<feed>.parquet`) or JSON Lines (`<feed>.json`). In JSON Lines, a payload
may be a nested object; its raw text is preserved.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from dealmart.common import files, frames
from dealmart.errors import MissingTableError
from dealmart.sources import schemas

FEED_SCHEMAS = {
    "change_feed": schemas.CHANGE_FEED,
    "deleted_feed": schemas.DELETED_FEED,
    "user_feed": schemas.USER_FEED,
    "sync_runs": schemas.SYNC_RUNS,
    "api_pages": schemas.API_PAGES,
    "api_requests": schemas.API_REQUESTS,
    "activity_log": schemas.ACTIVITY_LOG,
    "field_catalog": schemas.FIELD_CATALOG,
}

# Fail on malformed JSON, since skipping the line would silently drop a record.
_FORMAT_OPTIONS = {"parquet": {}, "json": {"mode": "FAILFAST"}}


class Feeds:
    """Reads the feeds in a folder. Each feed's file listing is cached on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @cached_property
    def changes(self) -> DataFrame:
        """Full record versions, with arrival order given by (run_id, page_no, pos)."""
        return self._read("change_feed")

    @cached_property
    def deletions(self) -> DataFrame:
        """Tombstones from the CRM recycle bin, polled after each run's changes."""
        return self._read("deleted_feed")

    @cached_property
    def users(self) -> DataFrame:
        """The user list fetched by each run."""
        return self._read("user_feed")

    @cached_property
    def runs(self) -> DataFrame:
        """Started pulls, one row per run and module; `finished_at` is null if interrupted."""
        return self._read("sync_runs")

    @cached_property
    def responses(self) -> DataFrame:
        """Raw API responses, one per requested page."""
        return self._read("api_pages")

    @cached_property
    def requests(self) -> DataFrame:
        """API request timestamps; empty if the connector does not log requests."""
        if not self.has("api_requests"):
            return frames.create_empty_df(self.spark, schemas.API_REQUESTS)
        return self._read("api_requests")

    @cached_property
    def activities(self) -> DataFrame:
        """The tasks, calls and events that reps logged on deals."""
        return self._read("activity_log")

    @cached_property
    def catalog(self) -> DataFrame:
        """The payload fields that each module declares."""
        return self._read("field_catalog")

    def has(self, name: str) -> bool:
        """Return whether the named feed exists."""
        return self._format(name) is not None

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a file stream, discovering files recursively."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(**self._source(name))

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.load(**self._source(name))

    def _format(self, name: str) -> str | None:
        for file_format in _FORMAT_OPTIONS:
            if files.exists(self.spark, f"{self.folder}/{name}.{file_format}"):
                return file_format
        return None

    def _source(self, name: str) -> dict:
        file_format = self._format(name)
        if file_format is None:
            raise MissingTableError(
                f"{self.folder} holds no {name}.parquet and no {name}.json."
            )
        return {
            "path": f"{self.folder}/{name}.{file_format}",
            "format": file_format,
            "schema": FEED_SCHEMAS[name],
            **_FORMAT_OPTIONS[file_format],
        }
