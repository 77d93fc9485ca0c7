"""CSV and JSON exports for tools that cannot read the store.

Each dataset has a stable path, `<folder>/<name>/`. A new export is written to a staging directory
and swapped in with two renames, so a failed export leaves the previous one in place. Nothing in
the caller's folder is deleted: the previous export is archived in `<folder>/_superseded/`.
"""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json
from pyspark.sql.types import StructType

from dealmart.common import files
from dealmart.errors import InvalidRequestError

_TIME_FORMATS = {
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}
# Preserve surrounding whitespace, escape quotes by doubling them and write nulls as empty fields.
_CSV_OPTIONS = {
    **_TIME_FORMATS,
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, the reader treats a NUL before a quote as an escape character and drops it.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": True,
    "charToEscapeQuoteEscaping": '"',
}
_JSON_OPTIONS = {**_TIME_FORMATS, "encoding": "UTF-8", "ignoreNullFields": False}

# Extracts the dataset name from a row's source file path.
DATASET_NAME_EXPR = "element_at(split(_metadata.file_path, '/'), -2)"


def collect_json_lines(df: DataFrame, max_rows: int) -> list[str]:
    """Collect rows as JSON lines for stdout. Raise instead of truncating above `max_rows`."""
    options = {name: str(value) for name, value in _JSON_OPTIONS.items()}
    lines = df.select(to_json(struct("*"), options)).take(max_rows + 1)
    if len(lines) > max_rows:
        raise InvalidRequestError(
            f"More than {max_rows} rows cannot be printed; use --save."
        )
    return [line for (line,) in lines]


class ExportFolder:
    """Reads and writes the named datasets in a folder. Each has one part file per Spark task."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def address(self, name: str) -> str:
        """Return a dataset's path, which is stable across runs."""
        return f"{self.folder}/{name}"

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write a dataset as CSV with a header in each file and return its path."""
        return self._write(name, df, "csv", _CSV_OPTIONS)

    def write_json(self, name: str, df: DataFrame) -> str:
        """Write a dataset as JSON Lines, including null fields, and return its path."""
        return self._write(name, df, "json", _JSON_OPTIONS)

    def read_csv(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read CSV datasets. Empty strings become null, since both are written as empty fields."""
        reader = self.spark.read.options(**_CSV_READ_OPTIONS).schema(schema)
        return reader.csv([self.address(name) for name in names])

    def read_json(self, names: Iterable[str], schema: StructType | str) -> DataFrame:
        """Read JSON datasets, ignoring fields that are not in the schema."""
        return self.spark.read.json(
            [self.address(name) for name in names], schema, lineSep="\n"
        )

    def read_lines(self, names: Iterable[str]) -> DataFrame:
        """Read datasets as text, with one line per row in the `value` column."""
        return self.spark.read.text(
            [self.address(name) for name in names], lineSep="\n"
        )

    def header(self, name: str) -> str:
        """Return the first line of a dataset's first part file."""
        return files.read_first_line(self.spark, self._parts(name)[0])

    def members(self, name: str) -> list[str]:
        """Return the field names of a JSON dataset, or an empty list if it has no records."""
        first_lines = (
            files.read_first_line(self.spark, part) for part in self._parts(name)
        )
        return list(json.loads(next(filter(None, first_lines), "{}")))

    def _parts(self, name: str) -> list[str]:
        folder = self.address(name)
        entries = files.list_dir(self.spark, folder)
        return [f"{folder}/{entry}" for entry in entries if entry.startswith("part-")]

    def _write(self, name: str, df: DataFrame, file_format: str, options: dict) -> str:
        with files.temporary_folder(self.spark, self.folder) as staging_dir:
            df.write.format(file_format).options(**options).save(
                f"{staging_dir}/{name}"
            )
            self._put_in_place(f"{staging_dir}/{name}", name)
        return self.address(name)

    def _put_in_place(self, staging_path: str, name: str) -> None:
        target_path = self.address(name)
        backup_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        backup_path = f"{self.folder}/_superseded/{name}/{backup_id}"
        if files.exists(self.spark, target_path):
            files.move(self.spark, target_path, backup_path)
        try:
            files.move(self.spark, staging_path, target_path)
        finally:
            if not files.exists(self.spark, target_path) and files.exists(
                self.spark, backup_path
            ):
                files.move(self.spark, backup_path, target_path)
