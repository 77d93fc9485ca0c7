"""Helpers for building small test tables and comparing results."""

import json
import math
import uuid
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealmart.sources import schemas

SCHEMAS = {
    "crm_records": schemas.RECORDS,
    "crm_users": schemas.USERS,
    "sync_state": schemas.SYNC_STATE,
    "deal_snapshots": schemas.SNAPSHOTS,
    "change_feed": schemas.CHANGE_FEED,
    "deleted_feed": schemas.DELETED_FEED,
    "user_feed": schemas.USER_FEED,
    "sync_runs": schemas.SYNC_RUNS,
    "api_pages": schemas.API_PAGES,
    "api_requests": schemas.API_REQUESTS,
    "activity_log": schemas.ACTIVITY_LOG,
    "field_catalog": schemas.FIELD_CATALOG,
}


def make_df(spark, rows, schema):
    """Build a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def append_table_files(folder, **tables):
    """Append one Parquet file to each of the named tables in a data folder."""
    for name, rows in tables.items():
        table_dir = Path(folder) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[name]))
        pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def create_data_folder(folder, **tables):
    """Create a data folder containing every table; unspecified tables are empty."""
    return append_table_files(
        folder, **{name: tables.get(name, []) for name in SCHEMAS}
    )


def make_record(module, record_id, payload=None, is_deleted=0, **fields):
    return {
        "module": module,
        "id": record_id,
        "payload": json.dumps(fields) if payload is None else payload,
        "modified_time": fields.get("Modified_Time"),
        "extracted_at": "stored",
        "is_deleted": is_deleted,
    }


def make_deal(deal_id, stage, amount=None, closing_date=None, **fields):
    base_fields = {
        "Stage": stage,
        "Amount": amount,
        "Exchange_Rate": 1,
        "Closing_Date": closing_date,
    }
    return make_record("Deals", deal_id, **{**base_fields, **fields})


def change(module, record_id, run_id, page_no=1, pos=1, **fields):
    return {
        "module": module,
        "id": record_id,
        "payload": json.dumps(fields),
        "run_id": run_id,
        "page_no": page_no,
        "pos": pos,
        "extracted_at": f"run {run_id}",
    }


def make_deletion(module, record_id, run_id):
    return {"module": module, "id": record_id, "run_id": run_id}


def make_sync_run(module, run_id, finished=True, day=None):
    day = day or f"2026-05-{run_id:02d}"
    return {
        "run_id": run_id,
        "module": module,
        "started_at": f"{day}T02:00:00+05:30",
        "finished_at": f"{day}T02:05:00+05:30" if finished else None,
    }


def connect_duckdb(folder):
    """Open a DuckDB connection with the data folder's tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(folder) / f"{name}.parquet"
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM '{pattern}'")
    return connection


def _sort_key(row):
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def collect_sorted_rows(df, *columns):
    """Collect a DataFrame's rows as tuples, sorted independently of Spark's row order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_sort_key)


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-13, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected):
    """Assert that rows match regardless of order, with a small tolerance for floats."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)


def read_files_recursively(folder):
    """Return a mapping of path to bytes for every file under a folder."""
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }
