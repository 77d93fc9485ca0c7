"""Explicit schemas for the stored tables and feeds. Schema inference is never used."""

from pyspark.sql.types import DataType, StructType


def schema(**columns: str | DataType) -> StructType:
    """Build a schema from column names and types, in the order given."""
    struct_type = StructType()
    for name, data_type in columns.items():
        struct_type.add(name, data_type)
    return struct_type


RECORD_KEY = ["module", "id"]
RECORDS = schema(
    module="string",
    id="string",
    payload="string",
    modified_time="string",
    extracted_at="string",
    is_deleted="integer",
)
USERS = schema(id="string", payload="string", extracted_at="string")
SYNC_STATE = schema(
    module="string", last_run_at="string", watermark="string", records_seen="long"
)
SNAPSHOTS = schema(
    snapshot_date="string",
    deal_id="string",
    deal_name="string",
    stage="string",
    pipeline="string",
    amount_inr="double",
    probability="double",
    closing_date="date",
    owner_name="string",
)

CHANGE_FEED = schema(
    module="string",
    id="string",
    payload="string",
    run_id="long",
    page_no="long",
    pos="long",
    extracted_at="string",
)
DELETED_FEED = schema(module="string", id="string", run_id="long")
USER_FEED = schema(id="string", payload="string", run_id="long", extracted_at="string")
SYNC_RUNS = schema(
    run_id="long", module="string", started_at="string", finished_at="string"
)
API_PAGES = schema(
    response_id="long",
    pull_id="long",
    module="string",
    page_token="string",
    http_status="integer",
    body="string",
    received_at="string",
)
API_REQUESTS = schema(response_id="long", sent_at="string")
ACTIVITY_LOG = schema(
    activity_id="long",
    activity_type="string",
    owner_id="string",
    deal_id="string",
    logged_at="string",
)
FIELD_CATALOG = schema(
    module="string", api_name="string", field_no="integer", data_type="string"
)
