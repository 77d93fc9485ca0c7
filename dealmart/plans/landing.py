"""Landing: explode raw API responses into records and quarantine invalid data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from dealmart.common import frames, joins
from dealmart.common.scratch import materialize
from dealmart.config import MODULES
from dealmart.functions.sql import is_in
from dealmart.operators import chains, merge, pages, sync
from dealmart.session import run_concurrently
from dealmart.sources.feeds import Feeds
from dealmart.sources.schemas import RECORD_KEY, RECORDS
from dealmart.sources.store import Store
from dealmart.sources.table import Table

# Assumed maximum request duration, used when the connector did not log the send time.
REQUEST_MARGIN_SECONDS = 300


@dataclass(frozen=True)
class LandingResult:
    """The three datasets written by a landing run."""

    records: DataFrame
    rejected_elements: DataFrame
    rejected_responses: DataFrame


def _write_and_reload(df: DataFrame, folder: str, *partition_by: str) -> DataFrame:
    df.write.parquet(folder, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def land_pages(responses: DataFrame, folder: str) -> LandingResult:
    """Write the records in `responses` to a new folder, partitioned by status and module.

    A first pass identifies the rejected responses. As long as their ids are small enough to
    broadcast, the response bodies are written without a shuffle.
    """
    validated = materialize(pages.validate_responses(responses))
    rejected = _write_and_reload(
        pages.get_rejected_responses(validated), f"{folder}/rejected_responses"
    )
    rejected_ids = joins.broadcast_if_small(rejected.select("response_id"))
    accepted = responses.join(rejected_ids, "response_id", "left_anti")

    # Unknown modules share one partition: their names may be high-cardinality or unsafe in paths.
    is_known = is_in("module", MODULES)
    elements = pages.explode_page_data(accepted).selectExpr(
        "* EXCEPT (module)",
        "IF(id IS NULL, 'no_id', 'landed') AS status",
        f"IF({is_known}, module, 'unknown') AS module",
        f"IF({is_known}, NULL, module) AS unknown_module",
    )
    written = _write_and_reload(
        elements, f"{folder}/elements", "status", "module"
    ).withColumn("module", coalesce("unknown_module", "module"))
    return LandingResult(
        records=written.filter("status = 'landed'").selectExpr(*pages.LANDED_COLUMNS),
        rejected_elements=written.filter("status = 'no_id'").selectExpr(
            *pages.LANDED_COLUMNS
        ),
        rejected_responses=rejected,
    )


def _filter_new_responses(responses: DataFrame, table: Table) -> DataFrame:
    """Return the responses newer than the last one merged into `table`."""
    last_merged_id = table.commit.notes.get("last_response")
    return (
        responses
        if last_merged_id is None
        else responses.filter(col("response_id") > last_merged_id)
    )


def extract_pages(
    store: Store,
    feeds: Feeds,
    folder: str,
    margin_seconds: int = REQUEST_MARGIN_SECONDS,
) -> LandingResult:
    """Land unprocessed responses in a new folder and upsert their records into the store.

    Use this extract for connectors that save only raw API responses. Each landed page is merged
    once, keeping the latest response per record. Watermarks only move forward, and only after a
    complete pull. Each table's commit records the last merged response id, so reruns are
    idempotent.
    """
    responses = feeds.responses
    max_response_id = (
        _filter_new_responses(responses, store.sync_state)
        .agg(F.max("response_id"))
        .first()[0]
    )
    updated_pull_ids = (
        _filter_new_responses(responses, store.sync_state).select("pull_id").distinct()
    )
    pull_responses = responses.join(
        joins.broadcast_if_small(updated_pull_ids), "pull_id", "left_semi"
    )
    landed, state_updates = run_concurrently(
        store.spark,
        lambda: land_pages(_filter_new_responses(responses, store.records), folder),
        lambda: chains.sync_state_from_complete_pulls(
            pull_responses, feeds.requests, margin_seconds
        ),
    )
    if max_response_id is not None:
        valid_records = landed.records.filter(merge.is_valid_change())
        latest_records = frames.latest(
            valid_records, RECORD_KEY, ["response_id", "pos"]
        )
        records = latest_records.withColumn("is_deleted", lit(0)).select(RECORDS.names)
        store.records.upsert(records, last_response=max_response_id)
        state = sync.merge_sync_state(store.sync_state.read(), state_updates)
        store.sync_state.replace(state, last_response=max_response_id)
    return landed
