"""Change analysis over record version history, which the store does not retain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, expr, lag, lead, max_by, struct

from dealmart.common import frames
from dealmart.functions import documents
from dealmart.operators import merge, payloads, timeline
from dealmart.sources.schemas import RECORD_KEY

TRACKED_DEAL_COLUMNS = ("stage", "pipeline", "owner_id", "amount_inr", "closing_date")


def find_stale_overwrites(records: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Find records where the last version to arrive is older than a previously seen version."""
    versions = merge.with_modified_at(
        merge.with_modified_time(change_feed.filter(merge.is_valid_change()))
    )
    feed_stats = (
        versions.select(*RECORD_KEY, *merge.ARRIVAL_ORDER, "modified_at")
        .distinct()
        .groupBy(*RECORD_KEY)
        .agg(
            max_by("modified_at", struct(*merge.ARRIVAL_ORDER)).alias("kept_at"),
            F.max("modified_at").alias("newest_pulled_at"),
            expr("count(*) AS pulled"),
        )
    )
    stored_versions = records.selectExpr(*RECORD_KEY, "modified_time", "1 AS held")
    return (
        merge.with_modified_at(feed_stats.join(stored_versions, RECORD_KEY, "left"))
        .selectExpr(
            *RECORD_KEY,
            "kept_at",
            "greatest(newest_pulled_at, modified_at) AS newest_at",
            "pulled + coalesce(held, 0) AS versions",
        )
        .filter("kept_at < newest_at")
    )


def field_changes(records: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Count the stored records where an extract would fill, edit or clear each field, per module.

    A field cleared in many records at once usually means it was omitted from the request, and
    the extract would silently erase it. Malformed payloads are treated as having no fields.
    """
    changes = change_feed.filter(merge.is_valid_change())
    latest_changes = frames.latest(
        changes.drop("extracted_at"), RECORD_KEY, merge.ARRIVAL_ORDER
    )
    payload_pairs = (
        records.selectExpr(*RECORD_KEY, "payload AS old")
        .join(latest_changes.selectExpr(*RECORD_KEY, "payload AS new"), RECORD_KEY)
        .filter("old != new")
    )
    for column in ("old", "new"):
        parsed = payloads.with_document(
            payload_pairs, column, documents.ALL_FIELDS_SCHEMA
        )
        payload_pairs = parsed.withColumn(
            column, expr("coalesce(document, map())")
        ).drop("document")
    fields = payload_pairs.selectExpr(
        "*", "explode(array_union(map_keys(old), map_keys(new))) AS field"
    )
    return (
        fields.selectExpr("module", "field", "old[field] AS old", "new[field] AS new")
        .filter("old IS DISTINCT FROM new")
        .groupBy("module", "field")
        .agg(
            expr("count_if(old IS NULL) AS filled"),
            expr("count_if(old != new) AS edited"),
            expr("count_if(new IS NULL) AS cleared"),
        )
    )


def build_deal_state_history(
    records: DataFrame, change_feed: DataFrame, deleted_feed: DataFrame
) -> DataFrame:
    """Build an SCD Type 2 history of non-deleted deal states, with run IDs as validity bounds.

    `from_run_id` is null for the stored state, and `until_run_id` is null for the current state.
    Only changes to tracked columns start a new state. Events are deduplicated to one row per deal
    and run before the window functions are applied.
    """
    events = frames.stack(
        timeline.feed_events(change_feed, deleted_feed, TRACKED_DEAL_COLUMNS),
        timeline.stored_events(records, TRACKED_DEAL_COLUMNS),
    )
    state_per_run = frames.latest(
        events, ["id", "run_id"], timeline.ORDER_IN_RUN
    ).selectExpr(
        "id",
        "run_id",
        f"IF(is_deletion, NULL, struct({', '.join(TRACKED_DEAL_COLUMNS)})) AS state",
    )
    deal_window = Window.partitionBy("id").orderBy(asc_nulls_first("run_id"))
    return (
        state_per_run.withColumn("state_before", lag("state").over(deal_window))
        .filter("state IS DISTINCT FROM state_before")
        .withColumn("until_run_id", lead("run_id").over(deal_window))
        .filter("state IS NOT NULL")
        .selectExpr("id AS deal_id", "run_id AS from_run_id", "until_run_id", "state.*")
    )
