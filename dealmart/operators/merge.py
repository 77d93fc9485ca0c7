"""Merge the change and deletion feeds into stored records.

Runs apply in order: each run's changes in arrival order, then its deletions. A change overwrites
and undeletes its record; a deletion is a soft delete. Only a record's latest change and latest
deletion matter, so any number of runs can be merged in one aggregation. Map-side partial
aggregation means that even a heavily edited record shuffles only one row per task.

The record merges return only the rows to upsert, and need only the records the feeds reference.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr, lit, struct, when

from dealmart.common import frames
from dealmart.config import MODULES, MODULES_WITHOUT_RECYCLE_BIN
from dealmart.functions import values
from dealmart.functions.sql import is_in
from dealmart.operators import payloads
from dealmart.sources.schemas import RECORD_KEY, RECORDS

# Sort key that puts change feed rows in arrival order.
ARRIVAL_ORDER = ["run_id", "page_no", "pos"]

# History rows may have their timestamp only in the change log field.
MODIFIED_TIME = payloads.derived(
    "coalesce(nullif({}, ''), {})".format,
    payloads.text("Modified_Time"),
    payloads.text("Change_Log_Time__s"),
)


def is_valid_change() -> Column:
    """Return a predicate for change feed rows with a known module and a non-null id."""
    return expr(f"{is_in('module', MODULES)} AND id IS NOT NULL")


def is_valid_deletion() -> Column:
    """Return a predicate for deletions with a non-null id in a module that has a recycle bin."""
    modules = [
        module for module in MODULES if module not in MODULES_WITHOUT_RECYCLE_BIN
    ]
    return expr(f"{is_in('module', modules)} AND id IS NOT NULL")


def with_modified_time(changes: DataFrame) -> DataFrame:
    """Add `modified_time`, the payload's modification timestamp as a string."""
    return payloads.project(
        changes, {"modified_time": MODIFIED_TIME}, keep=changes.columns
    )


def with_modified_at(versions: DataFrame) -> DataFrame:
    """Add `modified_at` by parsing `modified_time` as a timestamp."""
    return versions.selectExpr(
        "*", f"{values.as_instant('modified_time')} AS modified_at"
    )


def events(changes: DataFrame, deletions: DataFrame) -> DataFrame:
    """Union both feeds without payloads. Changes set `arrival`; deletions set `deleted_run`."""
    return frames.stack(
        changes.select(*RECORD_KEY, struct(*ARRIVAL_ORDER).alias("arrival")),
        deletions.selectExpr(*RECORD_KEY, "run_id AS deleted_run"),
    )


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest `arrival` and `deleted_run` for each record."""
    return frames.max_by_key(events, RECORD_KEY)


def merge_by_arrival(
    records: DataFrame,
    changes: DataFrame,
    deletions: DataFrame,
    applied_events: DataFrame | None = None,
) -> DataFrame:
    """Return upserts for valid changes and deletions. The last version to arrive wins, even if stale.

    Each change carries a full record, so `records` only needs the rows that the deletions
    reference. To handle late-arriving feed rows, pass the `get_latest_events` output already
    reflected in the records as `applied_events`; rows that precede those events have no effect.
    Adds a `newly_deleted` column.
    """
    if applied_events is None:
        applied_events = events(changes, deletions).limit(0)
    combined = frames.stack(
        records.selectExpr(
            *RECORD_KEY,
            "struct(is_deleted, payload, modified_time, extracted_at) AS held",
        ),
        changes.selectExpr(
            *RECORD_KEY,
            f"struct(struct({', '.join(ARRIVAL_ORDER)}) AS arrival, payload, extracted_at) AS change",
        ),
        deletions.selectExpr(*RECORD_KEY, "run_id AS deleted_run"),
        applied_events.selectExpr(
            *RECORD_KEY, "struct(arrival, deleted_run) AS earlier"
        ),
    )
    flagged = frames.max_by_key(combined, RECORD_KEY).selectExpr(
        "*",
        "change.arrival >= coalesce(earlier.arrival, change.arrival) AS is_replaced",
        "deleted_run >= coalesce(earlier.arrival.run_id, deleted_run) AS is_listed",
        "greatest(deleted_run, earlier.deleted_run) >= change.arrival.run_id AS is_listed_since",
    )
    upserts = flagged.filter(
        "is_replaced OR (is_listed AND held.is_deleted != 1)"
    ).selectExpr(
        *RECORD_KEY,
        "is_replaced",
        "IF(is_replaced, change.payload, held.payload) AS payload",
        "held.modified_time AS held_stamp",
        "coalesce(held.is_deleted, 0) AS held_flag",
        "IF(is_replaced, change.extracted_at, held.extracted_at) AS extracted_at",
        "IF(is_replaced AND is_listed_since IS NOT TRUE, 0, 1) AS is_deleted",
    )
    modified_time = expr("IF(is_replaced, modified_time, held_stamp)")
    result = with_modified_time(upserts).withColumn("modified_time", modified_time)
    return result.selectExpr(
        *RECORDS.names, "is_deleted = 1 AND held_flag = 0 AS newly_deleted"
    )


def merge_by_modified_time(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return upserts for valid changes, ignoring late-arriving stale versions.

    Unparseable timestamps rank lowest. Ties go to the last arrival, with the stored row counted as
    the earliest. If the stored row wins it is left unchanged, so its payload is never read.
    """
    versions = frames.stack(
        records.select(*RECORD_KEY, "modified_time"),
        with_modified_time(changes).selectExpr("*", "0 AS is_deleted"),
    )
    latest = frames.latest(
        with_modified_at(versions), RECORD_KEY, ["modified_at", *ARRIVAL_ORDER]
    )
    return latest.filter("run_id IS NOT NULL").selectExpr(*RECORDS.names)


def soft_delete(records: DataFrame) -> DataFrame:
    """Return the live records with `is_deleted` set to 1 and all other columns unchanged."""
    return payloads.live(records).withColumn("is_deleted", lit(1))


def tombstone_outcomes(records: DataFrame, deleted_feed: DataFrame) -> DataFrame:
    """Classify each tombstone's effect on the records and count the polls that returned it."""
    tombstones = deleted_feed.groupBy(*RECORD_KEY).agg(
        F.min("run_id").alias("first_run_id"), count_distinct("run_id").alias("polls")
    )
    outcome = (
        when(~is_valid_deletion(), "ignored")
        .when(col("is_deleted").isNull(), "unknown")
        .when(col("is_deleted") != 0, "already_deleted")
        .otherwise("flagged")
    )
    return tombstones.join(
        records.select(*RECORD_KEY, "is_deleted"), RECORD_KEY, "left"
    ).select(*RECORD_KEY, outcome.alias("outcome"), "first_run_id", "polls")


def merge_users(users: DataFrame, user_feed: DataFrame) -> DataFrame:
    """Return the latest pulled version of each user, retaining users missing from the feed."""
    return frames.latest(frames.stack(users, user_feed), ["id"], ["run_id"]).select(
        *users.columns
    )
