"""Sync state tracking: watermarks and per-run metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    col,
    count_if,
    expr,
    lag,
    lit,
    shiftright,
    when,
)

from dealmart.common import frames, joins
from dealmart.config import MODULES, MODULES_WITHOUT_RECYCLE_BIN
from dealmart.functions import values
from dealmart.functions.sql import is_in
from dealmart.operators import merge
from dealmart.sources.schemas import RECORD_KEY

_PULL_KEY = ["module", "run_id"]
PULL_COLUMNS = [
    "run_id",
    "module",
    "mode",
    "modified_since",
    "fetched",
    "watermark_after",
]


def _filter_known_modules(df: DataFrame) -> DataFrame:
    return df.filter(is_in("module", MODULES))


def _module_if_valid(is_valid: Column) -> Column:
    return when(is_valid, col("module")).alias("module")


def _change_counts(change_feed: DataFrame) -> DataFrame:
    """Compute partial counts that sum to each pull's `changes`, key bytes and `fetched` rows.

    `fetched` counts a redelivered row once, but the same id at two positions twice. Each block of
    64 page positions shares a bitmask, which avoids shuffling one row per position. Invalid rows
    are counted under a null module.
    """
    distinct_positions = expr("bigint(bit_count(bit_or(shiftleft(1L, int(pos & 63)))))")
    module = _module_if_valid(merge.is_valid_change())
    return (
        change_feed.groupBy(module, "run_id", "page_no", shiftright("pos", 6))
        .agg(distinct_positions, *joins.build_size_aggregates(*RECORD_KEY))
        .toDF(*_PULL_KEY, "page_no", "stretch", "fetched", "changes", "change_bytes")
        .drop("page_no", "stretch")
    )


def _deletion_counts(deleted_feed: DataFrame) -> DataFrame:
    module = _module_if_valid(merge.is_valid_deletion())
    counts = deleted_feed.select(
        module, "run_id", lit(1), joins.estimate_row_bytes(*RECORD_KEY)
    )
    return counts.toDF(*_PULL_KEY, "deletions", "deletion_bytes")


def _aggregate_by_pull(*dfs: DataFrame) -> DataFrame:
    """Union and aggregate per module and run, summing integer columns and taking the max of others."""
    combined = frames.stack(*dfs)
    agg_exprs = (
        (
            f"coalesce(sum({name}), 0) AS {name}"
            if "int" in dtype
            else f"max({name}) AS {name}"
        )
        for name, dtype in combined.dtypes
        if name not in _PULL_KEY
    )
    return combined.groupBy(*_PULL_KEY).agg(*map(expr, agg_exprs))


def feed_summary(change_feed: DataFrame, deleted_feed: DataFrame) -> DataFrame:
    """Return feed row counts and key sizes per module and run. Invalid rows get a null module."""
    return _aggregate_by_pull(
        _change_counts(change_feed), _deletion_counts(deleted_feed)
    )


def pulls(
    sync_state: DataFrame,
    sync_runs: DataFrame,
    change_feed: DataFrame,
    deleted_feed: DataFrame | None = None,
    full_refresh: bool = False,
) -> DataFrame:
    """Return the `feed_summary` extended with each pull's timestamps and the `PULL_COLUMNS`.

    A pull is a `delta` if a valid watermark is in effect, either saved or set by an earlier pull.
    The watermark is a finished pull's start time, not its end time, so edits made during a pull are
    picked up by the next one. Each module's saved state also gets a row, with a null `run_id`.
    """
    inputs = [
        _change_counts(change_feed),
        _filter_known_modules(sync_runs),
        _filter_known_modules(sync_state).selectExpr("module", "watermark AS saved"),
    ]
    if deleted_feed is not None:
        inputs.append(_deletion_counts(deleted_feed))
    watermark = "IF(finished_at IS NULL, saved, started_at)"
    window_prefix = (
        "PARTITION BY module ORDER BY run_id ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    with_watermarks = _aggregate_by_pull(*inputs).selectExpr(
        "*",
        f"coalesce(last({watermark}, true) OVER ({window_prefix} 1 PRECEDING), saved) AS in_force",
        f"last({watermark}, true) OVER ({window_prefix} CURRENT ROW) AS watermark_after",
    )
    is_delta = f"{not full_refresh} AND {values.as_instant('in_force')} IS NOT NULL"
    return with_watermarks.selectExpr(
        "*",
        f"IF({is_delta}, 'delta', 'full') AS mode",
        f"IF({is_delta}, in_force, NULL) AS modified_since",
    )


def advance_watermarks(sync_state: DataFrame, pull_summary: DataFrame) -> DataFrame:
    """Advance each module's watermark to the start of its last finished pull in a `pulls` result."""
    new_states = pull_summary.filter("finished_at IS NOT NULL").selectExpr(
        *_PULL_KEY,
        "finished_at AS last_run_at",
        "started_at AS watermark",
        "fetched AS records_seen",
    )
    states = frames.stack(sync_state, new_states)
    return frames.latest(states, ["module"], ["run_id"]).selectExpr(*sync_state.columns)


def merge_sync_state(sync_state: DataFrame, new_states: DataFrame) -> DataFrame:
    """Keep the stored or new state with the latest watermark per module; ties go to the last run."""
    states = frames.stack(
        sync_state, _filter_known_modules(new_states).filter("watermark IS NOT NULL")
    )
    parsed = states.selectExpr("*", f"{values.as_instant('watermark')} AS reached")
    return frames.latest(parsed, ["module"], ["reached", "run_id"]).selectExpr(
        *sync_state.columns
    )


def merge_summary(upserts: DataFrame, merged_records: DataFrame) -> DataFrame:
    """Count `live` and `newly_deleted` records per module after a merge, reading only the flags."""
    flags = frames.stack(
        merged_records.selectExpr("module", "is_deleted = 0 AS live"),
        upserts.select("module", "newly_deleted"),
    )
    counts = (count_if(name).alias(name) for name in ("live", "newly_deleted"))
    return flags.groupBy("module").agg(*counts)


def delta_since_watermark(change_feed: DataFrame, sync_state: DataFrame) -> DataFrame:
    """Return the record versions modified at or after their module's watermark, for a delta pull.

    To avoid data loss, versions with an unparseable timestamp are kept, and modules without a valid
    watermark are returned in full.
    """
    module_watermarks = _filter_known_modules(sync_state).selectExpr(
        "module", f"{values.as_instant('watermark')} AS since"
    )
    versions = merge.with_modified_at(
        merge.with_modified_time(change_feed.filter(merge.is_valid_change()))
    )
    return (
        versions.join(broadcast(module_watermarks), "module", "left")
        .filter("(modified_at < since) IS NOT TRUE")
        .selectExpr(
            "run_id",
            "module",
            "page_no",
            "pos",
            "id",
            "modified_at",
            "IF(since IS NULL, 'full', 'delta') AS mode",
        )
        .distinct()
    )


def _record_changes_per_run(
    records: DataFrame, changes: DataFrame, deletions: DataFrame
) -> DataFrame:
    """Compute each run's effect on each record, treating the stored row as the earliest run.

    Before the window is applied, feed rows are reduced to one per record and run regardless of the
    number of edits, and stored records that the feeds do not reference are filtered out.
    """
    feed_keys = joins.broadcast_if_small(
        changes.select(RECORD_KEY).union(deletions.select(RECORD_KEY))
    )
    feed_flags = (
        frames.stack(
            changes.selectExpr(
                *RECORD_KEY, "run_id", "true AS changed", "false AS listed"
            ),
            deletions.selectExpr(
                *RECORD_KEY, "run_id", "false AS changed", "true AS listed"
            ),
        )
        .groupBy(*RECORD_KEY, "run_id")
        .agg(F.max("changed").alias("changed"), F.max("listed").alias("listed"))
    )
    stored_flags = records.join(feed_keys, RECORD_KEY, "left_semi").selectExpr(
        *RECORD_KEY, "true AS changed", "is_deleted != 0 AS listed"
    )
    record_window = Window.partitionBy(*RECORD_KEY).orderBy(asc_nulls_first("run_id"))
    transitions = frames.stack(feed_flags, stored_flags).withColumns(
        {
            "held": F.max("changed").over(record_window),
            "was_live": ~lag("listed", default=True).over(record_window),
        }
    )
    return transitions.filter("run_id IS NOT NULL").selectExpr(
        *_PULL_KEY,
        "int(listed AND held) AS matched",
        "int(listed AND (changed OR was_live)) AS newly_deleted",
        "int(NOT listed) - int(was_live) AS live_change",
    )


def run_report(
    records: DataFrame,
    change_feed: DataFrame,
    deleted_feed: DataFrame,
    sync_runs: DataFrame,
) -> DataFrame:
    """Report fetched rows, matched deletions and the resulting live count per run and module.

    `records` is the stored state before the runs. All runs are processed in a single pass.
    """
    changes = change_feed.filter(merge.is_valid_change())
    counts = _aggregate_by_pull(
        _record_changes_per_run(
            records, changes, deleted_feed.filter(merge.is_valid_deletion())
        ),
        _change_counts(changes),
        _filter_known_modules(records).selectExpr(
            "module", "int(is_deleted = 0) AS live_change"
        ),
        _filter_known_modules(sync_runs).selectExpr(
            *_PULL_KEY, "finished_at IS NOT NULL AS finished"
        ),
    )
    module_window = Window.partitionBy("module").orderBy(asc_nulls_first("run_id"))
    return (
        counts.withColumn("live", F.sum("live_change").over(module_window))
        .filter("finished IS NOT NULL")
        .select(
            "run_id",
            "module",
            "finished",
            "fetched",
            "matched",
            "newly_deleted",
            "live",
        )
    )


def unusable_rows(change_feed: DataFrame, deleted_feed: DataFrame) -> DataFrame:
    """Count the invalid feed rows that a merge skips, per feed, module and reason."""
    invalid_changes = change_feed.filter(~merge.is_valid_change())
    invalid_deletions = deleted_feed.filter(~merge.is_valid_deletion())
    invalid_rows = frames.stack(
        invalid_changes.selectExpr("'change_feed' AS feed", *_PULL_KEY),
        invalid_deletions.selectExpr("'deleted_feed' AS feed", *_PULL_KEY),
    )
    has_no_recycle_bin = col("module").isin(*MODULES_WITHOUT_RECYCLE_BIN)
    reason = (
        when(~col("module").isin(*MODULES), "unknown_module")
        .when(has_no_recycle_bin & (col("feed") == "deleted_feed"), "no_recycle_bin")
        .otherwise("no_id")
    )
    return invalid_rows.groupBy("feed", "module", reason.alias("reason")).agg(
        expr("count(*) AS feed_rows"),
        F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"),
    )
