"""Stage history metrics. History rows may be heavily skewed towards a single deal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from dealmart.common import frames, ordering
from dealmart.common.scratch import materialize
from dealmart.functions.values import SECONDS_PER_DAY


def count_deals_by_history_length(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Count deals by number of history rows. A single row means no transition was recorded."""
    rows_per_deal = frames.count_by(
        history, col("deal_id").alias("id"), name="history_rows"
    )
    history_lengths = (
        deals.select("id").join(rows_per_deal, "id", "left").fillna({"history_rows": 0})
    )
    return frames.count_by(history_lengths, "history_rows", name="deals")


def _stage_duration_counts(history: DataFrame) -> DataFrame:
    """Count rows by stage and duration in days, for deals with multiple history rows.

    Counts for single-row deals are subtracted from the overall counts. Joining to the multi-row
    deals instead would shuffle the longest history into a single task.
    """
    duration_counts = frames.count_by(
        history.filter("deal_id IS NOT NULL"),
        "deal_id",
        "stage_raw",
        col("stage_duration_days").alias("days"),
        name="stays",
    )
    single_row_adjustments = (
        duration_counts.groupBy("deal_id")
        .agg(
            F.sum("stays").alias("depth"),
            F.max(struct("stage_raw", "days")).alias("stay"),
        )
        .filter("depth = 1")
        .selectExpr("stay.*", "-1L AS stays")
    )
    return (
        frames.stack(duration_counts, single_row_adjustments)
        .groupBy("stage_raw", "days")
        .agg(F.sum("stays").alias("stays"))
        .filter("stays > 0")
    )


def velocity(history: DataFrame) -> DataFrame:
    """Return mean and exact median days per stage, excluding deals migrated into their final stage.

    The median is derived from a cumulative count over the distinct durations.
    """
    durations = _stage_duration_counts(history).selectExpr(
        "*", "IF(days IS NULL, 0, stays) AS timed"
    )
    cumulative_counts = ordering.with_running_total(
        durations, "stage_raw", ["days"], "timed"
    )
    lower_median = "min(days) FILTER (WHERE 2 * running_total >= group_total)"
    upper_median = "min(days) FILTER (WHERE 2 * running_total > group_total)"
    return cumulative_counts.groupBy("stage_raw").agg(
        F.sum("stays").alias("transitions"),
        F.sum("timed").alias("timed"),
        expr("try_divide(sum(days * timed), sum(timed)) AS mean_days"),
        expr(f"({lower_median} + {upper_median}) / 2 AS median_days"),
    )


def transitions(deals: DataFrame, history: DataFrame) -> DataFrame:
    """Count transitions between consecutive history rows per business line, with mean duration."""
    stage_events = materialize(
        history.filter("deal_id IS NOT NULL AND changed_at IS NOT NULL").selectExpr(
            "deal_id", "unix_seconds(changed_at) AS second", "id", "stage_raw"
        )
    )
    transitions_per_deal = (
        ordering.with_previous(
            stage_events, "deal_id", ["second", "id"], ["stage_raw", "second"]
        )
        .filter("previous IS NOT NULL")
        .groupBy(
            "deal_id",
            expr("previous.stage_raw AS from_stage"),
            expr("stage_raw AS to_stage"),
        )
        .agg(
            expr("count(*) AS moves"),
            expr("CAST(sum(second - previous.second) AS DOUBLE) AS seconds"),
        )
    )
    return (
        transitions_per_deal.join(
            deals.selectExpr("id AS deal_id", "pipeline"), "deal_id"
        )
        .groupBy("pipeline", "from_stage", "to_stage")
        .agg(
            F.sum("moves").alias("moves"),
            expr("count(*) AS deals"),
            expr(f"sum(seconds) / sum(moves) / {SECONDS_PER_DAY} AS mean_days"),
        )
    )
