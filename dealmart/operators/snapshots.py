"""Daily snapshots of open deals.

The CRM stores only a deal's current state, so a missed day cannot be backfilled from it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lead,
    lit,
    size,
    struct,
)

from dealmart.common import frames
from dealmart.functions import money, values
from dealmart.operators import funnel, timeline

# The deals view columns stored in a snapshot, and the full set needed to build one.
SNAPSHOT_COLUMNS = (
    "deal_name",
    "stage",
    "pipeline",
    "amount_inr",
    "probability",
    "closing_date",
    "owner_name",
)
DEAL_COLUMNS = ("id", "is_open", *SNAPSHOT_COLUMNS)


def _select_snapshot_rows(deals: DataFrame, snapshot_date: Column) -> DataFrame:
    return deals.filter("is_open = 1").select(
        snapshot_date.alias("snapshot_date"),
        col("id").alias("deal_id"),
        *SNAPSHOT_COLUMNS,
    )


def build_snapshot(deals: DataFrame, as_of: str) -> DataFrame:
    """Return the currently open deals with `as_of` as their snapshot date."""
    return _select_snapshot_rows(deals, lit(as_of))


def build_snapshots_after_runs(
    records: DataFrame,
    change_feed: DataFrame,
    deleted_feed: DataFrame,
    run_dates: Sequence[tuple[int, str]],
) -> DataFrame:
    """For each (run_id, date), snapshot the deals left open after merging the feeds up to that run.

    Uses a single pass instead of one merge per run: each deal's latest event per day is kept, and
    that state is forward-filled until the day of its next event.
    """
    run_ids, dates = (list(column) for column in zip(*sorted(run_dates)))
    columns = ("is_open", *SNAPSHOT_COLUMNS)
    events = frames.stack(
        timeline.feed_events(change_feed, deleted_feed, columns),
        timeline.stored_events(records, columns).filter("is_open = 1"),
    )
    day_index = size(F.filter(lit(run_ids), lambda run_id: run_id < col("run_id")))
    in_range = events.withColumn("first_day", day_index).filter(
        col("first_day") < len(run_ids)
    )
    states = frames.latest(in_range, ["id", "first_day"], timeline.ORDER)
    deal_window = Window.partitionBy("id").orderBy("first_day")
    day_count = lead("first_day", default=len(run_ids)).over(deal_window) - col(
        "first_day"
    )
    snapshot_date = explode(F.slice(lit(dates), col("first_day") + 1, col("day_count")))
    return _select_snapshot_rows(
        states.withColumn("day_count", day_count), snapshot_date
    )


def coverage_measures() -> list[Column]:
    """Return count, min and max aggregates of `snapshot_date`. Input dates must be distinct."""
    return [
        count("snapshot_date").alias("days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"),
    ]


def report(snapshots: DataFrame, as_of: str) -> DataFrame:
    """Return one row with the open deal count and value in crore on `as_of`, plus date coverage."""
    as_of_totals = snapshots.filter(col("snapshot_date") == as_of).agg(
        expr("count(*) AS open_deals"), money.stable_sum("amount_inr").alias("value")
    )
    combined = frames.stack(as_of_totals, snapshots.select("snapshot_date").distinct())
    return combined.agg(
        lit(as_of).alias("as_of"),
        F.max("open_deals").alias("open_deals"),
        money.to_crore(coalesce(F.max("value"), lit(0))).alias("value_cr"),
        *coverage_measures(),
    )


def daily_totals(snapshots: DataFrame) -> DataFrame:
    """Return the count and value of open deals per snapshot date."""
    value_cr = money.to_crore(money.stable_sum("amount_inr")).alias("value_cr")
    totals = snapshots.groupBy("snapshot_date").agg(*funnel.open_measures(), value_cr)
    return totals.orderBy("snapshot_date")


def daily_funnel(snapshots: DataFrame) -> DataFrame:
    """Aggregate open deals by snapshot date, pipeline and stage."""
    return snapshots.groupBy("snapshot_date", "pipeline", "stage").agg(
        *funnel.open_measures()
    )


def find_date_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the date ranges missing between consecutive snapshots."""
    dates = (
        snapshots.select("snapshot_date")
        .distinct()
        .selectExpr(f"{values.as_strict_date('snapshot_date')} AS day")
    )
    return (
        dates.withColumn("day_before", lag("day").over(Window.orderBy("day")))
        .selectExpr(
            "date_add(day_before, 1) AS gap_start",
            "date_sub(day, 1) AS gap_end",
            "datediff(day, day_before) - 1 AS days_missing",
        )
        .filter("days_missing > 0")
    )


def _aggregate_by_adjacent_dates(snapshots: DataFrame) -> DataFrame:
    """Aggregate by snapshot date and the previous and next dates on which each deal appears.

    A deal has one row per date, so window partition size is bounded by the number of dates.
    """
    deal_window = Window.partitionBy("deal_id").orderBy("snapshot_date")
    deal_states = snapshots.selectExpr(
        "snapshot_date",
        "deal_id",
        "stage",
        "closing_date",
        "coalesce(amount_inr, 0) AS value",
    )
    with_adjacent = deal_states.withColumns(
        {
            "seen_before": lag("snapshot_date").over(deal_window),
            "seen_next": lead("snapshot_date").over(deal_window),
            "old_stage": lag("stage").over(deal_window),
            "old_closing_date": lag("closing_date").over(deal_window),
            "old_value": lag("value").over(deal_window),
        }
    )
    return with_adjacent.groupBy("snapshot_date", "seen_before", "seen_next").agg(
        expr("count(*) AS deals"),
        expr("count_if(stage IS DISTINCT FROM old_stage) AS restaged"),
        expr("count_if(closing_date > old_closing_date) AS later"),
        money.stable_sum("value").alias("value"),
        money.stable_sum("value - old_value").alias("repricing"),
    )


def pipeline_movement(snapshots: DataFrame) -> DataFrame:
    """Summarize entries, exits, stage changes, slips and repricing between consecutive snapshots."""
    date_window = Window.orderBy("snapshot_date")
    calendar = (
        snapshots.select("snapshot_date")
        .distinct()
        .withColumns(
            {
                "previous_date": lag("snapshot_date").over(date_window),
                "next_date": lead("snapshot_date").over(date_window),
            }
        )
    )
    # Each group yields two rows: entered or stayed on its own date, and any exit by the next date.
    movements = (
        _aggregate_by_adjacent_dates(snapshots)
        .join(calendar, "snapshot_date")
        .selectExpr(
            "*",
            """stack(
                2,
                snapshot_date, previous_date, IF(seen_before = previous_date, 'stayed', 'entered'),
                next_date, snapshot_date, IF(seen_next = next_date, NULL, 'exited')
            ) AS (day, day_before, move)""",
        )
        .dropna(subset=["day", "day_before"])
    )

    def value_if_movement(movement: str, column: str) -> str:
        return f"IF(move = '{movement}', {column}, 0)"

    return movements.groupBy(
        expr("day AS snapshot_date"), expr("day_before AS previous_date")
    ).agg(
        expr(f"sum({value_if_movement('entered', 'deals')}) AS entered"),
        expr(f"sum({value_if_movement('exited', 'deals')}) AS exited"),
        expr(f"sum({value_if_movement('stayed', 'deals')}) AS stayed"),
        expr(f"sum({value_if_movement('stayed', 'restaged')}) AS stage_changed"),
        expr(f"sum({value_if_movement('stayed', 'later')}) AS slipped"),
        money.total(value_if_movement("entered", "value")).alias("entered_inr"),
        money.total(value_if_movement("exited", "value")).alias("exited_inr"),
        money.total(value_if_movement("stayed", "repricing")).alias("repriced_inr"),
    )


def forecast_vs_actual(snapshots: DataFrame, deals: DataFrame) -> DataFrame:
    """Compare weighted open value per snapshot and business line with the deals' actual outcomes."""
    current_deals = deals.selectExpr(
        "id AS deal_id",
        "is_won",
        "is_lost",
        "is_open",
        f"{money.WON_VALUE} AS won_value",
    )
    return (
        snapshots.join(current_deals, "deal_id", "left")
        .groupBy("snapshot_date", "pipeline")
        .agg(
            expr("count(*) AS open_deals"),
            money.total(money.WEIGHTED_VALUE).alias("weighted_inr"),
            expr("count_if(is_won = 1) AS now_won"),
            expr("count_if(is_lost = 1) AS now_lost"),
            expr("count_if(is_open = 1) AS still_open"),
            expr("count_if(is_open IS NULL) AS untraced"),
            money.total("won_value").alias("won_inr"),
        )
    )


def deal_ageing(snapshots: DataFrame) -> DataFrame:
    """Compute time in stage and closing date slippage for the deals in the latest snapshot.

    There is no history before a deal's first snapshot, so `days_in_stage` is only a lower bound
    unless `seen_moving` is true.
    """
    snapshot_date = expr(values.as_strict_date("snapshot_date"))
    distinct_dates = snapshots.select("snapshot_date").distinct()
    latest_date = distinct_dates.select(F.max(snapshot_date)).scalar()
    deal_window = Window.partitionBy("deal_id").orderBy("day")
    deal_states = snapshots.select(
        "deal_id", snapshot_date.alias("day"), "stage", "closing_date"
    )
    transitions = (
        deal_states.filter("day IS NOT NULL")
        .withColumn("before", lag(struct("stage", "closing_date")).over(deal_window))
        .selectExpr(
            "* EXCEPT (before)",
            "IF(before IS NOT NULL AND stage IS DISTINCT FROM before.stage, day, NULL) AS moved_on",
            "greatest(datediff(closing_date, before.closing_date), 0) AS slip",
        )
    )
    last_stage_change = F.max("moved_on").over(deal_window)
    stage_start_date = coalesce(last_stage_change, F.min("day").over(deal_window))
    ageing = transitions.select(
        "deal_id",
        col("day").alias("as_of"),
        "stage",
        datediff("day", stage_start_date).alias("days_in_stage"),
        last_stage_change.isNotNull().alias("seen_moving"),
        count_if(col("slip") > 0).over(deal_window).alias("slips"),
        F.sum("slip").over(deal_window).alias("days_slipped"),
        expr("closing_date < day AS is_overdue"),
    )
    return ageing.filter(col("as_of") == latest_date)
