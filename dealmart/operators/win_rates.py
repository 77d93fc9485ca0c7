"""Deal win rates by segment, by activity count and by stated probability."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
)

from dealmart.config import ACTIVITY_MODULES
from dealmart.functions import values
from dealmart.functions.sql import is_in

DIMENSIONS = ("pipeline", "lead_source", "opportunity_type", "trial_status")

# Deals view columns required by `by_segment`.
DEAL_COLUMNS = ("is_open", "is_won", "sales_cycle_days", *DIMENSIONS)

# Z-score for a 95% confidence interval.
_Z = 1.96


def _with_win_rate(counts: DataFrame) -> DataFrame:
    won, closed = col("won"), col("closed")
    centre = (won + _Z**2 / 2) / (closed + _Z**2)
    margin = _Z * sqrt(won / closed * (closed - won) + _Z**2 / 4) / (closed + _Z**2)
    return counts.withColumns(
        {
            "win_rate": won / closed,
            "win_rate_low": greatest(centre - margin, lit(0.0)),
            "win_rate_high": least(centre + margin, lit(1.0)),
        }
    )


def by_segment(deals: DataFrame) -> DataFrame:
    """Compute the closed deal count, win rate and mean days to win per dimension value.

    The win rate includes a 95% Wilson score interval, so that sampling noise in small segments
    is not mistaken for a real effect.
    """
    unpivoted = deals.filter("is_open = 0").unpivot(
        ["is_won", "sales_cycle_days"], list(DIMENSIONS), "dimension", "segment"
    )
    segment_stats = unpivoted.groupBy("dimension", "segment").agg(
        expr("count(*) AS closed"),
        F.sum("is_won").alias("won"),
        expr("avg(sales_cycle_days) FILTER (WHERE is_won = 1) AS mean_days_to_win"),
    )
    return _with_win_rate(segment_stats)


def by_activity(deals: DataFrame, activity_log: DataFrame) -> DataFrame:
    """Compute the closed deal count and win rate per activity type and activity count bucket.

    Buckets start at 0, 1, 2, 4, 8 and so on. Only activities logged before the closing date are
    counted, since later ones are a result of the outcome. Duplicate log rows are counted once.
    """
    closed_deals = deals.filter("is_open = 0 AND closing_date IS NOT NULL")
    daily_counts = (
        activity_log.filter(is_in("activity_type", ACTIVITY_MODULES))
        .groupBy(
            "deal_id", "activity_type", expr(f"{values.as_date('logged_at')} AS day")
        )
        .agg(count_distinct("activity_id").alias("logged"))
    )
    pre_close_count_exprs = (
        f"sum(IF(activity_type = '{name}' AND day < closing_date, logged, 0)) AS {name}"
        for name in ACTIVITY_MODULES
    )
    activity_counts = (
        closed_deals.withColumnRenamed("id", "deal_id")
        .join(daily_counts, "deal_id", "left")
        .groupBy("deal_id", "is_won")
        .agg(*map(expr, pre_close_count_exprs))
        .unpivot("is_won", list(ACTIVITY_MODULES), "activity_type", "logged")
    )
    bucket = expr(
        "IF(logged = 0, 0, shiftleft(1L, length(bin(logged)) - 1)) AS at_least"
    )
    by_bucket = activity_counts.groupBy("activity_type", bucket)
    return _with_win_rate(
        by_bucket.agg(expr("count(*) AS closed"), F.sum("is_won").alias("won"))
    )


def calibration(snapshots: DataFrame, deals: DataFrame) -> DataFrame:
    """Compute the actual win rate of closed deals for each stated probability.

    The weighted funnel relies on these probabilities being well calibrated. Each deal is counted
    once, at its earliest snapshot probability: counting every day would overweight long-running
    deals.
    """
    with_probability = snapshots.filter("probability IS NOT NULL")
    initial_probabilities = with_probability.groupBy("deal_id").agg(
        min_by("probability", "snapshot_date").alias("probability")
    )
    outcomes = deals.filter("is_open = 0").selectExpr("id AS deal_id", "is_won")
    return (
        initial_probabilities.join(outcomes, "deal_id", "left")
        .groupBy("probability")
        .agg(
            expr("count(*) AS deals"),
            count("is_won").alias("decided"),
            expr("count_if(is_won = 1) AS won"),
        )
        .selectExpr("*", "try_divide(100 * won, decided) AS won_pct")
        .selectExpr("*", "probability - won_pct AS overconfidence_pct")
    )
