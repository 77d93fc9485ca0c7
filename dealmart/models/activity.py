"""Test whether a rep's monthly activity predicts the deals they win in the following months.

The raw correlation is almost always positive because territory size and seasonality confound it:
reps with large territories both log and win more, and everyone wins more in April. Activities and
wins are therefore measured as residuals after adjusting for rep and month effects. The regression
slope between the residuals is accepted only if it is significant under rep-clustered standard
errors and also improves predictions for held-out reps.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lead,
    lit,
    pmod,
    try_divide,
    when,
    xxhash64,
)

from dealmart.common import frames
from dealmart.common.scratch import materialize
from dealmart.config import ACTIVITY_MODULES
from dealmart.errors import InvalidRequestError
from dealmart.functions import calendar, values
from dealmart.operators import bookings

ALL_ACTIVITIES = "All"
INDICATORS = (*ACTIVITY_MODULES, ALL_ACTIVITIES)

MIN_REPS = 10
MIN_ACTIVITIES = 100

_FOLDS = 5
# Gives a family-wise false positive rate of about 5% across the four indicators.
_MIN_T_VALUE = 2.5


def _aggregate_rep_months(
    activities: DataFrame, deals: DataFrame, horizon_months: int
) -> DataFrame:
    """Count activities by type per rep and month, and `wins` over the next `horizon_months`.

    Each rep's months run from their first event to their last, with inactive months zero-filled.
    Rows are aggregated before windowing, so a rep's window partition has at most one row per month.
    """
    logged_on = f"coalesce({values.to_utc_date('created_time')}, activity_date)"
    events = frames.stack(
        activities.selectExpr(
            "owner_name",
            f"{calendar.month_number(logged_on)} AS month",
            "activity_type",
        ),
        deals.filter(bookings.IS_BOOKED).selectExpr(
            "owner_name", f"{calendar.month_number('closing_date')} AS month"
        ),
    )
    counts = (
        events.dropna(subset=["owner_name", "month"])
        .groupBy("owner_name", "month")
        .agg(
            *(
                count_if(col("activity_type") == name).alias(name)
                for name in ACTIVITY_MODULES
            ),
            count("activity_type").alias(ALL_ACTIVITIES),
            count_if(isnull("activity_type")).alias("won"),
        )
    )
    rep_window = Window.partitionBy("owner_name").orderBy("month")
    last_idle_month = coalesce(lead("month").over(rep_window) - 1, "month")
    gap_filled = (
        counts.withColumn("last_idle_month", last_idle_month)
        .selectExpr("*", "explode(sequence(month, last_idle_month)) AS each_month")
        .selectExpr(
            "owner_name",
            "each_month AS month",
            *(
                f"IF(each_month = month, `{name}`, 0) AS `{name}`"
                for name in (*INDICATORS, "won")
            ),
        )
    )
    future_wins = F.sum("won").over(rep_window.rangeBetween(1, horizon_months))
    return gap_filled.withColumn("wins", coalesce(future_wins, lit(0)))


def _compute_residuals(rep_months: DataFrame) -> DataFrame:
    """Return activities, wins and their residuals (`x` and `y`) per indicator, rep and month."""
    panel = rep_months.unpivot(
        ["owner_name", "month", "wins"], list(INDICATORS), "indicator", "activities"
    )
    monthly_means = (
        panel.groupBy("indicator", "month")
        .agg(
            avg("activities").alias("usual_activities"), avg("wins").alias("usual_wins")
        )
        .filter("usual_activities > 0")
    )
    rep_window = Window.partitionBy("indicator", "owner_name")

    def compute_residual(name: str):
        rep_effect = try_divide(
            F.sum(name).over(rep_window), F.sum(f"usual_{name}").over(rep_window)
        )
        return col(name) - coalesce(rep_effect, lit(0)) * col(f"usual_{name}")

    return panel.join(monthly_means, ["indicator", "month"]).withColumns(
        {"x": compute_residual("activities"), "y": compute_residual("wins")}
    )


def _aggregate_by_fold(residuals: DataFrame) -> DataFrame:
    """Compute sufficient statistics per indicator and cross-validation fold, split by rep."""
    terms = {
        "n": "1",
        "a": "activities",
        "w": "wins",
        "aa": "double(activities) * activities",
        "aw": "double(activities) * wins",
        "ww": "double(wins) * wins",
        "xx": "x * x",
        "xy": "x * y",
        "yy": "y * y",
    }
    rep_sums = residuals.groupBy("indicator", "owner_name").agg(
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )
    terms = {
        **{name: name for name in terms},
        "reps": "1",
        "xy_xy": "xy * xy",
        "xy_xx": "xy * xx",
        "xx_xx": "xx * xx",
    }
    fold = pmod(xxhash64("owner_name"), lit(_FOLDS)).alias("fold")
    return rep_sums.groupBy("indicator", fold).agg(
        *(expr(f"sum({term}) AS {name}") for name, term in terms.items())
    )


def evaluate_leading_indicators(
    activities: DataFrame,
    deals: DataFrame,
    horizon_months: int = 3,
    min_reps: int = MIN_REPS,
    min_activities: int = MIN_ACTIVITIES,
) -> DataFrame:
    """Classify each activity type as `predictive`, `no_evidence` or `too_little_data`.

    `raw_correlation` uses the unadjusted counts and `adjusted_correlation` uses the residuals.
    `wins_per_activity` is the slope, with a `t_value` from standard errors clustered by rep.
    `held_out_gain` is the fraction of squared error that the slope removes for held-out reps.
    Below `min_reps` or `min_activities` the error estimates are unreliable; all statistics are
    still returned, but the verdict is `too_little_data`.
    """
    if horizon_months < 1:
        raise InvalidRequestError("The horizon must be at least one month.")
    all_indicators = frames.create_literal_df(
        deals.sparkSession,
        [{"indicator": name} for name in INDICATORS],
        "indicator string",
    )
    rep_months = materialize(_aggregate_rep_months(activities, deals, horizon_months))
    folds = frames.stack(
        _aggregate_by_fold(_compute_residuals(rep_months)), all_indicators
    )
    window = Window.partitionBy("indicator")
    out_of_fold_slope = try_divide(
        F.sum("xy").over(window) - col("xy"), F.sum("xx").over(window) - col("xx")
    )
    scored_folds = folds.withColumn("other", out_of_fold_slope).selectExpr(
        "* EXCEPT (fold, other)", "2 * other * xy - other * other * xx AS gain"
    )
    sums = scored_folds.groupBy("indicator").agg(
        *(
            F.sum(name).alias(name)
            for name in scored_folds.columns
            if name != "indicator"
        )
    )
    slope = "try_divide(xy, xx)"
    xy_std_error = (
        f"sqrt(greatest(xy_xy - 2 * {slope} * xy_xx + pow({slope}, 2) * xx_xx, 0))"
    )
    statistics = sums.selectExpr(
        "indicator",
        "coalesce(reps, 0) AS reps",
        "coalesce(n, 0) AS rep_months",
        "coalesce(a, 0) AS activities",
        "try_divide(aw - a / n * w, sqrt(abs((aa - a / n * a) * (ww - w / n * w))))"
        " AS raw_correlation",
        "try_divide(xy, sqrt(xx * yy)) AS adjusted_correlation",
        f"{slope} AS wins_per_activity",
        f"try_divide(xy, {xy_std_error}) AS t_value",
        "try_divide(gain, yy) AS held_out_gain",
    )
    verdict = (
        when(
            expr(f"reps < {min_reps} OR activities < {min_activities}"),
            "too_little_data",
        )
        .when(
            expr(f"abs(t_value) >= {_MIN_T_VALUE} AND held_out_gain > 0"), "predictive"
        )
        .otherwise("no_evidence")
    )
    return statistics.withColumn("verdict", verdict)
