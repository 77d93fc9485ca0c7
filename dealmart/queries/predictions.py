"""Queries that fit the statistical models to the stored records."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.errors import parse_date
from dealmart.models import activity, forecast, win_chance, win_model
from dealmart.queries import inputs


def stage_win_chance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the win probability of each stage from historical stage transitions."""
    return win_chance.win_probability_by_stage(
        inputs.read_deal_history(spark, data_dir, "stage_raw", "moved_to")
    )


def deal_win_model(
    spark: SparkSession, data_dir: str, train_before: str = "2025-04-01"
) -> DataFrame:
    """Score open and recently closed deals with a win model trained on earlier deals."""
    deals = inputs.deals(spark, data_dir, *win_model.DEAL_COLUMNS)
    return win_model.score_deals(deals, parse_date(train_before))


def bookings_forecast(
    spark: SparkSession, data_dir: str, fiscal_year: str = "FY2025-26", trim: int = 0
) -> DataFrame:
    """Forecast a fiscal year's monthly bookings from prior years, alongside the actuals."""
    deals = inputs.read_won_deals(spark, data_dir, *forecast.DEAL_COLUMNS)
    return forecast.forecast_fiscal_year(deals, fiscal_year, trim)


def rep_activity_indicators(
    spark: SparkSession,
    data_dir: str,
    horizon_months: int = 3,
    min_reps: int = activity.MIN_REPS,
    min_activities: int = activity.MIN_ACTIVITIES,
) -> DataFrame:
    """Evaluate whether tasks, calls and events predict a rep's wins in the following months."""
    columns = ("activity_type", "owner_name", "created_time", "activity_date")
    deals = inputs.read_won_deals(spark, data_dir, "owner_name", "closing_date")
    activities = inputs.activities(spark, data_dir, *columns)
    return activity.evaluate_leading_indicators(
        activities, deals, horizon_months, min_reps, min_activities
    )
