"""Deal analyses beyond the standard dashboard metrics."""

from pyspark.sql import DataFrame, SparkSession

from dealmart.operators import (
    bookings,
    deal_sizes,
    history,
    reps,
    snapshots,
    typed,
    versions,
    win_rates,
)
from dealmart.queries import inputs
from dealmart.sources.feeds import Feeds


def bookings_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bookings per fiscal year in crore, with year-on-year growth."""
    return bookings.yearly_growth(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def fiscal_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative fiscal year-to-date bookings by month."""
    return bookings.fiscal_year_to_date(
        inputs.read_won_deals(spark, data_dir, *bookings.DEAL_COLUMNS)
    )


def deal_size_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate won deals by business line and size band."""
    return deal_sizes.aggregate_by_size_band(
        inputs.read_won_deals(spark, data_dir, *deal_sizes.DEAL_COLUMNS)
    )


def deal_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of won deal size per business line."""
    return deal_sizes.percentiles(
        inputs.read_won_deals(spark, data_dir, *deal_sizes.DEAL_COLUMNS)
    )


def stage_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of days deals spend in each stage."""
    history_df = inputs.read_deal_history(
        spark, data_dir, "deal_id", "stage_raw", "stage_duration_days"
    )
    return history.velocity(history_df)


def stage_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage transitions and their durations per business line."""
    history_df = inputs.read_deal_history(
        spark, data_dir, "id", "deal_id", "stage_raw", "changed_at"
    )
    return history.transitions(
        inputs.deals(spark, data_dir, "id", "pipeline"), history_df
    )


def resolve_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each deal with its owner's current name, role and status."""
    deals = inputs.deals(spark, data_dir, "id", "owner_id", "owner_name")
    return reps.resolve_owner(deals, typed.users(inputs.users(spark, data_dir)))


def snapshot_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes in the open pipeline between consecutive snapshots."""
    return snapshots.pipeline_movement(inputs.snapshots(spark, data_dir))


def snapshot_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcomes of the deals that were open on each snapshot date."""
    deals = inputs.deals(
        spark, data_dir, "id", "is_won", "is_lost", "is_open", "amount_inr"
    )
    return snapshots.forecast_vs_actual(inputs.snapshots(spark, data_dir), deals)


def open_deal_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days in stage and closing date slippage per open deal, to identify stalled deals."""
    return snapshots.deal_ageing(inputs.snapshots(spark, data_dir))


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rep-entered win probabilities with actual win rates."""
    deals = inputs.deals(spark, data_dir, "id", "is_open", "is_won")
    return win_rates.calibration(inputs.snapshots(spark, data_dir), deals)


def win_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates and their uncertainty by business line, source, type and trial status."""
    return win_rates.by_segment(inputs.deals(spark, data_dir, *win_rates.DEAL_COLUMNS))


def win_rates_by_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win rates by the number of tasks, calls and events logged before a deal closed."""
    deals = inputs.deals(spark, data_dir, "id", "is_open", "is_won", "closing_date")
    return win_rates.by_activity(deals, Feeds(spark, data_dir).activities)


def deal_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's state history, with the range of runs in which each state was valid."""
    feeds = Feeds(spark, data_dir)
    return versions.build_deal_state_history(
        inputs.records(spark, data_dir), feeds.changes, feeds.deletions
    )
