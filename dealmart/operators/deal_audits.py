"""Data quality audits that quantify the issues that distort naive deal totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline, lit, struct

from dealmart.common import frames
from dealmart.functions import money
from dealmart.operators import payloads

_WON_BUCKETS = {
    "all_won": "true",
    "won_undated": "closing_date IS NULL",
    "won_in_bookings": "closing_date IS NOT NULL",
}


def undated_by_stage(deals: DataFrame) -> DataFrame:
    """Count deals with no closing date per stage. These are excluded from all time series."""
    return frames.count_by(deals.filter("closing_date IS NULL"), "stage", name="deals")


def bookings_reconciliation(deals: DataFrame) -> DataFrame:
    """Reconcile won deals with bookings by splitting the total into booked and undated deals."""
    buckets = [
        struct(
            lit(name).alias("bucket"),
            expr(f"count_if({condition}) AS deals"),
            money.total(f"IF({condition}, amount_inr, NULL)").alias("value_inr"),
        )
        for name, condition in _WON_BUCKETS.items()
    ]
    totals = deals.filter("is_won = 1").agg(array(*buckets).alias("buckets"))
    return totals.select(inline("buckets"))


def currency_mix(deals: DataFrame) -> DataFrame:
    """Measure, per currency, how much summing unconverted amounts would misstate won revenue."""
    won_original_amount = "IF(is_won = 1, amount_original, NULL)"
    return deals.groupBy("currency").agg(
        expr("count(*) AS deals"),
        expr(
            "count_if(amount_original IS NOT NULL AND amount_inr IS NULL) AS unconvertible"
        ),
        expr("count_if(is_won = 1) AS deals_won"),
        money.total(won_original_amount).alias("won_raw"),
        money.total(money.WON_VALUE).alias("won_inr"),
        money.total(f"amount_inr - {won_original_amount}").alias("gap_inr"),
    )


def fiscal_year_mismatches(deals: DataFrame) -> DataFrame:
    """Compare the closing date's fiscal year with the manually entered one, ignoring spaces."""
    entered_year = expr("replace(fiscal_year_field, ' ') AS entered_year")
    pair_counts = frames.count_by(deals, "fiscal_year", entered_year, name="deals")
    return pair_counts.selectExpr("*", "fiscal_year = entered_year AS agrees")


def lost_reason_values(deals: DataFrame) -> DataFrame:
    """Count all deals and lost deals for each value of the loss-reason field."""
    return deals.groupBy("lost_reason_misused").agg(
        expr("count(*) AS deals"), expr("count_if(is_lost = 1) AS deals_lost")
    )


def stage_mapping(deals: DataFrame) -> DataFrame:
    """Count deals by raw stage, normalized name and order, to reveal unmapped stages."""
    return frames.count_by(deals, "stage_raw", "stage", "stage_order", name="deals")


def count_by_created_date(records: DataFrame) -> DataFrame:
    """Count deals by creation date. A large share on a single day indicates a migration."""
    created_dates = payloads.project(
        payloads.live(records, "Deals"), {"created_date": payloads.date("Created_Time")}
    )
    return frames.with_share(
        frames.count_by(created_dates, "created_date", name="deals"), "deals"
    )


def closing_date_range(records: DataFrame) -> DataFrame:
    """Return the closing date range and the counts of valid, unparseable and missing dates."""
    closing_dates = payloads.project(
        payloads.live(records, "Deals"),
        {
            "entered": payloads.text("Closing_Date"),
            "day": payloads.date("Closing_Date"),
        },
    )
    return closing_dates.selectExpr(
        "min(day) AS first_date",
        "max(day) AS last_date",
        "count(day) AS dated",
        "count(entered) - count(day) AS unreadable",
        "count(*) - count(entered) AS missing",
    )
