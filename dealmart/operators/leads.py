"""Lead intake and conversion. Lead data is incomplete, so treat these metrics as indicative."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, count, desc, expr

from dealmart.common import frames
from dealmart.functions import money, values


def conversion(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Aggregate leads, conversions and the resulting won deals by lead source.

    Leads are pre-aggregated by source and deal, so a deal referenced by many leads is joined and
    counted towards revenue only once per source.
    """
    deal_id = expr("IF(is_converted = 1, converted_deal_id, NULL) AS deal_id")
    lead_counts = leads.groupBy("lead_source", deal_id).agg(
        expr("count(*) AS leads"), F.sum("is_converted").alias("converted")
    )
    won_deals = deals.filter("is_won = 1").select("id", "amount_inr")
    return (
        lead_counts.join(won_deals, expr("deal_id = id"), "left")
        .groupBy("lead_source")
        .agg(
            F.sum("leads").alias("leads"),
            F.sum("converted").alias("converted"),
            (F.sum("converted") / F.sum("leads")).alias("conversion_rate"),
            count("id").alias("deals_won"),
            money.total("amount_inr").alias("revenue_inr"),
        )
    )


def cohorts(leads: DataFrame) -> DataFrame:
    """Return lead count, conversions and mean days to convert per creation month."""
    days_to_convert = f"datediff(converted_date, {values.to_utc_date('created_time')})"
    return leads.groupBy("created_month").agg(
        expr("count(*) AS leads"),
        F.sum("is_converted").alias("converted"),
        expr(
            f"avg({days_to_convert}) FILTER (WHERE is_converted = 1) AS mean_days_to_convert"
        ),
    )


def status_distribution(leads: DataFrame) -> DataFrame:
    """Return the count and share of leads per status, including null."""
    return frames.with_share(
        frames.count_by(leads, "lead_status", name="leads"), "leads"
    )


def top_sources(leads: DataFrame, n: int) -> DataFrame:
    """Return the `n` most frequent lead sources. The top value is often a placeholder."""
    counts = frames.count_by(
        leads.filter("lead_source IS NOT NULL"), "lead_source", name="leads"
    )
    return frames.get_top_n(counts, n, desc("leads"), asc("lead_source"))
