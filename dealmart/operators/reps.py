"""Sales rep reports. They group by owner name, so users who share a name count as one rep."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, expr

from dealmart.common import joins
from dealmart.functions import money

# The columns of the deals view that this module's reports read.
DEAL_COLUMNS = ("owner_name", "is_won", "is_open", "amount_inr", "fiscal_year")


def _won_measures() -> list[Column]:
    return [
        F.sum("is_won").alias("deals_won"),
        money.total(money.WON_VALUE).alias("revenue_inr"),
    ]


def _aggregate_by_rep(deals: DataFrame, *extra_measures: Column) -> DataFrame:
    return (
        deals.filter("owner_name IS NOT NULL")
        .groupBy("owner_name")
        .agg(
            *_won_measures(),
            F.sum("is_open").alias("deals_open"),
            money.total(money.OPEN_VALUE).alias("pipeline_inr"),
            *extra_measures,
        )
        .orderBy(desc("revenue_inr"), "owner_name")
    )


def totals(deals: DataFrame) -> DataFrame:
    """Aggregate each rep's all-time won and open deals, including undated ones."""
    return _aggregate_by_rep(deals)


def totals_for_year(deals: DataFrame, fiscal_year: str) -> DataFrame:
    """Aggregate each rep's won and open deals closing in `fiscal_year`, with revenue in crore."""
    revenue_cr = money.to_crore(money.stable_sum(money.WON_VALUE)).alias("revenue_cr")
    return _aggregate_by_rep(
        deals.filter(col("fiscal_year") == fiscal_year), revenue_cr
    )


def bookings_by_year(deals: DataFrame) -> DataFrame:
    """Aggregate won deals per rep and fiscal year, including years with deals but no wins."""
    return (
        deals.dropna(subset=["owner_name", "fiscal_year"])
        .groupBy("owner_name", "fiscal_year")
        .agg(*_won_measures())
        .orderBy("fiscal_year", desc("revenue_inr"), "owner_name")
    )


def resolve_owner(deals: DataFrame, users: DataFrame) -> DataFrame:
    """Return every deal with its owner's current name, role and status, joined on `owner_id`."""
    owners = users.selectExpr(
        "id AS owner_id", "true AS found", "full_name AS user_name", "role", "status"
    )
    return joins.join_lookup(deals, owners, "owner_id", spread_by="id").selectExpr(
        "id AS deal_id",
        "owner_id",
        "owner_name",
        "found IS NOT NULL AS resolved",
        "user_name",
        "role",
        "status",
    )


def name_collisions(deals: DataFrame) -> DataFrame:
    """Find owner names shared by multiple users, which the reports merge into one rep."""
    return (
        deals.filter("owner_name IS NOT NULL")
        .groupBy("owner_name")
        .agg(count_distinct("owner_id").alias("owner_ids"), expr("count(*) AS deals"))
        .filter("owner_ids > 1")
    )


def activity_logging(activities: DataFrame) -> DataFrame:
    """Count logged activities and distinct reps per activity type (task, call or event)."""
    return activities.groupBy("activity_type").agg(
        expr("count(*) AS activities"), count_distinct("owner_name").alias("owners")
    )
