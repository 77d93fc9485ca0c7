"""Open funnel metrics, always grouped by business line because each line has its own stages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from dealmart.functions import money

# Columns required from the deals view.
DEAL_COLUMNS = (
    "is_won",
    "is_open",
    "pipeline",
    "stage",
    "stage_order",
    "amount_inr",
    "probability",
)


def open_measures(count_alias: str = "open_deals") -> list[Column]:
    """Return aggregates for open deal count, total value and probability-weighted value."""
    return [
        expr(f"count(*) AS {count_alias}"),
        money.total("amount_inr").alias("value_inr"),
        money.total(money.WEIGHTED_VALUE).alias("weighted_inr"),
    ]


def by_line_and_stage(deals: DataFrame) -> DataFrame:
    """Aggregate open deals by business line and stage, in funnel order."""
    return (
        deals.filter("is_open = 1")
        .groupBy("pipeline", "stage", "stage_order")
        .agg(*open_measures("deal_count"))
        .orderBy("pipeline", "stage_order", "stage")
    )


def open_funnel_in_crore(line_deals: DataFrame) -> DataFrame:
    """Aggregate one business line's open deals by stage, with total value in crore."""
    stage_totals = by_line_and_stage(line_deals)
    value_cr = money.to_crore(col("value_inr")).alias("value_cr")
    return stage_totals.select(
        "stage", "stage_order", "deal_count", value_cr, "weighted_inr"
    )


def line_totals(deals: DataFrame) -> DataFrame:
    """Aggregate all, won and open deals by business line, sorted by won revenue descending."""
    return (
        deals.filter("pipeline IS NOT NULL")
        .groupBy("pipeline")
        .agg(
            expr("count(*) AS deals"),
            F.sum("is_won").alias("won"),
            F.sum("is_open").alias("open_deals"),
            money.total(money.WON_VALUE).alias("won_inr"),
            money.total(money.OPEN_VALUE).alias("open_inr"),
        )
        .orderBy(desc("won_inr"), "pipeline")
    )
