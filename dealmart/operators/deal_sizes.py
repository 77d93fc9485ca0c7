"""Size distribution of won deals by business line."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx, when

from dealmart.config import CRORE, LAKH
from dealmart.operators.bookings import won_measures

# Columns required from the deals view.
DEAL_COLUMNS = ("is_won", "pipeline", "amount_inr")

# Exclusive upper bound of each size band.
BANDS = {"under_1_lakh": LAKH, "1_to_10_lakh": 10 * LAKH, "10_lakh_to_1_crore": CRORE}
TOP_BAND = "from_1_crore"

PERCENTS = (25, 50, 75, 90, 99)
_SKETCH_ACCURACY = 10_000


def aggregate_by_size_band(deals: DataFrame) -> DataFrame:
    """Return won deal count and revenue per business line and size band."""
    amount = col("amount_inr")
    band = when(amount.isNull(), "unpriced")
    for name, upper_bound in BANDS.items():
        band = band.when(amount < upper_bound, name)
    won_deals = deals.filter("is_won = 1")
    return won_deals.groupBy("pipeline", band.otherwise(TOP_BAND).alias("band")).agg(
        *won_measures()
    )


def percentiles(deals: DataFrame) -> DataFrame:
    """Estimate won deal size percentiles per business line, with at most 0.01% rank error.

    Each task builds a fixed-size sketch, which avoids shuffling a line's deals to a single task.
    """
    fractions = [percent / 100 for percent in PERCENTS]
    line_stats = (
        deals.filter("is_won = 1 AND amount_inr IS NOT NULL")
        .groupBy("pipeline")
        .agg(
            expr("count(*) AS priced_deals"),
            percentile_approx("amount_inr", fractions, _SKETCH_ACCURACY).alias("sizes"),
        )
    )
    percentile_exprs = [
        f"sizes[{index}] AS p{percent}" for index, percent in enumerate(PERCENTS)
    ]
    return line_stats.selectExpr("pipeline", "priced_deals", *percentile_exprs)
