"""Monetary measures. Each takes a column name or a SQL expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, try_divide

from dealmart.config import CRORE

WEIGHTED_VALUE = "amount_inr * coalesce(probability, 0) / 100"
WON_VALUE = "IF(is_won = 1, amount_inr, NULL)"
OPEN_VALUE = "IF(is_open = 1, amount_inr, NULL)"

_FRACTION_SCALE = "1e7"


def split_amount(amount: str) -> tuple[str, str]:
    """Split an amount into whole rupees and ten-millionths, since doubles sum integers exactly."""
    return f"rint({amount})", f"rint((({amount}) - rint({amount})) * {_FRACTION_SCALE})"


def combine_amount_parts(rupees: str, scaled_fraction: str) -> str:
    """Reconstruct an amount from the summed parts of `split_amount`."""
    return f"({rupees} + nanvl({scaled_fraction}, 0) / {_FRACTION_SCALE})"


def stable_sum_sql(amount: str) -> str:
    """Build SQL for an order-independent sum, which is null if there are no amounts.

    A plain sum of doubles depends on partitioning, so the last paisa can vary between runs.
    Unlike decimals, summing the `split_amount` parts has negligible overhead and cannot overflow.
    """
    return combine_amount_parts(*(f"sum({part})" for part in split_amount(amount)))


def stable_sum(amount: str) -> Column:
    """Return `stable_sum_sql` as a Column."""
    return expr(stable_sum_sql(amount))


def total(amount: str) -> Column:
    """Sum amounts to two decimals, rounding half away from zero; null if there are no amounts."""
    return F.round(stable_sum(amount), 2)


def mean(amount: str) -> Column:
    """Return the mean of the non-null amounts, rounded to two decimals."""
    return F.round(try_divide(stable_sum(amount), expr(f"count({amount})")), 2)


def to_crore(rupees: Column) -> Column:
    """Convert rupees to crore, rounded to two decimals."""
    return F.round(rupees / CRORE, 2)
