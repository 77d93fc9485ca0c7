"""Forecast monthly bookings from a constant growth rate and a fixed seasonal profile.

Trend and seasonality are estimated separately for deal count and typical deal size, as each is far
less noisy than revenue. A month is only compared with the same calendar month of other years.
The forecast is a weighted average: mostly the seasonal profile, calibrated to total historical
revenue, and partly last year's growth-adjusted value, so that a level shift shows up immediately.
All bookings contribute to the fit, but older and low-volume years get less weight.

After the first aggregation there are twelve rows per year, regardless of the number of deals.
"""

import re

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

from dealmart.common import frames
from dealmart.config import FISCAL_YEAR_FIRST_MONTH
from dealmart.errors import InvalidRequestError
from dealmart.functions import calendar, money
from dealmart.operators import bookings

# The columns of the deals view that this module reads.
DEAL_COLUMNS = ("is_won", "closing_date", "amount_inr")

# Exponential decay factor: each year's weight relative to the following year.
_YEARLY_DECAY = 0.8
_LAST_YEAR_WEIGHT = 0.25


def _first_month_number(fiscal_year: str) -> int:
    match = re.fullmatch(r"FY(\d{4})-(\d\d)", fiscal_year)
    if not match or (int(match[1]) + 1) % 100 != int(match[2]):
        raise InvalidRequestError(
            f"{fiscal_year!r} is not a fiscal year such as FY2025-26."
        )
    return int(match[1]) * 12 + FISCAL_YEAR_FIRST_MONTH - 1


def _build_monthly_bookings(deals: DataFrame, first_month: int) -> DataFrame:
    """Aggregate bookings by relative `year` (0 is the forecast year) and fiscal `month`.

    An empty month is `known` only within a year after a booking. Months before the first booking,
    or in a long gap after an outlier date, are treated as missing rather than as zero revenue.
    """
    offset = expr(f"{calendar.month_number('closing_date')} - {first_month} AS offset")
    booked = (
        deals.filter(bookings.IS_BOOKED)
        .groupBy(offset)
        .agg(
            money.total("amount_inr").alias("revenue"),
            expr("count_if(amount_inr > 0) AS deals"),
            expr("avg(ln(amount_inr)) AS log_size"),
        )
    )
    gap_filled = booked.selectExpr("*", "explode(sequence(0, 11)) AS later").selectExpr(
        "offset + later AS offset",
        *(f"IF(later = 0, {name}, NULL) AS {name}" for name in booked.columns[1:]),
    )
    forecast_months = deals.sparkSession.range(0, 12, 1, 1).selectExpr(
        "int(id) AS offset"
    )
    months = frames.max_by_key(frames.stack(gap_filled, forecast_months), ["offset"])
    return (
        months.filter("offset < 12")
        .fillna({"revenue": 0.0, "deals": 0})
        .selectExpr("*", "floor(offset / 12) AS year", "pmod(offset, 12) AS month")
        .selectExpr("*", "year < 0 AS known", f"pow({_YEARLY_DECAY}, -year) AS recency")
    )


def _with_slope(
    months: DataFrame, name: str, value_expr: str, weight_expr: str
) -> DataFrame:
    """Add the weighted least-squares slope of `value_expr` per year, with month fixed effects."""
    global_window = Window.partitionBy()
    month_window = Window.partitionBy("month")
    weighted = months.withColumn("weight", expr(f"IF(known, {weight_expr}, 0)"))
    mean_year = try_divide(
        F.sum(expr("weight * year")).over(month_window),
        F.sum("weight").over(month_window),
    )
    slope = try_divide(
        F.sum(expr(f"weight * distance * {value_expr}")).over(global_window),
        F.sum(expr("weight * distance * distance")).over(global_window),
    )
    centred = weighted.withColumn("distance", col("year") - mean_year)
    return centred.select(*months.columns, coalesce(slope, lit(0.0)).alias(name))


def _estimate_seasonality(months: DataFrame, trim: int) -> DataFrame:
    """Estimate each month's seasonal `shape`: deal count times typical size at forecast-year scale.

    `earned` sums historical revenue and `exposure` the yearly trend factors, with the same weights.
    """
    ranked = months.selectExpr(
        "*",
        "exp((more_deals + larger_deals) * year) AS scale",
        "IF(known, try_divide(greatest(revenue, 0), scale), NULL) AS carried",
    ).selectExpr(
        "*",
        "count(carried) OVER (PARTITION BY month) AS years",
        "row_number() OVER (PARTITION BY month ORDER BY carried NULLS LAST, year) AS place",
    )
    is_included = f"known AND (years <= {2 * trim} OR place BETWEEN {trim + 1} AND years - {trim})"
    deal_count = "try_divide(sum(weight * deals), sum(weight * exp(more_deals * year)))"
    log_size = "try_divide(sum(weight * deals * (log_size - larger_deals * year)), sum(weight * deals))"
    return (
        ranked.withColumn("weight", expr(f"IF({is_included}, recency, NULL)"))
        .groupBy("month")
        .agg(
            expr(f"{deal_count} * exp({log_size}) AS shape"),
            expr("sum(weight * greatest(revenue, 0)) AS earned"),
            expr("sum(weight * scale) AS exposure"),
            expr("max(IF(year = -1, carried, NULL)) AS last_year"),
            expr("max(IF(year = 0, revenue, NULL)) AS actual_inr"),
        )
    )


def forecast_fiscal_year(
    deals: DataFrame, fiscal_year: str, trim: int = 0
) -> DataFrame:
    """Return a fiscal year's monthly actual bookings and a forecast fitted on prior years.

    To limit the effect of one-off outlier deals, `trim` excludes that many of each month's highest
    and lowest years, provided that at least one year remains.
    """
    first_month = _first_month_number(fiscal_year)
    month_deal_count = "sum(IF(known, deals, 0)) OVER (PARTITION BY month)"
    volume_weight = f"{month_deal_count} * avg(deals) OVER (PARTITION BY year)"
    months = _build_monthly_bookings(deals, first_month)
    months = _with_slope(
        months, "more_deals", "ln(deals + 0.5)", f"recency * {volume_weight}"
    )
    months = _with_slope(months, "larger_deals", "log_size", "recency * deals")

    seasonality = _estimate_seasonality(months, trim).selectExpr(
        "*",
        "shape * try_divide(sum(earned) OVER (), sum(shape * exposure) OVER ()) AS typical",
    )
    baseline, last_year = (
        coalesce(name, lit(0.0)) for name in ("typical", "last_year")
    )
    forecast = (1 - _LAST_YEAR_WEIGHT) * baseline + _LAST_YEAR_WEIGHT * last_year
    return seasonality.select(
        expr(calendar.format_month_number(f"{first_month} + month")).alias(
            "closing_month"
        ),
        "actual_inr",
        F.round(forecast, 2).alias("forecast_inr"),
    ).orderBy("closing_month")
